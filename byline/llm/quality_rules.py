"""Quality rules based on repetition counts and similarity to trusted text, using only built-in Spark functions.

Similarity is the log-likelihood ratio of two multinomials over hashed unigrams and bigrams
(Xie et al., Data Selection for Language Models via Importance Resampling, NeurIPS 2023).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    explode,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    octet_length,
    pmod,
    posexplode_outer,
    replace,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from byline.llm.expressions import WORD, let, or_empty, unique_column_name, split_words
from byline.sources.workspace import materialize_with_metrics

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

N_BUCKETS = 2**17
# Additive smoothing for every trusted bucket, and proportionally for every raw one, to downweight rare n-grams.
PSEUDO_COUNT = 10.0
# A text is kept unless its n-grams are on average about 10% less likely in trusted text than in raw text.
MIN_LOG_RATIO = -0.1
# Log ratios are quantised to integer multiples of this, so their sums are free of floating-point rounding error.
_LOG_RATIO_RESOLUTION = 1e-4


def apply_quality_rules(
    docs: DataFrame,
    trusted: DataFrame,
    min_log_ratio: float = MIN_LOG_RATIO,
    n_buckets: int = N_BUCKETS,
    pseudo_count: float = PSEUDO_COUNT,
) -> DataFrame:
    """Add quality metrics computed over each document's full ``text``, and a ``kept`` flag.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: the number of characters that are in :data:`SYMBOLS`.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a five-word window that occurs more than once.
    - ``base_failed``: the text has fewer than ten words, or more than 20% of them are in repeated windows.
    - ``log_ratio``: the mean log ratio of its n-grams' relative frequencies in all of ``trusted`` and all of ``docs``.
    - ``kept``: the base rules pass, and ``log_ratio`` is at least ``min_log_ratio``.

    The corpus is scanned twice and never shuffled; each task emits only its per-bucket counts.

    Null and blank texts get zero for every metric and fail. Every row is counted and evaluated, including duplicates
    and rows with a null id. If ``trusted`` has no words, all log ratios are zero and only the base rules apply.
    Empty input produces empty output. All input columns are preserved, except that any listed above are overwritten.
    """
    ratios = _log_ratios(docs, trusted, n_buckets, pseudo_count)
    text = or_empty("text")

    def build_metrics(words: Column, hashes: Column, bigrams: Column) -> Column:
        return struct(
            size(words).cast("bigint").alias("n_words"),
            length(array_join(words, "")).cast("bigint").alias("word_chars"),
            _hash_windows(hashes, bigrams).alias("windows"),
            _mean_log_ratio(hashes, bigrams, ratios, n_buckets).alias("log_ratio"),
        )

    def compute_word_metrics(words: Column) -> Column:
        word_hashes = transform(words, lambda word: xxhash64(word))
        return let(
            word_hashes,
            lambda hashes: let(
                _hash_bigrams(hashes),
                lambda bigrams: build_metrics(words, hashes, bigrams),
            ),
        )

    metrics_col = unique_column_name(docs, "measured")
    repeat_count_col = unique_column_name(docs, "repeated")
    metrics = col(metrics_col)
    base_failed = (metrics.n_words < MIN_WORDS) | (
        100 * col(repeat_count_col) > MAX_REPEAT_PERCENT * metrics.n_words
    )
    columns = {
        "n_words": metrics.n_words,
        "word_chars": metrics.word_chars,
        "n_symbols": _count_symbols(text).cast("bigint"),
        "n_dup_lines": _count_duplicate_lines(text).cast("bigint"),
        "n_repeat_words": col(repeat_count_col),
        "base_failed": base_failed,
        "kept": ~base_failed & (metrics.log_ratio >= min_log_ratio),
        "log_ratio": metrics.log_ratio,
    }
    # Exploding a single-element array stops Spark from recomputing the metrics for each use in a downstream filter.
    with_metrics = docs.withColumn(
        metrics_col, explode(array(let(split_words(text), compute_word_metrics)))
    )
    with_metrics = with_metrics.withColumn(
        repeat_count_col, _count_repeated_words(metrics.windows).cast("bigint")
    )
    return with_metrics.withColumns(columns).drop(metrics_col, repeat_count_col)


def _hash_bigrams(hashes: Column) -> Column:
    """Hash each pair of adjacent words in a text."""
    n_bigrams = greatest(size(hashes) - 1, lit(0))
    return transform(
        F.slice(hashes, 2, n_bigrams),
        lambda next_hash, i: xxhash64(hashes[i], next_hash),
    )


def _hash_windows(hashes: Column, bigrams: Column) -> Column:
    """Hash each five-word sliding window by combining two bigram hashes and a word hash."""
    n_windows = greatest(size(hashes) - REPEAT_WINDOW + 1, lit(0))
    return transform(
        F.slice(bigrams, 1, n_windows),
        lambda bigram, i: xxhash64(bigram, bigrams[i + 2], hashes[i + 4]),
    )


def _bucket(ngram: Column, n_buckets: int) -> Column:
    return pmod(ngram, lit(n_buckets))


def _log_ratios(
    raw: DataFrame, trusted: DataFrame, n_buckets: int, pseudo_count: float
) -> Column:
    """Return a constant array of per-bucket log ratios, in units of ``_LOG_RATIO_RESOLUTION``."""
    if n_buckets < 1 or pseudo_count <= 0:
        raise ValueError("n_buckets and pseudo_count must be positive")

    def count_ngrams(texts: DataFrame, count_col: str) -> DataFrame:
        # One row per word keeps hashing and counting in whole-stage codegen. posexplode_outer stops Spark from
        # inferring a filter on the word count, which would split the text a second time.
        tokenized = texts.select(split_words("text").alias("words"))
        words = tokenized.select(
            "words", posexplode_outer("words").alias("at", "word")
        ).filter("at IS NOT NULL")
        bigram_expr = "if(at > 0, xxhash64(xxhash64(words[at - 1]), own), NULL)"
        ngrams = words.withColumn("own", xxhash64("word")).selectExpr(
            f"explode(array(own, {bigram_expr})) AS ngram"
        )
        return ngrams.groupBy(_bucket(col("ngram"), n_buckets).alias("id")).agg(
            count("*").alias(count_col)
        )

    buckets = raw.sparkSession.range(n_buckets)
    counts = (
        buckets.join(count_ngrams(raw, "raw"), "id", "left")
        .join(count_ngrams(trusted, "trusted"), "id", "left")
        .fillna(0)
    )
    counts, totals = materialize_with_metrics(
        counts, raw=F.sum("raw"), trusted=F.sum("trusted")
    )
    # Scale raw counts to the trusted total, so that the ratio of counts equals the ratio of probabilities.
    scaled_raw = col("raw") * (totals["trusted"] / max(totals["raw"], 1))
    ratio = F.round(
        log((col("trusted") + pseudo_count) / (scaled_raw + pseudo_count))
        / _LOG_RATIO_RESOLUTION
    ).cast("int")
    ratios_by_bucket = sort_array(collect_list(struct("id", ratio.alias("ratio"))))[
        "ratio"
    ]
    return from_json(
        lit(counts.agg(to_json(ratios_by_bucket)).first()[0]), "array<bigint>"
    )


def _mean_log_ratio(
    hashes: Column, bigrams: Column, ratios: Column, n_buckets: int
) -> Column:
    total = lit(0).cast("bigint")
    for ngrams in (hashes, bigrams):
        total = aggregate(
            ngrams, total, lambda acc, ngram: acc + ratios[_bucket(ngram, n_buckets)]
        )
    return (
        total * _LOG_RATIO_RESOLUTION / greatest(size(hashes) + size(bigrams), lit(1))
    )


def _count_symbols(text: Column) -> Column:
    """Count the characters that are in :data:`SYMBOLS`.

    Most texts lack most symbols, and a single-byte search is much cheaper than a regex match.
    """

    def count_symbol(symbol: str) -> Column:
        n_occurrences = octet_length(text) - octet_length(replace(text, lit(symbol)))
        return when(text.contains(symbol), n_occurrences).otherwise(0)

    return sum(map(count_symbol, SYMBOLS), lit(0))


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows.

    Windows are compared by 64-bit hash, and sorted only if there are duplicates.
    """

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.hash == get(sorted_windows, i - 1).hash) | (
                window.hash == get(sorted_windows, i + 1).hash
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # Count each window's words up to the start of the next one. The last gap is null, which F.least ignores.
        word_counts = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(word_counts, lit(0), lambda acc, n_words: acc + n_words)

    sorted_windows = sort_array(
        transform(
            windows,
            lambda window_hash, i: struct(window_hash.alias("hash"), i.alias("start")),
        )
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(let(sorted_windows, find_repeated_starts), count_covered_words)
    )
