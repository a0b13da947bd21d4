"""Topic modelling for publication titles.

Titles are too short to contain multiple topics, so the model is a mixture of unigrams (Nigam et al., Machine
Learning 2000): each title has one topic, and each topic has its own word distribution. It is fitted by expectation
maximisation (EM). The model is a DataFrame with one row per word, so it scales to any vocabulary size. It is joined
to blocks of titles, so a word's parameters are shuffled once per block that uses it, and per-title posteriors are
never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    desc,
    explode_outer,
    expr,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    size,
    split,
    year,
    zip_with,
)

from byline.functions.text import words
from byline.graph import Graph
from byline.operators.blocks import (
    OWN,
    Arrays,
    Parcels,
    block_of,
    count_blocks,
    kept_rows,
    per_block,
)
from byline.operators.code_pairs import code_sets
from byline.operators.joins import skew_join
from byline.operators.ranking import top_n_per_group
from byline.sources.workspace import materialize, materialize_with_metrics

N_TOPICS = 20
N_TERMS = 8
SMOOTHING = 0.1
# Convergence threshold: EM stops when an iteration improves the log-likelihood per title by no more than this.
LIKELIHOOD_TOLERANCE = 0.01
# Target number of words per block of titles.
BLOCK_WORDS = 1_000_000


def title_topics(
    graph: Graph, n_topics: int = N_TOPICS, tolerance: float = LIKELIHOOD_TOLERANCE
) -> DataFrame:
    """Return each topic's top ``terms`` with its publication count and ``share`` per code and year.

    Topics are initialised by category, then fitted on IDF-weighted title words only, excluding stop words.
    Each publication is counted once per code, under its most likely topic. Missing codes and years are null,
    as is the topic of a title with no remaining words.
    """
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    titles, metrics = materialize_with_metrics(
        graph.publication.where("title IS NOT NULL")
        .join(code_sets(graph.is_in, ["doi"]), "doi", "left")
        .select(
            "codes",
            year("update_date").alias("year"),
            array_except(words("title"), stop_words).alias("words"),
        )
        .withColumn("title_no", monotonically_increasing_id()),
        n_titles=F.count("*"),
        n_words=F.sum(size("words")),
    )
    initial_topic = expr(
        f"pmod(xxhash64(coalesce(slice(codes, 1, 1), words)), {n_topics})"
    )
    n_titles = metrics["n_titles"]
    n_blocks = count_blocks(titles.sparkSession, metrics["n_words"] or 0, BLOCK_WORDS)
    bucketed_titles = titles.where("size(words) > 0").select(
        block_of("title_no", n_blocks),
        "title_no",
        "words",
        initial_topic.alias("first_topic"),
    )
    blocks = materialize(per_block(_index_words, n_blocks, bucketed_titles))
    block_vocabulary = materialize(
        kept_rows(blocks, "block int, word_no bigint, word string")
    )

    def apply_model(
        step: Callable[[Parcels, Arrays], Parcels], model: DataFrame
    ) -> DataFrame:
        log_probs = skew_join(
            block_vocabulary, model.select("word", "evidence"), "word"
        ).drop("word")
        return per_block(step, n_blocks, blocks, log_probs)

    next_model, _ = _fit_word_distributions(
        per_block(partial(_compute_expected_word_counts, n_topics), n_blocks, blocks),
        n_topics,
        n_titles,
    )
    log_likelihood, improvement = -math.inf, math.inf
    while improvement > tolerance * n_titles:
        model = next_model
        next_model, new_log_likelihood = _fit_word_distributions(
            apply_model(partial(_compute_expected_word_counts, n_topics), model),
            n_topics,
            n_titles,
        )
        log_likelihood, improvement = (
            new_log_likelihood,
            new_log_likelihood - log_likelihood,
        )

    share = col("n_publications") / F.sum("n_publications").over(
        Window.partitionBy("code", "year")
    )
    assignments = kept_rows(
        apply_model(_assign_topics, model), "title_no bigint, topic_no int"
    )
    return (
        titles.join(assignments, "title_no", "left")
        .withColumn("code", explode_outer("codes"))
        .groupBy("topic_no", "code", "year")
        .agg(F.count("*").alias("n_publications"))
        .join(_top_terms(model), "topic_no", "left")
        .select(
            "topic_no", "terms", "code", "year", "n_publications", share.alias("share")
        )
    )


def _sum_elementwise(column: str, n_topics: int) -> Column:
    return expr(
        f"array({', '.join(f'coalesce(sum({column}[{i}]), 0)' for i in range(n_topics))})"
    )


def _fit_word_distributions(
    block_counts: DataFrame, n_topics: int, n_titles: int
) -> tuple[DataFrame, float]:
    """M-step: compute IDF-weighted ``counts`` and log-probabilities (``evidence``) per word and topic.

    Also returns the log-likelihood of the titles under the model used in the preceding E-step.
    """
    idf = log1p(n_titles / F.sum("n_titles")) / math.log1p(max(n_titles, 1))
    word_counts, metrics = materialize_with_metrics(
        kept_rows(
            block_counts,
            "word string, n_titles bigint, shares array<double>, fit double",
        )
        .groupBy("word")
        .agg(
            idf.alias("weight"),
            _sum_elementwise("shares", n_topics).alias("counts"),
            F.sum("fit").alias("fit"),
        )
        .withColumn("counts", expr("transform(counts, count -> count * weight)")),
        totals=_sum_elementwise("counts", n_topics),
        n_words=F.count("*"),
        fit=F.sum("fit"),
    )
    totals = lit(
        [total + SMOOTHING * metrics["n_words"] for total in metrics["totals"]]
    )
    log_probs = zip_with(
        "counts",
        totals,
        lambda count, total: col("weight") * log((count + SMOOTHING) / total),
    )
    return word_counts.withColumn("evidence", log_probs), metrics["fit"] or 0.0


def _index_words(titles: Arrays) -> Parcels:
    """Build a block's vocabulary and encode its titles as flattened word IDs (``of_word``) and ``lengths``."""
    word_ids, terms = pd.factorize(np.concatenate(titles["words"]), sort=True)
    encoded = {
        "of_word": word_ids,
        "lengths": np.array([len(tokens) for tokens in titles["words"]]),
    }
    vocabulary = {
        "block": np.full(len(terms), titles["block"][0]),
        "word_no": np.arange(len(terms)),
        "word": terms,
    }
    return {
        OWN: {
            "title_no": titles["title_no"],
            "first_topic": titles["first_topic"],
            **encoded,
            **vocabulary,
        }
    }


def _compute_topic_posteriors(
    titles: Arrays, model: Arrays
) -> tuple[np.ndarray, float]:
    """Return each title's topic posteriors under a uniform prior, and the total log-likelihood."""
    log_probs = np.stack(model["evidence"][np.argsort(model["word_no"])], axis=1)
    offsets = np.cumsum(titles["lengths"]) - titles["lengths"]
    scores = np.array(
        [
            np.add.reduceat(topic_log_probs[titles["of_word"]], offsets)
            for topic_log_probs in log_probs
        ]
    )
    max_scores = scores.max(axis=0)
    log_likelihoods = max_scores + np.log(np.exp(scores - max_scores).sum(axis=0))
    return np.exp(scores - log_likelihoods), log_likelihoods.sum()


def _compute_expected_word_counts(
    n_topics: int, block: Parcels, model: Arrays | None = None
) -> Parcels:
    """E-step: sum the topic posteriors of the titles containing each word into ``shares``.

    Uses the initial assignments if ``model`` is None. The first ``fit`` entry holds the block's log-likelihood.
    """
    titles = block[OWN]
    word_ids = titles["of_word"]
    log_likelihood = np.zeros(len(titles["word"]))
    if model is None:
        posteriors = np.equal.outer(np.arange(n_topics), titles["first_topic"]).astype(
            float
        )
    else:
        posteriors, log_likelihood[0] = _compute_topic_posteriors(titles, model)
    counts = np.column_stack(
        [
            np.bincount(word_ids, np.repeat(probs, titles["lengths"]))
            for probs in posteriors
        ]
    )
    return {
        OWN: {
            "word": titles["word"],
            "n_titles": np.bincount(word_ids),
            "shares": counts,
            "fit": log_likelihood,
        }
    }


def _assign_topics(block: Parcels, model: Arrays) -> Parcels:
    posteriors, _ = _compute_topic_posteriors(block[OWN], model)
    return {
        OWN: {
            "title_no": block[OWN]["title_no"],
            "topic_no": posteriors.argmax(axis=0).astype(np.int32),
        }
    }


def _top_terms(model: DataFrame) -> DataFrame:
    """Return each topic's most relevant terms: frequent in that topic and rare in others."""
    scored_terms = (
        model.withColumn(
            "total", expr("aggregate(counts, 0D, (sum, count) -> sum + count)")
        )
        .selectExpr("word", "total", "posexplode(counts) AS (topic_no, count)")
        .selectExpr("topic_no", "word", "count * count / total AS relevance")
    )
    top_terms = top_n_per_group(
        scored_terms, ["topic_no"], [desc("relevance"), "word"], N_TERMS
    )
    return top_terms.groupBy("topic_no").agg(
        expr("sort_array(collect_list(struct(place, word))).word AS terms")
    )
