"""Test the quality rules against pure-Python reference implementations."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from xxhash import xxh64_intdigest

from byline.llm.quality_rules import PSEUDO_COUNT, apply_quality_rules
from tests.comparing import assert_same_rows, get_executed_plan, collect_sorted
from tests.llm.corpus import EDGE_CASE_DOCS, documents, junk, prose

BASE = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def split_words(text):
    return re.findall("[^ \t-\r]+", text or "")


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 5 * len(repeated) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def ngram_buckets(text, n_buckets):
    unigram_hashes = [xxh64_intdigest(word.encode(), 42) for word in split_words(text)]
    bigram_hashes = [
        xxh64_intdigest(
            second.to_bytes(8, "little"),
            xxh64_intdigest(first.to_bytes(8, "little"), 42),
        )
        for first, second in pairwise(unigram_hashes)
    ]
    return [ngram_hash % n_buckets for ngram_hash in unigram_hashes + bigram_hashes]


def test_base_metrics_on_repetitive_and_edge_case_texts(spark):
    rng = random.Random(1)
    tokens = ["a ", "b ", "a\n", "#é\t", "\n", "<😀>\r\n"]
    rows = [
        (i, "".join(rng.choices(tokens, [9, 6, 2, 1, 1, 1], k=i))) for i in range(60)
    ] + EDGE_CASE_DOCS
    docs = documents(spark, rows, ["measured", "kept", "n_words"])
    result = apply_quality_rules(docs, docs.limit(0), n_buckets=64)
    assert_same_rows(
        result.select("doc_id", *BASE),
        [(doc_id, *compute_base_metrics(text)) for doc_id, text in rows],
    )
    assert set(
        collect_sorted(
            result.selectExpr("kept != base_failed", "log_ratio", "measured")
        )
    ) == {(True, 0.0, "mine")}


def test_log_ratios_match_multinomial_reference(spark):
    rows = [(i, junk(i) if i % 5 == 0 else prose(i)) for i in range(40)]
    docs = documents(spark, rows)
    raw, trusted = (
        Counter(b for _, text in subset for b in ngram_buckets(text, 256))
        for subset in (rows, rows[1::5])
    )
    scale = trusted.total() / raw.total()
    expected = {}
    for doc_id, text in rows:
        ratios = [
            (trusted[b] + PSEUDO_COUNT) / (raw[b] * scale + PSEUDO_COUNT)
            for b in ngram_buckets(text, 256)
        ]
        expected[doc_id] = sum(map(math.log, ratios)) / len(ratios)
    result = apply_quality_rules(docs, docs.filter("doc_id % 5 = 1"), n_buckets=256)
    assert dict(collect_sorted(result, "doc_id", "log_ratio")) == pytest.approx(
        expected, abs=1e-4
    )


def test_rejects_junk_and_keeps_unlabelled_prose_without_shuffle(spark):
    docs = documents(
        spark, [(i, junk(i) if i % 10 == 0 else prose(i)) for i in range(900)]
    )
    filtered_df = (
        apply_quality_rules(docs, docs.filter("doc_id % 2 = 1"))
        .filter("kept")
        .select("doc_id")
    )
    assert_same_rows(filtered_df, [(i,) for i in range(900) if i % 10])
    plan = get_executed_plan(filtered_df)
    assert (
        "Python" not in plan
        and "hashpartitioning" not in plan
        and plan.count("regexp_extract_all") == 1
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert collect_sorted(apply_quality_rules(docs, docs, n_buckets=8)) == []
