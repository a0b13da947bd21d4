"""Test the cutting-stock solver against exhaustive search, and packed sequences against the reference tokenizer."""

import random
import subprocess
import sys
from collections import Counter, defaultdict
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from byline.llm import word_cache
from byline.llm.cutting_stock import (
    cutting_plan,
    solve_pricing_problem,
    size_classes,
    solve_relaxation,
)
from byline.llm.packing import (
    END_ID,
    assemble_sequences,
    byte_level_encoder,
    tokenize_into_pieces,
    pack_pieces,
)
from byline.llm.queries import BYTE_TOKENIZER
from byline.llm.word_cache import ID_TYPE, WordCache, read_tokenizer
from tests.comparing import collect_sorted
from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose
from tests.samples import make_df

SIZES, CAPACITY = np.array([14, 31, 36, 45]), 100
PATTERNS = np.array(
    [
        pattern
        for pattern in product(range(8), repeat=4)
        if 0 < SIZES @ pattern <= CAPACITY
    ]
)


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def encode(definition):
    tokenizer = Tokenizer.from_buffer(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pricing_problem_finds_best_pattern_containing_each_size():
    for prices in np.random.default_rng(0).uniform(-0.2, 1, (20, 4)):
        best_patterns = solve_pricing_problem(SIZES, prices, CAPACITY)
        assert (best_patterns @ SIZES <= CAPACITY).all()
        assert best_patterns @ prices == pytest.approx(
            [(PATTERNS[counts > 0] @ prices).max() for counts in PATTERNS.T]
        )


def test_column_generation_matches_exhaustive_basis_search():
    demand = np.array([21_100, 39_500, 61_000, 9_700])
    bases = PATTERNS[list(combinations(range(len(PATTERNS)), 4))].mT
    usages = np.linalg.solve(bases[np.abs(np.linalg.det(bases)) > 0.5], demand)
    patterns, usage = solve_relaxation(SIZES, demand, CAPACITY)
    assert usage @ patterns == pytest.approx(demand)
    assert usage.sum() == pytest.approx(
        usages[(usages > -1e-9).all(axis=1)].sum(axis=1).min(), rel=2e-4
    )


@settings(deadline=None, max_examples=100, database=None)
@given(
    st.dictionaries(
        st.integers(1, 64), st.integers(1, 5) | st.integers(1, 10**11), max_size=30
    )
)
def test_cutting_plan_meets_demand_exactly(demand):
    allocated = Counter()
    for pattern, n_bins in cutting_plan(demand, 64):
        assert (
            n_bins > 0
            and 0 < sum(size * count for size, count in pattern.items()) <= 64
        )
        allocated.update({size: count * n_bins for size, count in pattern.items()})
    assert allocated == demand


def test_large_cutting_plan_completes_after_fork():
    script = """
import subprocess, sys
from byline.llm.cutting_stock import cutting_plan
subprocess.run([sys.executable, "-c", ""], preexec_fn=lambda: None)
assert sum(n_bins for _, n_bins in cutting_plan({size: 2 for size in range(1, 257)}, 257)) == 256
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=60,
    )


def test_frequent_lengths_are_not_rounded():
    assert size_classes({3: 1, 5: 1000, 6: 1, 9: 2}, 2) == {3: 5, 5: 5, 6: 9, 9: 9}


@settings(deadline=None, max_examples=200, database=None)
@given(texts=st.lists(st.text() | st.text("aséà1 \n\t.,'\x1f\x85  　", max_size=40)))
def test_per_word_encoding_matches_reference_tokenizer(definition, encode, texts):
    ids, offsets = byte_level_encoder(definition).encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(encode, texts))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_encodes_special_tokens_across_tokenizer_types(name):
    text = "One text,  <|endoftext|> Another."
    definition = read_tokenizer(name)
    expected = (
        Tokenizer.from_buffer(definition).encode(text, add_special_tokens=False).ids
    )
    assert (
        byte_level_encoder(definition).encode(pa.array([text]))[0].tolist() == expected
    )


def test_full_cache_still_encodes_new_words(monkeypatch):
    monkeypatch.setattr(word_cache, "CACHED_WORDS", 2)
    cache = WordCache(
        lambda data: np.flatnonzero(data == 32),
        lambda words: [w.encode("utf-32-le") for w in words],
    )
    for text in ("a b c d", "d c e a"):
        assert cache.encode(pa.array([text]))[0].tolist() == list(map(ord, text))


def test_packs_every_token_exactly_once_with_little_padding(
    spark, as_if_large, definition, encode
):
    rng = random.Random(8)
    rows = [
        (i, prose(i, rng.randint(1, 150)) if i % 3 else prose(0, 30))
        for i in range(600)
    ]
    rows += EDGE_CASE_DOCS
    pieces = tokenize_into_pieces(
        documents(spark, rows, ["ids", "length"]), definition, 200
    )
    packed_df = pack_pieces(
        pieces.withColumns(
            {name: lit("mine") for name in ("piece", "place", "offset")}
        ),
        200,
        64,
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = [*encode(text), END_ID]
        expected.update(
            (doc_id, pos, token, len(ids), "mine") for pos, token in enumerate(ids)
        )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 200).collect()
    }
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for row in packed_df.orderBy("offset").collect():
        assert (
            row.offset == sequence_lengths[row.sequence_id]
            and row.offset in sequences[row.sequence_id].offsets
        )
        sequence_lengths[row.sequence_id] += row.length
        ids = np.frombuffer(sequences[row.sequence_id].ids, ID_TYPE)[
            row.offset : row.offset + row.length
        ]
        indexed_tokens = enumerate(ids.tolist(), row.start)
        actual.update(
            (row.doc_id, pos, token, row.doc_tokens, row.piece)
            for pos, token in indexed_tokens
        )
    assert (
        actual == expected
        and pieces.count() < packed_df.count() < 1.15 * pieces.count()
    )
    assert (
        sorted(sequence_lengths) == list(range(len(sequences)))
        and max(sequence_lengths.values()) == 200
    )
    assert sum(sequence_lengths.values()) > 0.99 * 200 * len(sequences)


def test_pads_sequence_unless_length_is_power_of_two(spark):
    rows = [
        (length, 0, length, np.full(length, 7, ID_TYPE).tobytes()) for length in (3, 4)
    ]
    packed_df = make_df(
        spark, rows, "sequence_id bigint, offset bigint, length bigint, ids binary"
    )
    sequences = (
        assemble_sequences(packed_df, 8, pad_id=2).orderBy("sequence_id").collect()
    )
    assert [np.frombuffer(row.ids, ID_TYPE).tolist() for row in sequences] == [
        [7, 7, 7, 2, 2, 2, 2, 2],
        [7] * 4,
    ]


def test_empty_input(spark, definition):
    assert (
        collect_sorted(
            assemble_sequences(
                pack_pieces(tokenize_into_pieces(documents(spark, []), definition))
            )
        )
        == []
    )
