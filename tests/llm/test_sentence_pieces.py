"""Test SentencePiece encoding against the reference library and exhaustive segmentation, and check round trips."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from byline.llm.batches import lengths_to_offsets
from byline.llm.queries import PIECE_MODEL
from byline.llm.sentence_pieces import (
    SPACE_MARK,
    UNKNOWN_TEXT,
    decode_pieces,
    encode_with_round_trip_check,
    encode_pieces,
    load_codec,
)
from byline.llm.viterbi import NO_PIECE, Vocabulary, code_points
from byline.llm.word_cache import read_tokenizer
from tests.comparing import assert_same_rows, collect_sorted
from tests.llm.corpus import EDGE_CASE_DOCS, documents
from tests.samples import make_df


@pytest.fixture(scope="module")
def model():
    return read_tokenizer(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


def test_unigram_segmentation_maximizes_score():
    rng = random.Random(4)
    pieces = sorted(
        {
            "a",
            "b",
            "é",
            *("".join(rng.choices("abé", k=rng.randint(2, 4))) for _ in range(25)),
        }
    )
    scores = {piece: -rng.uniform(1, 6) for piece in pieces}

    def list_segmentations(word):
        splits = (
            (piece, word[len(piece) :]) for piece in pieces if word.startswith(piece)
        )
        return (
            [
                [piece, *tail]
                for piece, suffix in splits
                for tail in list_segmentations(suffix)
            ]
            if word
            else [[]]
        )

    words = ["".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(200)]
    offsets = lengths_to_offsets(list(map(len, words)))
    piece_indices, covered = Vocabulary(scores, merges=False).segment(
        code_points("".join(words)), offsets
    )
    assert covered.all()
    for word, word_piece_indices in zip(words, np.split(piece_indices, offsets[1:-1])):
        path = [pieces[index] for index in word_piece_indices if index != NO_PIECE]
        best_score = max(
            sum(map(scores.get, candidate)) for candidate in list_segmentations(word)
        )
        assert "".join(path) == word and sum(map(scores.get, path)) == pytest.approx(
            best_score
        )


def test_merge_rank_encoding_matches_sentencepiece_ids(model, library):
    rng = random.Random(6)
    pieces = [
        library.id_to_piece(index).replace(SPACE_MARK, " ")
        for index in range(library.vocab_size())
    ]
    texts = ["".join(rng.choices(pieces, k=5)) for _ in range(5000)]
    texts += [f"a{char * length}b" for char in " -=l\n" for length in range(50)]
    assert load_codec(model).encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


@settings(deadline=None, max_examples=60, database=None)
@given(texts=st.lists(st.text() | st.text(f"ab {SPACE_MARK}\n")))
def test_arbitrary_text_round_trips(model, texts):
    codec = load_codec(model)
    assert codec.decode(codec.encode(pa.array(texts, pa.string()))).to_pylist() == texts


def test_edge_case_rows_on_spark(spark, model, library):
    encoded_df = documents(spark, EDGE_CASE_DOCS, ["ids"]).withColumn(
        "ids", encode_pieces(col("text"), model)
    )
    expected = [
        (doc_id, None if text is None else library.encode(text), text)
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows(
        encoded_df.select("doc_id", "ids", decode_pieces(col("ids"), model)), expected
    )
    round_trip_df = encoded_df.select(
        "doc_id", encode_with_round_trip_check(col("text"), model)
    )
    assert_same_rows(
        round_trip_df, [(doc_id, (ids or [], True)) for doc_id, ids, _ in expected]
    )
    assert (
        collect_sorted(documents(spark, []).select(encode_pieces(col("text"), model)))
        == []
    )


def test_decode_handles_control_and_invalid_ids(spark, model, library):
    word_id = library.piece_to_id(f"{SPACE_MARK}a")
    lead_byte_id = library.piece_to_id("<0xC3>")
    arrays = [
        [library.bos_id(), word_id, library.eos_id()],
        [word_id, None, -1, 10**6],
        [word_id, lead_byte_id],
        None,
    ]
    decoded_df = make_df(spark, [(ids,) for ids in arrays], "ids array<int>").select(
        decode_pieces(col("ids"), model)
    )
    assert [row[0] for row in decoded_df.collect()] == [
        "a",
        "a" + UNKNOWN_TEXT * 3,
        "a�",
        None,
    ]
