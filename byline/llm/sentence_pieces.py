"""Encode text as SentencePiece ids and decode it, without a shuffle."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when
from sentencepiece import SentencePieceProcessor

from byline.llm.batches import (
    from_byte_buffer,
    add_package_to_worker_path,
    to_byte_buffer,
    map_texts,
    lengths_to_offsets,
    slices_by_size,
)
from byline.llm.viterbi import NO_PIECE, Vocabulary, code_points
from byline.llm.word_cache import WordCache, ids_by_word

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "


def encode_pieces(text: Column, model: bytes) -> Column:
    """Encode the full text as token ids using ``model``, a serialized SentencePiece model with byte fallback.

    The ids match those of the ``sentencepiece`` library, with one exception that makes decoding lossless:
    U+2581, which the library treats as a space, is encoded as byte tokens.
    Null text returns null and empty text returns no ids. Encoding does not depend on other rows or columns.
    """
    load_codec(model)
    return when(
        text.isNotNull(),
        map_texts(text, lambda texts: load_codec(model).encode(texts), "array<int>"),
    )


def encode_with_round_trip_check(text: Column, model: bytes) -> Column:
    """Return the ``ids`` from :func:`encode_pieces` and a ``round_trip`` flag for whether they decode to the input.

    Both steps run in the same worker, so the ids are transferred only once. Null text is treated as empty here.
    """
    load_codec(model)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        codec = load_codec(model)
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(codec.decode(ids), texts)], ["ids", "round_trip"]
        )

    return map_texts(text, encode_and_decode, "ids array<int>, round_trip boolean")


def decode_pieces(ids: Column, model: bytes) -> Column:
    """Decode an array of token ids to text. This is the exact inverse of :func:`encode_pieces`.

    A null array returns null. Control ids are skipped, null and unknown ids decode to :data:`UNKNOWN_TEXT`, and
    invalid UTF-8 bytes decode to the replacement character.
    """
    load_codec(model)
    add_package_to_worker_path()

    def decode(id_arrays: pa.Array) -> pa.Array:
        sizes = (
            pc.list_value_length(id_arrays).fill_null(0).to_numpy()
            * np.dtype(np.int32).itemsize
        )
        return pa.concat_arrays(
            [
                load_codec(model).decode(id_arrays[rows])
                for rows in slices_by_size(sizes)
            ]
        )

    return arrow_udf(decode, "string")(ids)


class PieceCodec:
    """Encoder and decoder for a unigram or BPE model whose only normalisation is adding a leading space."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        probe = "\N{LATIN SMALL LIGATURE FI}  A\n"
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if (
            processor.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK)
            or processor.unk_id() in self._byte_ids
        ):
            raise ValueError(
                "an exact round trip needs a model with byte fallback and without normalisation"
            )

        ids = range(processor.vocab_size())
        special_checks = [
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        ]
        normal_ids = [
            index
            for index in ids
            if not any(is_special(index) for is_special in special_checks)
        ]
        pieces = (
            "" if processor.is_control(index) else processor.id_to_piece(index)
            for index in ids
        )
        texts = [piece.replace(SPACE_MARK, " ") for piece in pieces]
        texts[processor.unk_id()] = UNKNOWN_TEXT
        scores = {texts[index]: processor.get_score(index) for index in normal_ids}
        # BPE scores are negated ranks, while unigram scores are log probabilities.
        self._vocabulary = Vocabulary(
            scores, merges=all(score.is_integer() for score in scores.values())
        )
        self._piece_ids = np.array(normal_ids)
        self._unknown_id = processor.unk_id()

        surfaces = [text.encode() for text in texts]
        for byte, index in enumerate(self._byte_ids):
            surfaces[index] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._words = WordCache(_find_word_starts, self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as arrays of token ids."""
        texts = texts.cast(pa.string())
        ids, offsets = self._words.encode(
            pc.if_else(pc.equal(texts, ""), "", pc.utf8_replace_slice(texts, 0, 0, " "))
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    def decode(self, id_arrays: pa.Array) -> pa.Array:
        """Decode each array of token ids to text."""
        ids = id_arrays.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, offsets = to_byte_buffer(self._surfaces.take(ids))
        texts = from_byte_buffer(
            data,
            offsets[
                lengths_to_offsets(
                    pc.list_value_length(id_arrays).fill_null(0).to_numpy()
                )
            ],
        )
        decoded = [
            text.removeprefix(b" ").decode(errors="replace")
            for text in texts.to_pylist()
        ]
        return pa.array(decoded, pa.string(), mask=id_arrays.is_null())

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Emit each piece's id at its last character, falling back to byte ids for characters no piece covers."""
        joined = "".join(words)
        offsets = lengths_to_offsets(list(map(len, words)))
        ends, covered = self._vocabulary.segment(code_points(joined), offsets)
        data = np.frombuffer(joined.encode(), np.uint8)
        char_starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        ids = self._byte_ids[data]
        keep_mask = np.repeat(~covered, np.diff(char_starts))
        end_indices = np.flatnonzero(ends != NO_PIECE)
        ids[char_starts[end_indices]], keep_mask[char_starts[end_indices]] = (
            self._piece_ids[ends[end_indices]],
            True,
        )
        return ids_by_word(
            ids[keep_mask], lengths_to_offsets(keep_mask)[char_starts[offsets]]
        )


@lru_cache(maxsize=1)
def load_codec(model: bytes) -> PieceCodec:
    """Return the codec for a model, cached per process."""
    return PieceCodec(model)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Find the spaces that follow a non-space byte. Pieces only have leading spaces, so none spans these offsets."""
    is_space = data == ord(" ")
    return np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
