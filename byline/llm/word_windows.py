"""Tokenization into sliding word windows, with hashed word and character n-gram features."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from byline.llm.batches import lengths_to_offsets, concat_ranges, text_slices

WINDOW_WORDS = 32
# The overlap guarantees that any phrase of up to nine words is fully contained in a window.
WINDOW_STRIDE = 24
# Neighbours hashed on each side of a character, so that unseen forms of a word share n-grams with it.
CHAR_CONTEXT = 2

_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„–—…"
_WORD_BATCH_SIZE = 20_000
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """Texts encoded as word ids. Id 0 is the empty word, used to pad windows."""

    words: np.ndarray
    text_offsets: np.ndarray

    def of_texts(self, mask: np.ndarray) -> Tokens:
        """Return the tokens of the texts selected by a boolean mask."""
        lengths = np.diff(self.text_offsets)
        return Tokens(
            self.words[np.repeat(mask, lengths)], lengths_to_offsets(lengths[mask])
        )

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows as rows of word ids, and per-text row offsets. Every text has at least one window."""
        lengths = np.diff(self.text_offsets)
        counts = 1 + np.maximum(-((WINDOW_WORDS - lengths) // WINDOW_STRIDE), 0)
        starts = np.repeat(
            self.text_offsets[:-1], counts
        ) + WINDOW_STRIDE * concat_ranges(np.zeros_like(counts), counts)
        indices = starts[:, None] + np.arange(WINDOW_WORDS)
        indices[indices >= np.repeat(self.text_offsets[1:], counts)[:, None]] = -1
        return np.append(self.words, np.int32(0))[indices], lengths_to_offsets(counts)


class WordFeatureKeys(NamedTuple):
    """Hash keys of distinct words and their character n-grams, with per-word offsets into ``char_keys``."""

    word_keys: np.ndarray
    char_keys: np.ndarray
    char_offsets: np.ndarray


def tokenize(texts: pa.Array) -> tuple[Tokens, WordFeatureKeys]:
    """Split texts on whitespace into lowercase words, stripping surrounding punctuation."""
    texts = texts.cast(pa.string())
    chunks, lengths = zip(*(_words(texts[rows]) for rows in text_slices(texts)))
    words = pa.chunked_array(chunks).unify_dictionaries().combine_chunks()
    tokens = Tokens(
        words.indices.to_numpy(), lengths_to_offsets(np.concatenate(lengths))
    )

    offsets = lengths_to_offsets(pc.utf8_length(words.dictionary).to_numpy() + 1)
    char_keys = np.empty(offsets[-1], np.uint64)
    for start in range(0, len(words.dictionary), _WORD_BATCH_SIZE):
        batch = words.dictionary.slice(start, _WORD_BATCH_SIZE)
        char_keys[offsets[start] : offsets[start + len(batch)]] = _char_keys(batch)
    return tokens, WordFeatureKeys(
        np.add.reduceat(char_keys, offsets[:-1]) * _HASH_BASE, char_keys, offsets
    )


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words and the word count per text. Normalization runs only on distinct words."""
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    raw_words = word_lists.flatten().dictionary_encode()
    normalized = pc.utf8_trim(pc.utf8_lower(raw_words.dictionary), _PUNCTUATION)
    encoded = pa.concat_arrays([pa.array([""]), normalized]).dictionary_encode()
    return (
        encoded[1:].take(raw_words.indices),
        pc.list_value_length(word_lists).to_numpy(),
    )


def _char_keys(words: pa.Array) -> np.ndarray:
    """Hash the n-gram around each character. A trailing space is included so that the empty word also has a key."""
    padding = " " * (CHAR_CONTEXT + 1)
    joined = padding.join(["", *words.to_numpy(zero_copy_only=False), ""])[1:]
    chars = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    ngram_hashes = np.zeros(len(chars) - 2 * CHAR_CONTEXT, np.uint64)
    for shift in range(2 * CHAR_CONTEXT + 1):
        ngram_hashes += chars[shift : shift + len(ngram_hashes)]
        ngram_hashes *= _HASH_BASE
    lengths = pc.utf8_length(words).to_numpy() + 1
    keys = ngram_hashes[
        concat_ranges(lengths_to_offsets(lengths + CHAR_CONTEXT)[:-1], lengths)
    ]
    return keys ^ keys >> np.uint64(29)
