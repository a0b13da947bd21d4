"""Word-level tokenization cache, so that a worker tokenizes each frequent word only once."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from byline.llm.batches import from_byte_buffer, to_byte_buffer

# These limits cap a cache at about 100 MB. Frequent words appear early, so entries are never evicted.
CACHED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 24
ID_TYPE = np.dtype("<u4")


class WordCache:
    """Encodes texts by concatenating the cached token ids of their words.

    ``find_word_starts`` returns the positions in a UTF-8 byte array that no token can span. ``encode_words``
    returns each word's token ids as packed :data:`ID_TYPE` bytes. Caching affects only speed, never the result.
    """

    def __init__(
        self,
        find_word_starts: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[str]], list[bytes]],
    ) -> None:
        self._word_starts = find_word_starts
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids, and the start offset of each text followed by the final end offset."""
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._word_starts(data)] = is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, boundaries).dictionary_encode()
        encoded = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, word_offsets = to_byte_buffer(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        misses = [i for i, ids in enumerate(encoded) if ids is None]
        if misses:
            for i, ids in zip(
                misses, self._encode_words([words[i].decode() for i in misses])
            ):
                encoded[i] = ids
            cacheable = (
                (words[i], encoded[i])
                for i in misses
                if len(words[i]) <= MAX_CACHED_WORD_LENGTH
            )
            self._known.update(islice(cacheable, CACHED_WORDS - len(self._known)))
        return encoded


def read_tokenizer(name: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file, from ``$TOKENIZER_DIR`` by default. The bytes are sent to workers with their tasks."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()


def ids_by_word(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Split token ids at ``offsets`` into the packed byte strings that :class:`WordCache` stores."""
    data = ids.astype(ID_TYPE).tobytes()
    return [
        data[start:end]
        for start, end in pairwise((offsets * ID_TYPE.itemsize).tolist())
    ]
