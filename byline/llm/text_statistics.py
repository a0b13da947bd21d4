"""Language-independent statistics of text structure."""

from __future__ import annotations

import math
import operator
import unicodedata
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from byline.llm.batches import map_texts

PROSE_PUNCTUATION = ".,;:'\"()-"
CHAR_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "prose_punctuation",
    "exclamation",
    "symbol",
)
STATISTICS = (
    "log_words",
    "log_chars_per_word",
    "log_words_per_line",
    "diversity",
    "top_word_share",
    "stutter_share",
    "repeated_line_share",
    *(f"{name}_share" for name in CHAR_CLASSES),
)


def text_statistics(text: Column | str) -> Column:
    """Compute the :data:`STATISTICS` of the full text as an array, or null if the text is null or has no words.

    ``diversity`` is the log type-token ratio, which is largely independent of length. ``stutter_share`` measures
    words that repeat the previous word. Shares are square-root transformed to spread out small values.
    """

    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_statistics(doc) for doc in texts.to_pylist()],
            pa.list_(pa.float32()),
        )

    return map_texts(text, compute_batch, "array<float>")


def _compute_statistics(text: str) -> list[float] | None:
    words = text.split()
    if not words:
        return None
    word_counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    class_ids = _char_classes().take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )
    shares = [
        (max(word_counts.values()) - 1) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
        *(np.bincount(class_ids, minlength=len(CHAR_CLASSES)) / len(text)).tolist(),
    ]
    return [
        math.log(len(words)),
        math.log(len(text) / len(words)),
        math.log(len(words) / len(lines)),
        math.log1p(len(word_counts)) / math.log1p(len(words)),
        *map(math.sqrt, shares),
    ]


@cache
def _char_classes() -> np.ndarray:
    """Build the class lookup table for BMP code points. Higher code points map to the last entry, a symbol."""

    def classify_char(char: str) -> str:
        if unicodedata.category(char)[0] in "LM":
            return "capital" if char.isupper() else "letter"
        if char.isnumeric() or char.isspace():
            return "space" if char.isspace() else "digit"
        return (
            "prose_punctuation"
            if char in PROSE_PUNCTUATION
            else "exclamation" if char in "!?" else "symbol"
        )

    return np.array(
        [
            CHAR_CLASSES.index(classify_char(chr(code_point)))
            for code_point in range(0x10000)
        ],
        np.uint8,
    )
