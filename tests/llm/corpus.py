"""Small test corpora. All text is synthetic, including the toxic and low-quality samples."""

import random
from itertools import accumulate

from pyspark.sql.functions import lit

from tests.samples import make_df

DOCS = "doc_id bigint, text string"
INSULTS = ["gronkface", "gronkbrain", "snivelwort", "Blargle!"]

_SYLLABLES = [consonant + vowel for consonant in "dklmnprst" for vowel in "aeiouä"]
_VOCABULARY = [
    "".join(random.Random(rank).choices(_SYLLABLES, k=1 + rank % 3))
    for rank in range(3000)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, 3003)))


def prose(seed, n_words=80):
    """Generate text with twelve words per line and Zipf-distributed word frequencies."""
    words = random.Random(seed).choices(
        _VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words
    )
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def insulting(seed, n_words=80):
    rng = random.Random(seed)
    words = prose(seed, n_words).split(" ")
    for _ in range(2):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def junk(seed, n_words=80):
    words = prose(seed, n_words).split()
    return [" | ".join(words), "!! ".join(words).upper(), "$$$ ".join(words)][seed % 3]


# Null, empty, whitespace-only, multibyte and very long texts, a null ID, and a duplicate row.
EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "Ünï cödé 😀 漢字 x"),
    (9005, prose(9005, 40_000)),
    (9006, "x" * 3000),
    (None, prose(9007)),
    (9008, prose(9008)),
    (9008, prose(9008)),
]


def documents(spark, rows, conflicting_cols=()):
    """Build a multi-partition DataFrame, adding a dotted column and ``conflicting_cols`` to test name collisions."""
    extra_cols = {name: lit("mine") for name in ("meta.note", *conflicting_cols)}
    return make_df(spark, rows, DOCS).repartition(3).withColumns(extra_cols)
