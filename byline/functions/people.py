"""Column expressions for parsing, matching and normalising author and submitter names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    get,
    length,
    lit,
    lower,
    octet_length,
    pandas_udf,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from byline.functions.text import strip_tex_accents
from byline.graph import Person

# Matches one token of a free-text name, delimited by Unicode whitespace or ASCII 28-31.
NAME_WORD = r"[^\p{IsWhite_Space}\x1C-\x1F]+"


def matches_person(person: Person) -> Column:
    """Return whether a row's ``name`` and ``last_name`` match ``person``."""
    return (col("name") == person.name) & (col("last_name") == person.last_name)


def parse_authors(authors_parsed: Column | str) -> Column:
    """Parse ``[surname, given name, ...]`` entries into person structs, preserving author order.

    Entries missing either part are dropped, suffixes are ignored and null input returns an empty array.
    """
    valid_entries = F.filter(
        authors_parsed,
        lambda parts: get(parts, 0).isNotNull() & get(parts, 1).isNotNull(),
    )
    authors = transform(
        valid_entries,
        lambda parts: struct(
            strip_tex_accents(parts[1]).alias("name"),
            strip_tex_accents(parts[0]).alias("last_name"),
        ),
    )
    return coalesce(authors, array())


def submitter_candidates(submitter: Column | str, authors: Column | str) -> Column:
    """Return the authors whose surname exactly matches a token in the free-text submitter field."""
    submitter_tokens = regexp_extract_all(submitter, lit(NAME_WORD), 0)
    # Wrap the tokens in a single-element array so the regex is evaluated once per row, not once per author.
    return transform(
        array(submitter_tokens),
        lambda tokens: F.filter(
            authors, lambda author: array_contains(tokens, author["last_name"])
        ),
    )[0]


def fold_name(name: Column | str) -> Column:
    """Lowercase a name and strip its accents.

    Spark has no Unicode normalisation, so non-ASCII names go through a pandas UDF.
    """

    # Defined locally so it is pickled by value and workers don't need this package installed.
    def normalize(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text)
        return "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        ).lower()

    @pandas_udf("string")
    def normalize_names(names: pd.Series) -> pd.Series:
        return names.map(
            {text: normalize(text) for text in names.dropna().unique()}.get,
            na_action="ignore",
        )

    name = col(name) if isinstance(name, str) else name
    return coalesce(
        normalize_names(when(octet_length(name) > length(name), name)), lower(name)
    )
