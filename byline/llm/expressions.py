"""Column expressions that the operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, lit, regexp_extract_all, transform

WORD = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    """The text, or the empty one in place of null."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """The runs of characters between ASCII white space; none for null."""
    return regexp_extract_all(or_empty(text), lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row.

    A plain column may be inlined into an array function's lambda, and is then computed once per element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name
