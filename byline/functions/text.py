"""Expressions that tidy the text fields of a record. All of them give null for null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    substring_index,
    translate,
    trim,
)

# ASCII white space only, so that no-break spaces survive in titles.
WHITESPACE = r"[\x09-\x0D ]"
# Every run of blanks that is not already a single space.
_IRREGULAR_WHITESPACE = rf"{WHITESPACE}(?:{WHITESPACE}++|(?<! ))"
# yyyy-MM-dd and nothing else; the calendar has no year 0.
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def strip_tex_accents(text: Column | str) -> Column:
    """Delete the backslashes and apostrophes that TeX accents leave behind."""
    # Two byte searches are several times faster than ``translate``, which looks up every character.
    return replace(replace(text, lit("\\")), lit("'"))


def tidy_title(title: Column | str) -> Column:
    """Undo line wrapping, then strip marks. A mark that stood alone leaves two spaces."""
    return strip_tex_accents(trim(regexp_replace(title, _IRREGULAR_WHITESPACE, " ")))


def iso_date(text: Column | str) -> Column:
    """The date if the text is exactly a real yyyy-MM-dd date, else null, under any parser setting."""
    return regexp_substr(text, lit(ISO_DATE)).try_cast("date")


def extract_count(unit: str, comments: Column | str) -> Column:
    """The first number that stands before ``unit``; null if there is none or it overflows an int."""
    # A miss must be null before the cast, which pays for an exception on every empty string.
    return regexp_substr(
        comments, lit(rf"(?<![0-9])[0-9]++(?={WHITESPACE}*+\Q{unit}\E)")
    ).try_cast("int")


def category_codes(categories: Column | str) -> Column:
    """Split at every space. Empty and repeated pieces stay, for the taxonomy to sort out."""
    return split(categories, " ")


def archive_of(code: Column | str) -> Column:
    """The part of a category code before its first dot."""
    return substring_index(code, ".", 1)


def has_doi(doi: Column | str = "doi") -> Column:
    """Whether a record has a key. DOIs are opaque, so even a single space counts."""
    return coalesce(octet_length(doi) > 0, lit(False))


def plain_dois(doi: Column | str) -> Column:
    """The distinct DOIs written in one value, without padding and with ASCII letters in lower case."""
    folded = translate(doi, ASCII_UPPER, ASCII_UPPER.lower())
    return array_distinct(array_remove(split(folded, " "), ""))


def words(text: Column | str) -> Column:
    """All runs of letters and digits, in lower case."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
