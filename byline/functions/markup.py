"""Expressions that read text out of well-formed HTML without leaving the JVM."""

from __future__ import annotations

import html
import html.entities
import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    format_string,
    from_json,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_COMMENT = r"<!--.*?-->|<[!?][^>]*+>"
_SCRIPT_OR_STYLE = "|".join(
    rf"<{tag}(?=[\s/>]){_ATTRIBUTES}>.*?</{tag}(?=[\s/>])[^>]*+>"
    for tag in ("script", "style")
)
_TAG = rf"<(/?[a-z][^\s/>]*+){_ATTRIBUTES}>"
_BARE_TAG = r"<(?:/?[A-Za-z][^\s/>]*+)?>"

# A few old entities are valid without a semicolon; the longest one that fits is meant.
_UNTERMINATED_ENTITY_NAMES = sorted(
    (name for name in html.entities.html5 if not name.endswith(";")),
    key=len,
    reverse=True,
)
_UNTERMINATED_ENTITY = rf"\A&({'|'.join(_UNTERMINATED_ENTITY_NAMES)})"
_TERMINATED_ENTITY = r"\A&([A-Za-z0-9]++;)"
_NUMERIC_ENTITY = r"\A&#(?:([0-9]++)|[xX]0*([0-9A-Fa-f]+));?"

# HTML reads the numbers 128 to 159 as Windows-1252 bytes.
_C1_CONTROL_CHARS = "".join(chr(number) for number in range(128, 160))
_C1_REPLACEMENTS = "".join(html.unescape(f"&#{number};") for number in range(128, 160))


def simplify_markup(page: Column | str) -> Column:
    """Drop all attributes, and shrink comments, scripts and styles to the empty tag ``<>``.

    One pass from left to right, so that markup quoted inside any of them is never taken for real.
    """
    return regexp_replace(page, f"(?is){_COMMENT}|{_SCRIPT_OR_STYLE}|{_TAG}", "<$1>")


def elements(markup: Column, tag: str) -> Column:
    """The content of every ``tag`` element of bare markup, in document order."""
    return regexp_extract_all(markup, lit(f"(?is)<{tag}>(.*?)</{tag}>"), 1)


def text_of(markup: Column) -> Column:
    """The text of bare markup: without tags, and with entities decoded once."""
    pieces = split(markup, f"{_BARE_TAG}|(?=&)")
    return array_join(transform(pieces, _decode_leading_entity), "")


def trim_whitespace(text: Column) -> Column:
    """Trim all Unicode white space, where ``trim`` only knows the plain space."""
    return regexp_replace(text, r"\A\p{IsWhite_Space}++|\p{IsWhite_Space}++\z", "")


def _decode_leading_entity(piece: Column) -> Column:
    # One JSON literal is much cheaper to hand to the JVM than thousands of map entries.
    table = from_json(
        lit(json.dumps(html.entities.html5, ensure_ascii=False)), "map<string,string>"
    )
    names = array(
        regexp_extract(piece, _TERMINATED_ENTITY, 1),
        regexp_extract(piece, _UNTERMINATED_ENTITY, 1),
    )
    named = transform(
        names,
        lambda name: concat(
            try_element_at(table, name), substr(piece, length(name) + 2)
        ),
    )
    numeric = concat(
        _decode_numeric_entity(piece), regexp_replace(piece, _NUMERIC_ENTITY, "")
    )
    return (
        when(~piece.startswith("&"), piece)
        .when(piece.rlike(_NUMERIC_ENTITY), numeric)
        .otherwise(coalesce(get(array_compact(named), 0), piece))
    )


def _decode_numeric_entity(piece: Column) -> Column:
    hex_digits = regexp_extract(piece, _NUMERIC_ENTITY, 2)
    number = (
        when(length(hex_digits).between(1, 6), conv(hex_digits, 16, 10))
        .otherwise(regexp_extract(piece, _NUMERIC_ENTITY, 1))
        .try_cast("int")
    )
    is_character = number.between(1, 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
    utf32 = unhex(
        format_string("0000FEFF%08X", when(is_character, number).otherwise(0xFFFD))
    )
    return translate(decode(utf32, "UTF-32"), _C1_CONTROL_CHARS, _C1_REPLACEMENTS)
