"""Tests for column expressions. The malformed lines and edge-case markup are synthetic."""

import html
from datetime import date

import pytest
from pyspark.sql.functions import col, get, lit

from byline.functions import json_lines, markup, people, text
from tests.comparing import plain
from tests.samples import make_df


def check(spark, column_fn, cases):
    """Assert that ``column_fn``, applied to a string column, maps each key in ``cases`` to its expected value."""
    df = make_df(spark, [(value,) for value in cases], "value string")
    results = df.select("value", column_fn(col("value"))).collect()
    assert {value: plain(result) for value, result in results} == {
        value: plain(cases[value]) for value in cases
    }


def test_title_whitespace_is_normalized_before_stripping_apostrophes_and_backslashes(
    spark,
):
    cases = {
        "  a\n  b ": "a b",
        "a ' b": "a  b",
        "' a": " a",
        "a\xa0b": "a\xa0b",
        "a\x0bb\tc \td": "a b c d",
        "$\\alpha$'s": "$alpha$s",
        "\n": "",
        None: None,
    }
    check(spark, text.tidy_title, cases)


def test_only_strict_valid_iso_dates_are_parsed(spark):
    invalid = [
        "2020-02-30",
        "2020-1-5",
        "2020-01-05 10:00",
        "2020-01-05\n",
        " 2020-01-05",
        "0000-01-01",
        "",
        None,
    ]
    check(
        spark,
        text.iso_date,
        {"2020-02-29": date(2020, 2, 29), **dict.fromkeys(invalid)},
    )


def test_extract_count_returns_first_number_followed_by_unit(spark):
    cases = {
        "12 pages, 3 figures": 12,
        "12pages": 12,
        "12\n  pages": 12,
        "10+5 pages": 5,
        "1,200 pages": 200,
        "3 pages + 9 pages": 3,
        "007 pages": 7,
        "2147483647 pages": 2147483647,
    }
    unparseable = ["1 page", "12 Pages", "8 LaTeX pages", "2147483648 pages, 3 pages"]
    unparseable += ["12\xa0pages", "\u0663 pages", "", None]
    check(
        spark,
        lambda comments: text.extract_count("pages", comments),
        {**cases, **dict.fromkeys(unparseable)},
    )


def test_category_codes_keep_empty_and_duplicate_tokens(spark):
    check(
        spark,
        text.category_codes,
        {"a  a ": ["a", "", "a", ""], "": [""], "a\tb": ["a\tb"], None: None},
    )


def test_has_doi_accepts_any_non_empty_string(spark):
    check(spark, text.has_doi, {"10.1/a": True, " ": True, "": False, None: False})


def test_doi_normalization_lowercases_ascii_only(spark):
    check(
        spark,
        text.plain_dois,
        {" 10.1/A  10.1/a 10.1/É": ["10.1/a", "10.1/É"], "  ": []},
    )


def test_incomplete_authors_are_dropped(spark):
    entries = [
        ["O'Ra", "T\\", "Jr"],
        ["Short"],
        None,
        [None, "A"],
        ["Team", ""],
        ["Team", ""],
        [],
    ]
    authors_df = make_df(
        spark, [(entries,), ([],), (None,)], "authors array<array<string>>"
    )
    parsed = [
        plain(row[0])
        for row in authors_df.select(people.parse_authors("authors")).collect()
    ]
    assert parsed == [(("T", "ORa"), ("", "Team"), ("", "Team")), (), ()]


def test_submitters_match_whole_words_exactly(spark):
    authors = people.parse_authors(
        lit([["Wang", "A"], ["Wang", "B"], ["", "E"], ["van Dam", "J"]])
    )
    separators = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    cases = {f"Bo{separator}Wang": ("A", "Wang") for separator in separators}
    unmatched = ["wang", "Wang,", "Bo\u200bWang", "Jan van Dam", " x ", "", None]
    check(
        spark,
        lambda name: get(people.submitter_candidates(name, authors), 0),
        cases | dict.fromkeys(unmatched),
    )


def test_fold_name_lowercases_and_strips_accents(spark):
    check(
        spark,
        people.fold_name,
        {
            "M\xdcLLER": "muller",
            "Mu\u0308ller": "muller",
            " Ø": " ø",
            "": "",
            None: None,
        },
    )


MALFORMED_LINES = [
    "",
    " ",
    "null",
    "7",
    "plain text",
    '"text"',
    '[{"doi": "a"}]',
    '{"doi": "a"',
    '{"doi": "a',
    '{"doi": "a",}',
    '{"doi": "a"} junk',
    '{"doi": "a"}{"doi": "b"}',
    '{"doi": "a"},{"doi": "b"}',
    '{"doi": "a"}]',
    "{'doi': 'a'}",
    '{"doi": "a\\x"}',
    '{"doi": "a", "other": NaN}',
    '{"doi": "a", "names": [["b"',
]
OBJECT_LINES = {
    "{}": None,
    ' {"doi": "a"}\t': "a",
    '{"other": {"doi": "inner"}, "doi": "\\u00e9"}': "é",
    '{"names": 5, "doi": "a"}': "a",
    '{"names": [{"b": 1}], "doi": "a"}': "a",
    '{"_end": 1, "doi": ""}': "",
}


def test_record_line_must_be_exactly_one_json_object(spark):
    expected = dict.fromkeys(MALFORMED_LINES, False) | dict.fromkeys(OBJECT_LINES, True)

    def parse(line):
        return json_lines.parse_json_object(
            line, "doi string, names array<array<string>>"
        )

    check(spark, json_lines.is_json_object, expected)
    check(spark, lambda line: parse(line).isNotNull(), expected)
    check(spark, lambda line: parse(line)["doi"], OBJECT_LINES)


def test_json_field_types_treat_quoted_values_as_strings(spark):
    line = r'{"a": "1", "b": -1e3, "c": "true", "d": false, "e": null, "f": [], "g": {"h": 1}, "i\"": "\":[", "": ""}'
    types = (
        make_df(spark, [(line,)], "line string")
        .select(json_lines.json_field_types(col("line")))
        .first()[0]
    )
    string_fields = dict.fromkeys(["a", "c", 'i"', ""], "string")
    assert types == {
        **string_fields,
        "b": "number",
        "d": "boolean",
        "e": "null",
        "f": "array",
        "g": "object",
    }


@pytest.mark.parametrize(
    "texts",
    [
        [
            "R&amp;D",
            "&amp;lt;",
            "&eacute;&Eacute;",
            "&NotEqualTilde;",
            "&ampx",
            "&notit;",
            "&unknown;",
            "a & b",
            "&",
        ],
        [
            "&#233;",
            "&#xE9;",
            "&#X1F600;",
            "&#65x",
            "&#150;",
            "&#0;",
            "&#xD800;",
            "&#99999999999;",
            "&#;",
        ],
    ],
    ids=["named", "numbered"],
)
def test_character_references_are_decoded_once(spark, texts):
    check(spark, markup.text_of, {value: html.unescape(value) for value in texts})
