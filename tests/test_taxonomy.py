"""Test taxonomy extraction, storage and comparison using synthetic HTML pages."""

import json

import pytest

from byline import schemas
from byline.operators import taxonomy
from byline.sources.taxonomy_files import read_pages, read_taxonomy, write_taxonomy
from tests.comparing import assert_same_rows, collect_sorted
from tests.samples import CATEGORIES, TAXONOMY_HTML, make_df, write_file

EDGE_CASE_HTML = """
<!-- <h4>hidden <span>(Comment)</span></h4> -->
<script>var row = "<h4>hidden <span>(Script)</span></h4> <!--";</script>
<h4 title="a > b">&nbsp;one<SPAN data-x='<span>'>( <b>Spa</b>ced )</SPAN> <span>more</span> </h4 >
<h4>two<span>x</span></h4>
<h4>three <spanner>(No span)</spanner></h4>
<h4><span>(&lt;i&gt;)</span>one</h4>
"""


def extract_taxonomy_entries(spark, *pages):
    return taxonomy.extract_entries(
        make_df(spark, enumerate(pages), schemas.TAXONOMY_PAGE)
    )


def heading(code, name):
    return f"<h4>{code} <span>({name})</span></h4>"


def test_extracts_entries_in_document_order(spark):
    expected = [
        (0, entry_no, *category) for entry_no, category in enumerate(CATEGORIES)
    ]
    expected_edge_cases = [
        (1, 0, "one more", " Spaced "),
        (1, 1, "two", ""),
        (1, 2, "one", "<i>"),
    ]
    assert_same_rows(
        extract_taxonomy_entries(
            spark, TAXONOMY_HTML, EDGE_CASE_HTML, None, "<p>Try later</p>"
        ),
        expected + expected_edge_cases,
    )


def test_page_diff_skips_failed_fetches(spark):
    old_page = heading("a", "A") + heading("b", "B") + heading("c", "C")
    new_page = (
        heading("a", "Draft")
        + heading("<i>a</i>", "A")
        + heading("b", "Bee")
        + heading("d", "D")
    )
    assert_same_rows(
        taxonomy.diff_taxonomy_pages(
            extract_taxonomy_entries(spark, "error", old_page, "error", new_page)
        ),
        [
            (3, "b", "renamed", "B", "Bee"),
            (3, "c", "dropped", "C", None),
            (3, "d", "added", None, "D"),
        ],
    )


def test_write_taxonomy_overwrites_with_single_json_array(spark, tmp_path):
    entries = [(9, "a", ' "Quoted" é\n'), (2, "b", ""), (5, "a", "\\")]
    for rows in (entries, entries, []):
        write_taxonomy(make_df(spark, rows, schemas.TAXONOMY_ENTRY), str(tmp_path))
        (part_file,) = tmp_path.glob("part-*")
        expected = [(code, name) for _, code, name in sorted(rows)]
        assert [
            tuple(entry.values()) for entry in json.loads(part_file.read_bytes())
        ] == expected
        actual = collect_sorted(
            read_taxonomy(spark, str(tmp_path)), "entry_no", "code", "name"
        )
        assert actual == [(entry_no, *entry) for entry_no, entry in enumerate(expected)]


def test_read_pages_parses_chunk_number_from_filename(spark, tmp_path):
    for filename in ("page_12.html", "current.html", "notes.txt"):
        write_file(tmp_path / filename, filename)
    assert_same_rows(
        read_pages(spark, str(tmp_path)), [(12, "page_12.html"), (None, "current.html")]
    )


@pytest.mark.parametrize(
    "max_inlined", [taxonomy.MAX_INLINED_CODES, 1], ids=["inlined", "joined"]
)
def test_codes_are_known_from_first_appearance(spark, max_inlined):
    records = [
        (0, ["late", "b", "", None, "a", "b"]),
        (1, ["late", "b", "", None, "a", "b"]),
        (2, ["A"]),
        (3, None),
    ]
    result_df = taxonomy.with_known_codes(
        make_df(spark, records, "chunk_no bigint, categories array<string>"),
        make_df(spark, [("a", "A")], schemas.CATEGORY),
        extract_taxonomy_entries(spark, heading("b", "B"), heading("late", "Late")),
        max_inlined,
    )
    assert collect_sorted(result_df, "chunk_no", "codes") == [
        (0, ("b", "a")),
        (1, ("late", "b", "a")),
        (2, ()),
        (3, ()),
    ]
