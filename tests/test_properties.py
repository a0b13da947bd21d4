"""Property-based tests comparing the parsers with the standard library on valid and malformed input."""

import json
from html.parser import HTMLParser

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from byline.functions.json_lines import is_json_object
from byline.functions.markup import simplify_markup, text_of
from byline.sources.records import parse_lines
from tests.samples import make_df

# Each example is a full batch that triggers a Spark job, so limit the examples and disable shrinking.
property_test_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

JSON_TEXT = st.text('ab"\\{}[]:, \t\xe9\U0001f600', max_size=5)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-99, 99) | JSON_TEXT,
    lambda values: st.lists(values, max_size=2)
    | st.dictionaries(JSON_TEXT, values, max_size=2),
    max_leaves=4,
)
MARKUP_FRAGMENTS = [
    "a",
    " ",
    "&amp;",
    "&amp;lt;",
    "&#233;",
    " < ",
    ">",
    "<b>",
    "</B >",
    "<br/>",
    "<i title='>'>",
    "<!-- <b> -->",
]


@st.composite
def damaged_lines(draw):
    """Generate a serialized JSON object, often corrupted by replacing a substring."""
    fields = draw(
        st.dictionaries(
            st.sampled_from(["doi", "authors_parsed", "other"]), JSON_VALUES
        )
    )
    line = json.dumps(fields, ensure_ascii=draw(st.booleans()))
    start = draw(st.integers(0, len(line)))
    return (
        line[:start]
        + draw(st.just("") | JSON_TEXT)
        + line[start + draw(st.sampled_from([0, 1, 3, 999])) :]
    )


def holds_object(line):
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


def extract_html_text(markup):
    text_parts, parser = [], HTMLParser()
    parser.handle_data = text_parts.append
    parser.feed(markup)
    parser.close()
    return "".join(text_parts)


@property_test_settings
@given(lines=st.lists(damaged_lines(), min_size=100, max_size=100))
def test_record_detection_matches_json_loads(spark, lines):
    parsed_df = parse_lines(
        make_df(spark, [(line,) for line in lines], "line_text string")
    )
    results_df = parsed_df.select(
        "line_text", "is_record", is_json_object(col("line_text"))
    )
    for line, is_record, is_object in results_df.collect():
        assert is_record == is_object == holds_object(line), line


@property_test_settings
@given(
    pages=st.lists(
        st.lists(st.sampled_from(MARKUP_FRAGMENTS)).map("".join),
        min_size=50,
        max_size=50,
    )
)
def test_text_extraction_matches_html_parser(spark, pages):
    simplified_df = make_df(
        spark, [(page,) for page in pages], "page string"
    ).withColumn("bare", simplify_markup("page"))
    for page, text in simplified_df.select("page", text_of(col("bare"))).collect():
        assert text == extract_html_text(page), page
