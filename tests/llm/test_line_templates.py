"""Tests for template line removal. All log lines and names are synthetic."""

import pytest

from byline.llm import line_templates
from byline.llm.line_templates import TemplateRules, drop_template_lines
from tests.comparing import assert_same_rows, get_executed_plan, collect_sorted
from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose
from tests.volume import measure_shuffle

NAMES = ["ann", "bob", "cyd", "dee", "eli", "fay"]


def cleaned(spark, texts, **options):
    result = drop_template_lines(documents(spark, list(enumerate(texts))), **options)
    return [row.text for row in result.orderBy("doc_id").collect()]


def test_drops_lines_that_differ_only_in_variable_fields(spark, as_if_large):
    notice = prose(100, 60).replace("\n", " ")
    texts = [
        f"Page {i} of 12\n{prose(i)}\nLast edited by {name} on 2024-0{i}-01\n\n{notice} {name} {notice}"
        for i, name in enumerate(NAMES)
    ]
    assert cleaned(spark, texts) == [f"{prose(i)}\n" for i in range(len(NAMES))]


def test_compares_long_lines_word_by_word(spark):
    words = prose(100, 100).split()
    notices = [
        " ".join(name if pos % 6 == 5 else word for pos, word in enumerate(words))
        for name in NAMES
    ]
    dissimilar_line = " ".join(words[:40] + prose(101, 60).split())
    assert cleaned(spark, [*notices, dissimilar_line]) == [""] * len(NAMES) + [
        dissimilar_line
    ]


def test_keeps_dissimilar_lines_in_same_leaf(spark):
    banners = [f"Welcome back dear user {name}" for name in NAMES]
    dissimilar_lines = [f"Welcome back {name}s {name}t {name}u" for name in NAMES]
    numeric_lines = [f"{i} 17 {i * 31}" for i in range(6)]
    assert (
        cleaned(spark, banners + dissimilar_lines + numeric_lines)
        == [""] * 6 + dissimilar_lines + numeric_lines
    )


def test_detects_rare_footer_in_large_leaf(spark):
    unique_lines = [
        f"All the {a}{b} {b}{c} {c}{a}" for a in NAMES for b in NAMES for c in NAMES
    ]
    footers = [f"{name}\nAll the rights are reserved" for name in NAMES]
    assert cleaned(spark, unique_lines + footers) == unique_lines + NAMES


def digits_to_letters(number):
    return "".join(chr(ord("a") + int(digit)) for digit in str(number))


def test_detects_rare_template_alongside_frequent_template_and_unique_lines(spark):
    lines = ["alpha heartbeat came from node"] * 300
    lines += [f"{name} opened a new session" for name in [*NAMES, "alpha"]]
    unique_lines = [
        " ".join(digits_to_letters(i) + suffix for suffix in "vwxyz")
        for i in range(100)
    ]
    texts = [f"2024-01-01 {i}s {line}" for i, line in enumerate(lines + unique_lines)]
    assert cleaned(spark, texts) == [""] * len(lines) + texts[len(lines) :]


def test_detects_template_less_frequent_than_its_variable_values(spark):
    lines = [f"{name} {name}host sent its heartbeat" for name in NAMES] * 20
    lines += [
        f"{name} {NAMES[i - 1]}host opened a session" for i, name in enumerate(NAMES)
    ]
    assert cleaned(
        spark, [f"2024-01-01 {i}s {line}" for i, line in enumerate(lines)]
    ) == [""] * len(lines)


def test_large_leaf_word_count_shuffles_words_once(spark, as_if_large, tmp_path):
    n_lines, n_words = 300, 100
    words = [
        [digits_to_letters(i * n_words + pos) for pos in range(n_words)]
        for i in range(n_lines)
    ]
    docs = documents(
        spark,
        [(i, "All the " + " ".join(line_words)) for i, line_words in enumerate(words)],
    )
    assert (
        measure_shuffle(spark, tmp_path, lambda: drop_template_lines(docs))["rows"]
        < 1.5 * n_lines * n_words
    )


def test_detects_template_in_hot_leaf(spark, monkeypatch):
    monkeypatch.setattr(line_templates, "HOT_LEAF", line_templates.SMALL_LEAF_THRESHOLD)
    banners = [f"Welcome back dear user {digits_to_letters(i)}" for i in range(300)]
    dissimilar_lines = [f"Welcome back {name}s {name}t {name}u" for name in NAMES]
    assert (
        cleaned(spark, banners + dissimilar_lines)
        == [""] * len(banners) + dissimilar_lines
    )


def test_template_must_recur_across_distinct_texts(spark):
    log = "\n".join(f"worker {i} is up" for i in range(20))
    texts = [
        log,
        *[prose(1)] * 8,
        *(f"{name}\nSeen only four times" for name in NAMES[:4]),
    ]
    assert cleaned(spark, texts) == texts


def test_drops_line_over_fifty_words_shared_by_two_distinct_texts(spark):
    long_line, short_line, duplicate = (
        prose(100 + n_words, n_words).replace("\n", " ") for n_words in (51, 50, 60)
    )
    texts = [f"{prose(i)}\n{long_line}\n{short_line}" for i in range(2)]
    expected = [f"{prose(i)}\n{short_line}" for i in range(2)]
    assert cleaned(spark, [*texts, duplicate, duplicate]) == [
        *expected,
        duplicate,
        duplicate,
    ]


def test_keep_first_retains_first_template_occurrence(spark):
    texts = [f"Accept cookies\n{name}\nAccept cookies" for name in [*NAMES, NAMES[0]]]
    assert cleaned(spark, texts, keep_first=True) == [
        "Accept cookies\nann",
        *NAMES[1:],
        "Accept cookies\nann",
    ]


def test_edge_case_rows_and_column_name_collisions(spark):
    rows_with_header = [
        (doc_id, f"Top\n{text}") for doc_id, text in EDGE_CASE_DOCS if text
    ]
    docs = documents(
        spark,
        EDGE_CASE_DOCS + rows_with_header,
        ["own_id", "OWN_LINES", "leaf", "dropped_lines"],
    )
    result = drop_template_lines(docs)
    expected = [(*row, []) for row in EDGE_CASE_DOCS] + [
        (*row, [0]) for row in EDGE_CASE_DOCS if row[1]
    ]
    assert_same_rows(result.select("doc_id", "text", "dropped_lines"), expected)
    assert result.columns == docs.columns and set(
        collect_sorted(result, "own_id", "OWN_LINES")
    ) == {("mine", "mine")}
    assert "Python" not in get_executed_plan(result)


def test_empty_input(spark):
    assert cleaned(spark, []) == []


def test_rules_reject_invalid_min_documents():
    with pytest.raises(ValueError):
        TemplateRules(min_documents=1)
