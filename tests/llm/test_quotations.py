"""Tests for quote-based conversation threading. All messages and senders are synthetic."""

import random
from collections import defaultdict

from byline.llm.quotations import UNKNOWN_ROLE, build_conversations
from tests.comparing import assert_same_rows, get_executed_plan, collect_sorted
from tests.llm.corpus import prose
from tests.samples import make_df

MESSAGES = "conv_id bigint, turn bigint, role string, text string, message string, position string, depth string"


def test_links_replies_to_quoted_messages_and_strips_quotes(spark):
    texts = [
        "Which oven should I buy? My kitchen is rather small.",
        "Unrelated:\n- flour\n- yeast",
        "On Monday, Ann wrote:\r\n> my kitchen is\r\n> rather small\r\n\r\nTake the narrow one.",
        ">- yeast\nFresh or dry?",
        ">> Which oven should I buy? My kitchen is rather small.\n > Take the narrow one!\nThanks.\n\nWill do: 2 > 1.",
        "> > Which oven should I buy?\n> A message that was lost.\nI disagree.",
        "> Said only later.\nHow odd.",
        "Said only later.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)] + [
        (2, 9, "bot", "> Fresh or dry?\nElsewhere.")
    ]
    result = build_conversations(make_df(spark, rows, MESSAGES))
    assert collect_sorted(
        result, "conv_id", "position", "turn", "parent_turn", "depth", "text"
    ) == [
        (1, 0, 0, None, 0, texts[0]),
        (1, 1, 2, 0, 1, "Take the narrow one."),
        (1, 2, 4, 2, 2, "Thanks.\n\nWill do: 2 > 1."),
        (1, 3, 5, 0, 1, "I disagree."),
        (1, 4, 1, None, 0, texts[1]),
        (1, 5, 3, 1, 1, "Fresh or dry?"),
        (1, 6, 6, None, 0, "How odd."),
        (1, 7, 7, None, 0, texts[7]),
        (2, 0, 9, None, 0, "Elsewhere."),
    ]
    assert (
        result.filter("conv_id = 2").first().formatted
        == "<|im_start|>bot\nElsewhere.<|im_end|>\n"
    )
    assert "Python" not in get_executed_plan(result)


def test_matches_quote_across_hyphenated_line_break(spark):
    texts = [
        "Größere Küchen brauchen Platz.",
        "Ann writes:\n\t> GRÖßERE Kü-\n> chen brauchen Platz\nWirklich?",
    ]
    result = build_conversations(
        make_df(
            spark,
            [(1, turn, "user", text) for turn, text in enumerate(texts)],
            MESSAGES,
        )
    )
    assert collect_sorted(result, "turn", "parent_turn", "text") == [
        (0, None, texts[0]),
        (1, 0, "Wirklich?"),
    ]


def test_shared_signature_does_not_link_replies_to_its_first_occurrence(spark):
    # The messages and signature are synthetic test data.
    signature = (
        "Sent by the release desk, which answers on working days between nine and five."
    )
    texts = [
        f"Is it ready?\n{signature}",
        "Agreed.",
        f"Yes, ship it.\nToday.\n{signature}",
        f"Agreed.\n{signature}",
    ]
    texts += [
        f"> {quote}\n> {signature}\nFine."
        for quote in ("Yes, ship it.\n> Today.", "Yes, ship it.", "Agreed.")
    ]
    result = build_conversations(
        make_df(
            spark,
            [(1, turn, "user", text) for turn, text in enumerate(texts)],
            MESSAGES,
        )
    )
    assert collect_sorted(result.filter("turn > 3"), "turn", "parent_turn") == [
        (4, 2),
        (5, 2),
        (6, 3),
    ]


def test_orders_deep_and_high_fanout_threads_depth_first(spark, as_if_large):
    rng = random.Random(9)
    parents = [
        None,
        *range(150),
        *(rng.choice([None, 3, 3, rng.randrange(turn)]) for turn in range(151, 500)),
    ]
    replies = defaultdict(list)
    for turn, parent in enumerate(parents):
        replies[parent].append(turn)

    def walk(parent, depth):
        for turn in replies[parent]:
            yield turn, parent, depth
            yield from walk(turn, depth + 1)

    rows = [
        (0, turn, "user", f"> Point {parent}.\nPoint {turn}.")
        for turn, parent in enumerate(parents)
    ]
    result = build_conversations(make_df(spark, rows, MESSAGES).repartition(4))
    expected = [(position, *node) for position, node in enumerate(walk(None, 0))]
    assert_same_rows(
        result.select("position", "turn", "parent_turn", "depth"), expected
    )


def test_edge_case_rows(spark):
    long_text = prose(0, 30_000)
    rows = [
        (None, None, None, "First."),
        *[(None, 1, "user", "> First.")] * 2,
        (None, 2, "user", None),
    ]
    rows += [
        (5, 0, "user", long_text),
        (5, 1, "user", "> " * 5000 + long_text[-200:].split("\n")[-1]),
    ]
    rows += [(6, 0, "user", "Tie"), (6, 0, "bot", "Tie")]
    result = build_conversations(make_df(spark, rows, MESSAGES))
    expected = [(None, 0, 0, "First."), *[(None, 1, 1, "")] * 2, (None, 2, 0, "")]
    expected += [
        (5, 0, 0, long_text),
        (5, 1, 1, ""),
        (6, 0, 0, "Tie"),
        (6, 1, 0, "Tie"),
    ]
    assert_same_rows(result.select("conv_id", "position", "depth", "text"), expected)
    assert result.filter("turn IS NULL").first().role == UNKNOWN_ROLE


def test_empty_input(spark):
    assert collect_sorted(build_conversations(make_df(spark, [], MESSAGES))) == []
