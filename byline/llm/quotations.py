"""Reconstruct conversation threads from quoted replies and strip the quotations, using only built-in functions."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    bool_or,
    btrim,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    format_string,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from byline.llm.expressions import let, or_empty
from byline.operators.joins import prefilter_by_key_hash, skew_join
from byline.operators.ranking import with_position, with_position_in_group
from byline.sources.workspace import materialize, materialize_with_metrics

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"

_QUOTE_PREFIX = r"^[ \t]*+>[> \t]*+"
# Matches an attribution line such as "On Monday, Kim wrote:" directly above a quotation.
_ATTRIBUTION_SUFFIXES = ("wrote:", "writes:")
_ATTRIBUTION = rf"(?md)^(?![ \t]*>).*+(?<={'|'.join(_ATTRIBUTION_SUFFIXES)})\n(?=\s*+>)"
_PASSAGE_END = r"[.!?]\s+|\n[ \t]*\n"
_PUNCTUATION = r"[^\p{L}\p{N}]+"
_MESSAGE_KEY = ["conversation", "message"]


def build_conversations(messages: DataFrame) -> DataFrame:
    """Link each message ``(conv_id, turn, role, text)`` to the message it quotes, and strip the quotations.

    A quotation is a run of lines prefixed with the same number of ``>``. Its lines and sentences are matched to
    the first message in the conversation that contains them unquoted, ignoring case and non-alphanumerics.
    The parent is chosen among earlier messages by, in order: shallowest quote level, a match on the whole
    quotation, most quoted text unique to that message, most quoted text overall, and latest turn.
    A message that quotes no earlier message starts a new thread, so a chat without quotations keeps its order.

    Returns one row per message, so conversation size is unbounded: ``conv_id``, ``position``, ``turn``,
    ``parent_turn``, ``depth``, ``role``, the ``text`` without quotations, and that text ``formatted`` with
    :data:`CHAT_TEMPLATE`. Positions are zero-based within a conversation. Threads are ordered by their root's
    turn, and the messages in a thread are ordered depth-first.

    Null ids form one conversation. Null turns sort first, and ties are broken by hash. A null role becomes
    :data:`UNKNOWN_ROLE`. Null and quote-only texts are kept as empty messages. Duplicate rows are kept and
    share one position. Texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = or_empty("text")
    keyed = messages.select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        xxhash64("conv_id").alias("conversation"),
        xxhash64("turn", role, text).alias("message"),
    )
    edges = materialize(_find_parent_messages(_extract_passages(keyed)), "replies")
    traversed = (
        keyed.select(*_MESSAGE_KEY, "turn")
        .distinct()
        .join(_traverse_threads(edges), _MESSAGE_KEY, "left")
    )
    threaded = traversed.select(
        *_MESSAGE_KEY,
        coalesce("root", struct("turn", "message")).alias("root"),
        "parent_turn",
        *(coalesce(name, lit(0)).alias(name) for name in ("rank", "depth")),
    )
    ordered = with_position_in_group(
        materialize(threaded), ["conversation"], ["root", "rank"], "position"
    )
    cleaned = skew_join(keyed, ordered, _MESSAGE_KEY).withColumn(
        "text", _extract_unquoted_text(_parse_quote_levels(col("text")))
    )
    formatted = format_string(CHAT_TEMPLATE, "role", "text").alias("formatted")
    return cleaned.select(
        "conv_id", "position", "turn", "parent_turn", "depth", "role", "text", formatted
    )


def _parse_quote_levels(text: Column) -> Column:
    """Parse each line into its quote ``level`` and unprefixed ``body``. Regexes run only where they could match."""

    def parse_line(line: Column) -> Column:
        def split_prefix(prefix: Column) -> Column:
            level = length(prefix) - length(replace(prefix, lit(">")))
            return struct(
                level.alias("level"), substr(line, length(prefix) + 1).alias("body")
            )

        unquoted = struct(lit(0).alias("level"), line.alias("body"))
        return when(
            line.contains(">"),
            let(regexp_extract(line, _QUOTE_PREFIX, 0), split_prefix),
        ).otherwise(unquoted)

    normalised = when(
        text.contains("\r"), replace(text, lit("\r\n"), lit("\n"))
    ).otherwise(text)
    has_attribution = reduce(or_, map(text.contains, _ATTRIBUTION_SUFFIXES))
    stripped = when(
        has_attribution, regexp_replace(normalised, _ATTRIBUTION, "")
    ).otherwise(normalised)
    return transform(split(stripped, "\n"), parse_line)


def _extract_unquoted_text(lines: Column) -> Column:
    return btrim(
        array_join(F.filter(lines, lambda line: line.level == 0).body, "\n"), lit("\n")
    )


def _extract_passages(messages: DataFrame) -> DataFrame:
    """Return the ``passage`` hash and ``length`` of each normalised line and sentence, per message and ``level``.

    The full text of each level is emitted as an additional passage, flagged by ``is_whole``.
    """

    def normalise(passage: Column) -> Column:
        return regexp_replace(replace(lower(passage), lit(" ")), _PUNCTUATION, "")

    def split_passages(bodies: Column) -> Column:
        lines_and_sentences = array_union(
            bodies, split(array_join(bodies, "\n"), _PASSAGE_END)
        )
        with_full_text = array_union(array(array_join(bodies, "")), lines_and_sentences)
        return array_remove(array_distinct(transform(with_full_text, normalise)), "")

    parsed = messages.withColumns(
        {"own": struct("turn", "message"), "lines": _parse_quote_levels(col("text"))}
    )
    levels = parsed.withColumn("level", explode_outer(array_distinct("lines.level")))
    # Blank out lines from other levels so that they act as sentence boundaries.
    bodies = transform(
        "lines", lambda line: when(line.level == col("level"), line.body).otherwise("")
    )
    exploded = posexplode(let(bodies, split_passages)).alias("number", "words")
    columns = {
        "passage": xxhash64("words"),
        "length": length("words"),
        "is_whole": col("number") == 0,
    }
    return (
        levels.select("conversation", "own", "level", exploded)
        .withColumns(columns)
        .drop("number", "words")
    )


def _find_parent_messages(passages: DataFrame) -> DataFrame:
    """Find the ``parent`` of each reply (``own``). Each passage has a single source, so the join cannot fan out."""
    passage_key = ["conversation", "passage"]
    unquoted = passages.filter("level = 0").groupBy(*passage_key)
    sources = unquoted.agg(
        F.min("own").alias("source"), (F.min("own") == F.max("own")).alias("is_unique")
    )
    matched = skew_join(
        passages.filter("level > 0"), sources, passage_key, where="source < own"
    )
    candidates = matched.groupBy("conversation", "own", "level", "source").agg(
        bool_or("is_whole").alias("is_whole"),
        expr("sum(if(is_unique, length, 0)) AS unique_length"),
        F.sum("length").alias("length"),
    )
    level_priority = (-col("level")).alias("closeness")
    best_source = F.max(
        struct(level_priority, "is_whole", "unique_length", "length", "source")
    ).source
    return candidates.groupBy("conversation", "own").agg(best_source.alias("parent"))


def _traverse_threads(edges: DataFrame) -> DataFrame:
    """Compute each reply's ``root``, ``parent_turn``, ``depth`` and depth-first ``rank`` within its thread.

    The Euler tour is a linked list that enters and exits every reply once. Its prefix sums are computed by
    pointer jumping, so a thread of any shape takes a logarithmic number of one-to-one joins.
    """
    resolved = []
    n_pending = None
    join_keys = ["conversation", "before"]
    steps = _build_euler_tour(edges)
    while n_pending != 0:
        steps, metrics = materialize_with_metrics(steps, n_open=count("before"))
        resolved.append(steps.filter("before IS NULL"))
        n_pending = metrics["n_open"]
        pending = steps.filter("before IS NOT NULL")
        targets = reduce(DataFrame.union, resolved, pending).select(
            "conversation",
            col("step").alias("before"),
            struct("before", "root", "rank", "depth").alias("earlier"),
        )
        # Short threads resolve early. Prefilter to avoid reshuffling their steps while longer threads finish.
        jumped = pending.join(
            prefilter_by_key_hash(targets, pending, join_keys, n_pending), join_keys
        ).withColumns(
            {name: col(f"earlier.{name}") for name in ("before", "root")}
            | {name: col(name) + col(f"earlier.{name}") for name in ("rank", "depth")}
        )
        steps = jumped.select(*steps.columns)
    ranked = (
        reduce(DataFrame.union, resolved)
        .withColumnRenamed("step", "message")
        .drop("before")
    )
    return edges.selectExpr(
        "conversation", "own.message", "parent.turn AS parent_turn"
    ).join(ranked, _MESSAGE_KEY)


def _build_euler_tour(edges: DataFrame) -> DataFrame:
    """Build the Euler tour steps, each with its predecessor (``before``) and its rank and depth deltas.

    An entry step uses the message id, and an exit step uses the bitwise complement of that id.
    """
    siblings = with_position(
        edges, ["conversation", "parent", "own"], "place"
    ).selectExpr("conversation", "parent.message AS family", "place", "own.message")
    previous_siblings = siblings.selectExpr(
        "conversation", "family", "place + 1 AS place", "message AS elder"
    )
    replies = siblings.join(
        previous_siblings, ["conversation", "family", "place"], "left"
    )
    last_children = edges.groupBy("conversation", "parent").agg(
        F.max("own").message.alias("youngest")
    )
    parents = last_children.selectExpr(
        "conversation", "parent.message", "parent AS root", "youngest"
    )
    nodes = replies.join(parents, _MESSAGE_KEY, "full")
    reply_steps = """array(
        named_struct('step', message, 'before', coalesce(~elder, family), 'rank', 1L, 'depth', 1L),
        named_struct('step', ~message, 'before', coalesce(~youngest, message), 'rank', 0L, 'depth', -1L))"""
    root_step = "array(named_struct('step', message, 'before', bigint(NULL), 'rank', 0L, 'depth', 0L))"
    return nodes.selectExpr(
        "conversation",
        "if(family IS NULL, root, NULL) AS root",
        f"inline(if(family IS NULL, {root_step}, {reply_steps}))",
    )
