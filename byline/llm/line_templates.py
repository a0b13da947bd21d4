"""Removing boilerplate lines by their log templates, with built-in functions only.

Lines are parsed by a tree of fixed depth, as in Drain (He et al., ICWS 2017): words with a digit are masked,
and the number of words and the leading words lead to a leaf. Drain then merges a leaf's lines one after the
other. Here they vote on which fields are constant, which needs no order and spreads a hot leaf over all tasks.
A line's most common fields make its template, however small a share of the leaf holds them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    exists,
    first,
    get,
    inline,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from byline.llm.expressions import WORD, let, unique_column_name, split_words
from byline.llm.simhash import MAX_DISTANCE, builtin_simhashes
from byline.operators.joins import filter_by_keys, prefilter_by_key_hash, skew_join
from byline.sources.workspace import materialize, materialize_counted

WILDCARD = "<*>"
# A leaf of up to so many lines counts its votes in one task. The votes of a larger one are shuffled.
SMALL_LEAF_THRESHOLD = 256
# Only in a leaf of more lines than this can a single field have too many votes for one task.
HOT_LEAF = 100_000
_WORD_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


@dataclass(frozen=True)
class TemplateRules:
    """How lines are parsed, and when a template recurs.

    Attributes:
        leading_words: The levels of the tree below the number of words. Each word after them is a field.
        similarity: The share of their fields that the lines of a template have in common. The others may vary.
        min_documents: A template recurs if this many different texts hold it.
        passage_words: A line of more words than this is a passage, which texts do not share by chance.
        min_passage_documents: A passage also recurs if this many different texts hold its whole masked wording.
    """

    leading_words: int = 2
    similarity: float = 0.5
    min_documents: int = 5
    passage_words: int = 50
    min_passage_documents: int = 2

    def __post_init__(self) -> None:
        if self.leading_words < 0 or self.min_documents < 2:
            raise ValueError("leading_words must be at least 0 and min_documents 2")
        if self.passage_words < 0 or self.min_passage_documents < 2:
            raise ValueError(
                "passage_words must be at least 0 and min_passage_documents 2"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")


def drop_template_lines(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    keep_first: bool = False,
    numbers_column: str | None = "dropped_lines",
    spare_near_copies: bool = False,
) -> DataFrame:
    """Remove from each ``text`` the lines whose template recurs, and list their numbers in ``numbers_column``, if any.

    Lines end at ``\\n`` and are numbered from 0. With ``keep_first``, a template's first line in the text with the
    smallest ``doc_id`` stays, so that an article with many near copies survives once. With ``spare_near_copies``
    as well, a passage of fewer than ``min_documents`` texts also stays in the SimHash near copies of that text.
    Removing near duplicates afterwards then takes them whole, where it would not recognise their remains.

    Equal texts count as one document and get equal results, so copies and repeated rows never empty each
    other. Every row is returned, whatever its id and even if no line is left. Null texts stay null and blank
    lines stay. Texts and lines of any length are parsed whole, and no rows give no rows.
    All columns are kept, but one named like ``numbers_column`` is replaced.
    """
    if spare_near_copies and not keep_first:
        raise ValueError("spare_near_copies needs keep_first")
    lines = recurring_lines(docs, rules)
    if spare_near_copies:
        lines = _exclude_near_duplicate_passages(
            docs, materialize(lines, "recurring-lines"), rules
        )
    return _remove_lines(
        docs, lines.filter(~(col("is_first") & lit(keep_first))), numbers_column
    )


def _remove_lines(
    docs: DataFrame, lines: DataFrame, numbers_column: str | None = None
) -> DataFrame:
    by_document = lines.groupBy("doc_id", "text_hash")
    drops = materialize(
        by_document.agg(sort_array(collect_set("line_no")).alias("lines")),
        "dropped-lines",
    )
    doc_id, text_hash, dropped = (
        unique_column_name(docs, name) for name in ("own_id", "own_hash", "own_lines")
    )
    is_own = col("doc_id").eqNullSafe(col(doc_id)) & (
        xxhash64("text") == col(text_hash)
    )

    def remaining(all_lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(all_lines) - 1), dropped)
        return array_join(transform(kept, lambda line_no: all_lines[line_no]), "\n")

    text = when(col(dropped).isNull(), col("text")).otherwise(
        let(split("text", "\n"), remaining)
    )
    # The list grows with the corpus, so it is never broadcast.
    cleaned = docs.join(
        drops.toDF(doc_id, text_hash, dropped).hint("merge"), is_own, "left"
    ).withColumn("text", text)
    if numbers_column:
        cleaned = cleaned.withColumn(
            numbers_column, coalesce(dropped, array().cast("array<int>"))
        )
    return cleaned.drop(doc_id, text_hash, dropped)


def recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """The lines of recurring templates: ``doc_id``, ``text_hash``, ``line_no``, ``template`` and ``is_first``.

    ``n_texts`` is the number of different texts that hold the template.
    """
    parsed = materialize(_parse_lines(docs, rules), "parsed-lines")
    leaves = parsed.groupBy("leaf", "min_texts").agg(
        count("*").alias("leaf_size"),
        (F.min("text_hash") != F.max("text_hash")).alias("is_shared"),
    )
    busy, n_busy = materialize_counted(
        leaves.filter("is_shared AND leaf_size >= min_texts").select(
            "leaf", "leaf_size"
        )
    )
    lines = materialize(
        skew_join(prefilter_by_key_hash(parsed, busy, ["leaf"], n_busy), busy, "leaf"),
        "candidate-lines",
    )

    place = ["doc_id", "text_hash", "line_no"]
    templated = materialize(
        skew_join(lines, _mine_templates(lines, rules), "wording").select(
            *place, "template"
        )
    )
    firsts = (
        templated.groupBy("template", "text_hash")
        .agg(F.min(struct(*place)).alias("first"))
        .groupBy("template")
        .agg(F.min("first").alias("first"), count("*").alias("n_texts"))
    )
    return skew_join(templated, firsts, "template").selectExpr(
        *templated.columns,
        "text_hash = first.text_hash AND line_no = first.line_no AS is_first",
        "n_texts",
    )


def _exclude_near_duplicate_passages(
    docs: DataFrame, lines: DataFrame, rules: TemplateRules
) -> DataFrame:
    """The recurring ``lines`` without the rare passages in near copies of the text that has them first.

    Texts are compared as they will be once cleaned. Losing one passage can part a text from its near copies,
    so they are compared again until no further passage goes.
    """
    place = ["text_hash", "line_no"]
    passages = lines.filter(col("n_texts") < rules.min_documents).groupBy(
        "template", "text_hash"
    )
    spared, n_spared = materialize_counted(
        passages.agg(
            F.min("line_no").alias("line_no"), bool_or("is_first").alias("is_first")
        )
    )
    texts = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    n_before = None

    def linked(reached: Column, _: Column) -> Column:
        def is_close(holder: Column) -> Column:
            own = holder.fingerprint
            return exists(
                reached,
                lambda other: bit_count(own.bitwiseXOR(other.fingerprint))
                <= MAX_DISTANCE,
            )

        return F.filter("holders", is_close)

    near_first = aggregate(
        "holders", F.filter("holders", lambda holder: holder.is_first), linked
    )
    while n_spared not in (0, n_before):
        texts = materialize(
            filter_by_keys(texts, spared, ["text_hash"], n_spared).dropDuplicates(
                ["text_hash"]
            ),
            "holders",
        )
        own = prefilter_by_key_hash(
            lines.filter("NOT is_first"), spared, ["text_hash"], n_spared
        )
        cleaned = _remove_lines(
            texts, skew_join(own, spared.select(place), place, "left_anti")
        )
        holders = collect_list(struct(*spared.columns, "fingerprint")).alias("holders")
        templates = (
            spared.join(builtin_simhashes(cleaned, "text_hash"), "text_hash")
            .groupBy("template")
            .agg(holders)
        )
        n_before = n_spared
        spared, n_spared = materialize_counted(
            templates.select(inline(near_first)).drop("fingerprint")
        )
    return skew_join(lines, spared.select(place), place, "left_anti")


def _parse_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Each line that has a word, as hashes of its ``leaf``, its whole masked ``wording`` and its ``fields``."""
    place = ["doc_id", "text_hash", "line_no"]
    lines = (
        docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
        .select(
            "doc_id",
            "text_hash",
            posexplode(split("text", "\n")).alias("line_no", "line"),
        )
        .filter(col("line").rlike(WORD))
        .select(*place, split_words(_mask_numeric_words(col("line"))).alias("words"))
    )
    later_words = F.slice("words", rules.leading_words + 1, size("words"))
    is_passage = size("words") > rules.passage_words
    return lines.select(
        *place,
        xxhash64(size("words"), F.slice("words", 1, rules.leading_words)).alias("leaf"),
        xxhash64("words").alias("wording"),
        least(
            when(is_passage, rules.min_passage_documents), lit(rules.min_documents)
        ).alias("min_texts"),
        transform(later_words, lambda word: F.hash(word)).alias("fields"),
    )


def _mask_numeric_words(line: Column) -> Column:
    """The line with a wildcard for each word that holds a digit, unless no letter would be left to tell it by."""
    masked = regexp_replace(line, _WORD_WITH_DIGIT, WILDCARD)
    return (
        when(~line.rlike("[0-9]"), line)
        .when(masked.rlike(r"\p{L}"), masked)
        .otherwise(line)
    )


def _mine_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """The recurring ``template`` of each ``wording`` that has one.

    The values of a common template can outvote the constants of a rare one. So the wordings that found a template
    are taken out, and the rest of their leaf votes again until no new template recurs. A recurring passage that
    is left over is its own template.
    """
    wordings = lines.groupBy("leaf", "leaf_size", "min_texts", "wording").agg(
        first("fields").alias("fields"), count_distinct("text_hash").alias("n_texts")
    )
    wordings = materialize(wordings, "wordings")
    voters = [wordings.filter(col("leaf_size") >= rules.min_documents)]
    ballots = []
    while True:
        proposed = materialize(
            _infer_candidate_templates(voters[-1], rules), "proposed-templates"
        )
        holders = skew_join(lines, proposed.select("wording", "template"), "wording")
        recurs = count_distinct("text_hash") >= rules.min_documents
        verdicts = holders.groupBy("template").agg(recurs.alias("recurs"))
        ballot = materialize(skew_join(proposed, verdicts, "template"), "ballot")
        ballots.append(ballot)
        changed = ballot.filter("recurs").select("leaf").distinct()
        rest = skew_join(ballot.filter("NOT recurs"), changed, "leaf", "left_semi")
        rest, n_rest = materialize_counted(rest.select("wording"))
        if not n_rest:
            break
        voters.append(
            materialize(
                prefilter_by_key_hash(voters[-1], rest, ["wording"], n_rest).join(
                    rest, "wording"
                ),
                "wordings",
            )
        )
    found = reduce(DataFrame.union, ballots).filter("recurs")
    templates = found.select("wording", "template")
    if len(voters) > 1:
        templates = materialize(
            templates.union(
                _match_existing_templates(
                    voters[1].join(found, "wording", "left_anti"), found
                )
            )
        )
    passages = wordings.filter("n_texts >= min_texts").join(
        templates, "wording", "left_anti"
    )
    return templates.union(passages.selectExpr("wording", "wording AS template"))


def _infer_candidate_templates(wordings: DataFrame, rules: TemplateRules) -> DataFrame:
    """Each wording's ``template``, the ``positions`` of its constant fields, and the rarest of them as ``anchor``.

    A wording with too few fields that occur often enough can be in no recurring template, and is left out.
    """

    def fields_of(rows: DataFrame) -> DataFrame:
        n_constant = (
            ceil(size("fields") * rules.similarity).cast("int").alias("n_constant")
        )
        fields = posexplode_outer("fields").alias("position", "value")
        exploded = rows.select("leaf", "wording", "n_texts", n_constant, fields)
        return exploded.withColumn("field", xxhash64("leaf", "position", "value"))

    is_small = col("leaf_size") <= SMALL_LEAF_THRESHOLD
    is_hot = col("leaf_size") > HOT_LEAF
    votes = F.sum("n_texts").over(Window.partitionBy("field", "leaf"))
    small = fields_of(wordings.filter(is_small).repartition("leaf")).withColumn(
        "votes", votes
    )
    hot = fields_of(wordings.filter(is_hot))
    hot = skew_join(
        hot, hot.groupBy("field").agg(F.sum("n_texts").alias("votes")), "field"
    )
    large = (
        fields_of(wordings.filter(~is_small & ~is_hot))
        .withColumn("votes", votes)
        .unionByName(hot)
    )
    by_votes = sort_array(
        collect_list(
            struct((-col("votes")).alias("rarity"), "position", "value", "field")
        )
    )
    is_common = col("votes") >= rules.min_documents
    ranked = [
        voted.filter(is_common)
        .groupBy("leaf", "wording", "n_constant")
        .agg(by_votes.alias("ranked"))
        for voted in (small, large)
    ]
    top = F.slice("ranked", 1, col("n_constant"))
    constants = transform(
        top,
        lambda field: struct(
            field.position.alias("position"), field.value.alias("value")
        ),
    )
    similar = reduce(DataFrame.union, ranked).filter(
        size("ranked") >= col("n_constant")
    )
    return similar.withColumn("constants", sort_array(constants)).select(
        "leaf",
        "wording",
        xxhash64("leaf", "constants.position", "constants.value").alias("template"),
        col("constants.position").alias("positions"),
        get("ranked", col("n_constant") - 1).field.alias("anchor"),
    )


def _match_existing_templates(wordings: DataFrame, found: DataFrame) -> DataFrame:
    """A ``template`` for each ``wording`` that voted for another, but has all the constants of a ``found`` one."""
    fields = wordings.select(
        "leaf", "wording", posexplode("fields").alias("position", "value")
    )
    anchors = fields.select(
        "wording", xxhash64("leaf", "position", "value").alias("anchor")
    )
    shapes = skew_join(
        anchors, found.select("anchor", "positions").distinct(), "anchor"
    )
    values = transform("positions", lambda position: get("fields", position))
    tried = shapes.join(wordings, "wording").withColumn(
        "template", xxhash64("leaf", "positions", values)
    )
    fits = skew_join(
        tried.select("wording", "template"),
        found.select("template").distinct(),
        "template",
        "left_semi",
    )
    return fits.groupBy("wording").agg(F.min("template").alias("template"))
