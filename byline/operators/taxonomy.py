"""Extract the category taxonomy from saved subject pages and track its changes over time.

Taxonomy entries have a ``code``, a ``name`` and an ``entry_no``. Entries that come from a page also
have its ``chunk_no`` and are effective from that chunk onward; others are effective from the start.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    struct,
    transform,
)

from byline.functions.markup import simplify_markup, elements, text_of, trim_whitespace
from byline.operators.joins import skew_join
from byline.operators.ranking import with_position
from byline.sources.workspace import materialize

# Sentinel for codes that are effective from the start: lower than every real chunk number.
MIN_SEQUENCE = -(2**63)
# A taxonomy with up to this many codes is inlined in the query plan; a larger one is joined.
MAX_INLINED_CODES = 2000

_AROUND_FIRST_SPAN = r"(?is)\A(.*?)<span>(.*?)</span>(.*)\z"


def extract_entries(pages: DataFrame) -> DataFrame:
    """One entry per heading of the form ``<h4>code <span>(Name)</span></h4>``, in document order.

    The name is the first span without its enclosing characters; the code is the rest of the heading.
    """
    headings = F.filter(
        elements(simplify_markup("html"), "h4"),
        lambda heading: heading.rlike(_AROUND_FIRST_SPAN),
    )
    before, span, after = (
        regexp_extract("heading", _AROUND_FIRST_SPAN, group) for group in (1, 2, 3)
    )
    texts = transform(array(concat_ws("<>", before, after), span), text_of)
    return (
        pages.select("chunk_no", posexplode(headings).alias("entry_no", "heading"))
        .select("chunk_no", "entry_no", explode(array(texts)).alias("texts"))
        .select(
            "chunk_no",
            col("entry_no").cast("bigint"),
            trim_whitespace(col("texts")[0]).alias("code"),
            expr("substring(texts[1], 2, greatest(length(texts[1]) - 2, 0)) AS name"),
        )
    )


def latest_names(entries: DataFrame) -> DataFrame:
    """Return one ``(code, name)`` row per code, taking the name from its latest entry."""
    sort_key = struct(_effective_from(entries).alias("since"), "entry_no")
    return entries.groupBy("code").agg(max_by("name", sort_key).alias("name"))


def upsert_categories(categories: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert ``entries`` into ``categories`` by code and return the full table."""
    stored = categories.select("code", "name", lit(MIN_SEQUENCE).alias("entry_no"))
    return latest_names(entries.unionByName(stored, allowMissingColumns=True))


def merge_category_tables(*tables: DataFrame) -> DataFrame:
    """Merge category tables in order. Later tables add codes and override names, but never remove codes."""
    numbered = (
        df.withColumn("entry_no", lit(index)) for index, df in enumerate(tables)
    )
    return latest_names(reduce(DataFrame.unionByName, numbered))


def known_codes(categories: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """Return every ``code`` in either input, with the chunk from which it is effective (``since``)."""
    stored = categories.select("code", lit(MIN_SEQUENCE).alias("since"))
    if entries is None:
        return stored
    incoming = entries.select("code", _effective_from(entries).alias("since"))
    return (
        stored.unionByName(incoming).groupBy("code").agg(F.min("since").alias("since"))
    )


def with_known_codes(
    records: DataFrame,
    categories: DataFrame,
    entries: DataFrame | None = None,
    max_inlined: int = MAX_INLINED_CODES,
) -> DataFrame:
    """Add a non-null ``codes`` array of the distinct known codes in each record's ``categories``, preserving order.

    For records with a ``chunk_no``, only entries from pages up to that chunk apply. A taxonomy of typical
    size is inlined as a per-row lookup, so the records are neither exploded nor shuffled.
    """
    codes_df = known_codes(categories, entries)
    code_rows = codes_df.limit(max_inlined + 1).collect()
    if len(code_rows) > max_inlined:
        return _join_known_codes(records, codes_df)

    codes_by_chunk = defaultdict(list)
    for code, since in code_rows:
        codes_by_chunk[since].append(code)

    def is_known(code: Column) -> Column:
        conditions = (
            code.isin(codes) & _is_effective(records, lit(since))
            for since, codes in codes_by_chunk.items()
        )
        return reduce(or_, conditions, lit(False))

    return records.withColumn(
        "codes", coalesce(array_distinct(F.filter("categories", is_known)), array())
    )


def diff_taxonomy_pages(entries: DataFrame) -> DataFrame:
    """Return the codes that each page adds, drops or renames relative to the previous non-empty page."""
    names = materialize(
        entries.groupBy("chunk_no", "code").agg(
            max_by("name", "entry_no").alias("name")
        )
    )
    pages = with_position(names.select("chunk_no").distinct(), ["chunk_no"], "page_no")
    numbered = names.join(pages, "chunk_no")
    old = numbered.selectExpr("page_no + 1 AS page_no", "code", "name AS old_name")
    new = numbered.selectExpr("page_no", "code", "name AS new_name")
    action = "CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'dropped' ELSE 'renamed' END"
    return (
        old.join(new, ["page_no", "code"], "full")
        .filter("old_name IS DISTINCT FROM new_name")
        .join(pages.filter("page_no > 0"), "page_no")
        .selectExpr("chunk_no", "code", f"{action} AS action", "old_name", "new_name")
    )


def _join_known_codes(records: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Resolve each distinct category list once, then join the result back to the records."""
    join_keys = [
        column for column in ("categories", "chunk_no") if column in records.columns
    ]
    exploded = (
        records.select(join_keys)
        .distinct()
        .selectExpr("*", "explode(categories) AS code")
    )
    resolved = (
        skew_join(exploded, codes_df, "code")
        .filter(_is_effective(records, col("since")))
        .groupBy(join_keys)
        .agg(array_intersect("categories", collect_set("code")).alias("codes"))
    )
    return skew_join(records, resolved, join_keys, "left").withColumn(
        "codes", coalesce("codes", array())
    )


def _is_effective(records: DataFrame, since: Column) -> Column:
    return since <= col("chunk_no") if "chunk_no" in records.columns else lit(True)


def _effective_from(entries: DataFrame) -> Column:
    return (
        coalesce("chunk_no", lit(MIN_SEQUENCE))
        if "chunk_no" in entries.columns
        else lit(MIN_SEQUENCE)
    )
