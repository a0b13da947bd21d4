"""Raw record cleaning. All transformations are row-wise and shuffle-free, so they work in batch and streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, explode, get

from byline.functions.people import parse_authors, submitter_candidates
from byline.functions.text import (
    category_codes,
    extract_count,
    has_doi,
    iso_date,
    strip_tex_accents,
    tidy_title,
)


def clean_fields(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean every record, with or without a DOI. The columns in ``keep`` pass through."""
    return raw.withColumn("authors", parse_authors("authors_parsed")).select(
        *keep,
        "doi",
        tidy_title("title").alias("title"),
        strip_tex_accents("report_no").alias("report_number"),
        iso_date("update_date").alias("update_date"),
        category_codes("categories").alias("categories"),
        extract_count("pages", "comments").alias("n_pages"),
        extract_count("figures", "comments").alias("n_figures"),
        "authors",
        get(submitter_candidates("submitter", "authors"), 0).alias("submitter"),
    )


def clean(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop records without a DOI and clean the rest. The columns in ``keep`` pass through."""
    return clean_fields(raw.filter(has_doi()), keep)


def author_positions(raw: DataFrame) -> DataFrame:
    """Return one row per author of each record, with the byline position that the graph does not store."""
    return (
        raw.select("seq", "doi", parse_authors("authors_parsed").alias("authors"))
        .selectExpr("seq", "doi", "size(authors) AS n_authors", "authors")
        .selectExpr("seq", "doi", "n_authors", "posexplode(authors) AS (index, author)")
        .selectExpr(
            "seq",
            "index + 1 AS author_no",
            "doi",
            "author.name",
            "author.last_name",
            "n_authors",
        )
    )


def resolve_submitters(raw: DataFrame) -> DataFrame:
    """Return the author matched to each record's submitter, and the number of distinct candidate authors."""
    candidates = submitter_candidates("submitter", parse_authors("authors_parsed"))
    return raw.select("seq", candidates.alias("candidates")).selectExpr(
        "seq",
        "get(candidates, 0).name AS name",
        "get(candidates, 0).last_name AS last_name",
        "size(array_distinct(candidates)) AS n_candidates",
    )


def explode_category_codes(raw: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode records with a DOI into one row per distinct category ``code``. The columns in ``keep`` pass through."""
    codes = array_distinct(category_codes("categories"))
    return raw.filter(has_doi()).select(*keep, explode(codes).alias("code"))
