"""Data quality audits for cleaning losses, duplicate records and the graph's referential integrity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    explode,
    expr,
    inline,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring,
)

from byline.functions.people import fold_name
from byline.functions.text import (
    WHITESPACE,
    category_codes,
    extract_count,
    has_doi,
    plain_dois,
    tidy_title,
)
from byline.graph import Graph
from byline.operators.cleaning import clean_fields
from byline.operators.joins import skew_join
from byline.operators.taxonomy import with_known_codes
from byline.schemas import PERSON_KEY
from byline.sources.workspace import materialize, save_table

# Check name -> (source table, referenced table that must have a match, join key).
INVARIANTS = {
    "is_in_publication": ("is_in", "publication", ["doi"]),
    "is_in_category": ("is_in", "category", ["code"]),
    "is_author_publication": ("is_author", "publication", ["doi"]),
    "is_author_person": ("is_author", "person", PERSON_KEY),
    "submitted_publication": ("submitted", "publication", ["doi"]),
    "submitted_person": ("submitted", "person", PERSON_KEY),
    "submitted_authorship": ("submitted", "is_author", [*PERSON_KEY, "doi"]),
    "publication_category": ("publication", "is_in", ["doi"]),
    "person_authorship": ("person", "is_author", PERSON_KEY),
}

# Report column -> SQL predicate for the cleaned records it counts.
_MISSING_VALUE_CONDITIONS = {
    "n_no_date": "update_date IS NULL",
    "n_no_pages": "n_pages IS NULL",
    "n_no_figures": "n_figures IS NULL",
    "n_no_submitter": "submitter IS NULL",
    "n_no_authors": "size(authors) = 0",
    "n_no_known_code": "size(codes) = 0",
}

# Unit extracted during cleaning -> regex for the spellings that submitters use.
UNIT_PATTERNS = {"pages": "pages?|pgs?|pp", "figures": "figures?|figs?"}


def profile_chunk_quality(raw_df: DataFrame, categories: DataFrame) -> DataFrame:
    """Count, per chunk, the records dropped by cleaning and the missing values in the remaining records."""
    flagged_df = with_known_codes(
        clean_fields(raw_df, keep=["chunk_no"]), categories
    ).withColumn("has_doi", has_doi())
    return flagged_df.groupBy("chunk_no").agg(
        expr("count(*) AS n_records"),
        expr("count_if(NOT has_doi) AS n_no_doi"),
        expr("count(DISTINCT if(has_doi, doi, NULL)) AS n_dois"),
        *(
            expr(f"count_if(has_doi AND {cond}) AS {column}")
            for column, cond in _MISSING_VALUE_CONDITIONS.items()
        ),
    )


def profile_count_phrases(raw_df: DataFrame) -> DataFrame:
    """Count records and successful extractions by the wording of each comment's first page and figure count.

    ``wording`` is the matched phrase with every number replaced by ``N``, such as ``N+N pages`` or ``N eps Figs``.
    """

    def extract_phrase(unit: str) -> Column:
        pattern = rf"(?i)(?<![0-9])[0-9]++(?:[,.+][0-9]++)*+{WHITESPACE}*(?:[a-z]+{WHITESPACE}+)??(?:{UNIT_PATTERNS[unit]})"
        normalized = regexp_replace(
            regexp_extract("comments", pattern, 0), f"{WHITESPACE}+", " "
        )
        wording = regexp_replace(normalized, "[0-9]+", "N").alias("wording")
        return struct(
            lit(unit).alias("unit"),
            wording,
            extract_count(unit, "comments").alias("extracted"),
        )

    return (
        raw_df.filter(has_doi())
        .select(inline(array(*map(extract_phrase, UNIT_PATTERNS))))
        .filter("wording != ''")
        .groupBy("unit", "wording")
        .agg(expr("count(*) AS n_records"), expr("count(extracted) AS n_extracted"))
    )


def find_unknown_codes(raw_df: DataFrame, categories: DataFrame) -> DataFrame:
    """Find staged codes missing from the taxonomy and count the records blocked by having no known code."""
    records = raw_df.filter(has_doi()).select(
        "chunk_no", category_codes("categories").alias("categories")
    )
    return (
        with_known_codes(records, categories)
        .selectExpr(
            "explode(array_except(categories, codes)) AS code", "codes", "chunk_no"
        )
        .filter("code != ''")
        .groupBy("code")
        .agg(
            expr("count(*) AS n_records"),
            expr("count_if(size(codes) = 0) AS n_blocked"),
            expr("min(chunk_no) AS first_chunk_no"),
        )
    )


def find_duplicate_dois(raw_df: DataFrame) -> DataFrame:
    """Find duplicate DOIs in staged records, with distinct counts that indicate whether they are the same work."""
    records = raw_df.filter(has_doi()).withColumn("title", tidy_title("title"))
    return (
        records.groupBy("doi")
        .agg(
            expr("count(*) AS n_records"),
            expr("count(DISTINCT chunk_no) AS n_chunks"),
            expr("count(DISTINCT id) AS n_ids"),
            expr("count(DISTINCT title) AS n_titles"),
            expr("max(struct(chunk_no, seq)).seq AS last_seq"),
        )
        .filter("n_records > 1")
    )


def check_integrity(graph: Graph, failures_path: str) -> DataFrame:
    """Write the rows that violate the loader's invariants and return checked and failed row counts per check."""
    tables = graph.tables()

    def find_failures(check: str) -> DataFrame:
        source, target, join_key = INVARIANTS[check]
        target_keys = tables[target].select(join_key)
        if source in ("publication", "person"):
            target_keys = target_keys.distinct()
        return (
            tables[source]
            .join(target_keys, join_key, "left_anti")
            .select(lit(check).alias("check_name"), "*")
        )

    failures = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        map(find_failures, INVARIANTS),
    )
    failure_counts = (
        save_table(failures, failures_path)
        .groupBy("check_name")
        .agg(count("*").alias("n_failed"))
    )
    checks = ", ".join(
        f"('{check}', '{source}')" for check, (source, _, _) in INVARIANTS.items()
    )
    return (
        failures.sparkSession.sql(f"VALUES {checks} AS checks(check_name, kind)")
        .join(graph.sizes("n_checked"), "kind")
        .join(failure_counts, "check_name", "left")
        .selectExpr("check_name", "n_checked", "coalesce(n_failed, 0) AS n_failed")
    )


def find_doi_variants(publications: DataFrame) -> DataFrame:
    """Find publications whose DOIs differ only in case, padding or an additional DOI."""
    variants = publications.select(explode(plain_dois("doi")).alias("plain_doi"), "doi")
    duplicates = (
        variants.groupBy("plain_doi")
        .agg(count("*").alias("n_publications"))
        .filter("n_publications > 1")
    )
    return skew_join(variants, duplicates, "plain_doi")


def with_name_key(persons: DataFrame) -> DataFrame:
    """Add ``surname_key`` and ``initial``, the blocking key that all variants of a person's name should share."""
    return persons.withColumns(
        {
            "surname_key": fold_name("last_name"),
            "initial": substring(fold_name("name"), 1, 1),
        }
    )


def find_name_variants(graph: Graph) -> DataFrame:
    """Find groups of possible duplicate persons, each with the name variant that has the most publications."""
    blocking_key = ["surname_key", "initial"]
    publication_counts = graph.is_author.groupBy(PERSON_KEY).count()
    persons = materialize(
        with_name_key(graph.person).join(publication_counts, PERSON_KEY, "left")
    )
    groups = (
        persons.groupBy(blocking_key)
        .agg(
            expr("count(*) AS n_variants"),
            expr("min(struct(-coalesce(count, 0), last_name, name)) AS main"),
        )
        .filter("n_variants > 1")
    )
    return skew_join(persons, groups, blocking_key).selectExpr(
        *PERSON_KEY,
        *blocking_key,
        "n_variants",
        "main.name AS main_name",
        "main.last_name AS main_last_name",
    )
