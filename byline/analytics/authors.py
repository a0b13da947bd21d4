"""Aggregate statistics across all authors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, lag, lit

from byline.analytics.reports import LIMIT
from byline.functions.text import archive_of
from byline.graph import Graph
from byline.operators.joins import skew_join
from byline.operators.ranking import top_n_per_group
from byline.schemas import PERSON_KEY, PERSON_ORDER


def team_sizes(is_author: DataFrame) -> DataFrame:
    """Return the author count (``team_size``) of each DOI that has authors."""
    return is_author.groupBy("doi").agg(count("*").alias("team_size"))


def publications_by_code(is_author: DataFrame, is_in: DataFrame) -> DataFrame:
    """Count publications per person and category code."""
    return (
        is_author.join(is_in, "doi")
        .groupBy(*PERSON_KEY, "code")
        .agg(count("*").alias("n_publications"))
    )


def top_authors_by_category(graph: Graph, limit: int = LIMIT) -> DataFrame:
    """Return the top authors by publication count for each category code."""
    counts = publications_by_code(graph.is_author, graph.is_in)
    ranked = top_n_per_group(
        counts, ["code"], [desc("n_publications"), *PERSON_ORDER], limit
    )
    return ranked.select("code", "place", *PERSON_KEY, "n_publications")


def top_categories_by_author(graph: Graph, limit: int = LIMIT) -> DataFrame:
    """Return each author's top categories by publication count, excluding codes missing from the taxonomy."""
    counts = skew_join(
        publications_by_code(graph.is_author, graph.is_in),
        graph.category.withColumnRenamed("name", "category_name"),
        "code",
    )
    ranked = top_n_per_group(
        counts, PERSON_KEY, [desc("n_publications"), "code"], limit
    )
    return ranked.select(
        *PERSON_KEY, "place", "code", "category_name", "n_publications"
    )


def author_profiles(graph: Graph) -> DataFrame:
    """Return publication, submission and category counts and the active date range for each stored person."""
    # Each source contributes its own columns, and one aggregation by person replaces a chain of joins.
    solo_dois = (
        team_sizes(graph.is_author)
        .filter("team_size = 1")
        .selectExpr("doi", "true AS is_solo")
    )
    publications = solo_dois.join(
        graph.publication.select("doi", "update_date"), "doi", "full"
    )
    author_codes = (
        graph.is_author.join(graph.is_in, "doi").select(*PERSON_KEY, "code").distinct()
    )
    sources = [
        graph.person.withColumn("is_stored", lit(True)),
        skew_join(graph.is_author, publications, "doi", "left"),
        graph.submitted.selectExpr(*PERSON_KEY, "true AS is_submission"),
        author_codes,
    ]
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
        .groupBy(PERSON_KEY)
        .agg(
            expr("count(doi) AS n_publications"),
            expr("count(is_solo) AS n_solo"),
            expr("count(is_submission) AS n_submitted"),
            expr("count(code) AS n_categories"),
            expr("min(update_date) AS first_date"),
            expr("max(update_date) AS last_date"),
            expr("bool_or(is_stored) AS is_stored"),
        )
        .filter("is_stored")
        .drop("is_stored")
    )


def author_cohorts(graph: Graph) -> DataFrame:
    """Compute yearly active authors and retention for cohorts defined by each author's first active year."""
    years = graph.publication.filter("update_date IS NOT NULL").selectExpr(
        "doi", "year(update_date) AS active_year"
    )
    activity = (
        graph.is_author.join(years, "doi").groupBy(*PERSON_KEY, "active_year").count()
    )
    # In both windows, a partition holds at most one row per calendar year.
    cohort_year = F.min("active_year").over(Window.partitionBy(PERSON_KEY))
    cohort_size = F.max("n_authors").over(Window.partitionBy("cohort_year"))
    return (
        activity.withColumn("cohort_year", cohort_year)
        .groupBy("cohort_year", "active_year")
        .agg(count("*").alias("n_authors"), F.sum("count").alias("n_authorships"))
        .withColumn("retention", col("n_authors") / cohort_size)
    )


def archive_transitions(graph: Graph) -> DataFrame:
    """Count changes of primary archive between consecutive active years, and the distinct authors making them.

    An author's primary archive for a year is the one that lists the most of their publications from that
    year. Ties are broken by archive name, ascending.
    """
    years = graph.publication.filter("update_date IS NOT NULL").selectExpr(
        "doi", "year(update_date) AS year"
    )
    archives = graph.is_in.select("doi", archive_of("code").alias("archive")).distinct()
    # Window partitions stay small: after aggregation, each author has at most one row per year and archive.
    previous_archive = lag("to_archive").over(
        Window.partitionBy(PERSON_KEY).orderBy("year")
    )
    return (
        skew_join(graph.is_author, archives.join(years, "doi"), "doi")
        .groupBy(*PERSON_KEY, "year", "archive")
        .count()
        .repartition(*PERSON_KEY)
        .groupBy(*PERSON_KEY, "year")
        .agg(expr("min(struct(-count, archive)).archive AS to_archive"))
        .withColumn("from_archive", previous_archive)
        .filter("from_archive != to_archive")
        .groupBy("from_archive", "to_archive")
        .agg(
            count("*").alias("n_moves"), count_distinct(*PERSON_KEY).alias("n_authors")
        )
    )


def find_duplicate_titles(graph: Graph) -> DataFrame:
    """Find authors with duplicate publication titles, which their publication report merges into one row."""
    titles = graph.publication.filter("title IS NOT NULL").select("doi", "title")
    # Most titles are unique, so filter those out first to avoid shuffling them with every authorship.
    duplicate_titles = titles.groupBy("title").count().filter("count > 1")
    return (
        graph.is_author.join(
            skew_join(titles, duplicate_titles, "title", "left_semi"), "doi"
        )
        .groupBy(*PERSON_KEY, "title")
        .agg(
            expr("count(*) AS n_publications"),
            expr("min(doi) AS first_doi"),
            expr("max(doi) AS last_doi"),
        )
        .filter("n_publications > 1")
    )
