"""Reports, statistics, audits and estimates on the stored graph and the staged records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from byline.analytics import audits, authors, categories, reports, sketches
from byline.graph import Person
from byline.queries import AUTHOR, CODE
from byline.sources.tables import read_graph, read_table
from byline.sources.workspace import new_folder, save_table


def top_authors(
    spark: SparkSession, folder: str, limit: int = reports.LIMIT
) -> DataFrame:
    """Return the authors with the most publications."""
    return reports.top_authors(read_table(spark, folder, "graph_is_author"), limit)


def avg_authors_in_category(
    spark: SparkSession, folder: str, code: str = CODE
) -> DataFrame:
    """Compute the mean number of authors per publication in the given category."""
    return reports.avg_authors_in_category(read_graph(spark, folder), code)


def author_top_categories(
    spark: SparkSession,
    folder: str,
    author: Person = AUTHOR,
    limit: int = reports.LIMIT,
) -> DataFrame:
    """Return an author's top categories by publication count."""
    return reports.author_top_categories(read_graph(spark, folder), author, limit)


def coauthors(spark: SparkSession, folder: str, author: Person = AUTHOR) -> DataFrame:
    """Return an author's co-authors, grouped by surname."""
    return reports.coauthors(read_graph(spark, folder), author)


def author_publications(
    spark: SparkSession, folder: str, author: Person = AUTHOR
) -> DataFrame:
    """Return an author's publications, grouped by title, with category counts."""
    return reports.author_publications(read_graph(spark, folder), author)


def category_pairs(
    spark: SparkSession, folder: str, limit: int = reports.LIMIT
) -> DataFrame:
    """Return the category pairs that share the most publications."""
    return reports.category_pairs(read_graph(spark, folder), limit)


def top_authors_by_category(
    spark: SparkSession, folder: str, limit: int = reports.LIMIT
) -> DataFrame:
    """Return each category's top authors by publication count."""
    return authors.top_authors_by_category(read_graph(spark, folder), limit)


def all_authors_top_categories(
    spark: SparkSession, folder: str, limit: int = reports.LIMIT
) -> DataFrame:
    """Return each author's top categories by publication count."""
    return authors.top_categories_by_author(read_graph(spark, folder), limit)


def author_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return one summary row per person."""
    return authors.author_profiles(read_graph(spark, folder))


def author_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly retention for author cohorts, defined by year of first publication."""
    return authors.author_cohorts(read_graph(spark, folder))


def author_archive_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Count author transitions between archives from one active year to the next."""
    return authors.archive_transitions(read_graph(spark, folder))


def author_repeated_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Find authors who have multiple publications with the same title."""
    return authors.find_duplicate_titles(read_graph(spark, folder))


def avg_authors_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute authors-per-publication statistics for each category."""
    return categories.team_size_by_category(read_graph(spark, folder))


def category_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute page and figure count statistics for each category."""
    return categories.length_statistics(read_graph(spark, folder))


def category_monthly_output(spark: SparkSession, folder: str) -> DataFrame:
    """Count publications per category and month."""
    return categories.monthly_publication_counts(read_graph(spark, folder))


def archive_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct publications and authors per category, per archive and overall."""
    return categories.archive_rollup(read_graph(spark, folder))


def category_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure publication overlap for each category pair."""
    return categories.overlap(read_graph(spark, folder))


def category_shared_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Count the authors shared by each category pair."""
    return categories.shared_authors(read_graph(spark, folder))


def frequent_category_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find sets of categories that frequently co-occur."""
    return categories.mine_frequent_itemsets(read_table(spark, folder, "graph_is_in"))


def chunk_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per chunk, the records that cleaning drops and the fields it fails to extract."""
    raw = read_table(spark, folder, "raw_records")
    return audits.profile_chunk_quality(
        raw, read_table(spark, folder, "graph_categories")
    )


def comment_count_wordings(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the page and figure count phrases in comments, including those that cleaning fails to parse."""
    return audits.profile_count_phrases(read_table(spark, folder, "raw_records"))


def unknown_category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find codes in staged records that are missing from the stored taxonomy."""
    raw = read_table(spark, folder, "raw_records")
    return audits.find_unknown_codes(raw, read_table(spark, folder, "graph_categories"))


def repeated_doi_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate DOIs in the staged records."""
    return audits.find_duplicate_dois(read_table(spark, folder, "raw_records"))


def graph_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored rows that violate each of the loader's invariants."""
    return audits.check_integrity(
        read_graph(spark, folder), new_folder(spark, "failures")
    )


def doi_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored publications whose DOIs match after normalization."""
    return audits.find_doi_variants(read_table(spark, folder, "graph_publications"))


def person_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored persons whose names may be spelling variants of the same name."""
    return audits.find_name_variants(read_graph(spark, folder))


def approx_authors_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct authors per category and year from persisted sketches."""
    author_sketches = sketches.build_author_sketches(read_graph(spark, folder))
    return sketches.estimate_distinct_authors(
        save_table(author_sketches, new_folder(spark, "summaries"))
    )


def approx_page_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate page count percentiles for each category."""
    return sketches.page_quantiles(read_graph(spark, folder))


def approx_frequent_surnames(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent surnames among authorships, with estimated counts."""
    return sketches.frequent_surnames(read_table(spark, folder, "graph_is_author"))
