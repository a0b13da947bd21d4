"""Category statistics and overlap metrics.

Category codes have low cardinality and many rows each, so data is pre-aggregated before grouping by code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    explode,
    expr,
    inline,
    lead,
    lit,
    struct,
    transform,
)

from byline.analytics.authors import team_sizes
from byline.functions.text import archive_of
from byline.graph import Graph
from byline.operators.code_pairs import code_sets, count_pairs, expand_pairs
from byline.operators.joins import skew_join
from byline.schemas import PERSON_KEY
from byline.sources.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metrics,
)

# A code set is frequent if its support is at least 1 / this value and it occurs in at least two publications.
MIN_SUPPORT_DENOMINATOR = 1000


def team_size_by_category(graph: Graph) -> DataFrame:
    """Compute the mean, exact median and maximum team size per stored category from a histogram of sizes."""
    histogram = (
        graph.is_in.join(team_sizes(graph.is_author), "doi")
        .groupBy("code", "team_size")
        .count()
    )
    statistics = histogram.groupBy("code").agg(
        expr("sum(count) AS n_publications"),
        expr("sum(team_size * count) / sum(count) AS avg_authors"),
        expr("percentile(team_size, 0.5, count) AS median_authors"),
        expr("max(team_size) AS max_authors"),
    )
    categories = graph.category.withColumnRenamed("name", "category_name")
    return categories.join(statistics, "code", "left").fillna({"n_publications": 0})


def length_statistics(graph: Graph) -> DataFrame:
    """Compute page and figure statistics per code. The exact median comes from a histogram of page counts."""
    histogram = (
        graph.is_in.join(graph.publication, "doi")
        .groupBy("code", "n_pages")
        .agg(
            expr("count(*) AS n"),
            expr("count(n_figures) AS n_figured"),
            expr("sum(n_figures) AS figures"),
        )
    )
    pages_filter = "FILTER (WHERE n_pages IS NOT NULL)"
    return histogram.groupBy("code").agg(
        expr("sum(n) AS n_publications"),
        expr(f"coalesce(sum(n) {pages_filter}, 0) AS n_with_pages"),
        expr("sum(n_figured) AS n_with_figures"),
        expr(f"sum(double(n_pages) * n) / sum(n) {pages_filter} AS avg_pages"),
        expr("percentile(n_pages, 0.5, n) AS median_pages"),
        expr("try_divide(sum(figures), sum(n_figured)) AS avg_figures"),
        expr(
            f"try_divide(sum(figures) {pages_filter}, sum(double(n_pages) * n_figured)) AS figures_per_page"
        ),
    )


def monthly_publication_counts(graph: Graph) -> DataFrame:
    """Count publications per code and month, zero-filling gaps, with rolling 12-month and cumulative totals."""
    months = graph.publication.filter("update_date IS NOT NULL").selectExpr(
        "doi", "trunc(update_date, 'month') AS month_start"
    )
    counts = graph.is_in.join(months, "doi").groupBy("code", "month_start").count()
    month_window = Window.partitionBy("code").orderBy("month_start")
    month_offsets = (
        "sequence(0, coalesce(int(months_between(next_month, month_start)), 1) - 1)"
    )
    filled_counts = (
        counts.withColumn("next_month", lead("month_start").over(month_window))
        .selectExpr("*", f"explode({month_offsets}) AS step")
        .selectExpr(
            "code",
            "add_months(month_start, step) AS month_start",
            "if(step = 0, count, 0) AS n_publications",
        )
    )
    total = F.sum("n_publications")
    return filled_counts.withColumns(
        {
            "n_last_12": total.over(month_window.rowsBetween(-11, 0)),
            "n_to_date": total.over(
                month_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def archive_rollup(graph: Graph) -> DataFrame:
    """Count distinct publications and authors per code, per archive and overall."""
    # Aggregate each publication and author to a code set first, so only distinct sets are exploded across tiers.
    publications = code_sets(graph.is_in, ["doi"]).selectExpr(
        "codes", "true AS is_publication"
    )
    authors = code_sets(
        graph.is_author.join(graph.is_in, "doi"), PERSON_KEY
    ).selectExpr("codes", "false")
    # This row affects neither count, but ensures that empty input still produces the grand total row.
    placeholder = graph.is_in.sparkSession.sql("SELECT array(), NULL")

    def build_key(
        tier: str, archive: Column | None = None, code: Column | None = None
    ) -> Column:
        return struct(
            lit(tier).alias("tier"),
            lit(archive).alias("archive"),
            lit(code).alias("code"),
        )

    grouping_keys = concat(
        transform("codes", lambda code: build_key("code", archive_of(code), code)),
        transform(
            array_distinct(transform("codes", archive_of)),
            lambda archive: build_key("archive", archive),
        ),
        array(build_key("all")),
    )
    return (
        reduce(DataFrame.union, [publications, authors, placeholder])
        .groupBy("codes")
        .agg(
            expr("count_if(is_publication) AS n_publications"),
            expr("count_if(NOT is_publication) AS n_authors"),
        )
        .select(inline(grouping_keys), "n_publications", "n_authors")
        .groupBy("tier", "archive", "code")
        .agg(
            expr("sum(n_publications) AS n_publications"),
            expr("sum(n_authors) AS n_authors"),
        )
    )


def overlap(graph: Graph) -> DataFrame:
    """Compute Jaccard similarity and lift for each pair of stored categories that share a publication."""
    valid_edges = graph.is_in.join(graph.category, "code", "left_semi")
    code_set_counts, metrics = materialize_with_metrics(
        code_sets(valid_edges, ["doi"]).groupBy("codes").count(), n_dois=F.sum("count")
    )
    code_counts = (
        code_set_counts.selectExpr("explode(codes) AS code", "count")
        .groupBy("code")
        .agg(F.sum("count").alias("n"))
        .join(graph.category, "code")
    )
    pairs = (
        expand_pairs(code_set_counts)
        .groupBy("code1", "code2")
        .agg(F.sum("count").alias("n_both"))
    )
    for side in (1, 2):
        pairs = pairs.join(
            code_counts.toDF(*(f"{column}{side}" for column in code_counts.columns)),
            f"code{side}",
        )
    return pairs.selectExpr(
        "code1",
        "code2",
        "n1",
        "n2",
        "n_both",
        "n_both / (n1 + n2 - n_both) AS jaccard",
        f"double(n_both) * {metrics['n_dois'] or 0} / (double(n1) * n2) AS lift",
        "name1 = name2 AS same_name",
    )


def shared_authors(graph: Graph) -> DataFrame:
    """Count, per code pair, the authors who publish in both and how many never do so in a single publication.

    Pairs from each author's largest code set are counted per distinct set. Only the remaining pairs are
    exploded per author, so a hot key such as a placeholder DOI with all codes and many authors is expanded once.
    """
    author_sets = materialize(
        skew_join(graph.is_author, code_sets(graph.is_in, ["doi"]), "doi")
        .select(*PERSON_KEY, "codes")
        .distinct()
    )
    # After exploding, keep the full set only on the row for its first code.
    set_with_size = expr("if(code = codes[0], struct(size(codes), codes), NULL)")
    exploded = author_sets.withColumn("code", explode("codes")).withColumn(
        "codes", set_with_size
    )
    persons = materialize(
        exploded.groupBy(PERSON_KEY).agg(
            expr("sort_array(collect_set(code)) AS repertoire"),
            expr("max(codes).codes AS widest"),
        )
    )
    all_codes = persons.selectExpr("repertoire AS codes")
    largest_sets = persons.drop("repertoire")
    remaining_pairs = (
        expand_pairs(
            skew_join(
                author_sets.filter("size(codes) > 1"),
                largest_sets,
                PERSON_KEY,
                where="codes != widest",
            )
        )
        .filter("NOT (array_contains(widest, code1) AND array_contains(widest, code2))")
        .drop("widest")
        .distinct()
    )
    partial_counts = [
        count_pairs(all_codes, "n").selectExpr(
            "code1", "code2", "n AS n_authors", "n AS n_separate"
        ),
        count_pairs(largest_sets.selectExpr("widest AS codes"), "n").selectExpr(
            "code1", "code2", "0L", "-n"
        ),
        remaining_pairs.selectExpr("code1", "code2", "0L", "-1L"),
    ]
    totals = expr("sum(n_authors) AS n_authors"), expr("sum(n_separate) AS n_separate")
    return (
        reduce(DataFrame.union, partial_counts).groupBy("code1", "code2").agg(*totals)
    )


def mine_frequent_itemsets(
    is_in: DataFrame, support_denominator: int = MIN_SUPPORT_DENOMINATOR
) -> DataFrame:
    """Mine all frequent itemsets of two or more codes with parallel FP-growth."""
    baskets, n_dois = materialize_counted(code_sets(is_in, ["doi"]).select("codes"))
    n_dois = max(n_dois, 1)
    min_count = max(2, -(-n_dois // support_denominator))
    # Subtract 0.5 so that floating-point rounding cannot change the count threshold.
    model = FPGrowth(
        itemsCol="codes", minSupport=min((min_count - 0.5) / n_dois, 1.0)
    ).fit(baskets)
    return model.freqItemsets.filter(
        f"size(items) > 1 AND freq >= {min_count}"
    ).selectExpr(
        "sort_array(items) AS codes",
        "size(items) AS n_codes",
        "freq AS n_publications",
        f"freq / {n_dois} AS support",
    )
