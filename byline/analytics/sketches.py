"""Approximate aggregations that merge bounded-size sketches across tasks instead of shuffling rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
)

from byline.graph import Graph
from byline.operators.joins import skew_join

# 2^15 registers give a standard error of about 0.6% in at most 16 KB.
AUTHOR_SKETCH_BITS = 15
PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
HEAVY_HITTER_THRESHOLD = 0.002
# Per-task sketches are first merged into this many groups, so that no single task has to read them all.
MERGE_GROUPS = 256


def build_author_sketches(graph: Graph) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the authors for each ``code`` and ``year``."""
    years = graph.publication.filter("update_date IS NOT NULL").selectExpr(
        "doi", "year(update_date) AS year"
    )
    authors = graph.is_author.selectExpr("doi", "xxhash64(name, last_name) AS person")
    return (
        skew_join(authors, graph.is_in.join(years, "doi"), "doi")
        .groupBy("code", "year")
        .agg(hll_sketch_agg("person", AUTHOR_SKETCH_BITS).alias("sketch"))
    )


def merge_sketches(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Merge sketches from an incremental load into existing ones. Authors present in both are counted once."""
    return (
        existing_df.unionByName(new_df)
        .groupBy("code", "year")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per code for each year and for the period ``all``, using only the sketches."""
    periods = "explode(array(format_string('%04d', year), 'all')) AS period"
    return (
        sketches.selectExpr("code", periods, "sketch")
        .groupBy("code", "period")
        .agg(expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_authors"))
    )


def page_quantiles(graph: Graph, percentiles: Sequence[int] = PERCENTILES) -> DataFrame:
    """Compute approximate page count percentiles per code."""
    pages = graph.is_in.join(graph.publication.filter("n_pages IS NOT NULL"), "doi")
    quantiles = percentile_approx(
        "n_pages", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        pages.groupBy("code")
        .agg(
            count("*").alias("n_values"),
            quantiles.alias("n_pages"),
            lit(list(percentiles)).alias("percentile"),
        )
        .selectExpr("code", "n_values", "inline(arrays_zip(percentile, n_pages))")
        .select("code", "percentile", "n_values", "n_pages")
    )


def frequent_surnames(
    is_author: DataFrame, threshold: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find heavy-hitter surnames in a single pass.

    The result includes every surname whose fraction of authorships is at least ``threshold``, and none
    below half of it. The frequent-items sketch is sized for an error of less than a quarter of
    ``threshold``, and the cutoff is midway between the two bounds.
    """
    n_counters = math.ceil(40 / threshold)
    top_k = math.ceil(2 / threshold)
    partial_sketches = is_author.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(last_name, {n_counters}) AS sketch"),
        expr("count(*) AS n"),
    )
    surnames_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {top_k}) AS surnames"
    # Group by a constant: on an empty table, a global aggregation would try to combine zero sketches and fail.
    estimates = partial_sketches.groupBy(lit("all")).agg(
        expr(surnames_expr), expr("sum(n) AS total")
    )
    return (
        estimates.selectExpr("inline(surnames) AS (last_name, n_authorships)", "total")
        .filter(col("n_authorships") >= col("total") * (0.75 * threshold))
        .drop("total")
    )
