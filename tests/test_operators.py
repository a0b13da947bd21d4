"""Test joins, row numbering and connected components for correctness and skew handling."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, spark_partition_id

from byline.operators import joins, ranking
from byline.operators.components import connected_components
from byline.operators.repeats import deduplicate_if_needed
from tests.comparing import assert_same_rows, get_executed_plan, collect_sorted
from tests.samples import make_df


def make_skewed_df(spark, n_rows):
    """Build a DataFrame where a third of the rows have key 0 and the rest have unique keys."""
    return spark.range(0, n_rows, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS noise"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, how):
    left = make_df(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, x int"
    )
    right = make_df(
        spark, [("a", 5), ("a", 6), ("c", 7), (None, 8)], "key string, y int"
    )
    assert collect_sorted(joins.skew_join(left, right, "key", how)) == collect_sorted(
        left.join(right, "key", how)
    )


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        joins.skew_join(
            make_df(spark, [], "key int"), make_df(spark, [], "key bigint"), "key"
        )


def test_skew_join_splits_hot_key_when_plain_join_cannot(spark, as_if_large):
    skewed_df = make_skewed_df(spark, 60_000)
    counts_df = skewed_df.groupBy("key").count()
    agg_exprs = expr("sum(count)"), expr("max(noise)")
    assert "skew=true" not in get_executed_plan(
        skewed_df.join(counts_df, "key").agg(*agg_exprs)
    )
    assert "skew=true" in get_executed_plan(
        joins.skew_join(skewed_df, counts_df, "key").agg(*agg_exprs)
    )


def test_tiled_join_distributes_hot_key_across_partitions(spark, as_if_large):
    left = make_skewed_df(spark, 300).select("key", "id")
    right = left.withColumnRenamed("id", "other")
    joined_df = joins.tiled_join(left, right, "key", tile_rows=10)
    assert collect_sorted(joined_df) == collect_sorted(left.join(right, "key"))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_broadcast_hint_respects_row_threshold(spark, as_if_large):
    df = spark.range(10)
    assert "Broadcast" in get_executed_plan(
        df.join(joins.broadcast_if_small(df, joins.MAX_BROADCAST_ROWS), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        df.join(joins.broadcast_if_small(df, joins.MAX_BROADCAST_ROWS + 1), "id")
    )


def test_positions_are_consecutive_across_partitions(spark, as_if_large):
    numbered_df = ranking.with_position(
        spark.range(0, 1000, 1, 5), [desc("id")], "place", start=1
    )
    assert_same_rows(numbered_df, [(value, 1000 - value) for value in range(1000)])
    assert ranking.with_position(spark.range(0), ["id"], "place").count() == 0


def test_skewed_group_is_numbered_across_partitions(spark, as_if_large):
    numbered_df = ranking.with_position_in_group(
        make_skewed_df(spark, 900), ["key"], ["id"], "place"
    )
    assert_same_rows(
        numbered_df.select("id", "place"),
        [(value, 0 if value % 3 else value // 3) for value in range(900)],
    )


@pytest.mark.parametrize("limit", [2, 1500])
def test_top_n_per_group_avoids_shuffling_entire_group(spark, as_if_large, limit):
    top_n_df = ranking.top_n_per_group(
        make_skewed_df(spark, 6000), ["key"], ["id"], limit
    )
    assert_same_rows(
        top_n_df.filter("key = 0").select("place", "id"),
        [(n + 1, 3 * n) for n in range(limit)],
    )
    plan = get_executed_plan(top_n_df)
    assert "Window" not in plan or f"{limit}, Partial" in plan


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, 1000 + n) for n in range(1, 50)]
        + [(-7, -7), (1, 0)]
    )
    labels_df = connected_components(make_df(spark, edges, "a bigint, b bigint"))
    components_df = (
        labels_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    assert_same_rows(components_df, [(0, 300, 301), (1000, 1049, 50), (-7, -7, 1)])


def test_deduplicates_only_when_duplicates_exist(spark):
    df = make_df(spark, [("a", "bc"), ("ab", "c")], "x string, y string")
    assert deduplicate_if_needed(df) is df
    assert collect_sorted(deduplicate_if_needed(df.union(df))) == collect_sorted(df)
