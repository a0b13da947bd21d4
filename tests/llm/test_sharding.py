"""Test shard assignment against a cumulative-sum reference implementation."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import xxhash64

from byline.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_same_rows, get_executed_plan, collect_sorted
from tests.llm.corpus import EDGE_CASE_DOCS, documents, prose


def shard_sizes(rows):
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        sizes[row.shard] += row["size"]
        slots[row.shard].append(row.slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_shard_boundaries_match_global_cumulative_sum(spark, as_if_large):
    docs = documents(spark, [(i, prose(i, 5 + i % 50)) for i in range(400)])
    sorted_rows = docs.orderBy(xxhash64("text"), "doc_id").collect()
    total_bytes = sum(len(row.text.encode()) + 1 for row in sorted_rows)
    expected = []
    offset = 0
    rows_per_shard = Counter()
    for row in sorted_rows:
        size = len(row.text.encode()) + 1
        shard = (2 * offset + size) * 5 // (2 * total_bytes)
        expected.append((row.doc_id, size, shard, rows_per_shard[shard]))
        offset += size
        rows_per_shard[shard] += 1
    sharded_df = assign_shards(docs, 5)
    assert_same_rows(sharded_df.select("doc_id", "size", "shard", "slot"), expected)
    assert "Python" not in get_executed_plan(sharded_df)


def test_splits_large_duplicate_group_to_balance_shards(spark, as_if_large):
    docs = documents(spark, [(i, prose(i if i % 3 else 0, 20)) for i in range(1200)])
    sizes = shard_sizes(assign_shards(docs, 8).collect())
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) < 1.03 * min(
        sizes.values()
    )


def test_colocates_small_duplicate_groups(spark, as_if_large):
    docs = documents(spark, [(i, prose(i // 7, 20)) for i in range(700)])
    rows = assign_shards(docs, 8, group_tolerance=0.2).collect()
    assert (
        len(shard_sizes(rows)) == 8
        and len({(row.text, row.shard) for row in rows}) == 100
    )


def test_write_shards_handles_edge_case_rows_and_column_name_collisions(
    spark, tmp_path
):
    sharded_df = assign_shards(
        documents(spark, EDGE_CASE_DOCS, ["part", "row_id", "run", "shard", "size"]), 4
    )
    write_shards(sharded_df, str(tmp_path))
    written_df = spark.read.parquet(str(tmp_path))
    expected = [
        (doc_id, text, len((text or "").encode()) + 1, "mine")
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows(written_df.select("doc_id", "text", "size", "part"), expected)
    assert set(shard_sizes(written_df.collect())) <= set(range(4))


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert collect_sorted(assign_shards(documents(spark, []), 8)) == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)
