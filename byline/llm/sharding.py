"""Split documents into contiguous shards of nearly equal byte size using global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
)

from byline.llm.expressions import or_empty, unique_column_name
from byline.operators.ranking import with_ascending_id
from byline.sources.files import safe_overwrite_writer
from byline.sources.workspace import materialize


def assign_shards(
    docs: DataFrame, n_shards: int, group_tolerance: float = 0.0
) -> DataFrame:
    """Add each document's ``size``, ``shard`` and ``slot`` (a consecutive zero-based index within the shard).

    The size is the text's UTF-8 length plus one separator byte. Documents are sorted by text hash and then by
    ``doc_id``, which mixes sources and makes duplicate texts adjacent. Shard boundaries fall at multiples of the
    mean shard size, and each document is assigned by its midpoint. A group of duplicates is assigned as a unit,
    unless it exceeds both the largest document and ``group_tolerance`` of a shard, as balance takes priority.
    By default, no shard therefore deviates from the mean by more than the size of the largest document.

    The texts are shuffled only once, by the sort, which spreads even a huge duplicate group across many tasks.

    Null text is treated as empty. Null ids sort first among equal texts, and duplicate rows each get a slot.
    Shards may be empty if there are few documents or one is larger than a shard. Empty input returns no rows.
    All input columns are preserved, except that existing ``size``, ``shard`` and ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    hash_col, row_col, partition_col, run_col = (
        unique_column_name(docs, name)
        for name in ("text_hash", "row_id", "part", "run")
    )
    text = or_empty("text")
    sized = docs.withColumns(
        {hash_col: xxhash64(text), "size": octet_length(text).cast("bigint") + 1}
    )
    numbered = with_ascending_id(sized, [hash_col, "doc_id"], row_col).withColumn(
        partition_col, spark_partition_id()
    )
    ordered = materialize(numbered, "ordered-documents")

    sizes = ordered.select(partition_col, row_col, hash_col, "size").toDF(
        "part", "row_id", "text_hash", "size"
    )
    runs = _partition_shard_runs(
        _colocate_small_groups(
            _assign_shards_by_offset(sizes, n_shards), n_shards, group_tolerance
        )
    ).select(struct("*").alias(run_col))
    run = col(run_col)
    in_run = (col(partition_col) == run.part) & col(row_col).between(
        run.first_row, run.last_row
    )
    assigned = ordered.join(broadcast(runs), in_run)
    slot = run.first_slot + col(row_col) - run.first_row
    return assigned.withColumns({"shard": run.shard, "slot": slot}).drop(
        hash_col, row_col, partition_col, run_col
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet partitioned by shard, without a shuffle."""
    safe_overwrite_writer(
        sharded.sortWithinPartitions("shard", "slot"), path
    ).partitionBy("shard").parquet(path)


def _exclusive_prefix_sum(column: str, window) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(column)


def _shard_at_midpoint(n_shards: int) -> Column:
    return expr(
        f"int((2 * cast(offset AS decimal(20, 0)) + size) * {n_shards} div (2 * total))"
    )


def _assign_shards_by_offset(sizes: DataFrame, n_shards: int) -> DataFrame:
    """Assign each row a shard by its global byte offset: the partition's offset plus the row's offset within it."""
    totals = sizes.groupBy("part").agg(
        F.sum("size").alias("bytes"), F.max("size").alias("largest")
    )
    # There is one row per partition, so these windows and the broadcast stay small at any scale.
    offsets = totals.select(
        "part",
        _exclusive_prefix_sum("bytes", Window.orderBy("part")).alias("part_offset"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
        F.max("largest").over(Window.partitionBy()).alias("largest"),
    )
    offset = col("part_offset") + _exclusive_prefix_sum(
        "size", Window.partitionBy("part").orderBy("row_id")
    )
    with_offsets = sizes.join(broadcast(offsets), "part").withColumn("offset", offset)
    return with_offsets.withColumn("shard", _shard_at_midpoint(n_shards))


def _colocate_small_groups(
    sharded: DataFrame, n_shards: int, tolerance: float
) -> DataFrame:
    """Move small duplicate groups that span a boundary (at most one per boundary) to the shard at their midpoint."""
    split_groups = (
        sharded.groupBy("text_hash", "total", "largest")
        .agg(
            F.min("offset").alias("offset"),
            F.sum("size").alias("size"),
            expr("min(shard) < max(shard) AS is_cut"),
        )
        .filter(
            col("is_cut")
            & (col("size") <= greatest("largest", col("total") / n_shards * tolerance))
        )
        .select("text_hash", _shard_at_midpoint(n_shards).alias("group_shard"))
    )
    return sharded.join(broadcast(split_groups), "text_hash", "left").withColumn(
        "shard", coalesce("group_shard", "shard")
    )


def _partition_shard_runs(sharded: DataFrame) -> DataFrame:
    """Return the row range of each (partition, shard) pair. There are fewer runs than partitions plus shards."""
    runs = sharded.groupBy("part", "shard").agg(
        F.min("row_id").alias("first_row"),
        F.max("row_id").alias("last_row"),
        count("*").alias("n_rows"),
    )
    return runs.withColumn(
        "first_slot",
        _exclusive_prefix_sum("n_rows", Window.partitionBy("shard").orderBy("part")),
    )
