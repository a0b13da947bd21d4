"""Row numbering and ranking without sending a whole table, or a whole group, to one task.

Every ``order_by`` must define a total order (no ties), so that numbering is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, row_number

from byline.operators.joins import skew_join
from byline.sources.workspace import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33


def with_unique_id(
    df: DataFrame, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a unique ID to rows that are unique on ``key_cols``. Materialize the result before reusing it."""
    return (
        df.repartition(*key_cols)
        .sortWithinPartitions(*key_cols)
        .withColumn(output_col, monotonically_increasing_id())
    )


def with_ascending_id(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a unique ID that increases with ``order_by``, with gaps. Materialize the result before reusing it."""
    return df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())


def with_position(
    df: DataFrame, order_by: Order, output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers using a distributed sort and cumulative partition offsets."""
    sorted_df = materialize(with_ascending_id(df, order_by, "_id"), "ordered")
    partition_expr = f"int(shiftright(_id, {_ROW_BITS}))"
    sizes = dict(sorted_df.groupBy(expr(partition_expr)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
    )
    return sorted_df.withColumn(
        output_col, expr(f"{offset_expr} + _id % {2**_ROW_BITS}")
    ).drop("_id")


def with_position_in_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Number the rows of each group, which may span any number of tasks. Group keys must not be null."""
    numbered = with_position(df, [*group_cols, *order_by], output_col)
    group_offsets = numbered.groupBy(*group_cols).agg(F.min(output_col).alias("_first"))
    position = col(output_col) - col("_first") + start
    return (
        skew_join(numbered, group_offsets, group_cols)
        .withColumn(output_col, position)
        .drop("_first")
    )


def top_n(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based rank in ``place``. Each task emits at most ``limit`` rows."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(rank.alias("place"), "*")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with a 1-based rank in ``place``.

    Below the window group limit threshold, Spark trims each group to ``limit`` rows per task before the
    shuffle, so a skewed group stays small. For larger limits, groups are ranked with a distributed sort.
    """
    if limit < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "place",
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    else:
        ranked = with_position_in_group(df, group_cols, order_by, "place", start=1)
    return ranked.filter(col("place") <= limit).withColumn(
        "place", col("place").cast("int")
    )
