"""Skew-resistant joins that stay parallel when one key holds a large share of the rows.

A side is broadcast only after its size has been checked, by Spark or by a count, and is shuffled otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, broadcast, col, expr, lit, xxhash64

from byline.sources.workspace import materialize

# Target number of rows per side in one tile of a many-to-many join.
TILE_ROWS = 256
# Row limit for broadcasting a table of a few numeric columns (several megabytes).
MAX_BROADCAST_ROWS = 500_000
# Maximum number of key hashes to broadcast (tens of megabytes).
BROADCAST_KEYS = 2_000_000


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it to ``repartition`` prevents AQE coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Join ``left`` to ``right`` so that hot keys in ``left`` can be split across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if no other operator reuses either of
    the join's shuffles. Usually an adjacent aggregate or join on the same key does. Adding a hash of the
    key to the join condition gives the join a partitioning that no other operator shares.
    The hash also sorts faster than DOIs, which have a common prefix.

    ``how`` must be an inner join or any type of left join. ``where`` is an additional SQL join condition.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(
            f"the columns {keys} must have the same types on both sides to hash alike"
        )
    aliases = {key: f"_right_{key}" for key in keys}
    hash_condition = f"hash({', '.join(keys)}) = hash({', '.join(aliases.values())})"
    conditions = [
        hash_condition,
        *(f"{key} = {alias}" for key, alias in aliases.items()),
        f"({where})",
    ]
    return left.join(
        right.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow ``df`` if ``max_rows``, an upper bound on its row count, is small enough.

    Without the hint, Spark would learn its size only after shuffling the other side as well.
    """
    return broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df


def prefilter_by_key_hash(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str], max_keys: int
) -> DataFrame:
    """Keep the rows of ``df`` whose key may occur in ``keys_df``, which has at most ``max_keys`` rows.

    The key hashes are broadcast, so filtering a large stored table by a batch takes a scan and no shuffle. If
    there are too many to broadcast, all rows are returned and the downstream join or aggregate filters them.
    """
    if max_keys > BROADCAST_KEYS:
        return df
    hashes = keys_df.select(xxhash64(*key_cols).alias("_wanted"))
    return df.join(
        broadcast(hashes), xxhash64(*key_cols) == col("_wanted"), "left_semi"
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str], max_keys: int
) -> DataFrame:
    """Keep exactly the rows whose key is in ``keys_df`` (at most ``max_keys`` rows). Either side may be skewed."""
    return skew_join(
        prefilter_by_key_hash(df, keys_df, key_cols, max_keys),
        keys_df.select(*key_cols).distinct(),
        key_cols,
        "left_semi",
    )


def union_with_new_flag(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union and deduplicate both inputs, setting ``is_new`` on rows that are not in ``stored``."""
    combined = stored.withColumn("is_new", lit(False)).union(
        incoming.select(*stored.columns, lit(True))
    )
    return combined.groupBy(stored.columns).agg(bool_and("is_new").alias("is_new"))


def find_new_rows(incoming: DataFrame, stored: DataFrame, max_rows: int) -> DataFrame:
    """Return the distinct rows of ``incoming`` (at most ``max_rows`` rows) not in ``stored``, in one shuffle."""
    candidates = prefilter_by_key_hash(stored, incoming, stored.columns, max_rows)
    return union_with_new_flag(candidates, incoming).filter("is_new").drop("is_new")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a salted many-to-many join that spreads the matches of a hot key across tasks.

    On each side, a key's rows are salted into buckets of about ``tile_rows`` rows. Each pair of buckets
    (a tile) gets its own join key. Apart from ``key``, the sides must not share column names.
    """
    tagged_keys = left.selectExpr(key, "1 AS on_left").unionByName(
        right.selectExpr(key, "0 AS on_left")
    )
    # Few keys need more than one tile, so this table is usually small enough for Spark to broadcast.
    bucket_counts = materialize(
        tagged_keys.groupBy(key)
        .agg(
            expr(f"greatest(ceil(sum(on_left) / {tile_rows}), 1) AS _n_left"),
            expr(f"greatest(ceil(sum(1 - on_left) / {tile_rows}), 1) AS _n_right"),
        )
        .filter("_n_left > 1 OR _n_right > 1")
    )
    join_keys = [key, "_left", "_right"]
    # Fix the partition count, since partitions sized by the small input would each produce a huge output.
    n_partitions = shuffle_partitions(left)

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            skew_join(df, bucket_counts, key, "left")
            .fillna({"_n_left": 1, "_n_right": 1})
            .selectExpr(
                *df.columns,
                f"pmod(xxhash64({', '.join(df.columns)}), _n_{side}) AS _{side}",
                f"explode(sequence(0L, _n_{other_side} - 1)) AS _{other_side}",
            )
            .repartition(n_partitions, *join_keys)
        )

    return (
        salt_and_replicate(left, "left", "right")
        .join(salt_and_replicate(right, "right", "left"), join_keys)
        .drop("_left", "_right")
    )
