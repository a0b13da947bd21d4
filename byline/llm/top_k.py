"""Exact top-k inner product search using exhaustive term-at-a-time scoring."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from byline.llm.batches import add_package_to_worker_path, concat_ranges
from byline.operators.joins import shuffle_partitions
from byline.operators.ranking import top_n_per_group
from byline.sources.workspace import materialize_counted

# Rows per task from each input, sized so that a shard's score array fits in the CPU cache.
BLOCK_ROWS = 8192

_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)

Postings = dict[int, tuple[np.ndarray | slice, np.ndarray]]


def quantized(vector: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Return null unless all components are finite."""
    all_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``weights`` array indexed by term. Vectors are hash-partitioned
    into shards and queries into blocks of about ``block_rows`` rows, so neither side is broadcast. Each task
    builds an inverted index for one shard, scores one block against it and emits ``k`` rows per query.

    Self-matches are excluded, ties go to the smaller id, and zero or negative scores are ranked normally.
    Rows with a null id, array or weight are dropped. Shorter or empty arrays are treated as zero-padded.
    Duplicate ids are deduplicated, keeping the highest score. Scores are exact within 64 bits and wrap on
    overflow. Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be positive")
    add_package_to_worker_path()
    (queries, n_queries), (vectors, n_vectors) = _materialize_valid_vectors(
        queries
    ), _materialize_valid_vectors(vectors)
    n_buckets = {
        "block": max(math.ceil(n_queries / block_rows), 1),
        "shard": max(math.ceil(n_vectors / block_rows), 1),
    }

    def group_by_tile(df: DataFrame, hash_col: str, replica_col: str):
        bucketed = df.withColumn(
            hash_col,
            pmod(xxhash64("vec_id", "weights"), lit(n_buckets[hash_col])).cast("int"),
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_buckets[replica_col] - 1)))
        )
        # Fix the partition count, since tiles are small in bytes but expensive to score.
        return replicated.repartition(shuffle_partitions(df), *n_buckets).groupBy(
            *n_buckets
        )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    cogrouped = group_by_tile(queries, "block", "shard").cogroup(
        group_by_tile(vectors, "shard", "block")
    )
    matches = cogrouped.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    top_matches = top_n_per_group(
        deduplicated, ["query_id"], [desc("score"), "vec_id"], k
    )
    return top_matches.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _materialize_valid_vectors(df: DataFrame) -> tuple[DataFrame, int]:
    typed = df.select(
        col("vec_id").cast("bigint"), col("weights").cast("array<bigint>")
    )
    return materialize_counted(
        typed.filter(
            "vec_id IS NOT NULL AND forall(weights, weight -> weight IS NOT NULL)"
        )
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not block.num_rows or not shard.num_rows:
        return _MATCH_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    ids, first_rows = np.unique(shard["vec_id"].to_numpy(), return_index=True)
    postings = _build_inverted_index(shard["weights"].combine_chunks())
    matches = []
    for query_id, query in zip(block["vec_id"].to_pylist(), block["weights"]):
        weights = query.values.to_numpy()
        scores = np.zeros(shard.num_rows, np.int64)
        for term in postings.keys() & np.flatnonzero(weights).tolist():
            rows, values = postings[term]
            scores[rows] += weights[term] * values
        if len(ids) < shard.num_rows:
            scores = np.maximum.reduceat(scores, first_rows)
        candidates = np.flatnonzero(ids != query_id)
        top_indices = candidates[_top_k_indices(scores[candidates], k)]
        matches.append(
            np.stack(
                [
                    np.full(len(top_indices), query_id),
                    ids[top_indices],
                    scores[top_indices],
                ]
            )
        )
    return pa.table(list(np.concatenate(matches, axis=1)), schema=_MATCH_SCHEMA)


def _build_inverted_index(vectors: pa.ListArray) -> Postings:
    """Map each term to its row indices and weights. Terms in most rows are stored densely for faster accumulation."""
    lengths = pc.list_value_length(vectors).to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    terms = concat_ranges(np.zeros_like(lengths), lengths)
    weights = vectors.flatten().to_numpy()
    entries = np.flatnonzero(weights)
    entries = entries[np.argsort(terms[entries], kind="stable")]
    unique_terms, term_starts = np.unique(terms[entries], return_index=True)
    postings: Postings = {}
    for term, term_entries in zip(
        unique_terms.tolist(), np.split(entries, term_starts[1:])
    ):
        if 2 * len(term_entries) > len(vectors):
            dense_weights = np.zeros(len(vectors), np.int64)
            dense_weights[rows[term_entries]] = weights[term_entries]
            postings[term] = (slice(None), dense_weights)
        else:
            postings[term] = (rows[term_entries], weights[term_entries])
    return postings


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores using a partial sort. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
    )[:k]
