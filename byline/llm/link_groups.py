"""Connected components for graphs with mostly small or dense components, such as near-duplicate graphs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from byline.llm.batches import add_package_to_worker_path
from byline.operators.components import connected_components
from byline.operators.joins import skew_join
from byline.sources.workspace import materialize, materialize_counted

# A task needs about 100 MB of memory to merge this many edges.
LINKS_PER_TASK = 1_000_000


def label_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``, identified by one of its nodes.

    Edges are repartitioned evenly, and each task finds the components within its partition. Only local components
    that share a node then go through the iterative distributed contraction.
    """
    add_package_to_worker_path()
    edges, n_edges = materialize_counted(edges)
    partitioned = edges.repartition(max(math.ceil(n_edges / edges_per_task), 1))
    local_labels = materialize(
        partitioned.mapInArrow(_find_local_components, "node bigint, a bigint")
    )
    min_labels = materialize(
        local_labels.groupBy("node").agg(
            F.min("a").alias("b"), count("*").alias("n_groups")
        )
    )
    cross_partition_edges = materialize(
        skew_join(
            local_labels, min_labels.filter("n_groups > 1"), "node", where="a != b"
        ).select("a", "b")
    )
    merged = skew_join(
        min_labels,
        connected_components(cross_partition_edges).toDF("b", "component"),
        "b",
        "left",
    )
    return merged.select("node", coalesce("component", "b").alias("component"))


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label each node with the smallest node reachable from it, using union-find with path compression."""
    endpoints = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *(np.stack([batch["a"], batch["b"]]) for batch in batches),
        ]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield pa.record_batch([nodes, nodes[roots]], names=["node", "a"])
