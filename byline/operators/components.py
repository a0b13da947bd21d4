"""Connected components by iterative graph contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from byline.operators.joins import skew_join
from byline.sources.workspace import materialize, materialize_counted


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the numeric edges ``(a, b)`` with a ``component``, identified by one of its nodes.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours. This shrinks the
    graph by a constant factor, so even a long chain converges quickly and later iterations are cheap.
    """
    mappings = []
    n_edges = None
    while n_edges != 0:
        endpoints = edges.selectExpr(
            "explode(array(a, b)) AS node",
            "if(xxhash64(a) < xxhash64(b), a, b) AS lower_end",
        )
        mapping = materialize(
            endpoints.groupBy("node").agg(
                expr("min_by(lower_end, xxhash64(lower_end)) AS component")
            )
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = skew_join(
                edges, mapping.toDF(endpoint, f"new_{endpoint}"), endpoint
            )
        contracted = edges.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges, n_edges = materialize_counted(contracted.filter("a != b").distinct())

    labels = mappings.pop()
    for previous_mapping in reversed(mappings):
        labels = skew_join(
            previous_mapping, labels.toDF("component", "later"), "component", "left"
        ).selectExpr("node", "coalesce(later, component) AS component")
    return labels
