"""Graph exports: a single category's subgraph, and CSV files for a graph database's bulk importer."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from byline.graph import NODE_KEYS, Graph
from byline.operators.joins import skew_join
from byline.operators.ranking import with_unique_id
from byline.schemas import PERSON_KEY
from byline.sources.files import safe_overwrite_writer
from byline.sources.store import GRAPH_TABLES, GraphStore
from byline.sources.workspace import run_in_parallel, materialize, temporary_workspace


class EdgeType(NamedTuple):
    """The node types of an edge's two endpoints."""

    start: str
    end: str


EDGE_TYPES = {
    "is_in": EdgeType("publication", "category"),
    "is_author": EdgeType("person", "publication"),
    "submitted": EdgeType("person", "publication"),
}

# Standard CSV that preserves leading and trailing whitespace, quotes and line breaks in values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_category(graph: Graph, code: str, target: GraphStore) -> None:
    """Export a category's publications, their edges and adjacent nodes as a subgraph with no dangling edges."""
    spark = target.spark
    with temporary_workspace(spark):
        category_edges = graph.is_in.filter(col("code") == code)
        publication = materialize(
            graph.publication.join(category_edges, "doi", "left_semi")
        )

        def filter_edges(
            nodes: DataFrame, key_cols: Sequence[str], edges: DataFrame
        ) -> DataFrame:
            publication_edges = skew_join(edges, publication, "doi", "left_semi")
            return materialize(
                skew_join(publication_edges, nodes, key_cols, "left_semi")
            )

        is_in, is_author, submitted = run_in_parallel(
            spark,
            [
                partial(filter_edges, graph.category, ["code"], graph.is_in),
                partial(filter_edges, graph.person, PERSON_KEY, graph.is_author),
                partial(filter_edges, graph.person, PERSON_KEY, graph.submitted),
            ],
        )
        category = graph.category.join(
            is_in.select("code").distinct(), "code", "left_semi"
        )
        person = is_author.unionByName(submitted).select(PERSON_KEY).distinct()
        target.replace(
            target.head(),
            Graph(category, publication, person, is_in, is_author, submitted).tables(),
        )


def export_bulk_files(graph: Graph, export_dir: str) -> None:
    """Write ``nodes/<type>`` with numeric IDs and ``edges/<type>`` as ID pairs, all as CSV with headers.

    Dangling edges are quarantined in ``set_aside/<type>`` with their keys.
    """
    spark = graph.category.sparkSession
    tables = graph.tables()

    def write_csv(df: DataFrame, name: str) -> None:
        safe_overwrite_writer(df, f"{export_dir}/{name}").options(**_CSV_OPTIONS).csv(
            f"{export_dir}/{name}"
        )

    def assign_node_ids(type_index: int, node_type: str) -> DataFrame:
        numbered = with_unique_id(tables[node_type], NODE_KEYS[node_type], "row_id")
        node_id = f"row_id * {len(NODE_KEYS)} + {type_index} AS node_id"
        return materialize(numbered.selectExpr(node_id, *tables[node_type].columns))

    def write_edges(edge_type: str) -> None:
        edges = tables[edge_type]
        for side, node_type in EDGE_TYPES[edge_type]._asdict().items():
            keys = NODE_KEYS[node_type]
            edges = skew_join(
                edges,
                nodes[node_type].selectExpr(*keys, f"node_id AS {side}_id"),
                keys,
                "left",
            )
        edges = materialize(edges)
        write_csv(edges.select("start_id", "end_id").dropna(), f"edges/{edge_type}")
        write_csv(
            edges.filter("start_id IS NULL OR end_id IS NULL"), f"set_aside/{edge_type}"
        )

    with temporary_workspace(spark):
        nodes = dict(
            zip(
                NODE_KEYS,
                run_in_parallel(
                    spark,
                    [partial(assign_node_ids, *item) for item in enumerate(NODE_KEYS)],
                ),
            )
        )
        node_writes = [
            partial(write_csv, df, f"nodes/{node_type}")
            for node_type, df in nodes.items()
        ]
        run_in_parallel(
            spark,
            node_writes + [partial(write_edges, edge_type) for edge_type in EDGE_TYPES],
        )


def read_bulk_edges(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read all exported edges and resolve their endpoint keys from the node files, as an importer would."""

    def read_csv(name: str, schema: str, multi_line: bool) -> DataFrame:
        return (
            spark.read.schema(schema)
            .options(**_CSV_OPTIONS)
            .csv(f"{export_dir}/{name}", multiLine=multi_line)
        )

    def resolve_edges(edge_type: str) -> DataFrame:
        edges = read_csv(
            f"edges/{edge_type}", "start_id bigint, end_id bigint", multi_line=False
        )
        for side, node_type in EDGE_TYPES[edge_type]._asdict().items():
            nodes = read_csv(
                f"nodes/{node_type}",
                f"node_id bigint, {GRAPH_TABLES[node_type].schema}",
                multi_line=True,
            )
            # Keys are never null, so a key that reads as null was the empty string.
            key_exprs = (
                f"coalesce({column}, '') AS {column}" for column in NODE_KEYS[node_type]
            )
            edges = skew_join(
                edges,
                nodes.selectExpr(f"node_id AS {side}_id", *key_exprs),
                f"{side}_id",
            )
        return edges.withColumn("edge_type", lit(edge_type.upper()))

    all_edges = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(resolve_edges, EDGE_TYPES),
    )
    return all_edges.select(
        "edge_type", "doi", "code", *PERSON_KEY, "start_id", "end_id"
    )
