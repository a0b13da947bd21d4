"""Read the input tables of the named queries from a folder of Parquet tables.

Queries that only read the graph also accept a graph store folder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from byline import schemas
from byline.graph import EDGE_KEYS, Graph
from byline.operators.repeats import may_have_duplicates
from byline.sources.store import GRAPH_TABLES, GraphStore
from byline.sources.workspace import run_in_parallel, new_folder

GRAPH_TABLE_NAMES = {
    "category": "graph_categories",
    "publication": "graph_publications",
    "person": "graph_persons",
    "is_in": "graph_is_in",
    "is_author": "graph_is_author",
    "submitted": "graph_submitted",
}
_KINDS = {name: kind for kind, name in GRAPH_TABLE_NAMES.items()}

SCHEMAS = {
    "dump_lines": schemas.DUMP_LINE,
    "raw_records": schemas.RAW_RECORD,
    "handoff_records": schemas.HANDOFF_RECORD,
    "taxonomy_pages": schemas.TAXONOMY_PAGE,
    "taxonomy_entries": schemas.TAXONOMY_ENTRY,
    **{name: GRAPH_TABLES[kind].schema for kind, name in GRAPH_TABLE_NAMES.items()},
}


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of a table in the folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    if name in _KINDS and (store := GraphStore(spark, folder)).exists():
        return store.read(_KINDS[name])
    return _read_parquet(spark, folder, name)


def read_graph(spark: SparkSession, folder: str) -> Graph:
    """Read the current version of the folder's six graph tables."""
    if (store := GraphStore(spark, folder)).exists():
        return store.graph()
    return Graph(
        **{
            kind: _read_parquet(spark, folder, name)
            for kind, name in GRAPH_TABLE_NAMES.items()
        }
    )


def create_working_store(spark: SparkSession, folder: str) -> GraphStore:
    """Create a graph store seeded from the folder's graph tables, without modifying them."""
    return seed_graph_store(GraphStore(spark, new_folder(spark, "graph")), folder)


def seed_graph_store(store: GraphStore, folder: str) -> GraphStore:
    """Register the folder's graph tables as the first version of an empty store.

    Loads only insert missing rows, so they would never remove duplicate edges from an export. Edge tables
    with duplicates are deduplicated into a copy; all other tables are referenced in place.
    """

    def prepare_source_path(kind: str) -> str:
        name = GRAPH_TABLE_NAMES[kind]
        df = _read_parquet(store.spark, folder, name)
        if kind in EDGE_KEYS and may_have_duplicates(df):
            return store.write_folder(kind, df.distinct())
        return table_path(folder, name)

    paths = run_in_parallel(
        store.spark, [partial(prepare_source_path, kind) for kind in GRAPH_TABLE_NAMES]
    )
    store.adopt({kind: [path] for kind, path in zip(GRAPH_TABLE_NAMES, paths)})
    return store


def _read_parquet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
