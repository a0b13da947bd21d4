"""Helpers for comparing DataFrames with expected rows or with a DuckDB query over the same tables."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame

from byline.graph import Graph
from byline.sources.tables import SCHEMAS, table_path

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
}


def connect(folder: str):
    """Open a DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(folder, name)}'"
        )
    return connection


def run_sql(folder: str, sql: str) -> list[tuple]:
    return connect(folder).sql(sql).fetchall()


def plain(value):
    """Convert Spark or DuckDB rows, structs and lists to nested tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of a DataFrame as sorted tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(
        map(plain, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, including duplicates, comparing floats to nine significant digits."""
    actual = (
        collect_sorted(actual) if isinstance(actual, DataFrame) else sort_rows(actual)
    )
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_graph(graph: Graph, expected: dict) -> None:
    for kind, table in graph.tables().items():
        assert collect_sorted(table) == sort_rows(
            expected.get(kind, [])
        ), f"{kind} holds {collect_sorted(table)}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, scalar types and rows as the DuckDB query result."""
    connection = connect(folder)
    expected = connection.sql(sql)
    assert df.columns == list(
        expected.columns
    ), f"got {df.columns}, expected {expected.columns}"
    for (column, spark_type), sql_type in zip(df.dtypes, map(str, expected.types)):
        assert (
            _DUCKDB_TYPES.get(spark_type, sql_type) == sql_type
        ), f"{column} is {spark_type}, expected {sql_type}"
    assert_same_rows(df, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-300)
    return got == wanted
