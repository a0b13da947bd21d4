"""The publication graph, represented as six node and edge DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from byline.schemas import PERSON_KEY, PUBLICATION_PROPERTIES

NODE_KEYS = {"category": ["code"], "publication": ["doi"], "person": PERSON_KEY}
EDGE_KEYS = {
    "is_in": ["doi", "code"],
    "is_author": [*PERSON_KEY, "doi"],
    "submitted": [*PERSON_KEY, "doi"],
}


class Person(NamedTuple):
    """A person, keyed by exact given name and surname. Teams have an empty given name."""

    name: str
    last_name: str


def union_graph_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables by column name, tagging rows with their ``kind`` and filling missing columns with null."""
    tagged_dfs = (df.withColumn("kind", lit(kind)) for kind, df in tables.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


@dataclass(frozen=True)
class Graph:
    """Three node tables and three edge tables. Keys are unique within each table."""

    category: DataFrame
    publication: DataFrame
    person: DataFrame
    is_in: DataFrame
    is_author: DataFrame
    submitted: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the six tables, keyed by kind."""
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def elements(self) -> DataFrame:
        """Return one row per node and edge, with nulls in columns that don't apply to its ``kind``."""
        return union_graph_tables(self.tables()).select(
            "kind", "doi", "code", *PERSON_KEY, *PUBLICATION_PROPERTIES
        )

    def without(self, other: Graph) -> Graph:
        """Return the nodes and edges whose keys are not in ``other``, using a left anti join per table."""
        keys = NODE_KEYS | EDGE_KEYS
        other_tables = other.tables()
        return Graph(
            **{
                kind: df.join(other_tables[kind], keys[kind], "left_anti")
                for kind, df in self.tables().items()
            }
        )

    def sizes(self, column: str = "n_rows") -> DataFrame:
        """Return the row count of each table, one row per ``kind``."""
        count_dfs = (
            df.selectExpr(f"'{kind}' AS kind", f"count(*) AS `{column}`")
            for kind, df in self.tables().items()
        )
        return reduce(DataFrame.unionByName, count_dfs)

    def create_views(self, prefix: str = "") -> None:
        """Register each table as a temporary view named ``prefix + kind``."""
        for kind, df in self.tables().items():
            df.createOrReplaceTempView(prefix + kind)
