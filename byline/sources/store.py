"""Groups of Parquet tables with atomic multi-table commits.

A commit writes its rows to new folders and then publishes a small manifest that lists each table's
folders. Readers use the latest manifest, so an interrupted job leaves no partial writes visible, and
a load writes only what it changes. Nothing is ever overwritten.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from types import MappingProxyType
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by, struct

from byline import schemas
from byline.graph import EDGE_KEYS, NODE_KEYS, Graph
from byline.operators.joins import prefilter_by_key_hash
from byline.sources.files import FileSystem
from byline.sources.workspace import run_in_parallel

# The number of folders merged at each level of tiered compaction. Both the rewrites per row and the folders per
# table therefore grow only logarithmically with the number of commits.
FAN_IN = 8


class Table(NamedTuple):
    """A table definition. With a ``key``, rows are upserted; without one, the table is append-only.

    Compaction sorts the rows by ``order``, so that a filter on those columns can skip most of the table.
    """

    schema: str
    key: Sequence[str] = ()
    order: Sequence[str] = ()


@dataclass(frozen=True)
class Commit:
    """The manifest of one version: each table's ``folders``, oldest first, and each input's ``progress``.

    ``appends`` counts the commits that have appended to a table since its last full rewrite.
    """

    version: int = 0
    folders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    progress: Mapping[str, Any] = field(default_factory=dict)
    appends: Mapping[str, int] = field(default_factory=dict)

    def apart_from(self, other: Commit) -> Commit:
        """Return this version restricted to the folders that ``other`` does not reference."""
        exclusive_folders = {
            name: [path for path in paths if path not in other.folders.get(name, [])]
            for name, paths in self.folders.items()
        }
        return Commit(self.version, exclusive_folders)


class Changes(NamedTuple):
    """The ``rows`` to write per table, the input ``progress``, and the tables to replace in full (``whole``)."""

    rows: Mapping[str, DataFrame]
    progress: Mapping[str, Any] = MappingProxyType({})
    whole: Collection[str] = ()


class TableStore:
    """Versioned tables under ``path``, with optimistic concurrency: a write fails if its base commit is stale."""

    def __init__(
        self, spark: SparkSession, path: str, tables: Mapping[str, Table]
    ) -> None:
        self.spark = spark
        self.tables = tables
        self._files = FileSystem(spark, path)
        self.path = self._files.qualified(path)
        self._written: set[str] = set()

    def head(self) -> Commit:
        """Return the latest commit, or version 0 if there is none yet."""
        manifest_path = self._files.last_match(f"{self.path}/commits/*.json")
        if manifest_path is None:
            return Commit()
        manifest = json.loads(self._files.read_text(manifest_path))
        folders = {
            name: list(map(self._absolute, paths))
            for name, paths in manifest["folders"].items()
        }
        return Commit(
            manifest["version"],
            folders,
            manifest["progress"],
            manifest.get("appends", {}),
        )

    def exists(self) -> bool:
        """Return whether the store has any commits."""
        return self.head().version > 0

    def read(self, name: str, commit: Commit | None = None) -> DataFrame:
        """Read a table as of ``commit``, which defaults to the latest."""
        return self._overlay(
            name, self._scan(name, (commit or self.head()).folders.get(name, []))
        )

    def look_up(
        self, name: str, commit: Commit, keys_df: DataFrame, max_keys: int
    ) -> DataFrame:
        """Like :meth:`read`, but may omit rows whose key is not in ``keys_df``, which has at most ``max_keys`` rows.

        This avoids shuffling a whole table against its updates just to look up the keys of one batch.
        """
        parts = self._scan(name, commit.folders.get(name, []))
        return self._newest(
            name,
            [
                prefilter_by_key_hash(part, keys_df, self.tables[name].key, max_keys)
                for part in parts
            ],
        )

    def adopt(self, folders: Mapping[str, Sequence[str]]) -> None:
        """Initialize a new store from existing Parquet folders, which are never copied or modified."""
        qualified_folders = {
            name: [FileSystem(self.spark, path).qualified(path) for path in paths]
            for name, paths in folders.items()
        }
        self._publish(Commit(1, qualified_folders))

    def append(self, base: Commit, changes: Changes) -> None:
        """Append to, upsert into or fully replace the changed tables, and record the progress in the same commit."""
        append_counts = {
            name: 0 if name in changes.whole else base.appends.get(name, 0) + 1
            for name in changes.rows
        }

        def write_table(name: str, df: DataFrame) -> list[str]:
            if name in changes.whole:
                return [self.write_folder(name, df)]
            return self._extend(
                name, base.folders.get(name, []), df, append_counts[name]
            )

        folders = {**base.folders, **self._for_each_table(changes.rows, write_table)}
        progress = {**base.progress, **changes.progress}
        self._publish(
            Commit(
                base.version + 1, folders, progress, {**base.appends, **append_counts}
            )
        )

    def replace(
        self,
        base: Commit,
        contents: Mapping[str, DataFrame],
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Fully replace the tables in ``contents``, and replace all of the store's progress with ``progress``."""
        reset_base = Commit(base.version, base.folders, progress or {}, base.appends)
        self.append(reset_base, Changes(contents, whole=contents.keys()))

    def compact(self) -> None:
        """Rewrite each table as one sorted folder that supersedes all of its older folders."""
        head = self.head()

        def read_sorted(name: str) -> DataFrame:
            df = self.read(name, head)
            sort_cols = self.tables[name].order
            return df.orderBy(*sort_cols) if sort_cols else df

        self.replace(
            head, {name: read_sorted(name) for name in head.folders}, head.progress
        )

    def unused_folders(self) -> list[str]:
        """List folders unreferenced by the latest commit. They can be deleted once no job or older reader is active."""
        referenced = {path for paths in self.head().folders.values() for path in paths}
        all_folders = (
            entry.path
            for name in self.tables
            for entry in self._files.glob(f"{self.path}/{name}/*")
        )
        return [path for path in all_folders if path not in referenced]

    def free_space(self) -> list[str]:
        """Delete the unused folders that this instance wrote, and return those of other runs without deleting them.

        Another job may be about to commit such a folder, or a live table may still need it for incremental updates.
        """
        unused = self.unused_folders()
        for path in self._written.intersection(unused):
            self._files.remove_own_folder(path)
        return [path for path in unused if path not in self._written]

    def write_folder(self, name: str, df: DataFrame) -> str:
        """Write rows of a table to a new folder, which is invisible to readers until a commit references it."""
        path = f"{self.path}/{name}/{uuid.uuid4().hex}"
        self._written.add(path)
        df.write.parquet(path)
        return path

    def _for_each_table(
        self,
        tables: Mapping[str, DataFrame],
        write: Callable[[str, DataFrame], list[str]],
    ) -> dict[str, list[str]]:
        return dict(
            zip(
                tables,
                run_in_parallel(
                    self.spark, [partial(write, *item) for item in tables.items()]
                ),
            )
        )

    def _extend(
        self, name: str, folders: Sequence[str], df: DataFrame, n_appends: int
    ) -> list[str]:
        """Append ``df`` as a new folder, merging in the trailing folders whenever a tier reaches :data:`FAN_IN`."""
        n_retained = len(folders)
        while n_appends % FAN_IN == 0:
            n_retained = n_retained - (FAN_IN - 1)
            n_appends = n_appends // FAN_IN
        if n_retained < len(folders):
            parts = self._scan(name, folders[n_retained:])
            df = self._newest(name, [*parts, df.select(parts[0].columns)])
        return [*folders[:n_retained], self.write_folder(name, df)]

    def _scan(self, name: str, folders: Sequence[str]) -> list[DataFrame]:
        schema, key, _ = self.tables[name]
        if not folders:
            return [self.spark.createDataFrame([], schema).limit(0)]
        path_groups = [[path] for path in folders] if key else [folders]
        return [self.spark.read.schema(schema).parquet(*paths) for paths in path_groups]

    def _overlay(self, name: str, parts: Sequence[DataFrame]) -> DataFrame:
        """Merge a table's parts, given oldest first. The large base part is only anti-joined, not aggregated."""
        key = list(self.tables[name].key)
        base_df, *deltas = parts
        if not key or not deltas:
            return self._newest(name, parts)
        updates_df = self._newest(name, deltas)
        return (
            base_df.join(updates_df, key, "left_anti")
            .select(base_df.columns)
            .unionByName(updates_df)
        )

    def _newest(self, name: str, parts: Sequence[DataFrame]) -> DataFrame:
        """Union the parts, given oldest first, keeping only the latest row per key if the table has a key."""
        key = self.tables[name].key
        if not key or len(parts) == 1:
            return reduce(DataFrame.unionByName, parts)
        numbered_parts = (
            part.withColumn("part_no", lit(part_no))
            for part_no, part in enumerate(parts)
        )
        latest_row = max_by(struct(*parts[0].columns), "part_no")
        return (
            reduce(DataFrame.unionByName, numbered_parts)
            .groupBy(*key)
            .agg(latest_row.alias("row"))
            .select("row.*")
        )

    def _publish(self, commit: Commit) -> None:
        # Use relative paths for folders inside the store, so that it can be copied or moved as a whole.
        folders = {
            name: list(map(self._relative, paths))
            for name, paths in commit.folders.items()
        }
        temp_path = f"{self.path}/drafts/{uuid.uuid4().hex}.json"
        self._files.write_text(
            temp_path, json.dumps({**asdict(commit), "folders": folders}, indent=1)
        )
        self._files.move(temp_path, f"{self.path}/commits/{commit.version:010d}.json")

    def _relative(self, path: str) -> str:
        return (
            f".{path.removeprefix(self.path)}"
            if path.startswith(f"{self.path}/")
            else path
        )

    def _absolute(self, path: str) -> str:
        return self.path + path.removeprefix(".") if path.startswith("./") else path


GRAPH_TABLES = {
    "category": Table(schemas.CATEGORY, key=["code"]),
    "publication": Table(schemas.PUBLICATION, key=["doi"], order=["doi"]),
    "person": Table(schemas.PERSON, order=schemas.PERSON_ORDER),
    "is_in": Table(schemas.CATEGORY_EDGE, order=["code", "doi"]),
    "is_author": Table(schemas.PERSON_EDGE, order=[*schemas.PERSON_ORDER, "doi"]),
    "submitted": Table(schemas.PERSON_EDGE, order=[*schemas.PERSON_ORDER, "doi"]),
}
# Stored alongside the graph: each scheduled run's changes, and the mapping from merged nodes to their survivors.
CHANGE_LOG, REDIRECTS = "change_log", "redirects"
_AUXILIARY_TABLES = {
    CHANGE_LOG: Table(schemas.CHANGE),
    REDIRECTS: Table(schemas.REDIRECT),
}


class GraphStore(TableStore):
    """The table store for the graph. A path with no commits reads as an empty graph."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, GRAPH_TABLES | _AUXILIARY_TABLES)

    def graph(self, commit: Commit | None = None, **overrides: DataFrame) -> Graph:
        """Return a snapshot of the six tables, isolated from later loads. Tables in ``overrides`` are used as given."""
        commit = commit or self.head()
        return Graph(
            **overrides,
            **{
                name: self.read(name, commit)
                for name in GRAPH_TABLES
                if name not in overrides
            },
        )

    def diverging(self, base: Commit) -> tuple[Graph, Graph]:
        """Return the latest graph and the graph at ``base``, pruning rows that cannot affect :meth:`Graph.without`.

        Persons and edges are never stored twice, so folders shared by both versions cancel out. A category or
        publication written after ``base`` may replace an older row, so it is looked up in all folders.
        """
        head = self.head()
        delta = head.apart_from(base)
        shared = head.apart_from(delta)
        delta_graph = self.graph(delta)
        before = self.graph(
            base.apart_from(head),
            category=self.read("category", base),
            publication=self.look_up(
                "publication",
                base,
                delta_graph.publication,
                delta_graph.publication.count(),
            ),
        )
        after = delta_graph.tables()
        for kind, key in (NODE_KEYS | EDGE_KEYS).items():
            # A key containing a null never matches, even itself. Parquet statistics let Spark skip files without nulls.
            for part in self._scan(kind, shared.folders.get(kind, [])):
                after[kind] = after[kind].unionByName(
                    part.filter(" OR ".join(f"{column} IS NULL" for column in key))
                )
        return Graph(**after), before

    def growth(self, base: Commit, commit: Commit, max_records: int) -> DataFrame:
        """Return the net ``n_rows`` added per ``kind`` by appending a load of up to ``max_records`` to ``base``.

        A table with no folders in ``base`` is counted in full. For the others only the appended folders are
        read, plus the stored DOIs, since a publication may have replaced an older row.
        """
        delta_graph = self.graph(commit.apart_from(base))
        row_counts = delta_graph.sizes()
        dois = delta_graph.publication.select("doi")
        if not base.folders.get("publication"):
            return row_counts
        parts = enumerate(self._scan("publication", base.folders["publication"]))
        base_df = reduce(
            DataFrame.union,
            (
                part.selectExpr("doi", f"{part_no} AS part_no")
                for part_no, part in parts
            ),
        )
        # Duplicates of a DOI in the oldest folder each count as a row, until one newer row replaces them all.
        n_before = "if(max(part_no) > 0, 1, count(part_no))"
        publication_growth = (
            prefilter_by_key_hash(base_df, dois, ["doi"], max_records)
            .unionByName(dois, allowMissingColumns=True)
            .groupBy("doi")
            .agg(
                expr("bool_or(part_no IS NULL) AS is_written"),
                expr(f"1 - {n_before} AS gain"),
            )
            .filter("is_written")
            .selectExpr("'publication'", "coalesce(sum(gain), 0)")
        )
        return row_counts.filter("kind != 'publication'").union(publication_growth)

    def reset(self) -> None:
        """Truncate all tables, keeping their schemas, and clear the input progress."""
        self.replace(Commit(self.head().version), self.graph(Commit()).tables())
