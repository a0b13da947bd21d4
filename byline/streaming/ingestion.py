"""The streaming ingestion job and its ledger of load statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by
from pyspark.sql.streaming import StreamingQuery

from byline.functions.text import has_doi
from byline.operators.cleaning import clean_fields
from byline.plans.loading import build_graph_changes, build_merge
from byline.sources.deliveries import due_entries
from byline.sources.store import Changes, Commit, GraphStore, Table, TableStore
from byline.streaming.feed import MicroBatch, Feed, Sink, start_stream

# Maps each ledger column to the graph table whose rows it counts.
_LEDGER_COUNTS = {
    "n_publications": "publication",
    "n_persons": "person",
    "n_is_in": "is_in",
    "n_is_author": "is_author",
    "n_submitted": "submitted",
}


class Ledger(TableStore):
    """Audit log of each chunk's record count and the graph's row counts after loading it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        columns = ["graph_version", "chunk_no", "n_records", *_LEDGER_COUNTS]
        super().__init__(
            spark,
            path,
            {"loads": Table(", ".join(f"{column} bigint" for column in columns))},
        )

    def by_chunk(self) -> DataFrame:
        """Return one row per chunk, even if the chunk arrived in several files."""
        latest_counts = (
            max_by(column, "graph_version").alias(column) for column in _LEDGER_COUNTS
        )
        return (
            self.read("loads")
            .groupBy("chunk_no")
            .agg(F.sum("n_records").alias("n_records"), *latest_counts)
        )


def start_ingestion(
    config: Feed,
    store: GraphStore,
    pages_path: str | None = None,
    ledger: Ledger | None = None,
) -> StreamingQuery:
    """For each incoming chunk, refresh the taxonomy, clean the records and merge them into the graph.

    Without ``pages_path`` only the stored categories are used. Conflicts are resolved by arrival order
    rather than event time, so there is no watermark and the graph is the only state.
    """

    def merge_batch(batch: MicroBatch, head: Commit) -> Changes:
        entries, progress = None, {}
        if pages_path:
            entries, progress = due_entries(
                store.spark, pages_path, head.progress, batch.chunk_no
            )
        records = batch.records.filter(has_doi())
        return build_graph_changes(
            build_merge(store, head, records, batch.n_rows, entries), progress
        )

    def build_ledger_changes(batch: MicroBatch, ledger_head: Commit) -> Changes:
        graph_head = store.head()
        kind_by_column = {"n_records": "record", **_LEDGER_COUNTS}
        baseline, row_counts = _get_baseline_counts(ledger_head, graph_head)
        deltas = store.growth(baseline, graph_head, batch.n_rows).union(
            batch.records.selectExpr("'record'", "count(*)")
        )
        for kind, delta in deltas.filter(
            col("kind").isin(*kind_by_column.values())
        ).collect():
            row_counts[kind] = row_counts.get(kind, 0) + delta
        ledger_row = store.spark.range(1, numPartitions=1).selectExpr(
            f"{graph_head.version}L AS graph_version",
            f"{batch.chunk_no}L AS chunk_no",
            *(
                f"{row_counts[kind]}L AS {column}"
                for column, kind in kind_by_column.items()
            ),
        )
        snapshot = {
            "version": graph_head.version,
            "folders": graph_head.folders,
            "sizes": row_counts,
        }
        return Changes({"loads": ledger_row}, {"last count": snapshot})

    sinks = [
        Sink(store, merge_batch),
        *([Sink(ledger, build_ledger_changes)] if ledger else []),
    ]
    # One merge can handle any number of chunks; only the ledger needs a graph version per chunk.
    return start_stream(
        config,
        lambda raw: clean_fields(raw, keep=["chunk_no", "turn"]),
        sinks,
        by_chunk=ledger is not None,
    )


def _get_baseline_counts(
    ledger_head: Commit, graph_head: Commit
) -> tuple[Commit, dict[str, int]]:
    """Return the ledger's last recorded folders and row counts, for tables that the latest load only appended to.

    The baseline is empty if another job has modified the graph since they were recorded.
    """
    snapshot = ledger_head.progress.get("last count")
    if not snapshot or snapshot["version"] != graph_head.version - 1:
        return Commit(), {}
    removed_folders = Commit(folders=snapshot["folders"]).apart_from(graph_head).folders
    append_only = {
        kind: paths
        for kind, paths in snapshot["folders"].items()
        if not removed_folders[kind]
    }
    return Commit(snapshot["version"], append_only), {
        kind: n_rows
        for kind, n_rows in snapshot["sizes"].items()
        if kind in append_only
    }
