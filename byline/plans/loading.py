"""Jobs that merge records into the stored graph.

Each job writes a single commit that also records the files and pages it consumed. A job that failed at any point
is therefore safe to rerun, and later runs process only new input.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from byline.graph import union_graph_tables
from byline.operators.cleaning import clean
from byline.operators.merge import Merge
from byline.plans.preparation import clean_chunks
from byline.sources.deliveries import (
    Delivery,
    Progress,
    due_entries,
    archive_deliveries,
    find_unconsumed_deliveries,
)
from byline.sources.files import FileSystem
from byline.sources.handoffs import list_pending_handoffs
from byline.sources.records import read_handoff, read_lines, parse_records
from byline.sources.staging import read_chunks, list_staged_chunks
from byline.sources.store import CHANGE_LOG, Changes, Commit, GraphStore
from byline.sources.taxonomy_files import read_taxonomy
from byline.sources.workspace import (
    run_in_parallel,
    materialize,
    materialize_counted,
    temporary_workspace,
)

# Subfolder where a scheduled run archives consumed files when no archive folder is given.
CONSUMED_FOLDER = "_consumed"


def load_handoff(
    store: GraphStore, handoff_path: str, taxonomy_path: str, archive: str | None = None
) -> None:
    """Merge a taxonomy file, then either one hand-off of cleaned records or all new hand-offs in a folder.

    If ``archive`` is given, the hand-offs are moved there only after the load succeeds.
    """
    handoffs = list_pending_handoffs(store.spark, handoff_path)
    _merge_with_taxonomy(
        store, handoff_path, handoffs, partial(_read_handoffs, store), taxonomy_path
    )
    if archive:
        archive_deliveries(store.spark, handoffs, archive)


def build_from_dump(store: GraphStore, dump_path: str, taxonomy_path: str) -> None:
    """Merge a taxonomy file, then the full dump in line order, creating the tables if they do not exist."""

    def read_dump(paths: list[str]) -> DataFrame:
        return clean(
            parse_records(read_lines(store.spark, paths)).withColumnRenamed(
                "origin", "turn"
            ),
            keep=["turn"],
        )

    _merge_with_taxonomy(
        store, dump_path, [_as_delivery(store, dump_path)], read_dump, taxonomy_path
    )


def ingest_staged(
    store: GraphStore, staging_dir: str, pages_path: str, archive: str | None = None
) -> None:
    """Merge new pages and chunks, validating each chunk against the taxonomy pages up to its chunk number.

    All chunks are loaded in a single merge, since each code carries the first chunk number for which it is valid.
    If ``archive`` is given, the chunks are moved there afterwards.
    """
    spark, head = store.spark, store.head()
    chunks = list_staged_chunks(spark, staging_dir)
    paths, chunk_progress = find_unconsumed_deliveries(
        spark, staging_dir, chunks, head.progress
    )
    records = clean(read_chunks(spark, paths), keep=["chunk_no", "turn"])
    with temporary_workspace(spark):
        batch, (entries, page_progress) = run_in_parallel(
            spark,
            [
                partial(materialize_counted, records),
                partial(due_entries, spark, pages_path, head.progress),
            ],
        )
        if paths or page_progress:
            store.append(
                head,
                build_graph_changes(
                    build_merge(store, head, *batch, entries),
                    {**chunk_progress, **page_progress},
                ),
            )
    if archive:
        archive_deliveries(spark, chunks, archive)


def run_cycle(
    store: GraphStore,
    staging_dir: str,
    pages_path: str,
    handoff_dir: str,
    archive: str | None = None,
) -> None:
    """Run one scheduled cycle: :func:`clean_pending_chunks`, then :func:`load_pending_handoffs`.

    Either step can also run independently.
    """
    clean_pending_chunks(store.spark, staging_dir, handoff_dir, archive)
    load_pending_handoffs(store, pages_path, handoff_dir, archive)


def clean_pending_chunks(
    spark: SparkSession, staging_dir: str, handoff_dir: str, archive: str | None = None
) -> None:
    """Clean each pending chunk into a separate hand-off, then archive the chunks."""
    chunks = list_staged_chunks(spark, staging_dir)
    clean_chunks(spark, chunks, handoff_dir)
    archive_deliveries(spark, chunks, archive or f"{staging_dir}/{CONSUMED_FOLDER}")


def load_pending_handoffs(
    store: GraphStore, pages_path: str, handoff_dir: str, archive: str | None = None
) -> None:
    """Merge all new pages, then merge and archive all new hand-offs. If the merge fails, they remain pending.

    The run's inserts and updates are appended to the store's change log under its ``run_no``, in the same commit.
    """
    spark, head = store.spark, store.head()
    FileSystem(spark, handoff_dir).make_folder(handoff_dir)
    pending = list_pending_handoffs(spark, handoff_dir)
    run_no = head.progress.get("runs", 0) + 1
    paths, handoff_progress = find_unconsumed_deliveries(
        spark, handoff_dir, pending, head.progress
    )
    with temporary_workspace(spark):
        entries, page_progress = due_entries(spark, pages_path, head.progress)
        rows_by_table = {}
        if paths or page_progress:
            diffs = build_merge(
                store, head, *materialize_counted(_read_handoffs(store, paths)), entries
            ).differences()
            diffs = dict(
                zip(
                    diffs,
                    run_in_parallel(
                        spark, [partial(materialize, df) for df in diffs.values()]
                    ),
                )
            )
            rows_by_table = {kind: df.drop("action") for kind, df in diffs.items()}
            rows_by_table[CHANGE_LOG] = union_graph_tables(diffs).withColumn(
                "run_no", lit(run_no)
            )
        store.append(
            head,
            Changes(
                rows_by_table, {**handoff_progress, **page_progress, "runs": run_no}
            ),
        )
    archive_deliveries(spark, pending, archive or f"{handoff_dir}/{CONSUMED_FOLDER}")


def build_merge(
    store: GraphStore,
    head: Commit,
    records: DataFrame,
    n_records: int,
    entries: DataFrame | None,
) -> Merge:
    """Build a merge of at most ``n_records`` materialized records into the graph snapshot at ``head``."""
    graph = store.graph(
        head, publication=store.look_up("publication", head, records, n_records)
    )
    return Merge(graph, records, entries, n_records, all_tables=True)


def build_graph_changes(merge: Merge, progress: Progress) -> Changes:
    """Convert a merge into the changes to commit.

    The small category table is rewritten in full so that readers do not have to merge deltas.
    """
    return Changes(merge.changes(), progress, whole={"category"})


def _read_handoffs(store: GraphStore, paths: list[str]) -> DataFrame:
    return read_handoff(store.spark, paths).filter("doi IS NOT NULL")


def _as_delivery(store: GraphStore, path: str) -> Delivery:
    return Delivery.of(path, FileSystem(store.spark, path).list(path))


def _merge_with_taxonomy(
    store: GraphStore,
    source: str,
    deliveries: list[Delivery],
    read_records: Callable[[list[str]], DataFrame],
    taxonomy_path: str,
) -> None:
    """Commit a merge if the taxonomy file or any of the ``deliveries`` at ``source`` is new."""
    spark, head = store.spark, store.head()
    paths, source_progress = find_unconsumed_deliveries(
        spark, source, deliveries, head.progress
    )
    new_taxonomy, taxonomy_progress = find_unconsumed_deliveries(
        spark, taxonomy_path, [_as_delivery(store, taxonomy_path)], head.progress
    )
    if not paths and not new_taxonomy:
        return
    with temporary_workspace(spark):
        batch, entries = run_in_parallel(
            spark,
            [
                partial(materialize_counted, read_records(paths)),
                partial(materialize, read_taxonomy(spark, taxonomy_path)),
            ],
        )
        store.append(
            head,
            build_graph_changes(
                build_merge(store, head, *batch, entries),
                {**source_progress, **taxonomy_progress},
            ),
        )
