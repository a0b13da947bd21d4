"""Graph load queries: per-table merges, end-to-end jobs and failure recovery, plus maintenance and exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from byline.analytics.reports import LIMIT
from byline.functions.text import iso_date
from byline.graph import EDGE_KEYS, Graph, Person
from byline.operators.joins import union_with_new_flag
from byline.operators.merge import Merge, changed_categories, apply_upserts
from byline.plans import (
    documents,
    erasure,
    exports,
    fusion,
    loading,
    reconciliation,
    repair,
    reporting,
)
from byline.plans.drills import FailingGraphStore, PlannedOutage
from byline.queries import AUTHOR, CODE
from byline.schemas import PERSON_KEY
from byline.sources.records import write_handoff, write_lines
from byline.sources.staging import move_to_staging, write_record_chunks
from byline.sources.store import CHANGE_LOG, GraphStore
from byline.sources.tables import (
    read_graph,
    read_table,
    table_path,
    create_working_store,
)
from byline.sources.taxonomy_files import write_taxonomy
from byline.sources.workspace import run_in_parallel, new_folder, save_table

ERASE_BEFORE = date(2010, 1, 1)


def load_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the load outcome of each hand-off record."""
    return (
        _build_handoff_merge(spark, folder).outcomes().withColumnRenamed("turn", "seq")
    )


def upsert_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored categories after upserting the taxonomy entries."""
    existing = read_table(spark, folder, "graph_categories")
    changes = changed_categories(
        existing, read_table(spark, folder, "taxonomy_entries")
    )
    return save_table(
        apply_upserts(existing, changes, "code"), new_folder(spark, "category")
    )


def upsert_publications(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored publications after upserting the hand-off records."""
    merge = _build_handoff_merge(spark, folder)
    merged = apply_upserts(merge.graph.publication, merge.changed_publications(), "doi")
    return save_table(merged, new_folder(spark, "publication"))


def upsert_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored persons after merging the hand-off records."""
    merge = _build_handoff_merge(spark, folder)
    return save_table(
        union_with_new_flag(merge.graph.person, merge.authorships()),
        new_folder(spark, "person"),
    )


def merge_category_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category edges after merging the hand-off records."""
    merge = _build_handoff_merge(spark, folder)
    return save_table(
        union_with_new_flag(merge.graph.is_in, merge.listings()),
        new_folder(spark, "is_in"),
    )


def merge_author_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the author edges after merging the hand-off records."""
    merge = _build_handoff_merge(spark, folder)
    return save_table(
        union_with_new_flag(merge.graph.is_author, merge.authorships()),
        new_folder(spark, "is_author"),
    )


def merge_submitter_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the submitter edges after merging the hand-off records."""
    merge = _build_handoff_merge(spark, folder)
    return save_table(
        union_with_new_flag(merge.graph.submitted, merge.submissions()),
        new_folder(spark, "submitted"),
    )


def publication_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every publication version written by the hand-off load."""
    history = (
        _build_handoff_merge(spark, folder)
        .history()
        .withColumnsRenamed({"turn": "seq", "next_turn": "next_seq"})
    )
    return save_table(history, new_folder(spark, "history"))


def graph_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load job and return the graph. Also register its tables as SQL views named ``loaded_<kind>``."""
    store = create_working_store(spark, folder)
    loading.load_handoff(
        store,
        *_write_handoff_inputs(spark, folder),
        archive=new_folder(spark, "archive"),
    )
    graph = store.graph()
    graph.create_views("loaded_")
    return graph.elements()


def graph_load_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the graph's row counts before a load that fails midway and after its retry."""
    store = create_working_store(spark, folder)
    paths = (*_write_handoff_inputs(spark, folder), new_folder(spark, "archive"))
    try:
        loading.load_handoff(FailingGraphStore(spark, store.path), *paths)
    except PlannedOutage:
        loading.load_handoff(store, *paths)
    return _compare_row_counts(read_graph(spark, folder), store.graph())


def graph_load_redelivery(spark: SparkSession, folder: str) -> DataFrame:
    """Return the persons and edges added by loading the same hand-off a second time."""
    store = create_working_store(spark, folder)
    loading.load_handoff(store, *_write_handoff_inputs(spark, folder))
    first_load_head = store.head()
    loading.load_handoff(store, *_write_handoff_inputs(spark, folder))
    after, before = store.diverging(first_load_head)
    return after.without(before).elements().select("kind", *PERSON_KEY, "doi")


def graph_build_from_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Build the graph from scratch using the full dump."""
    dump_path = new_folder(spark, "dump")
    taxonomy_path = new_folder(spark, "taxonomy")
    run_in_parallel(
        spark,
        [
            lambda: write_lines(
                read_table(spark, folder, "dump_lines"), "line_offset", dump_path
            ),
            lambda: write_taxonomy(
                read_table(spark, folder, "taxonomy_entries"), taxonomy_path
            ),
        ],
    )
    store = GraphStore(spark, new_folder(spark, "graph"))
    loading.build_from_dump(store, dump_path, taxonomy_path)
    return store.graph().elements()


def graph_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a copy of the graph and return its row counts before and after."""
    store = GraphStore(spark, new_folder(spark, "graph"))
    store.replace(store.head(), read_graph(spark, folder).tables())
    before = store.graph()
    store.reset()
    return _compare_row_counts(before, store.graph())


def graph_erase(
    spark: SparkSession,
    folder: str,
    code: str = CODE,
    author: Person = AUTHOR,
    updated_before: date = ERASE_BEFORE,
) -> DataFrame:
    """Return a copy of the graph after hard-deleting a category, a person and publications older than the cutoff."""
    store = GraphStore(spark, new_folder(spark, "graph"))
    tables = read_graph(spark, folder).tables()
    store.replace(
        store.head(), tables | {kind: tables[kind].distinct() for kind in EDGE_KEYS}
    )
    erasure.erase_nodes(store, [code], [author], updated_before=updated_before)
    store.free_space()
    return store.graph().elements()


def graph_fuse_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the graph by merging the spelling variants of each DOI or person name into one node."""
    store = create_working_store(spark, folder)
    fusion.merge_duplicate_nodes(store)
    return store.graph().elements()


def dump_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the publications and edges that differ between the graph and the dump's latest records."""
    dump_path = new_folder(spark, "dump")
    write_lines(read_table(spark, folder, "dump_lines"), "line_offset", dump_path)
    return reconciliation.reconcile_dump(
        read_graph(spark, folder), dump_path, new_folder(spark, "findings")
    )


def graph_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the graph's integrity violations and return the nodes and edges added or removed."""
    store = create_working_store(spark, folder)
    before = store.graph()
    repair.repair_graph(store)
    after = store.graph()
    added = after.without(before).elements().withColumn("action", lit("added"))
    removed = before.without(after).elements().withColumn("action", lit("removed"))
    return added.union(removed).select("action", "kind", "doi", "code", *PERSON_KEY)


def ingest_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all staged chunks in batch and return the graph."""
    return _ingest(spark, folder).elements()


def ingest_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change log of four scheduled runs: first chunk and page, other chunks, other pages, no new input."""
    store = create_working_store(spark, folder)
    staging_path, pages_path, handoffs_path = (
        new_folder(spark, name) for name in ("staging", "pages", "handoffs")
    )
    chunks = write_record_chunks(
        read_table(spark, folder, "raw_records"), new_folder(spark, "chunks")
    )
    pages = read_table(spark, folder, "taxonomy_pages")
    is_first = col("chunk_no") == lit(pages.agg(F.min("chunk_no")).first()[0])
    for new_chunks, page_filter in [
        (chunks[:1], is_first),
        (chunks[1:], None),
        ([], ~is_first),
        ([], None),
    ]:
        move_to_staging(spark, new_chunks, staging_path)
        if page_filter is not None:
            pages.filter(page_filter).write.mode("append").parquet(pages_path)
        loading.run_cycle(store, staging_path, pages_path, handoffs_path)
    return store.read(CHANGE_LOG)


def ingest_and_report(
    spark: SparkSession,
    folder: str,
    code: str = CODE,
    author: Person = AUTHOR,
    limit: int = LIMIT,
) -> DataFrame:
    """Ingest all staged chunks and return the six reports on the resulting graph."""
    reports = reporting.write_reports(
        _ingest(spark, folder), new_folder(spark, "reports"), code, author, limit
    )
    return reporting.digest(reports, code)


def publication_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write one document per publication, then look them all up by DOI."""
    graph = read_graph(spark, folder)
    path = new_folder(spark, "documents")
    documents.write_documents(graph, path)
    return documents.lookup_documents(spark, path, graph.publication.select("doi"))


def category_subgraph_export(
    spark: SparkSession, folder: str, code: str = CODE
) -> DataFrame:
    """Export one category's subgraph to a separate store and return it."""
    target = GraphStore(spark, new_folder(spark, "subgraph"))
    exports.export_category(read_graph(spark, folder), code, target)
    return target.graph().elements()


def graph_bulk_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the graph as CSV files for bulk import and read the edges back."""
    path = new_folder(spark, "bulk")
    exports.export_bulk_files(read_graph(spark, folder), path)
    return exports.read_bulk_edges(spark, path)


def _build_handoff_merge(spark: SparkSession, folder: str) -> Merge:
    records = read_table(spark, folder, "handoff_records").withColumnRenamed(
        "seq", "turn"
    )
    typed_records = records.withColumn("update_date", iso_date("update_date"))
    return Merge(
        read_graph(spark, folder),
        typed_records,
        read_table(spark, folder, "taxonomy_entries"),
    )


def _write_handoff_inputs(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Write the hand-off and its taxonomy as new files, and return their paths."""
    handoff_path = new_folder(spark, "handoff")
    taxonomy_path = new_folder(spark, "taxonomy")
    run_in_parallel(
        spark,
        [
            lambda: write_handoff(
                read_table(spark, folder, "handoff_records"), handoff_path
            ),
            lambda: write_taxonomy(
                read_table(spark, folder, "taxonomy_entries"), taxonomy_path
            ),
        ],
    )
    return handoff_path, taxonomy_path


def _ingest(spark: SparkSession, folder: str) -> Graph:
    store = create_working_store(spark, folder)
    staging_path = new_folder(spark, "staging")
    write_record_chunks(read_table(spark, folder, "raw_records"), staging_path)
    loading.ingest_staged(store, staging_path, table_path(folder, "taxonomy_pages"))
    return store.graph()


def _compare_row_counts(before: Graph, after: Graph) -> DataFrame:
    return before.sizes("n_before").join(after.sizes("n_after"), "kind")
