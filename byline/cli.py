"""Command-line interface with one subcommand per job. Paths may be on any file system accessible to Spark."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from byline.analytics.audits import check_integrity
from byline.analytics.reports import LIMIT
from byline.graph import Person
from byline.plans import (
    documents,
    dump,
    exports,
    loading,
    preparation,
    repair,
    reporting,
)
from byline.plans.erasure import erase_nodes
from byline.plans.fusion import merge_duplicate_nodes
from byline.plans.reconciliation import reconcile_dump
from byline.queries import AUTHOR, CODE, discover_queries
from byline.session import create_session
from byline.sources.records import read_lines
from byline.sources.store import GraphStore
from byline.sources.tables import seed_graph_store
from byline.sources.workspace import save_table, temporary_workspace
from byline.streaming import records, summaries
from byline.streaming.feed import POLL_INTERVAL, Feed
from byline.streaming.ingestion import Ledger, start_ingestion

# Maximum number of rows printed when a result is not written to a folder.
MAX_DISPLAY_ROWS = 50

_PATH_OPTION_HELP = {
    "dump": "JSON-lines file of raw records, or a folder of them",
    "staging": "folder in which chunk files wait",
    "handoff": "folder of cleaned records, or of one such folder per chunk",
    "pages": "saved subject pages: .html files, or a Parquet table of chunk_no and html",
    "taxonomy": "JSON array of categories, or a folder of them",
    "graph": "folder of the stored graph",
    "documents": "folder of the publication documents",
    "tables": "folder of Parquet tables, such as graph_is_author.parquet, or a stored graph",
    "output": "folder to write to, replacing earlier output",
    "state": "folder in which the live table is kept",
}

_LIVE_TABLES = {
    "labels": lambda spark, graph, options: records.LabelledRecords(
        options.state, graph.category, options.pages
    ),
    "first-deliveries": lambda spark, graph, options: records.DeduplicatedRecords(
        spark, options.state
    ),
    "late-records": lambda spark, graph, options: records.LateRecords(
        spark, options.state
    ),
    "latest-records": lambda spark, graph, options: summaries.LatestPublications(
        options.state, graph.category
    ),
    "monthly-counts": lambda spark, graph, options: summaries.MonthlyCounts(
        options.state, graph.category
    ),
    "top-authors": lambda spark, graph, options: summaries.TopAuthors(
        options.state, graph
    ),
    "category-pairs": lambda spark, graph, options: summaries.CategoryPairs(
        options.state, graph
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or create_session(options.master)
    try:
        with temporary_workspace(spark):
            options.run(spark, options)
    except (FileExistsError, FileNotFoundError, dump.MalformedDumpError) as exc:
        raise SystemExit(f"byline: {exc}") from exc


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand uses its handler's docstring as help text."""
    parser = ArgumentParser(
        prog="byline",
        description="Build and analyse a graph of scholarly publications.",
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *path_args: str
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_OPTION_HELP[path_arg])
        return subparser

    split = add_command("split", _split, "dump", "output")
    split.add_argument(
        "--chunks", type=int, default=dump.N_CHUNKS, help="number of chunks"
    )
    size_group = split.add_mutually_exclusive_group()
    size_group.add_argument(
        "--chunk-size", type=int, default=dump.CHUNK_SIZE, help="records per chunk"
    )
    size_group.add_argument(
        "--even", action="store_true", help="divide the whole dump evenly"
    )
    split.add_argument(
        "--strict", action="store_true", help="stop if a line is no JSON object"
    )
    add_command("scan", _scan, "dump", "output")
    add_command("clean", _clean, "dump", "handoff")
    add_command("taxonomy", _taxonomy, "pages", "taxonomy")

    add_command("adopt", _adopt, "tables", "graph")
    add_command("build", _build, "dump", "taxonomy", "graph")
    load = add_command("load", _load, "handoff", "taxonomy", "graph")
    ingest = add_command("ingest", _ingest, "staging", "pages", "graph")
    ingest.add_argument(
        "--reports", dest="output", help="also write the six reports to this folder"
    )
    cycle = add_command("cycle", _cycle, "staging", "pages", "handoff", "graph")
    cycle.add_argument("--only", choices=["clean", "load"], help="run just this half")
    watch = add_command("watch", _watch, "staging", "pages", "graph")
    watch.add_argument("--ledger", help="folder for one row per loaded chunk")
    watch_clean = add_command("watch-clean", _watch_clean, "staging", "handoff")
    live = add_command("live", _live, "staging", "graph", "state")
    live.add_argument("name", choices=list(_LIVE_TABLES))
    live.add_argument(
        "--pages", help=f"{_PATH_OPTION_HELP['pages']}; needed for labels"
    )
    add_command("repair", _repair, "graph")
    add_command("reset", _reset, "graph")
    erase = add_command("erase", _erase, "graph")
    erase.add_argument(
        "--code",
        action="append",
        default=[],
        help="a category; may be repeated, like the next two",
    )
    erase.add_argument(
        "--author", action="append", default=[], nargs=2, metavar=("NAME", "LAST_NAME")
    )
    erase.add_argument("--doi", action="append", default=[], help="a publication")
    erase.add_argument(
        "--before",
        type=date.fromisoformat,
        help="the publications last updated before this day",
    )
    erase.add_argument("--all", action="store_true", help="every node")
    add_command("fuse", _fuse, "graph")
    add_command("compact", _compact, "graph")
    add_command("unused", _unused, "graph")

    report = add_command("report", _report, "graph", "output")
    add_command("check", _check, "graph", "output")
    add_command("reconcile", _reconcile, "dump", "graph", "output")
    sql = add_command("sql", _sql, "graph")
    sql.add_argument(
        "statement",
        help="Spark SQL over the six tables, such as is_author, change_log and redirects",
    )
    query = add_command("query", _query, "tables")
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add_command("documents", _documents, "graph", "documents")
    add_command("lookup", _lookup, "documents").add_argument(
        "dois", nargs="+", metavar="doi"
    )
    export_category = add_command(
        "export-category", _export_category, "graph", "output"
    )
    add_command("export-csv", _export_csv, "graph", "output")

    for subparser in (watch, watch_clean, live):
        _add_feed_options(subparser)
    for subparser in (load, ingest, cycle, watch, watch_clean, live):
        subparser.add_argument(
            "--archive", help="folder to move the input to once it is loaded"
        )
    for subparser in (ingest, report, export_category):
        subparser.add_argument(
            "--code", default=CODE, help="category code (default: %(default)s)"
        )
    for subparser in (ingest, report):
        subparser.add_argument(
            "--author", nargs=2, default=AUTHOR, metavar=("NAME", "LAST_NAME")
        )
        subparser.add_argument(
            "--limit", type=int, default=LIMIT, help="rows in each top list"
        )
    for subparser in (sql, query):
        subparser.add_argument(
            "--output",
            help=f"write all rows here as Parquet instead of printing {MAX_DISPLAY_ROWS}",
        )
    return parser


def _add_feed_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="folder in which this job remembers consumed files",
    )
    parser.add_argument(
        "--every",
        default=POLL_INTERVAL,
        help="time between runs (default: %(default)s)",
    )
    parser.add_argument(
        "--chunks-per-run",
        type=int,
        default=1,
        help="raise this to catch up with a backlog",
    )
    parser.add_argument(
        "--drain", action="store_true", help="take what is waiting, then stop"
    )


def _build_feed(options: Namespace) -> Feed:
    poll_interval = None if options.drain else options.every
    return Feed(
        options.staging,
        options.checkpoint,
        options.chunks_per_run,
        poll_interval,
        options.archive,
    )


def _split(spark: SparkSession, options: Namespace) -> None:
    """Split the dump into consecutive chunk files."""
    chunk_size = None if options.even else options.chunk_size
    dump.split_dump_file(
        spark, options.dump, options.output, options.chunks, chunk_size, options.strict
    )


def _scan(spark: SparkSession, options: Namespace) -> None:
    """Write the dump as a typed table and quarantine malformed lines."""
    dump.scan_dump(read_lines(spark, options.dump), options.output)


def _clean(spark: SparkSession, options: Namespace) -> None:
    """Clean raw records and write them to a hand-off folder for the loader."""
    preparation.clean_file(spark, options.dump, options.handoff)


def _taxonomy(spark: SparkSession, options: Namespace) -> None:
    """Extract categories from saved subject pages."""
    preparation.extract_taxonomy(spark, options.pages, options.taxonomy)


def _adopt(spark: SparkSession, options: Namespace) -> None:
    """Initialize a graph from six existing Parquet tables."""
    seed_graph_store(GraphStore(spark, options.graph), options.tables)


def _build(spark: SparkSession, options: Namespace) -> None:
    """Clean the full dump and merge it into the graph."""
    loading.build_from_dump(
        GraphStore(spark, options.graph), options.dump, options.taxonomy
    )


def _load(spark: SparkSession, options: Namespace) -> None:
    """Merge a taxonomy file and a hand-off folder into the graph."""
    loading.load_handoff(
        GraphStore(spark, options.graph),
        options.handoff,
        options.taxonomy,
        options.archive,
    )


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Merge new pages and chunks into the graph in a single batch."""
    loading.ingest_staged(
        GraphStore(spark, options.graph),
        options.staging,
        options.pages,
        options.archive,
    )
    if options.output:
        _report(spark, options)


def _cycle(spark: SparkSession, options: Namespace) -> None:
    """Run one scheduled batch: clean pending chunks, load the hand-offs, archive both and log the changes."""
    if options.only != "load":
        loading.clean_pending_chunks(
            spark, options.staging, options.handoff, options.archive
        )
    if options.only != "clean":
        loading.load_pending_handoffs(
            GraphStore(spark, options.graph),
            options.pages,
            options.handoff,
            options.archive,
        )


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Merge each chunk as it arrives in the staging folder."""
    ledger = Ledger(spark, options.ledger) if options.ledger else None
    start_ingestion(
        _build_feed(options), GraphStore(spark, options.graph), options.pages, ledger
    ).awaitTermination()


def _watch_clean(spark: SparkSession, options: Namespace) -> None:
    """Clean each incoming chunk and write it to its own hand-off folder."""
    records.start_cleaning(
        spark, _build_feed(options), options.handoff
    ).awaitTermination()


def _live(spark: SparkSession, options: Namespace) -> None:
    """Update a table incrementally as chunks arrive, starting from a graph snapshot taken on the first run."""
    if options.name == "labels" and not options.pages:
        raise SystemExit("byline: labels need --pages")
    # Pin a baseline to avoid double counting: after a restart, the graph may already contain the streamed chunks.
    baseline = GraphStore(spark, f"{options.state}/baseline")
    if not baseline.exists():
        baseline.adopt(_open_existing_store(spark, options.graph).head().folders)
    table = _LIVE_TABLES[options.name](spark, baseline.graph(), options)
    table.start(_build_feed(options)).awaitTermination()
    _save_or_show(table.result())


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Restore missing persons and authorships, and drop dangling edges."""
    repair.repair_graph(_open_existing_store(spark, options.graph))


def _reset(spark: SparkSession, options: Namespace) -> None:
    """Empty the graph."""
    _open_existing_store(spark, options.graph).reset()


def _erase(spark: SparkSession, options: Namespace) -> None:
    """Delete nodes, cascading to edges and orphans, and list older version folders that still contain them."""
    store = _open_existing_store(spark, options.graph)
    if options.all:
        store.reset()
    else:
        erase_nodes(
            store,
            options.code,
            [Person(*name) for name in options.author],
            options.doi,
            options.before,
        )
    _unused(spark, options)


def _fuse(spark: SparkSession, options: Namespace) -> None:
    """Merge duplicate publications with DOI variants, and persons whose names differ only in case or accents."""
    merge_duplicate_nodes(_open_existing_store(spark, options.graph))


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact each graph table into one sorted folder, and list the folders that are no longer needed."""
    _open_existing_store(spark, options.graph).compact()
    _unused(spark, options)


def _unused(spark: SparkSession, options: Namespace) -> None:
    """List folders that the graph owns but no longer references. They can be deleted to reclaim storage."""
    print(*_open_existing_store(spark, options.graph).unused_folders(), sep="\n")


def _report(spark: SparkSession, options: Namespace) -> None:
    """Write the six standard reports."""
    graph = _open_existing_store(spark, options.graph).graph()
    reporting.write_reports(
        graph, options.output, options.code, Person(*options.author), options.limit
    )


def _check(spark: SparkSession, options: Namespace) -> None:
    """Count and write the rows that violate the graph's invariants."""
    _save_or_show(
        check_integrity(
            _open_existing_store(spark, options.graph).graph(), options.output
        )
    )


def _reconcile(spark: SparkSession, options: Namespace) -> None:
    """Count and write the publications and edges that differ between the graph and a fresh dump."""
    findings = reconcile_dump(
        _open_existing_store(spark, options.graph).graph(), options.dump, options.output
    )
    _save_or_show(
        findings.groupBy("kind", "finding").count().orderBy("kind", "finding")
    )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run an ad-hoc SQL query on the graph."""
    store = _open_existing_store(spark, options.graph)
    head = store.head()
    for name in store.tables:
        store.read(name, head).createOrReplaceTempView(name)
    _save_or_show(spark.sql(options.statement), options.output)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a folder of tables or on a stored graph."""
    _save_or_show(
        discover_queries()[options.name](spark, options.tables), options.output
    )


def _documents(spark: SparkSession, options: Namespace) -> None:
    """Write one denormalized document per publication."""
    documents.write_documents(
        _open_existing_store(spark, options.graph).graph(), options.documents
    )


def _lookup(spark: SparkSession, options: Namespace) -> None:
    """Print the stored documents for the given DOIs as JSON lines."""
    matched_df = documents.lookup_documents(spark, options.documents, options.dois)
    for (document,) in matched_df.selectExpr("to_json(struct(*))").collect():
        print(document)


def _export_category(spark: SparkSession, options: Namespace) -> None:
    """Export one category's subgraph as a standalone graph."""
    graph = _open_existing_store(spark, options.graph).graph()
    exports.export_category(graph, options.code, GraphStore(spark, options.output))


def _export_csv(spark: SparkSession, options: Namespace) -> None:
    """Write node and edge files for a graph database's bulk importer."""
    exports.export_bulk_files(
        _open_existing_store(spark, options.graph).graph(), options.output
    )


def _open_existing_store(spark: SparkSession, path: str) -> GraphStore:
    # Fail fast: a mistyped path would otherwise be read as an empty graph and return empty results.
    store = GraphStore(spark, path)
    if not store.exists():
        raise SystemExit(f"byline: there is no graph at {path}")
    return store


def _save_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        save_table(df, output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
