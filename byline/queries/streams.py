"""Queries that run the streaming jobs by replaying the raw records as chunk files.

Each stream processes the first chunk and stops, then restarts from its checkpoint to process the rest.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from byline.plans.drills import FailingGraphStore, PlannedOutage
from byline.sources.handoffs import list_pending_handoffs
from byline.sources.records import read_handoff
from byline.sources.staging import move_to_staging, write_record_chunks
from byline.sources.tables import (
    read_graph,
    read_table,
    table_path,
    create_working_store,
)
from byline.sources.workspace import new_folder
from byline.streaming import records, summaries
from byline.streaming.feed import Feed
from byline.streaming.ingestion import Ledger, start_ingestion


class Replay:
    """Replays the raw records as chunk files, delivered to a new staging folder in two batches."""

    def __init__(
        self, spark: SparkSession, folder: str, chunk_by_chunk: bool = True
    ) -> None:
        self.spark = spark
        chunks = write_record_chunks(
            read_table(spark, folder, "raw_records"), new_folder(spark, "chunks")
        )
        self.first_chunk = chunks[:1]
        self.other_chunks = chunks[1:]
        self.feed = Feed(
            staging=new_folder(spark, "staging"),
            checkpoint=new_folder(spark, "checkpoint"),
            chunks_per_run=1 if chunk_by_chunk else None,
            retry_delay=0,
        )

    def run(self, start_query: Callable[[Feed], StreamingQuery]) -> None:
        """Stage each batch of chunks, then start the query and wait for it to process them."""
        for batch in (self.first_chunk, self.other_chunks):
            move_to_staging(self.spark, batch, self.feed.staging)
            start_query(self.feed).awaitTermination()


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the graph after the streaming ingestion job has processed every chunk."""
    store = create_working_store(spark, folder)
    Replay(spark, folder).run(
        lambda config: start_ingestion(
            config, store, table_path(folder, "taxonomy_pages")
        )
    )
    return store.graph().elements()


def stream_ingest_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger of an ingestion that stops after one chunk, fails in the next merge and is restarted."""
    store = create_working_store(spark, folder)
    ledger = Ledger(spark, new_folder(spark, "ledger"))
    replay = Replay(spark, folder)
    config = replace(replay.feed, retries=0, archive=new_folder(spark, "archive"))

    move_to_staging(spark, replay.first_chunk, config.staging)
    start_ingestion(config, store, ledger=ledger).awaitTermination()
    move_to_staging(spark, replay.other_chunks, config.staging)
    try:
        start_ingestion(
            config, FailingGraphStore(spark, store.path), ledger=ledger
        ).awaitTermination()
    except StreamingQueryException as exc:
        if PlannedOutage.__name__ not in str(exc):
            raise
    start_ingestion(config, store, ledger=ledger).awaitTermination()
    return ledger.by_chunk()


def stream_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records that the streaming cleaning job wrote to the hand-off folder."""
    handoff_dir = new_folder(spark, "handoff")
    Replay(spark, folder, chunk_by_chunk=False).run(
        lambda config: records.start_cleaning(spark, config, handoff_dir)
    )
    return read_handoff(
        spark, [path for path, _ in list_pending_handoffs(spark, handoff_dir)]
    ).drop("turn")


def stream_taxonomy_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's categories, using the taxonomy as of the record's arrival."""
    categories = read_table(spark, folder, "graph_categories")
    pages_path = table_path(folder, "taxonomy_pages")
    job = records.LabelledRecords(new_folder(spark, "labelled"), categories, pages_path)
    Replay(spark, folder).run(job.start)
    return job.result()


def stream_drop_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stream, keeping the first delivery of each record."""
    job = records.DeduplicatedRecords(spark, new_folder(spark, "first-deliveries"))
    Replay(spark, folder).run(job.start)
    return job.result().select("seq", "chunk_no", "doi")


def stream_late_records(
    spark: SparkSession, folder: str, late_after_days: int = records.LATE_AFTER_DAYS
) -> DataFrame:
    """Return the records dated more than ``late_after_days`` before the latest date in earlier chunks."""
    job = records.LateRecords(spark, new_folder(spark, "late"), late_after_days)
    Replay(spark, folder).run(job.start)
    return job.result()


def stream_latest_publication(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each DOI."""
    job = summaries.LatestPublications(
        new_folder(spark, "latest"), read_table(spark, folder, "graph_categories")
    )
    Replay(spark, folder, chunk_by_chunk=False).run(job.start)
    return job.result()


def stream_category_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running record counts per category and month."""
    job = summaries.MonthlyCounts(
        new_folder(spark, "months"), read_table(spark, folder, "graph_categories")
    )
    Replay(spark, folder, chunk_by_chunk=False).run(job.start)
    return job.result()


def stream_top_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top authors by publication count after each chunk."""
    job = summaries.TopAuthors(
        new_folder(spark, "top-authors"), create_working_store(spark, folder).graph()
    )
    Replay(spark, folder).run(job.start)
    return job.result()


def stream_category_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running count of shared publications for each category pair."""
    job = summaries.CategoryPairs(
        new_folder(spark, "category-pairs"), read_graph(spark, folder)
    )
    Replay(spark, folder, chunk_by_chunk=False).run(job.start)
    return job.result()
