"""Stream chunks from the staging folder and commit each micro-batch exactly once."""

from __future__ import annotations

import json
import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, unix_millis
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from byline.sources.deliveries import Delivery, archive_deliveries
from byline.sources.files import FileInfo, FileSystem
from byline.sources.staging import chunk_of, read_chunks, scan_staged
from byline.sources.store import Changes, Commit, Table, TableStore
from byline.sources.workspace import materialize_with_metrics, temporary_workspace

logger = logging.getLogger(__name__)

# Schedule of the long-running job: trigger every ten minutes, and retry once five minutes after a failure.
POLL_INTERVAL = "10 minutes"
MAX_RETRIES = 1
RETRY_DELAY_SECONDS = 300

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class Feed:
    """Settings for a job that streams from a staging folder. Each chunk is processed once, oldest first.

    Attributes:
        staging: The folder in which ``.json`` chunk files arrive.
        checkpoint: The checkpoint location that tracks consumed files. Each job needs its own.
        chunks_per_run: The maximum number of chunks per trigger; ``None`` processes all pending chunks.
        poll_interval: The trigger interval; ``None`` processes the available chunks and stops.
        archive: A folder to move chunks to as soon as their changes are committed.
        retries: The number of times a failed micro-batch is retried before the stream stops.
        retry_delay: The delay before each retry, in seconds.
    """

    staging: str
    checkpoint: str
    chunks_per_run: int | None = 1
    poll_interval: str | None = None
    archive: str | None = None
    retries: int = MAX_RETRIES
    retry_delay: float = RETRY_DELAY_SECONDS

    def records(self, spark: SparkSession) -> DataFrame:
        """Return a stream of raw records, for queries that use Spark-managed state and ignore chunk boundaries.

        Spark may replay a micro-batch's files to rebuild that state, so it archives them only during the next one.
        """
        reader = self._reader(spark)
        if self.archive:
            reader = reader.options(
                cleanSource="archive", sourceArchiveDir=self.archive
            )
        return scan_staged(reader, f"{self.staging}/*.json")

    def start_chunks(
        self, spark: SparkSession, handler: Callable[[list[Delivery], int], None]
    ) -> StreamingQuery:
        """Pass whole chunks to ``handler``, then archive them. The handler must commit its changes exactly once.

        The stream carries only the name of each chunk's single ``.json`` file, so no chunk is split, however large.
        """
        reader = (
            self._reader(spark)
            .format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .option("pathGlobFilter", "*.json")
        )
        if self.chunks_per_run:
            reader = reader.option("maxFilesPerTrigger", self.chunks_per_run)
        files = reader.load(f"{self.staging}/*.json").select(
            "path", "length", unix_millis("modificationTime")
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            chunks = [chunk_of(FileInfo(*row)) for row in batch_df.collect()]
            # When a micro-batch is replayed after a restart, some chunks may already be archived.
            chunks = [
                chunk
                for chunk in chunks
                if FileSystem(spark, chunk.path).exists(chunk.path)
            ]
            handler(chunks, batch_id)
            if self.archive:
                archive_deliveries(spark, chunks, self.archive)

        return self.start_runs(files.writeStream, process_batch)

    def start_runs(
        self, writer: DataStreamWriter, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Run ``handler`` on each micro-batch in a temporary workspace, retrying on failure."""
        query = None

        def wait_for_stop(timeout_seconds: float) -> bool:
            deadline = time.monotonic() + timeout_seconds
            while query is None or query.isActive:
                if time.monotonic() >= deadline:
                    return False
                time.sleep(1)
            return True

        def process_with_retries(batch_df: DataFrame, batch_id: int) -> None:
            for retries_left in range(self.retries, -1, -1):
                try:
                    with temporary_workspace(batch_df.sparkSession):
                        return handler(batch_df, batch_id)
                except Exception as exc:
                    logger.warning(
                        "run %d failed with %d retries left: %s",
                        batch_id,
                        retries_left,
                        exc,
                    )
                    if not retries_left or wait_for_stop(self.retry_delay):
                        raise

        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        query = (
            writer.foreachBatch(process_with_retries)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
        return query

    def commit_once(
        self,
        store: TableStore,
        offset: Sequence[int],
        build_changes: Callable[[Commit], Changes],
    ) -> None:
        """Commit the changes for an offset of this stream, unless the store has already reached that offset.

        Spark replays the last micro-batch after a restart. Storing the offset in the same commit as its
        changes is what guarantees exactly-once semantics.
        """
        metadata = FileSystem(store.spark, self.checkpoint).read_text(
            f"{self.checkpoint}/metadata"
        )
        stream_key = f"stream {json.loads(metadata)['id']}"
        head = store.head()
        if head.progress.get(stream_key, []) < list(offset):
            changes = build_changes(head)
            store.append(
                head,
                changes._replace(
                    progress={**changes.progress, stream_key: list(offset)}
                ),
            )

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        if not FileSystem(spark, self.staging).exists(self.staging):
            raise FileNotFoundError(f"there is no staging folder at {self.staging}")
        # By default Spark would silently skip a file that is a week older than the newest one.
        return spark.readStream.option("maxFileAge", "36500d")


class MicroBatch(NamedTuple):
    """A batch of at most ``n_rows`` records, with the highest chunk number among them."""

    records: DataFrame
    chunk_no: int
    n_rows: int


class Sink(NamedTuple):
    """A target store and a function that computes its changes from a micro-batch and its latest commit."""

    store: TableStore
    changes: Callable[[MicroBatch, Commit], Changes]


def start_stream(
    config: Feed,
    prepare: Callable[[DataFrame], DataFrame],
    sinks: Sequence[Sink],
    by_chunk: bool = True,
) -> StreamingQuery:
    """Start a stream that commits every micro-batch to each sink in order.

    ``prepare`` reduces the raw records to what the sinks need and must keep ``chunk_no``; the files are
    parsed only once. With ``by_chunk``, each chunk in a trigger is committed as a separate :class:`MicroBatch`.
    """
    spark = sinks[0].store.spark

    def process_chunks(chunks: list[Delivery], batch_id: int) -> None:
        prepared = prepare(read_chunks(spark, [chunk.path for chunk in chunks]))
        records, metrics = materialize_with_metrics(
            prepared, numbers=collect_set("chunk_no"), n_rows=count("*")
        )
        chunk_numbers = sorted(metrics["numbers"])
        for chunk_no in chunk_numbers if by_chunk else chunk_numbers[-1:]:
            batch_df = (
                records.filter(col("chunk_no") == chunk_no)
                if by_chunk and len(chunk_numbers) > 1
                else records
            )
            for store, build_changes in sinks:
                config.commit_once(
                    store,
                    [batch_id, chunk_no],
                    partial(
                        build_changes, MicroBatch(batch_df, chunk_no, metrics["n_rows"])
                    ),
                )

    return config.start_chunks(spark, process_chunks)


class LiveTable(ABC):
    """A ``result`` table that a stream updates incrementally, stored at ``path`` with any state it needs."""

    TABLES: ClassVar[Mapping[str, Table]]
    # Whether chunks in the same trigger must be processed sequentially.
    BY_CHUNK: ClassVar[bool] = True

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = TableStore(spark, path, self.TABLES)

    @abstractmethod
    def prepare(self, raw: DataFrame) -> DataFrame:
        """Reduce incoming raw records to what :meth:`changes` needs, keeping ``chunk_no``."""

    @abstractmethod
    def changes(self, batch: MicroBatch, head: Commit) -> Changes:
        """Compute the changes that a micro-batch makes to the tables as of ``head``."""

    def start(self, config: Feed) -> StreamingQuery:
        """Start the stream, resuming from its checkpoint."""
        return start_stream(
            config, self.prepare, [Sink(self.store, self.changes)], self.BY_CHUNK
        )

    def result(self) -> DataFrame:
        """Return the table as of the last committed micro-batch."""
        return self.store.read("result")
