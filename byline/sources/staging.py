"""Write, stage and read chunks of raw records for ingestion.

Chunk ``n`` is the JSON Lines file ``chunk_<n>.json``. A chunk that is too large for one task to write is a
folder of part files with the same name, and counts as delivered once it contains :data:`COMPLETION_MARKER`.
Either way a chunk has exactly one ``.json`` file, so jobs process whole chunks regardless of size.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract,
    struct,
    to_json,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamReader

from byline import schemas
from byline.sources.deliveries import Delivery
from byline.sources.files import FileInfo, FileSystem, file_name, safe_overwrite_writer
from byline.sources.records import line_block, line_origin, parse_records

LINES_PER_FILE = 250_000
COMPLETION_MARKER = "complete.json"
# Holds data that is not assigned to any chunk. Readers skip names that begin with an underscore.
QUARANTINE_FOLDER = "_set_aside"

_CHUNK_NUMBER_PATTERN = r"/chunk_(-?[0-9]+)[^/]*\.json(?:/[^/]+)?\z"
_CHUNK_FILE_PATTERN = r"chunk_-?[0-9_]+\.json"


class ChunkFile(NamedTuple):
    """The file or folder that holds a chunk. Instances sort in load order."""

    chunk_no: int
    path: str


def write_chunk_files(lines: DataFrame, folder: str) -> list[ChunkFile]:
    """Write the ``line_text`` of each ``chunk_no`` in ``line_no`` order, with one part file per partition.

    A chunk's lines must already be in that order across partitions. Existing chunks are overwritten; any other
    content in the folder raises an error. Chunks are returned in load order, with modification times set so that
    a stream reads them in the same order. Each chunk needs one rename, regardless of its number of part files.
    """
    # Spark names its own output files, so write each chunk to a run-specific folder and then rename it.
    run_id = uuid.uuid4().hex
    keyed_df = lines.withColumn("chunk", concat_ws("_", lit(run_id), "chunk_no"))
    sorted_df = keyed_df.sortWithinPartitions("chunk", "line_no").select(
        "chunk", "line_text"
    )
    writer = safe_overwrite_writer(
        sorted_df, folder, _CHUNK_FILE_PATTERN, QUARANTINE_FOLDER
    )
    writer.options(maxRecordsPerFile=0, compression="none").partitionBy("chunk").text(
        folder
    )

    fs = FileSystem(lines.sparkSession, folder)
    chunk_dirs = {
        int(entry.name.rpartition("_")[2]): entry.path
        for entry in fs.glob(f"{folder}/chunk={run_id}_*")
    }
    chunks = [
        ChunkFile(chunk_no, f"{folder}/chunk_{chunk_no}.json")
        for chunk_no in sorted(chunk_dirs)
    ]
    for mtime_ms, (chunk_no, path) in enumerate(
        chunks, start=time.time_ns() // 1_000_000
    ):
        chunk_dir = chunk_dirs[chunk_no]
        if single_part := fs.only_match(f"{chunk_dir}/part-*"):
            fs.set_modified(single_part, mtime_ms)
            fs.move(single_part, path)
            fs.remove_own_folder(chunk_dir)
        else:
            # Write a newline because Spark does not list empty files. A blank line is not parsed as a record.
            fs.write_text(f"{chunk_dir}/{COMPLETION_MARKER}", "\n")
            fs.set_modified(f"{chunk_dir}/{COMPLETION_MARKER}", mtime_ms)
            fs.move(chunk_dir, path)
    return chunks


def write_record_chunks(
    raw_df: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE
) -> list[ChunkFile]:
    """Write raw records with all their fields, chunked by ``chunk_no`` and ordered by ``seq``, in one shuffle."""
    max_chunk_rows, total_rows = (
        raw_df.groupBy("chunk_no").count().agg(F.max("count"), F.sum("count")).first()
    )
    if max_chunk_rows and max_chunk_rows > lines_per_file:
        lines = _to_json_lines(
            raw_df.repartitionByRange(
                math.ceil(total_rows / lines_per_file), "chunk_no", "seq"
            )
        )
    else:
        lines = _to_json_lines(raw_df).repartition("chunk_no")
    return write_chunk_files(lines, folder)


def move_to_staging(
    spark: SparkSession, chunks: Iterable[ChunkFile], staging: str
) -> None:
    """Move completed chunks into the staging folder, so that a stream never reads a partially written file."""
    fs = FileSystem(spark, staging)
    fs.make_folder(staging)
    for chunk in chunks:
        fs.move(chunk.path, f"{staging}/{file_name(chunk.path)}")


def chunk_of(file: FileInfo) -> Delivery:
    """Return the delivery for a ``.json`` file, which is either a chunk or a chunk folder's completion marker."""
    folder = file.path.removesuffix(f"/{COMPLETION_MARKER}")
    path = folder if folder.endswith(".json") else file.path
    return Delivery.of(path, [file._replace(path=path)])


def list_staged_chunks(spark: SparkSession, staging: str) -> list[Delivery]:
    """List the fully delivered chunks in a staging folder."""
    fs = FileSystem(spark, staging)
    if not fs.exists(staging):
        raise FileNotFoundError(f"there is no staging folder at {staging}")
    files = fs.glob(f"{staging}/[^_.]*.json", files_only=True) + fs.glob(
        f"{staging}/[^_.]*.json/{COMPLETION_MARKER}"
    )
    return sorted(map(chunk_of, files))


def scan_staged(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read raw records from the given chunks as a batch or a stream, depending on ``reader``.

    ``chunk_no`` is parsed from the chunk's name. Files with other names fall back to their modification
    time, which sorts them after the numbered chunks, oldest first.
    """
    parsed_chunk_no = regexp_extract(
        "_metadata.file_path", _CHUNK_NUMBER_PATTERN, 1
    ).try_cast("bigint")
    lines = reader.text(paths).select(
        line_block().alias("block"),
        coalesce(
            parsed_chunk_no, unix_millis("_metadata.file_modification_time")
        ).alias("chunk_no"),
        col("value").alias("line_text"),
    )
    return parse_records(lines, schemas.STAGED_RECORD)


def read_chunks(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read raw records from chunks, adding ``chunk_no`` and ``turn``. Materialize the result before reusing it.

    ``turn`` is the sort key for load order: chunk, then ``seq`` if present, then line position.
    """
    load_order = struct("chunk_no", "seq", line_origin(col("block")).alias("origin"))
    return scan_staged(spark.read, paths).withColumn("turn", load_order).drop("block")


def read_staged(spark: SparkSession, staging: str) -> DataFrame:
    """Read all fully delivered chunks in a staging folder with :func:`read_chunks`."""
    return read_chunks(
        spark, [chunk.path for chunk in list_staged_chunks(spark, staging)]
    )


def _to_json_lines(raw_df: DataFrame) -> DataFrame:
    columns = raw_df.drop("chunk_no").columns
    fields = (
        col(column).alias(schemas.DUMP_FIELD_ALIASES.get(column, column))
        for column in columns
    )
    return raw_df.select(
        "chunk_no",
        col("seq").alias("line_no"),
        to_json(struct(*fields)).alias("line_text"),
    )
