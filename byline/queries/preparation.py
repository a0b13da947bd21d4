"""Queries that prepare the loader's inputs from the dump and the taxonomy pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from byline.operators import cleaning, taxonomy
from byline.operators.ranking import with_position_in_group
from byline.plans import dump, preparation
from byline.sources.records import read_handoff, write_handoff, write_lines
from byline.sources.staging import read_staged
from byline.sources.tables import read_table, table_path
from byline.sources.taxonomy_files import read_taxonomy, write_taxonomy
from byline.sources.workspace import new_folder, save_table

N_EVEN_CHUNKS = 32


def dump_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each dump line into typed fields, flagging malformed lines."""
    scanned = dump.scan_dump(
        _read_dump_lines(spark, folder), new_folder(spark, "scanned")
    )
    return scanned.drop("line_text").withColumnRenamed("origin", "line_offset")


def dump_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the dump's top-level keys and their observed JSON types."""
    return dump.profile_schema(_read_dump_lines(spark, folder)).withColumnRenamed(
        "first_origin", "first_offset"
    )


def dump_split(
    spark: SparkSession,
    folder: str,
    n_chunks: int = dump.N_CHUNKS,
    chunk_size: int = dump.CHUNK_SIZE,
) -> DataFrame:
    """Split the dump's first records into chunk files and list the records in each file."""
    chunks_path = new_folder(spark, "chunks")
    dump.split_dump(_read_dump_lines(spark, folder), chunks_path, n_chunks, chunk_size)
    records = read_staged(spark, chunks_path).select(
        "chunk_no", "turn.origin", "id", "doi"
    )
    numbered = with_position_in_group(records, ["chunk_no"], ["origin"], "line_no")
    return numbered.select("chunk_no", "line_no", "id", "doi")


def dump_split_even(
    spark: SparkSession, folder: str, n_chunks: int = N_EVEN_CHUNKS
) -> DataFrame:
    """Split the full dump into equal-sized chunks and return each chunk's record count and offset range."""
    chunks_path = new_folder(spark, "chunks")
    chunk_assignments = dump.split_dump(
        _read_dump_lines(spark, folder), chunks_path, n_chunks, chunk_size=None
    )
    offset_aggs = F.min("origin").alias("first_offset"), F.max("origin").alias(
        "last_offset"
    )
    record_counts = (
        read_staged(spark, chunks_path)
        .groupBy("chunk_no")
        .agg(count("*").alias("n_records"))
    )
    return record_counts.join(
        chunk_assignments.groupBy("chunk_no").agg(*offset_aggs), "chunk_no"
    )


def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw records, dropping those without a DOI."""
    cleaned = cleaning.clean(read_table(spark, folder, "raw_records"), keep=["seq"])
    return save_table(cleaned, new_folder(spark, "cleaned"))


def clean_chunk_file(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the dump as one file, run the cleaning job and return the hand-off records."""
    staged_path = new_folder(spark, "staged")
    handoff_path = new_folder(spark, "handoff")
    write_lines(_read_dump_lines(spark, folder), "origin", staged_path)
    preparation.clean_file(spark, staged_path, handoff_path)
    return read_handoff(spark, handoff_path).drop("seq", "turn")


def handoff_file_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the hand-off records as JSON and read them back as the loader does."""
    handoff_path = new_folder(spark, "handoff")
    write_handoff(read_table(spark, folder, "handoff_records"), handoff_path)
    return read_handoff(spark, handoff_path).drop("turn")


def author_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the authors of each raw record with their byline positions."""
    return cleaning.author_positions(read_table(spark, folder, "raw_records"))


def submitter_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each raw record's submitter to one of its authors."""
    return cleaning.resolve_submitters(read_table(spark, folder, "raw_records"))


def taxonomy_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the entries of the taxonomy pages to files and read them back."""
    taxonomy_path = new_folder(spark, "taxonomies")
    preparation.extract_taxonomy(
        spark, table_path(folder, "taxonomy_pages"), taxonomy_path
    )
    return read_taxonomy(spark, taxonomy_path)


def taxonomy_file_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the taxonomy entries as one JSON array and read them back."""
    taxonomy_path = new_folder(spark, "taxonomy")
    write_taxonomy(read_table(spark, folder, "taxonomy_entries"), taxonomy_path)
    return read_taxonomy(spark, taxonomy_path).selectExpr(
        "entry_no AS element_no", "code", "name"
    )


def taxonomy_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the categories added, dropped or renamed between consecutive taxonomy pages."""
    return taxonomy.diff_taxonomy_pages(
        taxonomy.extract_entries(read_table(spark, folder, "taxonomy_pages"))
    )


def rejected_records_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Restage and list the rejected records whose categories appear only in a later taxonomy page."""
    backfilled = preparation.backfill_rejected(
        read_table(spark, folder, "raw_records").withColumn(
            "turn", struct("chunk_no", "seq")
        ),
        read_table(spark, folder, "taxonomy_pages"),
        read_table(spark, folder, "graph_categories"),
        new_folder(spark, "backfill"),
    )
    return backfilled.select("turn.seq", "chunk_no", "doi", "ready_chunk_no", "code")


def _read_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dump_lines").withColumnRenamed(
        "line_offset", "origin"
    )
