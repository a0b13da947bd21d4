"""Read and write raw and cleaned records as JSON Lines, with explicit schemas and a recoverable line order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)

from byline import schemas
from byline.functions.json_lines import parse_json_object
from byline.functions.text import iso_date
from byline.sources.files import safe_overwrite_writer


def line_block() -> Column:
    """Return a scanned line's source file and block offset as a struct that sorts in read order.

    The first number in the file name is zero-padded, so that ``part-9`` sorts before ``part-10``.
    """
    padded_name = regexp_replace(
        "_metadata.file_name", r"\A(?<stem>\D*+)(?=\d)", "${stem}000000000"
    )
    file_sort_key = regexp_replace(padded_name, r"\A(\D*+)0*(\d{10})", "$1$2")
    return struct(
        file_sort_key.alias("file"), col("_metadata.file_block_start").alias("block")
    )


def line_origin(block: Column) -> Column:
    """Return a unique key that sorts lines in file order. Apply it before any shuffle.

    A single task reads each block sequentially, so the key is stable across task retries.
    A later scan may split files differently if the cluster has changed, so materialize lines before reusing them.
    """
    return block.withField("line", monotonically_increasing_id())


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a text file or a folder of text files, returning each line's ``origin`` and ``line_text``."""
    return spark.read.text(path).select(
        line_origin(line_block()).alias("origin"), col("value").alias("line_text")
    )


def write_lines(lines: DataFrame, order_by: str, path: str) -> None:
    """Write ``line_text`` as a folder of text files that :func:`read_lines` reads back in the same order."""
    safe_overwrite_writer(lines.orderBy(order_by).select("line_text"), path).text(path)


def parse_lines(lines: DataFrame, schema: str = schemas.DUMP_RECORD) -> DataFrame:
    """Add ``is_record`` and the fields of ``schema``, which are null for lines that are not JSON objects."""
    # Exploding a one-element array blocks predicate pushdown, which would parse the JSON again in later filters.
    record = explode(array(parse_json_object(col("line_text"), schema)))
    return (
        lines.select("*", record.alias("record"))
        .selectExpr(*lines.columns, "record IS NOT NULL AS is_record", "record.*")
        .withColumnsRenamed(
            {
                source_name: column
                for column, source_name in schemas.DUMP_FIELD_ALIASES.items()
            }
        )
    )


def parse_records(lines: DataFrame, schema: str = schemas.DUMP_RECORD) -> DataFrame:
    """Parse ``lines`` into raw records, dropping malformed lines."""
    return parse_lines(lines, schema).filter("is_record").drop("is_record", "line_text")


def write_handoff(cleaned_df: DataFrame, path: str) -> None:
    """Write cleaned records for the loader, overwriting any previous hand-off at ``path``."""
    safe_overwrite_writer(cleaned_df, path).json(path)


def read_handoff(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read one or more hand-offs as typed records with a ``turn`` sort key. A malformed line fails the read.

    ``turn`` orders records by their stored ``chunk_no``, ``seq`` and ``origin``, then by position in the files.
    """
    schema = f"{schemas.HANDOFF_RECORD}, chunk_no bigint, origin {schemas.ORIGIN}"
    records = spark.read.schema(schema).json(path, mode="FAILFAST")
    return records.withColumns(
        {
            "update_date": iso_date("update_date"),
            "submitter": expr("if(submitter.name IS NULL, NULL, submitter)"),
            "turn": struct(
                "chunk_no", "seq", "origin", line_origin(line_block()).alias("position")
            ),
        }
    ).drop("chunk_no", "origin")
