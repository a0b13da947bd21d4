"""Jobs that parse the source dump, profile it and split it into chunks.

They take the dump as ``lines``: a DataFrame with ``line_text`` and a unique, sortable ``origin``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode_outer

from byline.functions.json_lines import is_json_object, json_field_types
from byline.operators.ranking import with_position
from byline.sources.files import safe_overwrite_writer
from byline.sources.records import parse_lines, read_lines
from byline.sources.staging import LINES_PER_FILE, QUARANTINE_FOLDER, write_chunk_files
from byline.sources.workspace import (
    materialize,
    materialize_with_metrics,
    temporary_workspace,
)

# The default split: three chunks of 50,000 records.
N_CHUNKS = 3
CHUNK_SIZE = 50_000

QUARANTINE_PATH = f"{QUARANTINE_FOLDER}/lines"


class MalformedDumpError(ValueError):
    """Raised in strict mode when the dump contains lines that are not JSON objects."""


def scan_dump(lines: DataFrame, path: str) -> DataFrame:
    """Parse the dump in one pass, write it as Parquet and return all rows read back from the output.

    Parsed records are written to ``path/is_record=true``. Malformed lines are quarantined, with their origin
    and text, in ``path/is_record=false``.
    """
    parsed = parse_lines(lines).withColumn(
        "line_text", expr("if(is_record, NULL, line_text)")
    )
    safe_overwrite_writer(parsed, path).partitionBy("is_record").parquet(path)
    return (
        lines.sparkSession.read.schema(parsed.schema)
        .parquet(path)
        .select(parsed.columns)
    )


def profile_schema(lines: DataFrame) -> DataFrame:
    """Return the frequency and first origin of each combination of top-level key and JSON type."""
    text = col("line_text")
    # Every object, even an empty one, explodes to exactly one first row, so the same pass also counts objects.
    fields = lines.filter(is_json_object(text)).select(
        "origin",
        posexplode_outer(json_field_types(text)).alias(
            "field_no", "field", "json_type"
        ),
    )
    counts, totals = materialize_with_metrics(
        fields.groupBy("field", "json_type").agg(
            expr("count(*) AS n_records"),
            expr("count_if(coalesce(field_no, 0) = 0) AS n_first"),
            expr("min(origin) AS first_origin"),
        ),
        n_objects=F.sum("n_first"),
    )
    share = col("n_records") / lit(totals["n_objects"]).cast("double")
    return counts.filter("field IS NOT NULL").select(
        "field", "json_type", "n_records", share.alias("share"), "first_origin"
    )


def split_dump_file(
    spark: SparkSession,
    dump_path: str,
    output_dir: str,
    n_chunks: int = N_CHUNKS,
    chunk_size: int | None = CHUNK_SIZE,
    strict: bool = False,
) -> None:
    """Run :func:`split_dump` on a JSON Lines file or a directory of such files."""
    with temporary_workspace(spark):
        split_dump(
            materialize(read_lines(spark, dump_path), "lines"),
            output_dir,
            n_chunks,
            chunk_size,
            strict,
        )


def split_dump(
    lines: DataFrame,
    output_dir: str,
    n_chunks: int = N_CHUNKS,
    chunk_size: int | None = CHUNK_SIZE,
    strict: bool = False,
    lines_per_file: int = LINES_PER_FILE,
) -> DataFrame:
    """Write the dump's first records, unchanged and in order, as consecutive chunk files.

    A chunk of more than ``lines_per_file`` records becomes a directory of part files written in parallel.
    With ``chunk_size=None`` the whole dump is divided evenly. Chunks from a previous run are overwritten.
    Malformed lines are quarantined in ``output_dir/_set_aside/lines``; if ``strict``, they fail the job first.
    Returns the ``chunk_no`` and ``line_no`` assigned to each ``origin``, which must be a materialized column.
    """
    if n_chunks < 1 or (chunk_size is not None and chunk_size < 1):
        raise ValueError("the number of chunks and their size must be positive")

    # Only origins are sorted and numbered. The text is shuffled later, and only for the selected lines.
    flagged = lines.withColumn("is_record", is_json_object(col("line_text")))
    validated, counts = materialize_with_metrics(
        flagged.selectExpr(
            "origin", "is_record", "if(is_record, NULL, line_text) AS line_text"
        ),
        n_records=expr("count_if(is_record)"),
        n_unreadable=expr("count_if(NOT is_record)"),
    )
    if strict and counts["n_unreadable"]:
        raise MalformedDumpError(
            f"{counts['n_unreadable']} lines of the dump are not JSON objects"
        )

    size = chunk_size or max(-(-counts["n_records"] // n_chunks), 1)
    numbered = with_position(
        validated.filter("is_record").select("origin"), ["origin"], "position"
    )
    assignments = numbered.selectExpr(
        "origin", f"position div {size} AS chunk_no", f"position % {size} AS line_no"
    )
    if size * n_chunks < counts["n_records"]:
        # Materialize so Spark knows how few origins remain and can join them without shuffling the dump.
        assignments = materialize(
            assignments.filter(f"chunk_no < {n_chunks}"), "placed"
        )

    files_per_chunk = max(math.ceil(min(size, counts["n_records"]) / lines_per_file), 1)
    n_output_chunks = max(min(math.ceil(counts["n_records"] / size), n_chunks), 1)
    partition_id = expr(
        f"int(chunk_no * {files_per_chunk} + line_no div {lines_per_file})"
    )
    write_chunk_files(
        lines.join(assignments, "origin").repartitionById(
            n_output_chunks * files_per_chunk, partition_id
        ),
        output_dir,
    )
    validated.filter("NOT is_record").drop("is_record").write.parquet(
        f"{output_dir}/{QUARANTINE_PATH}"
    )
    return assignments
