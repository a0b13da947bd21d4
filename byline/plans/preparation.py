"""Jobs that prepare the loader's inputs: hand-offs, taxonomy files and backfill chunks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from byline.operators.cleaning import clean, explode_category_codes
from byline.operators.joins import skew_join
from byline.operators.ranking import with_position
from byline.operators.taxonomy import extract_entries, known_codes
from byline.sources.deliveries import Delivery
from byline.sources.files import FileSystem
from byline.sources.handoffs import hand_off
from byline.sources.records import read_lines, parse_records, write_handoff
from byline.sources.staging import read_chunks, write_record_chunks
from byline.sources.taxonomy_files import read_pages, write_page_taxonomies
from byline.sources.workspace import run_in_parallel, materialize_with_metrics


def clean_file(spark: SparkSession, input_path: str, handoff_path: str) -> None:
    """Clean raw JSON lines into a hand-off folder, overwriting any existing output.

    Runs in one pass without a shuffle. Each record keeps its ``origin`` so the loader can restore the input order.
    """
    write_handoff(
        clean(parse_records(read_lines(spark, input_path)), keep=["origin"]),
        handoff_path,
    )


def clean_chunks(
    spark: SparkSession, chunks: Sequence[Delivery], handoff_dir: str
) -> None:
    """Clean each chunk into a separate hand-off in ``handoff_dir``, skipping chunks that were already processed."""

    def clean_chunk(chunk: Delivery) -> DataFrame:
        return clean(
            read_chunks(spark, [chunk.path]), keep=["chunk_no", "seq", "turn.origin"]
        )

    FileSystem(spark, handoff_dir).make_folder(handoff_dir)
    run_in_parallel(
        spark,
        [
            partial(hand_off, spark, chunk, handoff_dir, partial(clean_chunk, chunk))
            for chunk in chunks
        ],
    )


def extract_taxonomy(spark: SparkSession, pages_path: str, taxonomy_path: str) -> None:
    """Write a taxonomy file for each saved subject page, overwriting existing files."""
    pages = read_pages(spark, pages_path)
    write_page_taxonomies(pages, extract_entries(pages), taxonomy_path)


def backfill_rejected(
    raw: DataFrame, pages: DataFrame, categories: DataFrame, output_dir: str
) -> DataFrame:
    """Restage records that had no known code on arrival but have one on a later taxonomy page.

    ``raw`` holds staged records with materialized ``chunk_no`` and ``turn`` columns. Eligible records are written
    to ``output_dir`` in load order, as one chunk that loads after all existing chunks and every page it depends on.
    Returns them with the first page that makes them valid (``ready_chunk_no``) and their lowest ``code`` on it.
    """
    valid_codes = known_codes(categories, extract_entries(pages))
    record_codes = skew_join(
        explode_category_codes(raw, ["turn", "chunk_no", "doi"]), valid_codes, "code"
    )
    eligible, metrics = materialize_with_metrics(
        record_codes.groupBy("turn", "chunk_no", "doi")
        .agg(expr("min(struct(since, code)) AS earliest"))
        .filter("earliest.since > chunk_no")
        .selectExpr(
            "turn",
            "chunk_no",
            "doi",
            "earliest.since AS ready_chunk_no",
            "earliest.code",
        ),
        last_page=F.max("ready_chunk_no"),
    )
    last_chunk_no = raw.agg(F.max("chunk_no")).first()[0]
    new_chunk_no = (
        0
        if metrics["last_page"] is None
        else max(last_chunk_no + 1, metrics["last_page"])
    )
    backfill = with_position(raw.join(eligible, "turn", "left_semi"), ["turn"], "seq")
    write_record_chunks(
        backfill.drop("turn").withColumn("chunk_no", lit(new_chunk_no).cast("bigint")),
        output_dir,
    )
    return eligible
