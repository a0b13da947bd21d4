"""I/O for saved subject pages and taxonomy files (one JSON array of ``{"code", "name"}`` objects per page)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, posexplode, regexp_extract

from byline import schemas
from byline.sources.files import FileSystem, safe_overwrite_writer

# collect_list is bounded: a document is no larger than the single page that its entries come from.
_JSON_DOCUMENT_EXPR = """
    to_json(transform(
        array_sort(collect_list(if(entry_no IS NULL, NULL, struct(entry_no, code, name)))),
        entry -> named_struct('code', entry.code, 'name', entry.name)
    )) AS document"""


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read subject pages as ``(chunk_no, html)`` from a Parquet table or from saved ``.html`` files.

    A file named like ``page_7.html`` is effective from chunk 7; one without a number is effective from the start.
    """
    if not path.endswith(".html") and not FileSystem(spark, path).glob(
        f"{path}/*.html"
    ):
        return spark.read.schema(schemas.TAXONOMY_PAGE).parquet(path)
    chunk_no = regexp_extract("_metadata.file_name", r"([0-9]+)\.html\z", 1).try_cast(
        "bigint"
    )
    pages = spark.read.text(path, wholetext=True, pathGlobFilter="*.html")
    return pages.select(chunk_no.alias("chunk_no"), col("value").alias("html"))


def write_taxonomy(entries: DataFrame, path: str) -> None:
    """Write the entries of one page as a single JSON document, overwriting any existing one."""
    safe_overwrite_writer(entries.agg(expr(_JSON_DOCUMENT_EXPR)), path).text(path)


def write_page_taxonomies(pages: DataFrame, entries: DataFrame, path: str) -> None:
    """Write one JSON document per page under ``path/chunk_no=<n>``. A page without entries gets an empty array."""
    page_entries = entries.unionByName(
        pages.select("chunk_no"), allowMissingColumns=True
    )
    documents = page_entries.groupBy("chunk_no").agg(expr(_JSON_DOCUMENT_EXPR))
    safe_overwrite_writer(documents, path).partitionBy("chunk_no").text(path)


def read_taxonomy(spark: SparkSession, path: str) -> DataFrame:
    """Read taxonomy entries from the JSON documents under ``path``, failing on any malformed document."""
    chunk_no = regexp_extract(
        "_metadata.file_path", r"/chunk_no=(-?[0-9]+)/[^/]+\z", 1
    ).try_cast("bigint")
    parsed_entries = from_json(
        "value", f"array<struct<{schemas.CATEGORY}>>", {"mode": "FAILFAST"}
    )
    return (
        spark.read.text(path, wholetext=True, recursiveFileLookup=True)
        .select(
            chunk_no.alias("chunk_no"),
            posexplode(parsed_entries).alias("entry_no", "entry"),
        )
        .selectExpr("chunk_no", "bigint(entry_no) AS entry_no", "entry.*")
        .filter("code IS NOT NULL")
    )
