"""Record-level streams for cleaning, labelling, deduplication and late-data detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    lit,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from byline import schemas
from byline.functions.text import has_doi, iso_date
from byline.operators import taxonomy
from byline.operators.cleaning import explode_category_codes
from byline.operators.joins import prefilter_by_key_hash, skew_join
from byline.plans.preparation import clean_chunks
from byline.sources.deliveries import due_entries
from byline.sources.files import FileSystem
from byline.sources.store import Changes, Commit, Table
from byline.streaming.feed import MicroBatch, Feed, LiveTable

LATE_AFTER_DAYS = 30

# The raw fields that the load uses; records that match on all of them are duplicates.
LOADED_FIELDS = [
    "doi",
    "title",
    "report_no",
    "update_date",
    "categories",
    "comments",
    "submitter",
    "authors_parsed",
]


def start_cleaning(
    spark: SparkSession, config: Feed, handoff_path: str
) -> StreamingQuery:
    """Clean each incoming chunk exactly once and write it as a separate hand-off under ``handoff_path``."""
    FileSystem(spark, handoff_path).make_folder(handoff_path)
    return config.start_chunks(
        spark, lambda chunks, _: clean_chunks(spark, chunks, handoff_path)
    )


class LabelledRecords(LiveTable):
    """Each record's category codes, enriched with names from the taxonomy in effect when its chunk arrived."""

    TABLES = {
        "result": Table(
            "seq bigint, code string, chunk_no bigint, doi string, category_name string"
        ),
        "listed": Table(schemas.CATEGORY, key=["code"]),
    }

    def __init__(self, path: str, categories: DataFrame, pages_path: str) -> None:
        super().__init__(categories.sparkSession, path)
        self.categories = categories
        self.pages_path = pages_path

    def prepare(self, raw: DataFrame) -> DataFrame:
        return explode_category_codes(raw, ["seq", "chunk_no", "doi"])

    def changes(self, batch: MicroBatch, head: Commit) -> Changes:
        entries, progress = due_entries(
            self.store.spark, self.pages_path, head.progress, batch.chunk_no
        )
        category_updates = (
            self.categories.limit(0)
            if entries is None
            else taxonomy.latest_names(entries)
        )
        lookup = taxonomy.merge_category_tables(
            self.categories, self.store.read("listed", head), category_updates
        )
        labelled = skew_join(
            batch.records, lookup.withColumnRenamed("name", "category_name"), "code"
        )
        return Changes({"result": labelled, "listed": category_updates}, progress)


class DeduplicatedRecords(LiveTable):
    """Raw records deduplicated against the stream's entire history.

    The result table doubles as the deduplication state: each row carries a SHA-256 ``digest`` of its fields.
    """

    TABLES = {
        "result": Table(
            "digest binary, chunk_no bigint, seq bigint, doi string, title string, report_no string, "
            "update_date string, categories string, comments string, submitter string, "
            "authors_parsed array<array<string>>"
        )
    }
    BY_CHUNK = False

    def prepare(self, raw: DataFrame) -> DataFrame:
        digest = unhex(sha2(to_json(struct(*LOADED_FIELDS)), 256))
        return raw.filter(has_doi()).select(
            digest.alias("digest"), "turn", "chunk_no", "seq", *LOADED_FIELDS
        )

    def changes(self, batch: MicroBatch, head: Commit) -> Changes:
        first_record = min_by(struct("chunk_no", "seq", *LOADED_FIELDS), "turn")
        deduplicated = (
            batch.records.groupBy("digest")
            .agg(first_record.alias("first"))
            .select("digest", "first.*")
        )
        existing = prefilter_by_key_hash(
            self.store.read("result", head), batch.records, ["digest"], batch.n_rows
        )
        return Changes({"result": deduplicated.join(existing, "digest", "left_anti")})


class LateRecords(LiveTable):
    """Late records, dated far behind the high-water mark of all earlier chunks. They may overwrite newer data."""

    TABLES = {
        "result": Table(
            "seq bigint, chunk_no bigint, doi string, update_date date, high_date date, days_behind int"
        ),
        "latest_dates": Table("chunk_no bigint, latest_date date"),
    }

    def __init__(
        self, spark: SparkSession, path: str, late_after_days: int = LATE_AFTER_DAYS
    ) -> None:
        super().__init__(spark, path)
        self.late_after_days = late_after_days

    def prepare(self, raw: DataFrame) -> DataFrame:
        return raw.filter(has_doi()).select(
            "seq", "chunk_no", "doi", iso_date("update_date").alias("update_date")
        )

    def changes(self, batch: MicroBatch, head: Commit) -> Changes:
        previous_dates = self.store.read("latest_dates", head).filter(
            col("chunk_no") < batch.chunk_no
        )
        high_water_mark = previous_dates.agg(F.max("latest_date")).first()[0]
        late_records = (
            batch.records.withColumn("high_date", lit(high_water_mark).cast("date"))
            .withColumn("days_behind", datediff("high_date", "update_date"))
            .filter(col("days_behind") > self.late_after_days)
        )
        latest_dates = batch.records.groupBy("chunk_no").agg(
            F.max("update_date").alias("latest_date")
        )
        return Changes({"result": late_records, "latest_dates": latest_dates})
