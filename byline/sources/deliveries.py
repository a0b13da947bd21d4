"""Detect inputs that a store has not yet consumed, and archive those that it has.

A job records its inputs in the ``progress`` of the same commit as their results, so each is applied exactly once.
Inputs removed from their folder are no longer tracked, which bounds that state by the size of the folder listing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, xxhash64

from byline.operators.taxonomy import MIN_SEQUENCE, extract_entries
from byline.sources.files import FileInfo, FileSystem, file_name
from byline.sources.taxonomy_files import read_pages
from byline.sources.workspace import materialize

Progress = Mapping[str, Any]


class Delivery(NamedTuple):
    """A file or folder consumed as a unit. Its ``stamp`` is a fingerprint that changes on redelivery."""

    path: str
    stamp: str

    @classmethod
    def of(cls, path: str, files: Iterable[FileInfo]) -> Delivery:
        """Create a delivery for ``path``, fingerprinted by the names, sizes and modification times of ``files``."""
        metadata = repr([(file.name, file.size, file.modified) for file in files])
        return cls(path, hashlib.sha256(metadata.encode()).hexdigest()[:16])


def find_unconsumed_deliveries(
    spark: SparkSession, source: str, deliveries: Sequence[Delivery], progress: Progress
) -> tuple[list[str], Progress]:
    """Return the paths of the unconsumed ``deliveries`` at ``source``, and the progress to commit with them."""
    key = f"files {FileSystem(spark, source).qualified(source)}"
    consumed = set(progress.get(key, []))
    return [path for path, stamp in deliveries if stamp not in consumed], {
        key: [stamp for _, stamp in deliveries]
    }


def due_entries(
    spark: SparkSession,
    pages_path: str,
    progress: Progress,
    last_chunk: int | None = None,
) -> tuple[DataFrame | None, Progress]:
    """Return the entries of new or changed taxonomy pages up to ``last_chunk``, if any, and the progress to commit.

    When a page arrives late, the higher-numbered pages already merged are reprocessed with it, so that their
    category names still take precedence. An unnumbered page sorts first.
    """
    key = f"page digests {FileSystem(spark, pages_path).qualified(pages_path)}"
    pages = read_pages(spark, pages_path)
    page_no_col = coalesce("chunk_no", lit(MIN_SEQUENCE))
    digests = set(map(tuple, pages.select(page_no_col, xxhash64("html")).collect()))
    merged = digests.intersection(map(tuple, progress.get(key, [])))
    new = {
        page for page in digests - merged if last_chunk is None or page[0] <= last_chunk
    }
    if not new:
        return None, {}
    min_page_no, _ = min(new)
    pending_pages = pages.filter(
        page_no_col.isin(
            [page_no for page_no, _ in merged | new if page_no >= min_page_no]
        )
    )
    return materialize(extract_entries(pending_pages), "entries"), {
        key: sorted(merged | new)
    }


def archive_deliveries(
    spark: SparkSession, deliveries: Iterable[Delivery], archive_dir: str
) -> None:
    """Move consumed deliveries to ``archive_dir``, prefixed with their fingerprints so that names can be reused."""
    for path, stamp in deliveries:
        FileSystem(spark, path).move(path, f"{archive_dir}/{stamp}-{file_name(path)}")
