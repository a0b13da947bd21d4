"""Publish and list cleaned chunks for the loader, with one hand-off per chunk."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from byline.sources.deliveries import Delivery
from byline.sources.files import FileSystem, file_name
from byline.sources.records import write_handoff

_PREFIX = "handoff_"


def hand_off(
    spark: SparkSession, chunk: Delivery, folder: str, cleaned: Callable[[], DataFrame]
) -> None:
    """Publish a chunk's cleaned records to ``folder`` atomically and idempotently.

    A separate marker file records the write, because the loader may archive the hand-off at any time.
    """
    fs = FileSystem(spark, folder)
    name = f"{_PREFIX}{file_name(chunk.path).removesuffix('.json')}_{chunk.stamp}"
    temp_path = f"{folder}/_drafts/{name}"
    marker_path = f"{folder}/_written/{name}"
    if not fs.exists(marker_path):
        write_handoff(cleaned(), temp_path)
        fs.write_text(marker_path, "")
    if fs.exists(temp_path):
        fs.move(temp_path, f"{folder}/{name}")


def list_pending_handoffs(spark: SparkSession, path: str) -> list[Delivery]:
    """List the hand-offs in a folder written by :func:`hand_off`. Treat any other path as a single hand-off."""
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        raise FileNotFoundError(f"there is no hand-off at {path}")
    entries = [
        entry for entry in fs.list(path) if not entry.name.startswith(("_", "."))
    ]
    if all(entry.name.startswith(_PREFIX) for entry in entries):
        return [Delivery.of(entry.path, fs.list(entry.path)) for entry in entries]
    return [Delivery.of(path, entries)]
