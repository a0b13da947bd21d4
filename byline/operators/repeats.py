"""Duplicate detection and removal for tables whose rows should be unique."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from byline.sources.workspace import materialize


def may_have_duplicates(df: DataFrame) -> bool:
    """Check for possible duplicate rows. Shuffles only 128-bit fingerprints, which is cheaper than ``distinct``."""
    fingerprint = [xxhash64(lit(seed), *df.columns) for seed in (1, 2)]
    return not df.groupBy(*fingerprint).count().filter("count > 1").isEmpty()


def deduplicate_if_needed(df: DataFrame) -> DataFrame:
    """Remove duplicate rows. In the usual case that there are none, return ``df`` without copying it."""
    return materialize(df.distinct(), "distinct") if may_have_duplicates(df) else df
