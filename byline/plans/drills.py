"""A fault-injecting graph store for testing recovery on a working copy of the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame

from byline.sources.store import GraphStore


class PlannedOutage(RuntimeError):
    """Raised to simulate a failure during a recovery drill."""


class FailingGraphStore(GraphStore):
    """A store that writes publications and other tables normally, but fails when writing author edges."""

    def write_folder(self, name: str, df: DataFrame) -> str:
        if name == "is_author":
            raise PlannedOutage(f"stopped before writing {name}")
        return super().write_folder(name, df)
