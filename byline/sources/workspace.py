"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Materializing a result truncates its lineage, protects it against executor loss, and gives the optimiser
accurate size statistics for choosing broadcast joins.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from byline.sources.files import FileSystem, safe_overwrite_writer

T = TypeVar("T")

PARALLEL_ACTIONS = 16

_scope: ContextVar[str | None] = ContextVar("workspace_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    """Return a temporary folder that is deleted on process exit, without changing the session config."""
    folder = tempfile.mkdtemp(prefix="byline-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return Path(folder).as_uri()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{_scope.get() or shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Write results out before leaving the block."""
    folder = new_folder(spark, "work")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        FileSystem(spark, folder).remove_own_folder(folder)


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and read it back."""
    safe_overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str = "table") -> DataFrame:
    """Compute ``rows`` once, write the result to the shared folder, and read it back."""
    return save_table(rows, new_folder(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute aggregate metrics in the same pass."""
    observation = Observation()
    df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return df, observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows in the same pass."""
    df, metrics = materialize_with_metrics(rows, n_rows=count("*"))
    return df, metrics["n_rows"]


class IterationState:
    """State of an iterative algorithm. Finalized rows are written once; active rows are replaced each iteration."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_folder(spark, "passes")
        self._n_passes = 0

    def store(
        self, rows: DataFrame, is_active: Column, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write one iteration. Return its materialized active rows and the metrics over all its rows."""
        observation = Observation()
        folder = f"{self._folder}/pass={self._n_passes}"
        observed = rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
        observed.withColumn("is_open", is_active.cast("int")).write.partitionBy(
            "is_open"
        ).parquet(folder)
        if self._n_passes:
            FileSystem(self._spark, folder).remove_own_folder(
                f"{self._folder}/pass={self._n_passes - 1}/is_open=1"
            )
        self._n_passes += 1
        return (
            self._read(folder, rows).filter("is_open = 1").select(rows.columns),
            observation.get,
        )

    def result(self, active_rows: DataFrame) -> DataFrame:
        """Return the ``active_rows`` of the last iteration together with all finalized rows."""
        return (
            self._read(self._folder, active_rows).select(active_rows.columns)
            if self._n_passes
            else active_rows
        )

    def _read(self, folder: str, schema_source: DataFrame) -> DataFrame:
        return self._spark.read.schema(
            schema_source.withColumn("is_open", lit(1)).schema
        ).parquet(folder)


def run_in_parallel(spark: SparkSession, actions: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all of them before raising any exception."""
    with ThreadPoolExecutor(PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
