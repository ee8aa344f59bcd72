"""Spark session configuration, shared scratch space and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playledger.sources import filesystem

T = TypeVar("T")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A hot key (a hit track or shared account) can skew a join partition; splitting it is worth a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2000 partitions Spark keeps only the average size of most shuffle blocks, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Streaming state has one row per user, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A load generates more classes than the default cache size of 100, and evicted classes are recompiled.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression dominates plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scoped_folders: ContextVar[list[filesystem.TemporaryFolder]] = ContextVar(
    "scoped_folders"
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's preferred settings; results never depend on them."""
    builder = SparkSession.builder.appName("playledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return one row with no columns, for selecting literals. Unlike ``createDataFrame``, starts no Python worker."""
    return spark.range(1, numPartitions=1).select()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder accessible to all executors. It is deleted when the application exits."""
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        base_dir = tempfile.gettempdir()
    folder = f"{base_dir.rstrip('/')}/playledger-{purpose}-{uuid.uuid4().hex}"
    _scoped_folders.get([]).append(filesystem.TemporaryFolder(spark, folder))
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within the block on exit. Intended for long-running applications.

    DataFrames computed in the block may be backed by those folders, so write or collect them inside it.
    """
    with _track_scratch_folders() as created_folders:
        try:
            yield
        finally:
            for folder in created_folders:
                folder.release()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``, it produces
    compressed columnar files and accurate size statistics, which Spark uses to plan downstream joins.
    """
    return _write_and_read_back(
        f"{create_scratch_folder(rows.sparkSession, 'step')}/rows", rows
    )


def materialize_scoped(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate scratch folders it created."""
    folder = f"{create_scratch_folder(spark, 'step')}/rows"
    with scratch_scope():
        return _write_and_read_back(folder, build_fn())


def _write_and_read_back(folder: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        filesystem.escape_glob(folder)
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with aggregate metrics observed during the same write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


class IterationMaterializer:
    """Materializes each iteration of a loop with ``materialize_with_metrics``, then deletes the previous one."""

    def __init__(self):
        self._folders: list[filesystem.TemporaryFolder] = []

    def store(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize a DataFrame and return it with its metrics. The previous iteration becomes unreadable."""
        with _track_scratch_folders() as created_folders:
            result = materialize_with_metrics(rows, **metrics)
        _scoped_folders.get([]).extend(created_folders)
        for folder in self._folders:
            folder.release()
        self._folders = created_folders
        return result


@contextmanager
def _track_scratch_folders() -> Iterator[list[filesystem.TemporaryFolder]]:
    token = _scoped_folders.set([])
    try:
        yield _scoped_folders.get()
    finally:
        _scoped_folders.reset(token)


@contextmanager
def started_together(
    spark: SparkSession, *jobs: Callable[[], T]
) -> Iterator[list[Future[T]]]:
    """Submit independent Spark jobs concurrently, so that small jobs use the cores a large one leaves idle.

    Yields their futures and waits for all jobs to finish on exit.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        yield [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run jobs concurrently with ``started_together`` and return their results in submission order."""
    with started_together(spark, *jobs) as futures:
        return [future.result() for future in futures]
