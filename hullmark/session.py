"""Spark session setup and shared scratch storage for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hullmark.sources.files import temporary_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SCOPE_DIR_KEY = "hullmark.scope.folder"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with sensible defaults. The library also works with any other session."""
    builder = SparkSession.builder.appName("hullmark")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may go without the setting; it gets a temporary folder. Within a
    ``scratch_scope``, this is the scope's own part of the folder.
    """
    if scope_dir := spark.conf.get(_SCOPE_DIR_KEY, None):
        return scope_dir
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hullmark-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/hullmark-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back.

    This truncates the lineage and survives executor loss. Downstream steps also get column pruning and accurate
    size statistics, which a cached or checkpointed DataFrame does not provide.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def scratch_tables(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` variant whose tables are deleted on exit, for loops and large intermediate results."""
    with temporary_folder(spark, get_shared_dir(spark), label) as scratch_dir:
        yield lambda df: _write_and_reload(df, f"{scratch_dir}/{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Redirect all of the session's intermediate tables to a new directory that is deleted on exit.

    Wrap the entire job and save its results inside the block, as they may depend on those tables. Scopes can be
    nested. Concurrent jobs each need their own ``newSession()``.
    """
    previous_dir = spark.conf.get(_SCOPE_DIR_KEY, "")
    with temporary_folder(spark, get_shared_dir(spark), "scope") as scope_dir:
        spark.conf.set(_SCOPE_DIR_KEY, scope_dir)
        try:
            yield
        finally:
            spark.conf.set(_SCOPE_DIR_KEY, previous_dir)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. Lost partitions are recomputed from its lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently, so that a small write does not leave the cluster idle.

    Results are returned in input order. If an action fails, its exception is raised after the others finish.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
