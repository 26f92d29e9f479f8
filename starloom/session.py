"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starloom import files

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # A job has hundreds of similar stages. These settings let them reuse cached codegen output.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Track the scratch folders of the innermost active scope and the folder of each staged DataFrame.
_scope_folders: ContextVar[list[str]] = ContextVar("scope_folders")
_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; ``master`` defaults to the launcher's."""
    builder = SparkSession.builder.appName("starloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path under ``spark.checkpoint.dir``, which all executors share.

    Only a local session may leave that setting out. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="starloom-")
        sc.setCheckpointDir(root)
    return files.join(root, f"{label}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a ``scratch_path`` that is deleted when the enclosing scope or the application ends."""
    path = scratch_path(spark, label)
    try:
        yield path
    finally:
        files.remove_on_exit(spark, path)
        _scope_folders.get([]).append(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data staged within this context on exit, even if an error is raised.

    Write any results before exiting, since plans that read the staged data cannot run afterwards.
    """
    folders: list[str] = []
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            files.remove_now(spark, folder)


def stage(
    rows: DataFrame,
    partition_by: str | None = None,
    session: SparkSession | None = None,
    **options: str,
) -> DataFrame:
    """Materialize ``rows`` in shared scratch storage and return the staged copy.

    The copy is computed only once, survives executor loss and has accurate size statistics, so
    Spark broadcasts it in a join only if it really is small. It is deleted when the enclosing
    ``scratch_scope`` or the application ends. It is read using ``session``, which defaults to the
    session of ``rows``. ``options`` are passed to the Parquet writer.
    """
    spark = session or rows.sparkSession
    with temporary_folder(spark, "stage") as path:
        rows.write.options(**options).parquet(path, partitionBy=partition_by)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    _staged_folders[staged_df] = path
    return staged_df


def restage(rows: DataFrame, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Stage ``transform(rows)`` in place of ``rows``, so chained calls keep only one staged copy.

    Deletes any intermediate data staged by ``transform``, and ``rows`` if it came from ``stage``.
    """
    spark = rows.sparkSession
    outer_context = copy_context()
    with scratch_scope(spark):
        staged_df = outer_context.run(stage, transform(rows))
    if folder := _staged_folders.pop(rows, None):
        files.remove_now(spark, folder)
    return staged_df


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, [partial(stage, df) for df in dfs])


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Waits for all tasks before raising the first failure, so no write is left running. The tasks
    share the caller's ``scratch_scope``.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        targets = (inheritable_thread_target(spark)(task) for task in tasks)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
