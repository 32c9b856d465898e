"""Materialize intermediate results that are read more than once.

Results are written as Parquet to the shared folder set by ``spark.checkpoint.dir``. Unlike
cached blocks they survive executor loss, and Spark knows their actual size when choosing between
a broadcast and a shuffle join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillstar.sources.filesystem import ManagedFolder

Written = TypeVar("Written")

_scratch_scope_folders: ContextVar[list[ManagedFolder]] = ContextVar("scratch_scope")
_staged_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Allocate a new path in the cluster's shared scratch space."""
    return _allocate_scratch_folder(spark, label).path


def stage(df: DataFrame, label: str) -> DataFrame:
    """Eagerly materialize ``df`` as Parquet and return a DataFrame that reads it back."""
    folder = _allocate_scratch_folder(df.sparkSession, label)
    df.write.parquet(folder.path)
    staged = df.sparkSession.read.schema(df.schema).parquet(folder.path)
    _staged_folders[staged] = folder
    return staged


def release(*staged_dfs: DataFrame) -> None:
    """Delete the files backing results of :func:`stage`, which must not be read again."""
    for df in staged_dfs:
        _staged_folders.pop(df).remove()


def restage(previous_df: DataFrame, df: DataFrame, label: str) -> DataFrame:
    """Stage the result of a loop iteration and release the ``previous_df`` it replaces."""
    staged = stage(df, label)
    release(previous_df)
    return staged


def stage_with_metrics(
    df: DataFrame, label: str, *metrics: Column
) -> tuple[DataFrame, tuple]:
    """Like :func:`stage`, but also return the values of the aggregate ``metrics``."""
    return write_with_metrics(lambda observed: stage(observed, label), df, *metrics)


def write_with_metrics(
    write: Callable[[DataFrame], Written], df: DataFrame, *metrics: Column
) -> tuple[Written, tuple]:
    """Call ``write(df)``, observing aggregate metrics during the write to avoid a second pass."""
    observation = Observation()
    named_metrics = (
        metric.alias(f"measure_{index}") for index, metric in enumerate(metrics)
    )
    result = write(df.observe(observation, *named_metrics))
    return result, tuple(observation.get.values())


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch folders created inside the ``with`` block on exit.

    Results may be backed by those folders. Write or collect them inside the block, or pass them
    to the yielded function, which stages them so that they outlive the scope.
    """
    parent_folders = _scratch_scope_folders.get([])
    scope_folders: list[ManagedFolder] = []

    def retain(df: DataFrame) -> DataFrame:
        staged = df if _staged_folders.get(df) in scope_folders else stage(df, "result")
        scope_folders.remove(_staged_folders[staged])
        parent_folders.append(_staged_folders[staged])
        return staged

    token = _scratch_scope_folders.set(scope_folders)
    try:
        yield retain
    finally:
        _scratch_scope_folders.reset(token)
        for folder in scope_folders:
            folder.remove()


def _allocate_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    folder = ManagedFolder(spark, _scratch_root(spark), f"tillstar-{label}")
    _scratch_scope_folders.get([]).append(folder)
    return folder


def _scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the session's temp folder in local mode."""
    spark_context = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if root:
        return root
    if spark_context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{SparkFiles.getRootDirectory()}"
