"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tabsheaf.plans.together import run_concurrently
from tabsheaf.storage.files import ManagedFolder, without_wildcards

_scoped_dirs: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "folders_in_scope", default=None
)
_dir_by_table: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_local_dirs: dict[SparkContext, ManagedFolder] = {}
_local_dirs_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory.

    It must be configured except in local mode, which falls back to a temporary directory removed at exit.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    with _local_dirs_lock:
        if sc not in _local_dirs:
            _local_dirs[sc] = ManagedFolder(
                spark, f"file:{tempfile.gettempdir()}", "tabsheaf"
            )
            _local_dirs[sc].create()
            _local_dirs[sc].remove_at_exit()
        return _local_dirs[sc].path


def new_scratch_dir(spark: SparkSession, label: str) -> ManagedFolder:
    """A folder that does not exist yet, under `spark.checkpoint.dir`."""
    return ManagedFolder(spark, get_checkpoint_dir(spark), f"tabsheaf-{label}")


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, using `spark` if given, to truncate lineage and compute it once.

    Unlike a checkpoint, the result has a known size and supports column pruning and predicate
    pushdown. It is removed when the enclosing `scratch_scope` exits, or otherwise at application exit.
    """
    spark = spark or df.sparkSession
    scratch_dir = new_scratch_dir(spark, "step")
    df.write.parquet(scratch_dir.path)
    if (scope := _scoped_dirs.get()) is None:
        scratch_dir.remove_at_exit()
    else:
        scope.append(scratch_dir)
    table = spark.read.schema(df.schema).parquet(without_wildcards(scratch_dir.path))
    _dir_by_table[table] = scratch_dir
    return table


def release(table: DataFrame) -> None:
    """Delete the files of a `materialize` result immediately. The table must not be read again."""
    _dir_by_table.pop(table).remove()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the tables materialized in a block or decorated function on exit. They must not be used afterwards."""
    scratch_dirs: list[ManagedFolder] = []
    token = _scoped_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()
