"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from slotcast.paths import ManagedDirectory, StoragePath, generate_unique_name
from slotcast.session import concurrently

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_directories: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="slotcast-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch directory under the checkpoint directory and return its path.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    directory = ManagedDirectory(
        StoragePath(spark, get_checkpoint_dir(spark)),
        f"slotcast-{generate_unique_name()}",
    )
    if (scope_dirs := _scoped_directories.get()) is None:
        directory.remove_at_exit()
    else:
        scope_dirs.append(directory)
    return str(directory)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete this block's scratch directories on exit, so long-running jobs do not leak storage.

    Yields a function that materializes a result in the outer scope, so it outlives the block::

        with scratch_scope() as materialize_result:
            return materialize_result(summarize(materialize(large_df)))
    """
    directories: list[ManagedDirectory] = []
    outer_context = copy_context()
    token = _scoped_directories.set(directories)
    try:
        yield lambda rows: outer_context.copy().run(materialize, rows)
    finally:
        _scoped_directories.reset(token)
        for directory in directories:
            directory.remove()


def frees_scratch(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate scratch data."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        with scratch_scope() as materialize_result:
            return materialize_result(build(*args, **kwargs))

    return wrapper


def materialize(rows: DataFrame, compression: str = "zstd") -> DataFrame:
    """Write the rows to scratch storage as Parquet and return a DataFrame that reads them back.

    Besides truncating the lineage, a Parquet copy has a known size and no output partitioning.
    Spark therefore broadcasts it only if it is actually small, and can otherwise apply skew join
    optimization, which is not possible when that side of the join comes directly from an aggregate.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on several independent DataFrames concurrently."""
    return concurrently(dfs[0].sparkSession, materialize, dfs)
