"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from martwright.session import run_concurrently
from martwright.sources.folders import Folder

_scope: ContextVar[list[tuple[Folder, str]] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path, registered for cleanup by any enclosing :func:`scratch_scope`."""
    folder = get_shared_folder(spark)
    name = folder.new_name("scratch-")
    tracked_paths = _scope.get()
    if tracked_paths is not None:
        tracked_paths.append((folder, name))
    return folder.path(name)


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec, or zstd if unset (Snappy compresses hex IDs poorly)."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def materialize(df: DataFrame, *partition_by: str, dense: bool = False) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, a Parquet table
    supports column pruning and gives the optimizer accurate sizes for planning broadcast joins.
    If ``dense`` is true, the table is compressed with the codec from :func:`get_parquet_codec`.
    """
    path = new_scratch_path(df.sparkSession)
    codec = get_parquet_codec(df.sparkSession) if dense else None
    df.write.parquet(path, partitionBy=list(partition_by) or None, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, materialize, dfs)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in this scope on exit. Also works as a decorator.

    Results must be written or consumed within the scope. Scratch tables created outside any scope
    are kept, because a DataFrame returned to the caller may still read them.
    """
    tracked_paths: list[tuple[Folder, str]] = []
    token = _scope.set(tracked_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder, name in tracked_paths:
            folder.discard(name)


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a read-only job to materialize its result and delete its other scratch tables."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(materialize, job(*args, **kwargs))

    return wrapper
