"""Intermediate tables in the cluster's shared checkpoint directory.

Results reused by several steps are written there as Parquet. Unlike cached blocks, they survive
executor loss, and Spark knows their actual size when it chooses a join strategy.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gatecast.sources.files import Location

_app_scratch_folders: dict[str, str] = {}
_app_scratch_folders_lock = threading.Lock()
_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that all executors can access and that is removed on application exit."""
    shared_dir = _get_shared_folder(spark)
    with _app_scratch_folders_lock:
        if shared_dir not in _app_scratch_folders:
            app_dir = f"{shared_dir.rstrip('/')}/gatecast-{uuid4().hex}"
            Location(spark, app_dir).remove_at_exit()
            _app_scratch_folders[shared_dir] = app_dir
    return f"{_app_scratch_folders[shared_dir]}/{prefix}-{uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` to a scratch path and read them back, using ``spark`` or their own session.

    ``options`` are passed to the Parquet writer.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, "table")
    if (scoped_paths := _scope.get()) is not None:
        scoped_paths.append(path)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block when it exits."""
    scoped_paths: list[str] = []
    token = _scope.set(scoped_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        for path in scoped_paths:
            Location(spark, path).remove()


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")
