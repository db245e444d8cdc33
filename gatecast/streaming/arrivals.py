"""File streams with declared schemas."""

from __future__ import annotations

import posixpath
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import Table
from gatecast.sources.scratch import scratch_path
from gatecast.sources.stored import FORMAT_OPTIONS


def read_file_stream(
    spark: SparkSession,
    path: str,
    table: Table,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the files arriving in a directory as a streaming DataFrame."""
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.options(
        **FORMAT_OPTIONS[file_format], maxFileAge="36500d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path, file_format, table.schema)


def replay_as_stream(
    tables: TableFolder, table: Table, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as roughly ``num_batches`` micro-batches, in no particular order.

    This backfills a stream's output using the same code that updates it incrementally.
    Batches consist of whole files, so a table with too few files is repartitioned first.
    """
    df = tables.read(table)
    files = df.inputFiles()
    min_files = num_batches * tables.spark.sparkContext.defaultParallelism
    dir_ext_pairs = {
        (posixpath.dirname(file), posixpath.splitext(file)[1]) for file in files
    }
    if len(files) >= min_files and [ext for _, ext in dir_ext_pairs] == [".parquet"]:
        path, num_files = tables.path(table), len(files)
    else:
        path = scratch_path(tables.spark, "replay")
        num_files = max(min_files, len(files))
        df.repartition(num_files).write.parquet(path)
    return read_file_stream(
        tables.spark, path, table, files_per_batch=ceil(num_files / num_batches)
    )
