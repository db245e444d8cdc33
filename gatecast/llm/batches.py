"""Apply vectorised Python functions to a DataFrame in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatecast.shipping import ship_library

CHUNK_BYTES = 2 * 2**20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
# One Arrow array, NumPy array or list per output column.
Columns = Sequence[Any]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: Any
) -> DataFrame:
    """Run ``mapInArrow``, shipping this library so that executors do not need it installed.

    Each batch is buffered several times during transfer to Python, so the batch size is capped at
    ``CHUNK_BYTES`` unless the session already sets a limit.
    """
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, CHUNK_BYTES)
    return df.mapInArrow(func, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    bulk: str = "text",
) -> DataFrame:
    """Apply ``func`` to each chunk of rows, producing any number of output rows.

    Each chunk holds about ``CHUNK_BYTES`` of the ``bulk`` column (string, binary or array).
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    if bulk == "text":
        df = df.withColumn("text", _valid_text())

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start, end in split_by_weight(_weights(batch[bulk]), CHUNK_BYTES):
                yield pa.record_batch(list(func(batch[start:end])), schema=arrow_schema)

    return map_batches(df, process_batches, schema)


def add_columns(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    added_ddl: str,
    source: str = "text",
    keep_source: bool = True,
) -> DataFrame:
    """Add columns by applying ``func`` to chunks of ``source``, one output row per input row.

    Null texts are passed to ``func`` as empty strings.
    """
    added_schema = StructType.fromDDL(added_ddl)
    df = df.drop(*(name for name in added_schema.names if name != source))
    if source == "text":
        df = df.withColumn("text", col("text").cast("string"))
    keep_source = keep_source and source not in added_schema.names
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if keep_source or name != source
    ]

    def append_columns(chunk: pa.RecordBatch) -> Columns:
        values = get_texts(chunk) if source == "text" else chunk[source]
        return [*(chunk.column(i) for i in passthrough_indices), *func(values)]

    schema = StructType(
        [*(df.schema[i] for i in passthrough_indices), *added_schema]
    ).toNullable()
    # Alias passthrough columns by position because their names may contain dots.
    safe_names = (
        name if name == source else f"_{i}" for i, name in enumerate(df.columns)
    )
    return map_chunks(df.toDF(*safe_names), append_columns, schema, bulk=source)


def get_texts(chunk: pa.RecordBatch) -> pa.StringArray:
    return chunk["text"].cast(pa.string()).fill_null("")


def row_key() -> Column:
    """Return a non-null join key shared only by copies of the same document."""
    return struct("doc_id", xxhash64(_valid_text()).alias("text_hash"))


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split indices into ranges whose weight, excluding the last element, is at most ``limit``."""
    offsets = np.cumsum(weights, dtype=np.int64) - weights
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(weights)])


def _valid_text() -> Column:
    return make_valid_utf8(col("text").cast("string"))


def _weights(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    return pc.binary_length(column).fill_null(0).to_numpy()
