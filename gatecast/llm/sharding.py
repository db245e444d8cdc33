"""Shard documents into contiguous ranges of a Hilbert curve over their metadata columns.

Sorting by one column enables data skipping on that column only. Hilbert clustering preserves
locality in every dimension, so a filter on any of them prunes most files. Uses only Spark SQL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    crc32,
    floor,
    from_json,
    get,
    grouping,
    lit,
    octet_length,
    replace,
    struct,
    to_json,
    url_decode,
    when,
)
from pyspark.sql.types import ArrayType

from gatecast.llm.hilbert import with_hilbert_index
from gatecast.llm.ordering import with_offsets
from gatecast.sources.scratch import materialize


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    balance: Literal["bytes", "rows"] = "bytes",
    bits: int = 8,
) -> DataFrame:
    """Return one row per document: ``doc_id, size, text_crc32, curve_index, shard, slot``.

    Each dimension, a column of any sortable atomic type, is split into ``2**bits`` equal-depth
    bins, with nulls first. Documents are sorted by the Hilbert index of their bins, then by
    ``doc_id``, and split into ``num_shards`` contiguous ranges. ``slot`` is the zero-based position
    within a shard. A value shared by many documents can span several shards.

    ``size`` is the text's UTF-8 byte length plus one; null text has length 0 and checksum 0. When
    balancing by bytes, a shard's size differs from the mean by at most the largest document size.
    When balancing by rows, row counts differ by at most one. Duplicate rows each get their own
    slot, other columns are ignored, and small inputs may leave some shards empty.
    """
    if num_shards < 1 or balance not in ("bytes", "rows"):
        raise ValueError(
            "Ask for at least one shard, balanced by 'bytes' or by 'rows'."
        )
    value_cols = [f"value_{i}" for i in range(len(dimensions))]
    aliased_cols = [
        col(dimension).alias(name) for dimension, name in zip(dimensions, value_cols)
    ]
    metadata_df = materialize(documents.select(*_identity_columns(), *aliased_cols))

    bin_cols = [f"{name}_level" for name in value_cols]
    binned_df = metadata_df
    for name, bin_col, boundaries in zip(
        value_cols, bin_cols, _equal_depth_boundaries(metadata_df, value_cols, bits)
    ):
        binned_df = _with_bin_index(binned_df, name, boundaries, bin_col)
    indexed_df = with_hilbert_index(
        binned_df.drop(*value_cols), bin_cols, bits, "curve_index"
    )

    weight = col("size") if balance == "bytes" else lit(1)
    sort_cols = ["curve_index", "doc_id", "size", "text_crc32"]
    sorted_df, totals = with_offsets(
        indexed_df, sort_cols, {"position": lit(1), "before": weight}
    )
    # Assign each document to the shard that contains its midpoint.
    doubled_midpoint = (2 * col("before") + weight).cast("decimal(25, 0)")
    shard = call_function(
        "div", doubled_midpoint * num_shards, lit(2 * max(totals["before"], 1))
    )
    sharded_df = materialize(sorted_df.withColumn("shard", shard.cast("int")))

    shard_starts_df = sharded_df.groupBy("shard").agg(F.min("position").alias("first"))
    slot = (col("position") - col("first")).alias("slot")
    # The broadcast side has one row per shard.
    return sharded_df.join(broadcast(shard_starts_df), "shard").select(
        "doc_id", "size", "text_crc32", "curve_index", "shard", slot
    )


def write_shards(
    documents: DataFrame,
    layout_df: DataFrame,
    dimensions: Sequence[str],
    output_dir: str,
    rows_per_file: int = 100_000,
) -> None:
    """Write the documents with the ``shard`` and ``slot`` computed by ``assign_shards``.

    ``output_dir/data/shard=N`` contains files of consecutive slots and may be written by multiple
    tasks. ``output_dir/bounds`` stores per-file min/max statistics for every dimension. Duplicate
    rows are all written, using the first slot assigned to any of them.
    """
    join_key = struct("doc_id", "size", "text_crc32").alias("key")
    assignments_df = layout_df.groupBy(join_key).agg(
        F.min(struct("shard", "slot")).alias("place")
    )
    keyed_df = documents.drop("shard", "slot").select(
        struct(*_identity_columns()).alias("key"), struct("*").alias("document")
    )
    sharded_df = keyed_df.join(assignments_df, "key").select("document.*", "place.*")
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    writer = sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    )
    writer.parquet(f"{output_dir}/data")

    written_df = documents.sparkSession.read.schema(sharded_df.schema).parquet(
        f"{output_dir}/data"
    )
    min_max_exprs = [
        struct(F.min(name).alias("least"), F.max(name).alias("greatest")).alias(name)
        for name in dimensions
    ]
    by_file = written_df.groupBy(col("_metadata.file_path").alias("file"))
    # The typed null preserves the document schema for reads that prune every file.
    by_file.agg(struct(*min_max_exprs).alias("bounds")).withColumn(
        "document", lit(None).cast(written_df.schema)
    ).write.parquet(f"{output_dir}/bounds")


def read_shards(
    spark: SparkSession, input_dir: str, ranges: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Read documents within inclusive dimension ranges, pruning files by min/max statistics."""
    stats_df = spark.read.parquet(f"{input_dir}/bounds")
    for name, (low, high) in ranges.items():
        bounds = col("bounds")[name]
        stats_df = stats_df.filter(
            (bounds["greatest"] >= low) & (bounds["least"] <= high)
        )
    paths = stats_df.select(url_decode(replace("file", lit("+"), lit("%2B")))).collect()
    reader = spark.read.schema(stats_df.schema["document"].dataType)
    df = reader.option("basePath", f"{input_dir}/data").parquet(
        *(path for (path,) in paths)
    )
    predicates = (col(name).between(*limits) for name, limits in ranges.items())
    return df.filter(reduce(and_, predicates, lit(True)))


def _identity_columns() -> list[Column]:
    text_bytes = coalesce("text", lit("")).cast("binary")
    size = octet_length(text_bytes).cast("long") + 1
    return [col("doc_id"), size.alias("size"), crc32(text_bytes).alias("text_crc32")]


def _equal_depth_boundaries(
    df: DataFrame, value_cols: Sequence[str], bits: int
) -> list[list[str]]:
    """Return, per column, the minimum value in or above each bin except bin 0, as JSON.

    Boundaries are exact quantiles over all rows. Rows are aggregated by value before sorting.
    """
    grouped = df.groupingSets([[name] for name in value_cols], *value_cols)
    dimension_index = coalesce(
        *(when(grouping(name) == 0, i) for i, name in enumerate(value_cols))
    )
    counts_df = grouped.agg(
        dimension_index.alias("dimension"), count("*").alias("rows")
    )
    ranked_df, totals = with_offsets(
        counts_df, ["dimension", *value_cols], {"before": col("rows")}
    )

    total_rows = max(totals["before"] // len(value_cols), 1)
    mid_rank = (
        col("before") - col("dimension").cast("long") * total_rows + col("rows") / 2
    )
    by_bin = ranked_df.dropna("all", subset=list(value_cols)).groupBy(
        "dimension", floor(mid_rank * 2**bits / total_rows).alias("level")
    )
    boundaries = [["null"] * (2**bits - 1) for _ in value_cols]
    bin_minimums = by_bin.agg(to_json(F.min(struct(*value_cols)))).collect()
    for dimension, bin_index, value in sorted(bin_minimums, reverse=True):
        boundaries[dimension][:bin_index] = [value] * bin_index
    return boundaries


def _with_bin_index(
    df: DataFrame, value_col: str, boundaries: Sequence[str], bin_col: str
) -> DataFrame:
    """Add the count of boundaries at or below ``value_col``, by binary search in generated code."""
    boundaries_type = ArrayType(df.select(value_col).schema)
    df = df.withColumn(bin_col, lit(0))
    for power in reversed(range(len(boundaries).bit_length())):
        midpoints = ",".join(boundaries[2**power - 1 :: 2 ** (power + 1)])
        midpoint = get(from_json(lit(f"[{midpoints}]"), boundaries_type), bin_col)[
            value_col
        ]
        in_upper_half = when(midpoint <= col(value_col), 1).otherwise(0)
        df = df.withColumn(bin_col, 2 * col(bin_col) + in_upper_half)
    return df
