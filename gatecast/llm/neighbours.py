"""Approximate nearest neighbour search using multiple shifted Hilbert curves.

Each curve indexes its own random projection of the vectors, shifted along the diagonal so that
vectors split by a cell boundary on one curve stay close on another (Liao, Lopez and
Leutenegger, 2001). A query's candidates are the rows in a window around it on each curve.
Candidates from all curves are merged and reranked by exact distance.

Only ids and keys are sorted. Vectors are compared in bounded-size tiles that emit only their top-k
results, so candidate pairs are never materialized and duplicate vectors are spread across tiles.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    explode,
    expr,
    forall,
    lit,
    mode,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from gatecast.llm.arrays import pack
from gatecast.llm.batches import Columns, map_chunks
from gatecast.llm.hilbert import hilbert_keys
from gatecast.llm.ordering import with_offsets
from gatecast.operators.ranking import top_rows
from gatecast.sources.scratch import materialize

log = logging.getLogger(__name__)

# A tile pairs one block of consecutive rows with one batch of queries whose windows overlap it.
MIN_BLOCK_ROWS = 64
MAX_BLOCK_ROWS = 2048
BATCH_QUERIES = 256


@dataclass(frozen=True)
class CurveSearchConfig:
    """Settings for the Hilbert curve search.

    ``axes`` is the dimension of each projection, whose scale is estimated from at most ``fit_rows``
    vectors. ``window`` is the number of rows scanned on each side of a query. If unset, it is the
    smallest window that achieves ``target_recall`` against an exact search on at most ``probes``
    sampled queries: a few rows for clustered data, a sizeable fraction of the dataset otherwise.
    """

    curves: int = 8
    axes: int = 12
    window: int | None = None
    target_recall: float = 0.95
    probes: int = 200
    fit_rows: int = 4096
    seed: int = 0


def nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    config: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest vectors as ``query_id, rank, vec_id, score``.

    ``vectors_df`` needs ``vec_id, embedding`` and ``queries_df`` needs ``query_id, embedding``;
    other columns are ignored. ``score`` is the double-precision Euclidean distance, with ties
    broken by ascending ``vec_id``. A query never matches the vector with the same id. If fewer
    than ``k`` other vectors exist, all of them are returned.

    Rows are dropped if the id is null or the vector is null, empty, all zeros, contains a null or
    non-finite value, or differs from the most common length. Rows are deduplicated by id, keeping
    the lexicographically smallest vector. The result is empty if either input is empty.
    """
    points_df = _prepare_points(vectors_df, "vec_id", False).unionByName(
        _prepare_points(queries_df, "query_id", True)
    )
    dimension_df = points_df.filter("not is_query").agg(
        mode(size("embedding"), deterministic=True)
    )
    points_df = points_df.filter(size("embedding") == lit(dimension_df.first()[0]))
    points_df = materialize(
        points_df.groupBy("is_query", "id").agg(F.min("embedding").alias("vector"))
    )

    index_df, num_vectors = _with_curve_positions(points_df, config)
    window = max(config.window or _calibrate_window(index_df, k, config), k + 1)
    log.info(
        "Searching %d vectors with windows of %d rows on either side.",
        num_vectors,
        window,
    )

    candidates_df = map_chunks(
        _build_tiles(index_df, num_vectors, window),
        partial(_search_tiles, k=k),
        "query_id long, vec_id long, score double",
        bulk="rows",
    )
    deduped_df = candidates_df.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked_df = top_rows(deduped_df, ["score", "vec_id"], k, "rank", by=["query_id"])
    return ranked_df.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _CurveProjections:
    """Random projections. Each curve axis has a ``directions`` column and an entry in the other arrays."""

    directions: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray
    axes: int

    @classmethod
    def fit(cls, sample: np.ndarray, config: CurveSearchConfig) -> _CurveProjections:
        rng = np.random.default_rng(config.seed)
        axes = min(config.axes, sample.shape[1])
        bases = np.linalg.qr(rng.normal(size=(config.curves, sample.shape[1], axes))).Q
        directions = np.hstack(bases)
        low, centres, high = np.quantile(sample @ directions, [0.12, 0.5, 0.88], axis=0)
        spreads = np.where(high > low, (high - low) / 2, 1)
        shifts = np.repeat((np.arange(config.curves) + 0.5) / config.curves, axes)
        return cls(directions, centres, spreads, shifts, axes)

    def keys(self, points: pa.RecordBatch) -> Columns:
        projected = (
            _to_matrix(points["vector"]) @ self.directions - self.centres
        ) / self.spreads
        # tanh makes the near-normal projections roughly uniform. Half the grid is reserved for the shift.
        normalized = (np.tanh(np.nan_to_num(projected)) + 1) / 2
        cells = np.minimum((normalized + self.shifts) * 128, 255).astype(np.uint8)
        keys = hilbert_keys(cells.reshape(-1, self.axes))
        point_idx, curve_idx = np.divmod(
            np.arange(len(keys)), len(self.shifts) // self.axes
        )
        packed_keys = pack(keys.ravel(), np.arange(len(keys) + 1) * self.axes)
        return [
            points["is_query"].take(point_idx),
            points["id"].take(point_idx),
            curve_idx,
            packed_keys,
        ]


def _prepare_points(rows: DataFrame, id_column: str, is_query: bool) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        col(id_column).isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return rows.filter(is_valid).select(
        lit(is_query).alias("is_query"),
        col(id_column).cast("long").alias("id"),
        "embedding",
    )


def _with_curve_positions(
    points_df: DataFrame, config: CurveSearchConfig
) -> tuple[DataFrame, int]:
    """Add per-curve counts of the vectors (``places``) and queries (``turns``) before each point.

    Also returns the number of vectors.
    """
    sample = (
        points_df.filter("not is_query").orderBy(xxhash64("id")).limit(config.fit_rows)
    )
    sample = sample.toArrow()["vector"].combine_chunks()
    projections = _CurveProjections.fit(
        _to_matrix(sample) if len(sample) else np.zeros((1, 1)), config
    )
    keys_df = map_chunks(
        points_df,
        projections.keys,
        "is_query boolean, id long, curve int, key binary",
        bulk="vector",
    )
    query_flag = col("is_query").cast("int")
    offsets_df, totals = with_offsets(
        materialize(keys_df),
        ["curve", "key", "id", "is_query"],
        {"place": 1 - query_flag, "turn": query_flag},
    )
    num_vectors = totals["place"] // config.curves
    position = (col("place") - col("curve").cast("long") * num_vectors).alias("place")
    positions = sort_array(collect_list(struct("curve", position, "turn")))
    positions_df = offsets_df.groupBy("is_query", "id").agg(
        positions["place"].alias("places"), positions["turn"].alias("turns")
    )
    return materialize(points_df.join(positions_df, ["is_query", "id"])), num_vectors


def _calibrate_window(index_df: DataFrame, k: int, config: CurveSearchConfig) -> int:
    """Estimate the window needed for the target recall from an exact search on sampled queries."""
    sample = (
        index_df.filter("is_query")
        .orderBy(xxhash64("id"))
        .limit(config.probes)
        .toArrow()
    )
    if not len(sample):
        return 0
    [probes] = sample.combine_chunks().to_batches()

    def compute_min_windows(rows: pa.RecordBatch) -> Columns:
        probe_idx, row_idx, distances = _exact_knn(probes, rows, k)
        offsets = (
            _to_matrix(rows["places"])[row_idx]
            - _to_matrix(probes["places"])[probe_idx]
        )
        min_windows = np.where(offsets < 0, -offsets, offsets + 1).min(axis=1)
        return [
            probes["id"].take(probe_idx),
            rows["id"].take(row_idx),
            distances,
            min_windows,
        ]

    schema = "query_id long, vec_id long, score double, reach long"
    candidates_df = map_chunks(
        index_df.filter("not is_query"), compute_min_windows, schema, bulk="vector"
    )
    exact_df = top_rows(candidates_df, ["score", "vec_id"], k, "rank", by=["query_id"])
    required_windows = [row["reach"] for row in exact_df.select("reach").collect()]
    return int(
        np.quantile(required_windows or [0], config.target_recall, method="higher")
    )


def _build_tiles(index_df: DataFrame, num_vectors: int, window: int) -> DataFrame:
    """Join each block of ``rows`` to the batches of ``queries`` whose windows overlap it."""
    block_size = min(max(window // 2, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS)
    positions_df = index_df.select("*", posexplode("places").alias("curve", "place"))
    point_list = collect_list(struct("id", "vector"))
    blocks_df = (
        positions_df.filter("not is_query")
        .groupBy("curve", expr(f"place div {block_size}").alias("block"))
        .agg(point_list.alias("rows"))
    )
    first_block = expr(f"greatest(place - {window}, 0) div {block_size}")
    last_block = expr(
        f"least(place + {window} - 1, {num_vectors - 1}) div {block_size}"
    )
    query_batches_df = (
        positions_df.filter("is_query")
        .withColumn("block", explode(sequence(first_block, last_block)))
        .groupBy("curve", "block", expr(f"turns[curve] div {BATCH_QUERIES}"))
        .agg(point_list.alias("queries"))
    )
    return blocks_df.join(query_batches_df, ["curve", "block"]).select(
        "rows", "queries"
    )


def _search_tiles(tiles: pa.RecordBatch, k: int) -> Columns:
    results = []
    for tile in zip(tiles["queries"], tiles["rows"]):
        queries, rows = (
            pa.RecordBatch.from_struct_array(points.values) for points in tile
        )
        query_idx, row_idx, distances = _exact_knn(queries, rows, k)
        results.append(
            (
                queries["id"].to_numpy()[query_idx],
                rows["id"].to_numpy()[row_idx],
                distances,
            )
        )
    return [np.concatenate(column) for column in zip(*results)]


def _exact_knn(
    queries: pa.RecordBatch, rows: pa.RecordBatch, k: int
) -> list[np.ndarray]:
    """Return query indices, row indices and distances for each query's exact ``k`` nearest rows."""
    ids = rows["id"].to_numpy()
    vectors = _to_matrix(rows["vector"])
    query_vectors = _to_matrix(queries["vector"])
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    # Select candidates with one matrix product, then rerank by direct differences to avoid its rounding error.
    approx_scores = squared_norms - 2 * query_vectors @ vectors.T
    kth = min(k, len(ids) - 1)
    tolerance = 1e-12 * (
        squared_norms.max() + np.einsum("ij,ij->i", query_vectors, query_vectors)
    )
    thresholds = np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance

    results = []
    for i, query_id in enumerate(queries["id"].to_numpy()):
        candidates = np.flatnonzero(
            ~(approx_scores[i] > thresholds[i]) & (ids != query_id)
        )
        distances = np.sqrt(
            np.square(vectors[candidates] - query_vectors[i]).sum(axis=1)
        )
        top_k = np.lexsort((ids[candidates], distances))[:k]
        results.append((np.full(len(top_k), i), candidates[top_k], distances[top_k]))
    return [np.concatenate(column) for column in zip(*results)]


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )
