"""Bagged regression trees, trained together with one pass and one shuffle per depth level.

Training rows stay in cached blocks between passes. In each pass, every task aggregates its rows by
node and feature bin. These histograms are shuffled by node and merged to find each node's split.
Only the smaller (``lighter``) sibling is aggregated; the other is derived by histogram subtraction.

Trees are stored as a ``NODE_SCHEMA`` table. A row goes ``left`` if the feature at zero-based index
``input`` is at most ``threshold``. A leaf has only a ``mean``, and a tree's root is its smallest
``node``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby, islice
from math import e, factorial
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, pandas_udf, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from gatecast.operators.binning import level_thresholds
from gatecast.shipping import ship_library
from gatecast.sources.schemas import BIGINT, DOUBLE, INT, struct
from gatecast.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

NODE_SCHEMA = struct(
    tree=INT,
    node=BIGINT,
    mean=DOUBLE,
    input=INT,
    threshold=DOUBLE,
    left=BIGINT,
    right=BIGINT,
)
MAX_DEPTH = 30

# A cell is one bin of one feature. A histogram stores a complex number per cell, so one addition
# updates both statistics: the real part is the row count and the imaginary part is the label sum.
_BLOCK_SCHEMA = struct(keys=BinaryType(), cells=BinaryType(), labels=BinaryType())
_HISTOGRAM_SCHEMA = struct(tree=INT, parent=BIGINT, node=BIGINT, histogram=BinaryType())
_SPLIT_RESULT_SCHEMA = StructType(
    [*NODE_SCHEMA, *struct(cell=INT, lighter=BIGINT, histogram=BinaryType())]
)
# The children of node n are 2n and 2n + 1.
_ROOT = 1
# Maps 16 random bits to a row's bootstrap weight, which is Poisson-distributed with mean 1.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / (e * factorial(n)) for n in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
# Aggregate rows in chunks of this size to stay within the CPU cache.
_ROWS_PER_STEP = 2048
_MAX_COMBINATIONS = 4096
_NODES_PER_BATCH = 256
_NODES_PER_SEARCH = 32
# Prediction traverses this many levels with row bitsets. Deeper levels have so many nodes that
# per-row traversal is cheaper.
_BITSET_LEVELS = 10


def grow_trees(
    rows: DataFrame,
    inputs: Sequence[str],
    label_col: str,
    key: str,
    *,
    trees: int,
    max_depth: int,
    max_bins: int,
    seed: int,
    tasks: int,
    layout: Sequence[str],
) -> DataFrame:
    """Fit each tree to its own bootstrap sample by least squares; return a ``NODE_SCHEMA`` table.

    Bootstrap weights are derived from a row's ``key``, its features and the seed, so nothing is
    stored per row and tree. Rows are range-partitioned by ``layout`` into ``tasks`` partitions.
    This affects only performance: a partition of similar rows reaches few nodes. ``rows`` is read
    more than once, so pass a scan or a materialized table.
    """
    if trees < 1 or max_bins < 2 or not 0 <= max_depth <= MAX_DEPTH:
        raise ValueError(
            f"A forest needs a tree, two bins and a depth from 0 to {MAX_DEPTH}."
        )
    spark = rows.sparkSession
    ship_library(spark)
    grid = _BinGrid.of(level_thresholds(rows, inputs, max_bins))
    blocks_df = (
        rows.withColumn("_key", xxhash64(key, *inputs, lit(seed)))
        .repartitionByRange(tasks, *layout, "_key")
        .select("_key", F.col(label_col).cast("double"), *inputs)
        .mapInArrow(
            partial(_pack_block, grid, [inputs.index(name) for name in layout]),
            _BLOCK_SCHEMA,
        )
        .persist()
    )
    merge_partitions = max(tasks, spark.sparkContext.defaultParallelism)
    splits = [np.empty((0, 3), np.int64)] * trees
    nodes_df = parents_df = None
    try:
        for depth in range(max(max_depth, 1)):
            splits_bc = spark.sparkContext.broadcast(splits)
            histograms_df = blocks_df.mapInArrow(
                partial(_build_histograms, grid, splits_bc, depth), _HISTOGRAM_SCHEMA
            )
            level_df = materialize(
                (histograms_df.union(parents_df) if depth else histograms_df)
                .repartition(merge_partitions, "tree", "parent")
                .sortWithinPartitions("tree", "parent")
                .mapInArrow(
                    partial(_split_level, grid, max_depth - depth), _SPLIT_RESULT_SCHEMA
                )
            )
            splits_bc.destroy()
            nodes_df = nodes_df.union(level_df) if depth else level_df
            frontier_df = level_df.where(F.col("lighter").isNotNull())
            parents_df = frontier_df.select(
                "tree", F.col("node").alias("parent"), "node", "histogram"
            )
            new_splits = frontier_df.select("tree", "node", "cell", "lighter").toArrow()
            if not new_splits:
                break
            for tree, tree_splits in (
                new_splits.to_pandas().sort_values("node").groupby("tree")
            ):
                splits[tree] = np.vstack(
                    [splits[tree], tree_splits.drop(columns="tree")]
                )
    finally:
        blocks_df.unpersist()
    if depth == 0 and nodes_df.isEmpty():
        # Every bootstrap sample is empty, so fall back to a single leaf with the mean label.
        leaf_cols = (
            lit(0).alias("tree"),
            lit(_ROOT).alias("node"),
            avg(label_col).alias("mean"),
        )
        nodes_df = nodes_df.unionByName(rows.agg(*leaf_cols), allowMissingColumns=True)
    return nodes_df.select(*NODE_SCHEMA.names)


class TreeEnsemble:
    """A ``NODE_SCHEMA`` table broadcast as flat arrays, sized by tree count and depth."""

    def __init__(self, nodes: DataFrame):
        ship_library(nodes.sparkSession)
        pdf = nodes.toArrow().to_pandas().sort_values(["tree", "node"])
        node_index = pd.MultiIndex.from_frame(pdf[["tree", "node"]])
        # Both child pointers of a leaf refer to the leaf itself.
        children = [
            node_index.get_indexer(
                pd.MultiIndex.from_arrays(
                    [pdf.tree, pdf[side].fillna(pdf.node).astype(int)]
                )
            )
            for side in ("left", "right")
        ]
        conditions = pdf[["input", "threshold"]].fillna(
            {"input": 0, "threshold": np.inf}
        )
        unique_conditions = conditions.drop_duplicates()
        arrays = (
            np.flatnonzero(~pdf.tree.duplicated()),
            conditions.groupby(["input", "threshold"], sort=False).ngroup().to_numpy(),
            unique_conditions["input"].to_numpy(np.intp),
            unique_conditions["threshold"].to_numpy(),
            np.array(children),
            pdf["mean"].to_numpy(),
        )
        self._arrays = nodes.sparkSession.sparkContext.broadcast(arrays)

    def of(self, inputs: Sequence[str]) -> Column:
        """Predict from the ``inputs`` feature columns by averaging leaf values over all trees."""
        arrays = self._arrays

        @pandas_udf(DOUBLE)
        def tree_means(features: pd.DataFrame) -> pd.Series:
            return pd.Series(_traverse_trees(features.to_numpy(float), *arrays.value))

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the result.
        return tree_means.asNondeterministic()(F.struct(*inputs))


@dataclass(frozen=True)
class _BinGrid:
    """The concatenated bins of all features, each with its feature index and inclusive upper bound."""

    input: np.ndarray
    bound: np.ndarray

    @classmethod
    def of(cls, thresholds: Sequence[np.ndarray]) -> _BinGrid:
        bounds = [np.append(edges, np.inf) for edges in thresholds]
        return cls(
            np.repeat(range(len(bounds)), [*map(len, bounds)]), np.concatenate(bounds)
        )

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(len(self.bound))

    def cells(self, number: int, values: np.ndarray) -> np.ndarray:
        feature_cells = np.flatnonzero(self.input == number)
        return feature_cells.astype(self.dtype)[
            np.searchsorted(self.bound[feature_cells], values)
        ]


@dataclass(frozen=True)
class _FeatureBundles:
    """A block's features, bundled so that one addition per row updates all features in a bundle.

    ``by_row`` holds each row's combination code for every bundle. ``combinations`` and ``cells``
    are parallel arrays that map each combination to its cells.
    """

    grid: _BinGrid
    by_row: np.ndarray
    combinations: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(
        cls, grid: _BinGrid, cells_by_feature: np.ndarray, most: int
    ) -> _FeatureBundles:
        """Greedily merge features while a bundle cannot exceed ``most`` combinations."""
        bundles = []
        for codes, cells in sorted(
            map(pd.factorize, cells_by_feature), key=lambda x: len(x[1])
        ):
            lookup = cells[:, None]
            if bundles and len(bundles[-1][1]) * len(cells) <= most:
                prev_codes, prev_lookup = bundles.pop()
                codes, uniques = pd.factorize(prev_codes * len(cells) + codes)
                lookup = np.hstack(
                    [prev_lookup[uniques // len(cells)], lookup[uniques % len(cells)]]
                )
            bundles.append((codes, lookup))
        codes, lookups = zip(*bundles)
        sizes, widths = np.array([lookup.shape for lookup in lookups]).T
        by_row = np.column_stack(codes) + (sizes.cumsum() - sizes)
        return cls(
            grid,
            by_row.astype(np.min_scalar_type(sizes.sum())),
            np.arange(sizes.sum()).repeat(widths.repeat(sizes)),
            np.concatenate(lookups, axis=None, dtype=np.intp),
        )

    def histogram(
        self, stats: np.ndarray, weights: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        sums = np.zeros(self.combinations[-1] + 1, complex)
        for start in range(0, len(row_indices), _ROWS_PER_STEP):
            chunk = row_indices[start : start + _ROWS_PER_STEP]
            weighted_stats = (stats.take(chunk) * weights.take(chunk)).repeat(
                self.by_row.shape[1]
            )
            np.add.at(
                sums,
                self.by_row.take(chunk, axis=0).ravel().astype(np.intp),
                weighted_stats,
            )
        histogram = np.zeros(len(self.grid.bound), complex)
        np.add.at(histogram, self.cells, sums.take(self.combinations))
        return histogram


def _pack_block(grid: _BinGrid, layout: Sequence[int], batches: Batches) -> Batches:
    """Bin a partition's rows and pack them into one block, sorted so similar rows are adjacent."""
    if non_empty := [batch for batch in batches if len(batch)]:
        keys, labels, *features = (
            c.combine_chunks() for c in pa.Table.from_batches(non_empty).columns
        )
        cells = np.array(
            [grid.cells(i, feature.to_numpy()) for i, feature in enumerate(features)]
        )
        order = np.lexsort([*cells[::-1], *cells[layout[::-1]]])
        block = (keys.to_numpy()[order], cells[:, order], labels.to_numpy()[order])
        yield from _to_record_batches(
            [[array.tobytes() for array in block]], _BLOCK_SCHEMA
        )


def _build_histograms(
    grid: _BinGrid, splits: Broadcast, depth: int, blocks: Batches
) -> Batches:
    """Yield each block's partial histograms for the roots, or the smaller siblings at ``depth``."""

    def iter_histograms(
        keys: np.ndarray, cells: np.ndarray, stats: np.ndarray
    ) -> Iterator[tuple]:
        cells_by_feature = cells.reshape(-1, len(keys))
        above = cache(
            lambda cell: _to_bitset(cells_by_feature[grid.input[cell]] > cell)
        )
        # Node sizes halve per level, and a bundle only helps with fewer combinations than node rows.
        bundles = _FeatureBundles.of(
            grid, cells_by_feature, min(len(keys) >> depth + 1, _MAX_COMBINATIONS)
        )
        for tree, tree_splits in enumerate(splits.value):
            weights = _bootstrap_weights(keys, tree)
            for node, row_indices in _iter_node_rows(
                above, _to_bitset(weights > 0), tree_splits, depth
            ):
                yield tree, node // 2, node, bundles.histogram(
                    stats, weights, row_indices
                ).tobytes()

    for keys, cells, labels in _iter_records(blocks):
        block = np.frombuffer(keys, np.uint64), np.frombuffer(cells, grid.dtype)
        yield from _to_record_batches(
            iter_histograms(*block, 1 + 1j * np.frombuffer(labels)), _HISTOGRAM_SCHEMA
        )


def _bootstrap_weights(keys: np.ndarray, tree: int) -> np.ndarray:
    """Return each row's count in a tree's bootstrap sample, using multiply-shift hashing."""
    hashes = keys * (np.random.SeedSequence(tree).generate_state(1, np.uint64) | 1)
    hashes >>= 48
    return _POISSON_LOOKUP.take(hashes.view(np.int64))


def _to_bitset(mask: np.ndarray) -> np.ndarray:
    """Pack a boolean row mask into a bitset, so one operation on a word covers 64 rows."""
    packed = np.packbits(mask)
    return np.append(packed, np.zeros(-len(packed) % 8, np.uint8)).view(np.uint64)


def _iter_node_rows(
    above: Callable[[int], np.ndarray],
    in_bag: np.ndarray,
    splits: np.ndarray,
    depth: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each node to aggregate at ``depth`` with its row indices, if it has rows in this block.

    ``in_bag`` and ``above(cell)`` are bitsets of the sampled rows and of the rows above a cell.
    Each node stores only its nonzero words and their indices in the full bitset.
    """

    def to_row_indices(word_indices: np.ndarray, words: np.ndarray) -> np.ndarray:
        set_bits = np.unpackbits(words.view(np.uint8)).view(bool).nonzero()[0]
        return set_bits + (64 * (word_indices - np.arange(len(word_indices)))).take(
            set_bits >> 6
        )

    frontier = {_ROOT: (np.arange(len(in_bag)), in_bag)}
    if depth == 0:
        yield _ROOT, to_row_indices(*frontier[_ROOT])
    for node, cell, smaller_child in splits.tolist():
        if node not in frontier:
            continue
        word_indices, words = frontier.pop(node)
        right_words = words & above(cell).take(word_indices)
        is_last_level = node.bit_length() == depth
        for child in [smaller_child] if is_last_level else [2 * node, 2 * node + 1]:
            child_words = right_words if child % 2 else words ^ right_words
            if len(non_empty := (child_words != 0).nonzero()[0]):
                frontier[child] = word_indices.take(non_empty), child_words.take(
                    non_empty
                )
        if is_last_level and smaller_child in frontier:
            yield smaller_child, to_row_indices(*frontier.pop(smaller_child))


def _split_level(grid: _BinGrid, levels_left: int, parts: Batches) -> Batches:
    """Merge partial histograms, which must be sorted by tree and parent, and split each child."""

    def merge_histograms() -> Iterator[tuple[int, int, np.ndarray]]:
        for (tree, parent), records in groupby(_iter_records(parts), itemgetter(0, 1)):
            merged = {}
            for _, _, node, serialized in records:
                histogram = np.frombuffer(serialized, complex)
                merged[node] = merged[node] + histogram if node in merged else histogram
            if parent in merged:
                smaller_child = max(merged)
                merged[smaller_child ^ 1] = merged.pop(parent) - merged[smaller_child]
            for node, histogram in merged.items():
                yield tree, node, histogram

    def split_nodes(nodes: Iterator[tuple[int, int, np.ndarray]]) -> Iterator[tuple]:
        while chunk := list(islice(nodes, _NODES_PER_SEARCH)):
            for (tree, node, histogram), best_split in zip(
                chunk, _best_splits(grid, chunk)
            ):
                for record in _split_node(
                    grid, node, histogram, levels_left, *best_split
                ):
                    yield tree, *record, *[None] * (
                        len(_SPLIT_RESULT_SCHEMA) - len(record) - 1
                    )

    return _to_record_batches(split_nodes(merge_histograms()), _SPLIT_RESULT_SCHEMA)


def _best_splits(
    grid: _BinGrid, nodes: Sequence[tuple[int, int, np.ndarray]]
) -> Iterator[tuple]:
    """Return each node's total statistics, best split cell and left-child statistics.

    The best cell gives the largest reduction in squared error, or is -1 if no split reduces it.
    """
    histograms = np.array([histogram for _, _, histogram in nodes])
    left = histograms.cumsum(axis=1)
    totals = left[:, [np.searchsorted(grid.input, 1) - 1]]
    left -= totals * grid.input
    right = totals - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            (left.imag / left.real - right.imag / right.real) ** 2
            * left.real
            * right.real
        )
    gains = np.where((histograms.real > 0) & (right.real > 0), gains, 0)
    cells = np.where(gains.any(axis=1), gains.argmax(axis=1), -1)
    return zip(
        totals.ravel().tolist(), cells.tolist(), left[range(len(nodes)), cells].tolist()
    )


def _split_node(
    grid: _BinGrid,
    node: int,
    histogram: np.ndarray,
    levels_left: int,
    total: complex,
    cell: int,
    left: complex,
) -> list[tuple]:
    """Return the node's record with its best split, plus its leaf records at the last level."""
    if not total.real:
        # A bootstrap sample of very few rows may be empty. Omit that tree from the ensemble.
        return []
    record = (node, total.imag / total.real)
    if not levels_left or cell < 0:
        return [record]
    right = total - left
    children = (2 * node, 2 * node + 1)
    record += (grid.input.item(cell), grid.bound.item(cell), *children)
    if levels_left == 1:
        return [
            record,
            *zip(children, (left.imag / left.real, right.imag / right.real)),
        ]
    return [(*record, cell, children[right.real < left.real], histogram.tobytes())]


def _traverse_trees(
    features: np.ndarray,
    roots: np.ndarray,
    condition_ids: np.ndarray,
    inputs: np.ndarray,
    thresholds: np.ndarray,
    children: np.ndarray,
    means: np.ndarray,
) -> np.ndarray:
    """Return each row's mean prediction, computing each distinct split condition's bitset once."""
    num_rows = len(features)
    by_feature = np.ascontiguousarray(features.T)
    above = np.array(
        [_to_bitset(by_feature[i] > bound) for i, bound in zip(inputs, thresholds)]
    )
    node_bitsets = np.empty((2**_BITSET_LEVELS, above.shape[1]), np.uint64)
    is_internal = children[0] != np.arange(len(means))
    total = np.zeros(num_rows)
    for root in roots:
        nodes = _traverse_with_bitsets(
            root, above, condition_ids, children, node_bitsets
        )[:num_rows]
        active_rows = np.flatnonzero(is_internal.take(nodes))
        while len(active_rows):
            conditions = condition_ids[nodes[active_rows]]
            goes_right = (
                by_feature[inputs[conditions], active_rows] > thresholds[conditions]
            )
            nodes[active_rows] = children[
                goes_right.astype(np.intp), nodes[active_rows]
            ]
            active_rows = active_rows[is_internal[nodes[active_rows]]]
        total += means.take(nodes)
    return total / len(roots)


def _traverse_with_bitsets(
    root: int,
    above: np.ndarray,
    condition_ids: np.ndarray,
    children: np.ndarray,
    node_bitsets: np.ndarray,
) -> np.ndarray:
    """Return each row's node after ``_BITSET_LEVELS`` levels. ``node_bitsets`` is scratch space."""
    nodes = np.array([root])
    path = np.zeros(64 * above.shape[1], np.uint16)
    node_bitsets[0] = ~np.uint64(0)
    for _ in range(_BITSET_LEVELS):
        num_nodes = len(nodes)
        left = node_bitsets[:num_nodes]
        right = node_bitsets[num_nodes : 2 * num_nodes]
        above.take(condition_ids.take(nodes), axis=0, out=right, mode="clip")
        right &= left
        left ^= right
        path += np.unpackbits(np.bitwise_or.reduce(right).view(np.uint8)) * np.uint16(
            num_nodes
        )
        nodes = children.take(nodes, axis=1).ravel()
    return nodes.take(path)


def _iter_records(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *(col.to_numpy(zero_copy_only=False).tolist() for col in batch.columns)
        )


def _to_record_batches(records: Iterable[Sequence], schema: StructType) -> Batches:
    records = iter(records)
    arrow_schema = to_arrow_schema(schema)
    while chunk := list(islice(records, _NODES_PER_BATCH)):
        yield pa.record_batch([*map(list, zip(*chunk))], schema=arrow_schema)
