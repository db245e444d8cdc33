"""Test random forest trees against a brute-force split search and Spark ML."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from gatecast.operators import trees
from gatecast.operators.binning import level_thresholds
from gatecast.operators.keys import with_missing_columns
from gatecast.plans.models.forest import Forest, ForestTrees
from gatecast.plans.models.training import AttendanceModel
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import FEATURES
from gatecast.sources.scratch import materialize
from tests.builders import create_df
from tests.comparing import to_pandas_by_game_id

FEATURE_COLUMNS = ["temperature_f", "wind_kmh", "month"]


@pytest.fixture(scope="module")
def games(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        rng.integers(1, [100, 40, 13], (4000, 3)), columns=FEATURE_COLUMNS
    )
    pdf["attendance"] = 9 * pdf.temperature_f * pdf.month + rng.integers(
        0, 5000, len(pdf)
    )
    return materialize(spark.createDataFrame(pdf.reset_index(names="game_id")))


def predict_with_brute_force_tree(sample_pdf, thresholds, depth):
    """Fit a tree by exhaustive split search and return the leaf mean for each sampled row."""

    def sum_squared_errors(mask):
        return sum(
            part.var(ddof=0) * len(part) for part in (labels[mask], labels[~mask])
        )

    labels = sample_pdf.attendance
    split_masks = [
        sample_pdf[name] <= split
        for name, splits in zip(FEATURE_COLUMNS, thresholds)
        for split in splits
    ]
    split_masks = [mask for mask in split_masks if 0 < mask.sum() < len(mask)]
    if not depth or not split_masks:
        return pd.Series(labels.mean(), sample_pdf.index.unique())
    best_mask = min(split_masks, key=sum_squared_errors)
    return pd.concat(
        predict_with_brute_force_tree(sample_pdf[mask], thresholds, depth - 1)
        for mask in (best_mask, ~best_mask)
    )


@pytest.mark.parametrize("tasks", [1, 5])
def test_trees_match_brute_force_regardless_of_partitioning(games, tasks):
    params = dict(
        trees=2, max_depth=4, max_bins=8, seed=3, tasks=tasks, layout=["month"]
    )
    nodes_df = trees.grow_trees(
        games, FEATURE_COLUMNS, "attendance", "game_id", **params
    )

    pdf = to_pandas_by_game_id(
        games.selectExpr(
            "*", f"xxhash64(game_id, {', '.join(FEATURE_COLUMNS)}, 3) as key"
        )
    )
    thresholds = level_thresholds(games, FEATURE_COLUMNS, 8)
    for tree in range(2):
        sample_pdf = pdf.loc[
            pdf.index.repeat(
                trees._bootstrap_weights(pdf.key.to_numpy().view(np.uint64), tree)
            )
        ]
        expected = predict_with_brute_force_tree(sample_pdf, thresholds, 4)
        ensemble = trees.TreeEnsemble(nodes_df.where(f"tree = {tree}"))
        actual = to_pandas_by_game_id(
            games.withColumn("leaf", ensemble.of(FEATURE_COLUMNS))
        ).leaf
        np.testing.assert_allclose(actual[expected.index], expected, rtol=1e-12)


def test_bootstrap_weights_are_poisson_and_uncorrelated_across_trees():
    keys = np.random.default_rng(1).integers(0, 2**64, 50_000, dtype=np.uint64)
    weights = np.array([trees._bootstrap_weights(keys, tree) for tree in range(200)])
    np.testing.assert_allclose(
        [weights.mean(axis=1), weights.var(axis=1)], 1, atol=0.04
    )
    assert np.abs(np.corrcoef(weights) - np.eye(200)).max() < 0.03


def test_thresholds_are_quantiles_and_frequent_values_do_not_waste_bins(spark):
    columns = [
        "id",
        "id % 3 as few",
        "greatest(id - 89, 0) as mostly_zero",
        "7 as constant",
    ]
    df = spark.range(100).selectExpr(*columns)
    actual = [list(thresholds) for thresholds in level_thresholds(df, df.columns, 4)]
    assert actual == [[24.5, 49.5, 74.5], [0.5, 1.5], [0.5, 1.5, 2.5], []]


def test_spark_job_count_does_not_scale_with_tree_count(spark, games):
    train_df = with_missing_columns(games, FEATURES.schema)

    def count_training_jobs(num_trees: int) -> int:
        sc = spark.sparkContext
        job_group = f"forest of {num_trees}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        AttendanceModel.fit(Forest(trees=num_trees, max_depth=8), train_df)
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_training_jobs(400) <= count_training_jobs(2) + 2


def test_fits_single_row_with_zero_bootstrap_weight(spark):
    train_df = create_df(spark, FEATURES, [dict(game_id=1, attendance=700)])
    keys = train_df.selectExpr(
        *(f"xxhash64(game_id, game_id, {seed})" for seed in range(20))
    ).first()
    seed = int(trees._bootstrap_weights(np.array(keys).view(np.uint64), 0).argmin())
    params = dict(trees=1, max_depth=3, max_bins=4, seed=seed, tasks=1, layout=[])

    nodes_df = trees.grow_trees(
        train_df, ["game_id"], "attendance", "game_id", **params
    )

    assert (
        train_df.select(trees.TreeEnsemble(nodes_df).of(["game_id"])).first()[0] == 700
    )


def test_loaded_spark_ml_forest_matches_original_predictions(spark, games):
    assembled_df = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="features"
    ).transform(games)
    model = RandomForestRegressor(labelCol="attendance", numTrees=3, seed=0).fit(
        assembled_df
    )
    folder = TableFolder.scratch(spark)
    with folder.commit() as commit:
        model.save(commit.reserve("regressor"))

    ensemble = trees.TreeEnsemble(ForestTrees.load(folder).nodes)

    predictions_pdf = to_pandas_by_game_id(
        model.transform(assembled_df)
        .drop("features")
        .withColumn("own", ensemble.of(FEATURE_COLUMNS))
    )
    np.testing.assert_allclose(
        predictions_pdf.own, predictions_pdf.prediction, rtol=1e-12
    )


@pytest.mark.parametrize("most, additions_per_row", [(0, 4), (50, 2), (4096, 1)])
def test_feature_bundling_preserves_histogram_with_fewer_additions(
    most, additions_per_row
):
    rng = np.random.default_rng(2)
    bin_counts = [40, 2, 7, 3]
    grid = trees._BinGrid.of([np.arange(num_bins - 1) for num_bins in bin_counts])
    cells = np.array(
        [
            grid.cells(n, rng.integers(0, num_bins, 5000))
            for n, num_bins in enumerate(bin_counts)
        ]
    )
    label_stats = 1 + 1j * rng.integers(0, 9000, 5000)
    weights = rng.poisson(1, 5000)
    expected = [
        (label_stats * weights)[(cells == cell).any(axis=0)].sum()
        for cell in range(sum(bin_counts))
    ]

    bundles = trees._FeatureBundles.of(grid, cells, most)

    assert bundles.by_row.shape == (5000, additions_per_row)
    assert (
        bundles.histogram(label_stats, weights, np.flatnonzero(weights)).tolist()
        == expected
    )


def test_deep_trees_match_manual_traversal_and_deduplicate_thresholds(games):
    params = dict(trees=2, max_depth=12, max_bins=16, seed=0, tasks=1, layout=[])
    nodes_df = trees.grow_trees(
        games, FEATURE_COLUMNS, "attendance", "game_id", **params
    )
    nodes_by_id = {(node.tree, node.node): node for node in nodes_df.collect()}

    def traverse(tree, values):
        node = nodes_by_id[tree, 1]
        while node.left:
            node = nodes_by_id[
                tree, node.left if values[node.input] <= node.threshold else node.right
            ]
        return node.mean

    ensemble = trees.TreeEnsemble(nodes_df)
    predictions_pdf = to_pandas_by_game_id(
        games.withColumn("leaves", ensemble.of(FEATURE_COLUMNS))
    )

    assert max(node_id for _, node_id in nodes_by_id).bit_length() == 13
    assert list(predictions_pdf.leaves) == [
        (traverse(0, row) + traverse(1, row)) / 2
        for row in predictions_pdf[FEATURE_COLUMNS].values
    ]
    thresholds = ensemble._arrays.value[3]
    assert len(thresholds) == len(
        {(node.input, node.threshold) for node in nodes_by_id.values()}
    )


def test_split_search_is_batched_across_nodes(monkeypatch):
    grid = trees._BinGrid.of([np.arange(2.0)])
    original_best_splits = trees._best_splits
    calls = []
    monkeypatch.setattr(
        trees,
        "_best_splits",
        lambda *args: calls.append(1) or original_best_splits(*args),
    )
    histograms = [
        [1 + 1j, 1 + 9j, 1 + 9j],
        [1 + 2j, 3 + 6j, 1 + 8j],
        [1 + 4j, 0, 2 + 8j],
        [0] * 3,
    ]
    roots = [
        (n, 0, 1, np.array(histogram, complex).tobytes())
        for n, histogram in enumerate(histograms)
    ]

    [node_batch] = trees._split_level(
        grid, 1, trees._to_record_batches(roots, trees._HISTOGRAM_SCHEMA)
    )

    actual = node_batch.select(["tree", "node", "mean", "threshold"]).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        (0, 1, 19 / 3, 0.0),
        (0, 2, 1.0, None),
        (0, 3, 9.0, None),
        (1, 1, 3.2, 1.0),
        (1, 2, 2.0, None),
        (1, 3, 8.0, None),
        (2, 1, 4.0, None),
    ]
    assert len(calls) == 1
