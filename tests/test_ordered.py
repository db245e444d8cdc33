"""Test sliced windows and exact quantiles against plain Python reference results."""

import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, floor, least, lit, when

from gatecast.operators.ordered import row_numbers, running_total, trailing_means
from gatecast.operators.quantiles import exact_quantiles
from gatecast.operators.slicing import MAX_BOUNDARIES, SLICE_COLUMN, SlicePlan
from tests.builders import create_df, create_file_backed_df, to_sorted_tuples

COLUMNS = "key string, day int, id long, value int"
ORDER = ["day", "id"]


def generate_skewed_rows(count):
    """Generate rows with two hot keys (one null) and about half of the rows on a single day."""
    rng = random.Random(count)
    keys = ["hot", "hot", "hot", None, None, *"abcde"]
    ids = rng.sample(range(-(2**61), 2**61), count)
    return [
        (rng.choice(keys), rng.choice([3, rng.randrange(9)]), n, rng.randrange(4))
        for n in ids
    ]


def group_and_sort_rows(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        groups[row[0]].append(row)
    return groups.values()


@pytest.fixture(params=["plain", "sliced"])
def either_way(request):
    if request.param == "sliced":
        request.getfixturevalue("small_groups_are_hot")


@pytest.mark.usefixtures("either_way")
@pytest.mark.parametrize(
    "count", [150, 9000], ids=["slices shorter than frame", "long slices"]
)
def test_trailing_means(spark, count):
    rows = generate_skewed_rows(count)
    expected = {}
    for group in group_and_sort_rows(rows):
        values = [row[3] for row in group]
        for i, row in enumerate(group):
            frames = (values[max(0, i - length) : i] for length in (1, 20))
            expected[row[2]] = tuple(
                fmean(frame) if frame else None for frame in frames
            )

    df = create_file_backed_df(spark, COLUMNS, rows)
    result_df = trailing_means(df, ["key"], ORDER, "value", {"a": 1, "b": 20})

    assert result_df.columns == ["key", "day", "id", "value", "a", "b"]
    assert to_sorted_tuples(result_df, "id", "a", "b") == sorted(
        (n, *means) for n, means in expected.items()
    )


@pytest.mark.usefixtures("either_way")
def test_running_total(spark):
    rows = generate_skewed_rows(2000)
    expected = []
    for group in group_and_sort_rows(rows):
        sums = np.cumsum([row[3] for row in group])
        expected += [
            (row[2], running_sum, sums[-1]) for row, running_sum in zip(group, sums)
        ]

    df = create_file_backed_df(spark, COLUMNS, rows)
    result_df = running_total(df, ["key"], ORDER, col("value"), "sum", "all")

    assert to_sorted_tuples(result_df, "id", "sum", "all") == sorted(expected)


@pytest.mark.usefixtures("either_way")
def test_global_row_numbers_follow_code_point_order(spark):
    names = [
        f"{prefix}{n}"
        for prefix in ["a", "B", "É", " ", '"\\', "ｚ", "😀"]
        for n in range(40)
    ]
    numbered_df = row_numbers(
        create_file_backed_df(spark, "name string", [(n,) for n in names]),
        [],
        ["name"],
        "n",
    )
    assert to_sorted_tuples(numbered_df, "n", "name") == list(
        enumerate(sorted(names), start=1)
    )


def test_hot_key_is_split_into_small_slices(spark):
    key = when(col("id") < 100_000, -1).otherwise(floor(col("id") / 500))
    df = spark.range(300_000).withColumns({"key": key, "day": lit(1)})

    slice_counts_df = (
        SlicePlan.choose(df, ["key"], ORDER)
        .apply(df)
        .groupBy("key", SLICE_COLUMN)
        .count()
    )

    assert slice_counts_df.agg(F.max("count")).first()[0] < 10_000
    assert slice_counts_df.filter(f"key >= 0 AND {SLICE_COLUMN} IS NOT NULL").isEmpty()


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8, MAX_BOUNDARIES])
def test_slice_index_counts_boundaries_at_or_below_row(spark, count):
    slice_plan = SlicePlan(
        lit(True), ["id"], [f'{{"id": {3 * n}}}' for n in range(1, count + 1)]
    )
    expected_index = least(floor(col("id") / 3), lit(count))
    sliced_df = slice_plan.apply(spark.range(3 * count + 9))
    assert sliced_df.agg(every(col(SLICE_COLUMN) == expected_index)).first()[0]


def test_balanced_groups_are_not_sliced(spark):
    df = spark.range(300_000).withColumn("key", floor(col("id") / 500))
    assert SlicePlan.choose(df, ["key"], ["id"]) is None


@pytest.mark.usefixtures("either_way")
def test_exact_quantiles(spark):
    rng = random.Random(1)
    groups = {
        "spread": [rng.uniform(-1e6, 1e6) for _ in range(3000)],
        "tight": [1 + n * 2**-52 for n in range(900)],
        "tied": [float(rng.choice([0, 7, 7, 7, 9])) for _ in range(500)],
        "pair": [1.0, 2.0],
        "single": [5.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = {
        "least": 0.0,
        "low": 0.15,
        "median": 0.5,
        "high": 0.95,
        "most": 1.0,
    }

    df = create_df(spark, "key string, value double", [*rows, ("only null", None)])
    result = exact_quantiles(
        df, "value", probabilities, ["key"], count_as="n"
    ).collect()

    assert {row.key: row.n for row in result} == {
        key: len(values) for key, values in groups.items()
    }
    for key, _, *actual in result:
        assert actual == pytest.approx(
            np.quantile(groups[key], list(probabilities.values())), rel=1e-15
        )


def test_exact_quantiles_returns_one_null_row_for_empty_input(spark):
    assert to_sorted_tuples(
        exact_quantiles(create_df(spark, "value int", []), "value", {"q": 0.5})
    ) == [(None,)]
