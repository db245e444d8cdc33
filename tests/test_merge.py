import pytest
from pyspark.sql.types import StructType

from gatecast.operators.keys import (
    DuplicateKeyError,
    key_profile,
    require_columns,
    require_unique,
    with_missing_columns,
)
from gatecast.operators.merge import assign_ids, merge, upsert_rows, with_action
from gatecast.operators.ranking import latest_per_key
from tests.builders import create_df, to_sorted_tuples


def test_upsert_replaces_entire_rows_and_labels_merge_action(spark):
    existing_df = create_df(spark, "key int, value int", [(1, 10), (2, 20)])
    incoming_df = create_df(
        spark, "value int, key int, extra int", [(None, 2, 0), (30, 3, 0)]
    )
    merged_df = with_action(
        upsert_rows(existing_df, incoming_df, ["key"]),
        existing_df,
        incoming_df,
        ["key"],
    )
    assert to_sorted_tuples(merged_df) == [
        (1, 10, "kept"),
        (2, None, "updated"),
        (3, 30, "inserted"),
    ]


def test_merge_applies_per_column_rules_to_each_incoming_key(spark):
    existing_rows = [(7, "a", 1, 1, 1), (8, "b", 1, None, 1), (9, "c", 1, 1, 1)]
    incoming_rows = [("a", None, 2, None), ("b", 2, 2, 2), ("d", 2, 2, None)]
    merged_df = merge(
        create_df(
            spark, "id int, key string, plain int, kept int, filled int", existing_rows
        ),
        create_df(spark, "key string, plain int, kept int, filled int", incoming_rows),
        ["key"],
        keep=["kept"],
        fill=["filled"],
    )
    assert to_sorted_tuples(merged_df) == [
        (7, "a", None, 1, 1),
        (8, "b", 2, None, 2),
        (None, "d", 2, 2, None),
    ]


@pytest.mark.parametrize("above, first_new", [(0, 41), (99, 100)])
def test_new_ids_start_above_existing_ids_and_lower_bound(spark, above, first_new):
    df = create_df(
        spark, "id long, name string", [(None, "z"), (40, "m"), (None, "a"), (3, "n")]
    )
    assigned_df = assign_ids(df, "id", ["name"], above)
    assert to_sorted_tuples(assigned_df) == [
        (3, "n"),
        (40, "m"),
        (first_new, "a"),
        (first_new + 1, "z"),
    ]


def test_latest_per_key_deduplicates_and_preserves_nulls(spark):
    rows = [
        ("a", 1, 9, 5),
        ("a", 2, 1, 6),
        ("a", 2, 2, None),
        ("a", 2, 2, None),
        (None, 1, 1, 7),
    ]
    versions_df = create_df(spark, "key string, time int, id int, value int", rows)
    assert to_sorted_tuples(latest_per_key(versions_df, ["key"], ["time", "id"])) == [
        rows[2],
        rows[4],
    ]


def test_require_unique_checks_each_key_independently(spark):
    df = create_df(spark, "id int, name string", [(1, "a"), (2, "A"), (2, "a ")])
    require_unique(df, [["name"], ["id", "name"]], "teams")
    with pytest.raises(DuplicateKeyError, match="teams has 2 rows for {'id': 2}"):
        require_unique(df, [["name"], ["id"]], "teams")


def test_key_profile(spark):
    df = create_df(spark, "id int", [(1,), (2,), (2,), (2,)])
    assert to_sorted_tuples(key_profile(df, ["id"])) == [(4, 2, 1, 3, False)]
    assert to_sorted_tuples(key_profile(df.limit(0), ["id"])) == [(0, 0, 0, 0, True)]


def test_missing_columns_fail_validation_or_are_added_as_null(spark):
    df = create_df(spark, "note string, id int", [("x", 1)])
    with pytest.raises(ValueError, match="file lacks the columns score"):
        require_columns(df, ["id", "score"], "file")
    migrated_df = with_missing_columns(df, StructType.fromDDL("id long, score int"))
    assert migrated_df.dtypes == [("id", "int"), ("score", "int"), ("note", "string")]
    assert to_sorted_tuples(migrated_df) == [(1, None, "x")]
