import pytest

from gatecast.operators.keys import DuplicateKeyError, require_unique
from tests.builders import create_df


def test_require_unique_checks_each_key_and_reports_most_frequent_duplicate(spark):
    schema = "id int, name string"
    keys = [("id",), ("name",)]
    require_unique(create_df(spark, schema, [(None, None), (1, "a")]), keys, "teams")
    with pytest.raises(DuplicateKeyError, match="teams has 3 rows for {'name': 'a'}"):
        require_unique(
            create_df(spark, schema, [(1, "a"), (1, "a"), (2, "a")]), keys, "teams"
        )
    with pytest.raises(DuplicateKeyError, match="teams has 2 rows"):
        require_unique(
            create_df(spark, schema, [(None, "a"), (None, "b")]), keys, "teams"
        )


def test_require_unique_avoids_hash_aggregation(spark, monkeypatch, capsys):
    df = spark.range(100)
    monkeypatch.setattr(type(df), "first", lambda self: self.explain())

    require_unique(df, [("id",)], "games")

    plan = capsys.readouterr().out
    assert "Range" in plan and "HashAggregate" not in plan
