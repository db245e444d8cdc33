"""Helpers for comparing results with DuckDB queries on the same files, or with actual attendance."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a statement in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return pa.table(connection.sql(statement))


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    actual = actual_df.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            pairs = (
                zip(left.to_pylist(), right.to_pylist())
                if not left.equals(right)
                else []
            )
            mismatches = [(a, b) for a, b in pairs if a != b]
            assert (
                not mismatches
            ), f"{len(mismatches)} rows differ in {field.name}: {mismatches[:3]}"


def to_pandas_by_game_id(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("game_id").sort_index()


def rmse(actual: pd.Series, predicted: pd.Series | float) -> float:
    """Return the root mean squared error, or NaN if any prediction is missing."""
    return float(np.sqrt(((actual - predicted) ** 2).mean(skipna=False)))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]
