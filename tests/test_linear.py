"""Tests for the sparse linear solver, using NumPy as the reference."""

import numpy as np
import pytest

from gatecast.operators import linear
from tests.builders import create_file_backed_df, to_sorted_tuples

MATRIX = np.array([[5.0, 4.0, 2.0], [4.0, 5.0, 2.0], [2.0, 2.0, 7.0]])
TARGET = [3.0, -1.0, 8.0]


@pytest.mark.parametrize("most, shuffles", [(3, 1), (2, 4)])
def test_matrix_is_shuffled_once_when_vector_is_broadcast(
    spark, monkeypatch, capsys, most, shuffles
):
    session = spark.newSession()
    original_materialize = linear.materialize
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(linear, "MAX_BROADCAST_UNKNOWNS", most)
    monkeypatch.setattr(
        linear, "materialize", lambda df: df.explain() or original_materialize(df)
    )
    entries = [(*index, value) for index, value in np.ndenumerate(MATRIX)]
    matrix_df = create_file_backed_df(
        session, "row long, column long, value double", entries
    )
    target_df = create_file_backed_df(
        session, "row long, value double", enumerate(TARGET)
    )

    solution_df = linear.solve(matrix_df, target_df, 1e-9, 10)

    np.testing.assert_allclose(
        to_sorted_tuples(solution_df), [*enumerate(np.linalg.solve(MATRIX, TARGET))]
    )
    assert capsys.readouterr().out.count("SortMergeJoin [column") == shuffles
