from __future__ import annotations

import pytest

from tests.builders import create_df
from tests.llm.corpora import EDGE_CASE_COLUMNS, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def odd(spark):
    """Return the edge-case documents as a DataFrame with several partitions."""
    return create_df(spark, EDGE_CASE_COLUMNS, EDGE_CASE_ROWS).coalesce(3)


@pytest.fixture(scope="session")
def empty(spark):
    return create_df(spark, EDGE_CASE_COLUMNS, [])
