from datetime import datetime

import pytest

from gatecast.plans.ingest import weather
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import WEATHER_DOCS
from tests.builders import create_df, to_sorted_tuples


@pytest.mark.parametrize(
    "searched_months, parsed", [(12, [0, 1, 2, 3]), (1, [0, 1, 2, 3, 4, 5])]
)
def test_only_candidate_weather_documents_are_parsed(
    spark, monkeypatch, searched_months, parsed
):
    # Synthetic documents, two of which have a JSON Unicode escape in their date.
    days = ["09-30", "10-01", r"10-0\u0031", r"10\u002D01", "09-29", "10-02"]
    bodies = (f'{{"hourly": {{"time": ["2025-{day}T05:00"]}}}}' for day in days)
    rows = [dict(doc_id=doc_id, body=body) for doc_id, body in enumerate(bodies)]
    landing = TableFolder.scratch(spark)
    with landing.commit() as commit:
        commit.replace(WEATHER_DOCS, create_df(spark, WEATHER_DOCS, rows))
    games_df = create_df(
        spark, "start_time timestamp_ntz", [(datetime(2025, 10, 1, 2, 59),), (None,)]
    )
    monkeypatch.setattr(weather, "MAX_SEARCHED_MONTHS", searched_months)

    candidates_df = weather.read_candidate_weather(landing, games_df).filter(
        "size(readings) = 1"
    )

    assert to_sorted_tuples(candidates_df, "doc_id") == [(doc_id,) for doc_id in parsed]
