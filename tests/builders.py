"""Builders for small test tables and documents. All names and values are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatecast.sources import schemas
from gatecast.sources.schemas import Table
from gatecast.sources.scratch import materialize

INPUT_TABLES = [
    schemas.SCHEDULE_DOCS,
    schemas.FEED_DOCS,
    schemas.VENUE_DOCS,
    schemas.WEATHER_DOCS,
    *schemas.WAREHOUSE_TABLES,
    schemas.PUBLICATIONS,
    schemas.MODEL_PREDICTIONS,
    schemas.SCENARIOS,
]
NOON = datetime(2025, 6, 1, 12)


def create_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, table_or_ddl: Table | str, rows) -> DataFrame:
    schema = (
        table_or_ddl.schema
        if isinstance(table_or_ddl, Table)
        else StructType.fromDDL(table_or_ddl)
    )
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def create_file_backed_df(
    spark: SparkSession, table_or_ddl: Table | str, rows
) -> DataFrame:
    """Like ``create_df``, but backed by files, for operators that expect a file scan."""
    return materialize(create_df(spark, table_or_ddl, rows))


def to_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    tuples = (tuple(row) for row in rows.select(*columns or "*").collect())
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def write_parquet_file(path: Path, table: Table, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table.schema, rows), path)


def write_tables(folder: Path, **rows) -> str:
    """Write every input table as Parquet. A table is empty unless rows are passed under its name."""
    for table in INPUT_TABLES:
        write_parquet_file(
            folder / f"{table.name}.parquet", table, rows.pop(table.name, [])
        )
    assert not rows, f"unknown tables {list(rows)}"
    return str(folder)


def make_document(
    doc_id: int, body, fetched_at: datetime = NOON, **request_params
) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {"doc_id": doc_id, "fetched_at": fetched_at, "body": text, **request_params}


def make_schedule_entry(
    game_id, start="2025-06-07T18:10:00Z", home="Owls", away="Moths", venue=(1, "Oval")
):
    return {
        "gamePk": game_id,
        "gameDate": start,
        "teams": {"home": {"team": {"name": home}}, "away": {"team": {"name": away}}},
        "venue": {"id": venue[0], "name": venue[1]},
    }


def make_schedule_doc(doc_id: int, *entries, fetched_at: datetime = NOON) -> dict:
    return make_document(doc_id, {"dates": [{"games": list(entries)}]}, fetched_at)


def make_feed_doc(
    doc_id, game_id, attendance=1000, home=3, away=2, fetched_at: datetime = NOON
) -> dict:
    body = {
        "gameData": {"gameInfo": {"attendance": attendance}},
        "liveData": {
            "linescore": {"teams": {"home": {"runs": home}, "away": {"runs": away}}}
        },
    }
    return make_document(doc_id, body, fetched_at, game_pk=game_id)


def venues(doc_id: int, *locations: tuple, fetched_at: datetime = NOON) -> dict:
    entries = [
        {"id": source_id, "location": location} for source_id, location in locations
    ]
    return make_document(doc_id, {"venues": entries}, fetched_at)


def weather(
    doc_id, celsius_by_time: dict, place=(40.0, -70.0), fetched_at=NOON, **hourly_series
) -> dict:
    hourly = {
        "time": list(celsius_by_time),
        "temperature_2m": list(celsius_by_time.values()),
    }
    body = {"hourly": hourly | hourly_series}
    return make_document(
        doc_id, body, fetched_at, latitude=place[0], longitude=place[1]
    )


def make_date_rows(days: list[date]) -> list[tuple]:
    return [
        (n, day, day.strftime("%A"), day.weekday() >= 5, False)
        for n, day in enumerate(days)
    ]
