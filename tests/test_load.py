"""End-to-end tests for the warehouse load: output tables, preserved data and failure recovery."""

import json
import re
from datetime import date, datetime, timedelta

import pytest

from gatecast.operators.keys import DuplicateKeyError
from gatecast.plans import star
from gatecast.plans.ingest import load, parsed, upkeep
from gatecast.plans.ingest.load import LoadOptions, load_backlog, load_documents
from gatecast.plans.ingest.staging import LoadScope
from gatecast.plans.ingest.weather import backfill_weather
from gatecast.sources import folders
from gatecast.sources.folders import Commit, TableFolder
from gatecast.sources.schemas import (
    BIGINT,
    DIM_DATE,
    DIM_TEAM,
    DIM_VENUE,
    FACT_GAME,
    FACT_WEATHER,
    FEED_DOCS,
    SCHEDULE_DOCS,
    STRING,
    Table,
    struct,
)
from tests.builders import (
    NOON,
    make_document,
    make_schedule_entry,
    make_feed_doc,
    create_df,
    make_schedule_doc,
    to_sorted_tuples,
    venues,
    weather,
    write_parquet_file,
    write_tables,
)

STAR_SCHEMA_TABLES = (DIM_DATE, DIM_TEAM, DIM_VENUE, FACT_GAME, FACT_WEATHER)
LATER = NOON + timedelta(days=9)
EXISTING_ROWS = {
    "dim_team": [(1, "Owls", "old"), (2, "Idle", "old")],
    "dim_date": [(1, date(2025, 6, 7), None, None, True)],
    "dim_venue": [(1, "Oval", "Old City", "Old State", True, 40.0, None)],
    # Game 50 has orphaned foreign keys, each greater than the maximum ID in its dimension.
    "fact_game": [
        (1, 1, 1, 2, 1, 5, 9, 9),
        (4, 1, 1, 2, 1, 44, 1, 0),
        (50, 2, 3, 4, 2),
    ],
    "fact_weather": [(2, 99, 9, 9), (4, 40, 0, 4), (50,)],
}
LANDING_DOCS = {
    "schedule_docs": [
        make_schedule_doc(
            1,
            make_schedule_entry(1),
            make_schedule_entry(2, "2025-06-08T18:00:00Z", away="Early"),
            make_schedule_entry(0),
        ),
        make_schedule_doc(
            2,
            make_schedule_entry(
                2, "2025-06-09T18:00:00Z", home=" owls\t", venue=(2, "Shed")
            ),
            make_schedule_entry(3, home="No Feed"),
            make_schedule_entry(4, home="No Crowd"),
            make_schedule_entry(
                5, "2025-06-10T18:00:00Z", home="Émus", venue=(None, "Oval")
            ),
            fetched_at=LATER,
        ),
        # Synthetic test data: a truncated response.
        make_document(3, '{"dates": ['),
    ],
    "feed_docs": [
        make_feed_doc(1, 1, "1,234", home=None),
        make_feed_doc(2, 2),
        make_feed_doc(4, 4, 0),
        make_feed_doc(5, 5),
    ],
    "venue_docs": [
        venues(1, (1, {"longitude": -70.0, "city": "New City"}), (2, {"latitude": 1}))
    ],
    "weather_docs": [
        weather(
            1, {"2025-06-07T18:00": 22.5}, precipitation=[0.5], windspeed_10m=[1.5]
        ),
        weather(2, {"2025-06-09T18:00": 0.0}, place=(5.0, 6.0)),
    ],
}


def snapshot_warehouse(warehouse):
    return {
        table.name: to_sorted_tuples(warehouse.read(table))
        for table in STAR_SCHEMA_TABLES
    }


def collect_denormalized_games(warehouse):
    return to_sorted_tuples(star.denormalize_games(warehouse), *star.GAME_COLUMNS[:-1])


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return TableFolder(
        spark,
        write_tables(
            tmp_path_factory.mktemp("source"), **EXISTING_ROWS, **LANDING_DOCS
        ),
    )


@pytest.fixture(scope="module")
def loaded(spark, source):
    warehouse = TableFolder.scratch(spark, seed=source)
    load_documents(source, warehouse)
    return TableFolder(spark, warehouse.root)


def test_games_use_latest_entry_and_orphaned_keys_are_not_reused(loaded):
    assert collect_denormalized_games(loaded) == [
        (1, date(2025, 6, 7), "Owls", "Moths", "Oval", 1234, None, 2),
        (2, date(2025, 6, 9), " owls\t", "Moths", "Shed", 1000, 3, 2),
        (4, date(2025, 6, 7), "Owls", "Idle", "Oval", 44, 1, 0),
        (5, date(2025, 6, 10), "Émus", "Moths", "Oval", 1000, 3, 2),
        (50, None, None, None, None, None, None, None),
    ]


def test_dimensions_upsert_all_accepted_entries_and_preserve_existing_rows(loaded):
    assert to_sorted_tuples(loaded.read(DIM_TEAM)) == [
        *[(1, "Owls", "PRO"), (2, "Idle", "old"), (5, " owls\t", "PRO")],
        *[(6, "Early", "PRO"), (7, "Moths", "PRO"), (8, "Émus", "PRO")],
    ]
    assert to_sorted_tuples(loaded.read(DIM_DATE)) == [
        (1, date(2025, 6, 7), "Saturday", True, True),
        (3, date(2025, 6, 8), "Sunday", True, False),
        (4, date(2025, 6, 9), "Monday", False, False),
        (5, date(2025, 6, 10), "Tuesday", False, False),
    ]
    assert to_sorted_tuples(loaded.read(DIM_VENUE)) == [
        (1, "Oval", "New City", "Old State", True, 40.0, -70.0),
        (3, "Shed", None, None, None, 1.0, None),
    ]


def test_weather_uses_merged_coordinates_rounds_half_to_even_and_overwrites(loaded):
    null_measures = (None, None, None)
    expected = [
        (1, 72, 0, 2),
        (2, *null_measures),
        (4, 40, 0, 4),
        (5, *null_measures),
        (50, *null_measures),
    ]
    assert to_sorted_tuples(loaded.read(FACT_WEATHER)) == expected


def test_rejects_and_counters_account_for_every_entry(loaded):
    assert to_sorted_tuples(
        loaded.read(load.REJECTS), "doc_id", "entry_no", "game_id", "reason"
    ) == [
        (1, 2, None, "no_game_id"),
        (2, 1, 3, "no_feed"),
        (2, 2, 4, "no_attendance"),
        (3, -1, None, "unreadable"),
    ]
    assert loaded.notes["counters"] == {
        "found": 7,
        "skipped_invalid": 1,
        "skipped_attendance": 2,
        "loaded": 4,
        "missing_coords": 1,
        "missing_weather": 2,
    }


def test_reload_of_duplicated_and_reordered_json_is_idempotent(spark, loaded, tmp_path):
    for name, docs in LANDING_DOCS.items():
        (tmp_path / f"{name}.json").mkdir()
        lines = (json.dumps(doc, default=datetime.isoformat) for doc in 2 * docs[::-1])
        (tmp_path / f"{name}.json" / "part.json").write_text("\n".join(lines))
    reloaded = TableFolder.scratch(spark, seed=loaded)

    counters = load_documents(TableFolder(spark, tmp_path), reloaded)

    assert snapshot_warehouse(reloaded) == snapshot_warehouse(loaded)
    assert counters == loaded.notes["counters"]


def test_scoped_load_into_empty_warehouse_uses_manual_coordinates(spark, source):
    warehouse = TableFolder.scratch(spark)
    scope = LoadScope(date(2025, 6, 9), date(2025, 6, 10), team="\tOWLS ")

    load_documents(
        source, warehouse, LoadOptions(scope, "AA", {"Shed": (5, 6), "Oval": (0, 0)})
    )

    [game] = collect_denormalized_games(warehouse)
    assert game == (2, date(2025, 6, 9), " owls\t", "Moths", "Shed", 1000, 3, 2)
    assert to_sorted_tuples(warehouse.read(DIM_TEAM)) == [
        (1, " owls\t", "AA"),
        (2, "Moths", "AA"),
    ]
    assert to_sorted_tuples(warehouse.read(FACT_WEATHER)) == [(2, 32, None, None)]


def test_duplicate_key_fails_load_and_audit(spark, tmp_path):
    tables = {**EXISTING_ROWS, **LANDING_DOCS, "dim_team": [(1, "Owls"), (2, "Owls")]}
    warehouse = TableFolder(spark, write_tables(tmp_path, **tables))
    with pytest.raises(DuplicateKeyError, match="dim_team"):
        load_documents(warehouse, warehouse)
    assert TableFolder(spark, tmp_path).version == 0
    with pytest.raises(DuplicateKeyError, match="dim_team"):
        upkeep.audit_keys(warehouse, TableFolder.scratch(spark))


def test_backlog_load_resumes_after_partially_written_batch(
    spark, source, loaded, monkeypatch
):
    warehouse = TableFolder.scratch(spark, seed=source)
    original_upsert = Commit.upsert

    def fail_in_second_batch(commit, table, changes_df):
        if table == FACT_WEATHER and commit.notes["finished_batch"] == 2:
            raise OSError("disk lost")
        original_upsert(commit, table, changes_df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk lost"):
        patch.setattr(Commit, "upsert", fail_in_second_batch)
        load_backlog(source, warehouse, [LATER])

    reopened = TableFolder(spark, warehouse.root)
    teams_before = to_sorted_tuples(reopened.read(DIM_TEAM))
    assert to_sorted_tuples(reopened.read(FACT_GAME), "game_id") == [
        (1,),
        (2,),
        (4,),
        (50,),
    ]

    load_backlog(source, reopened, [LATER])
    counters = load_backlog(source, reopened, [LATER])

    assert reopened.version == 2 and counters == loaded.notes["counters"]
    assert collect_denormalized_games(reopened) == collect_denormalized_games(loaded)
    assert set(teams_before) < set(to_sorted_tuples(reopened.read(DIM_TEAM)))
    assert to_sorted_tuples(reopened.read(load.LOADED_GAMES)) == [
        (1, 1),
        (2, 2),
        (5, 2),
    ]


def test_batches_do_not_recompute_shared_steps(spark, source, plans_run):
    load_backlog(source, TableFolder.scratch(spark, seed=source), [LATER])

    def count_matching_plans(pattern):
        return sum(bool(re.search(pattern, plan)) for plan in plans_run)

    assert count_matching_plans("THEN no_feed") == 1
    assert count_matching_plans(r"PushedFilters: .*Not\(EqualTo\(readable,true") == 1
    assert count_matching_plans(r"key=\[venue_name.*max_by") == 2
    assert count_matching_plans(r"PushedFilters: .*GreaterThan\(date_id,1\)") == 1


def test_batched_load_matches_single_load_for_malformed_and_duplicate_documents(
    spark, tmp_path
):
    # Synthetic test data: missing, truncated and empty responses.
    edge_case_docs = {
        "schedule_docs": [make_document(8, None, LATER), make_schedule_doc(9)],
        "feed_docs": [make_document(8, None, game_pk=3), make_feed_doc(9, None)],
        "venue_docs": [make_document(8, "{")],
        "weather_docs": [make_document(8, "", LATER)],
    }
    landing_docs = {
        name: 2 * [*docs, *edge_case_docs[name]] for name, docs in LANDING_DOCS.items()
    }
    landing = TableFolder(
        spark, write_tables(tmp_path, **EXISTING_ROWS, **landing_docs)
    )
    unbatched, batched = (TableFolder.scratch(spark, seed=landing) for _ in range(2))

    # The first batch is empty.
    assert load_backlog(landing, batched, [NOON, LATER]) == load_documents(
        landing, unbatched
    )

    rejects_df = batched.read(load.REJECTS)
    assert rejects_df.columns == [
        "source_table",
        "doc_id",
        "entry_no",
        "game_id",
        "reason",
    ]
    assert to_sorted_tuples(rejects_df) == to_sorted_tuples(
        unbatched.read(load.REJECTS)
    )
    assert to_sorted_tuples(rejects_df.filter("doc_id = 8"), "source_table") == [
        (name,) for name in sorted(edge_case_docs)
    ]
    assert collect_denormalized_games(batched) == collect_denormalized_games(unbatched)
    assert to_sorted_tuples(batched.read(FACT_WEATHER)) == to_sorted_tuples(
        unbatched.read(FACT_WEATHER)
    )


def test_incremental_load_parses_and_writes_only_new_data(spark, tmp_path, monkeypatch):
    landing = TableFolder(
        spark, write_tables(tmp_path, **EXISTING_ROWS, **LANDING_DOCS)
    )
    warehouse = TableFolder.scratch(spark, seed=landing)
    counters_before = load_backlog(landing, warehouse, [])
    dimension_files = [
        warehouse.find(table) for table in (DIM_DATE, DIM_TEAM, DIM_VENUE)
    ]

    for doc_table, new_doc in (
        (SCHEDULE_DOCS, make_schedule_doc(0, make_schedule_entry(9))),
        (FEED_DOCS, make_feed_doc(3, 9)),
    ):
        write_parquet_file(
            tmp_path / f"{doc_table.name}.parquet",
            doc_table,
            [*LANDING_DOCS[doc_table.name], new_doc],
        )
    parsed_doc_ids = {}
    original_parse = parsed.parse_landed

    def spy_parse(landing, doc_table, documents_df):
        parsed_doc_ids[doc_table.name] = to_sorted_tuples(documents_df, "doc_id")
        return original_parse(landing, doc_table, documents_df)

    monkeypatch.setattr(parsed, "parse_landed", spy_parse)
    counters_after = load_backlog(landing, warehouse, [])

    assert parsed_doc_ids == {"schedule_docs": [(0,)], "feed_docs": [(3,)]}
    assert counters_after == counters_before | {"found": 8, "loaded": 5}
    assert (9, 72, 0, 2) in to_sorted_tuples(warehouse.read(FACT_WEATHER))
    assert [
        warehouse.find(table) for table in (DIM_DATE, DIM_TEAM, DIM_VENUE)
    ] == dimension_files


def test_backfill_skips_games_with_any_weather_measure(spark, tmp_path):
    warehouse_dir = write_tables(
        tmp_path,
        dim_venue=[(1, "Oval", None, None, None, 40.0, -70.0)],
        fact_game=[
            {"game_id": game_id, "venue_id": 1, "start_time": NOON}
            for game_id in (1, 2, 3)
        ],
        fact_weather=[(1, None, None, 7), (2,)],
        weather_docs=[weather(1, {"2025-06-01T03:00": 10.0})],
    )
    warehouse = TableFolder(spark, warehouse_dir)
    backfilled_df = backfill_weather(warehouse, warehouse)
    assert to_sorted_tuples(backfilled_df, "game_id", "match_kind") == [
        (2, "nearest"),
        (3, "nearest"),
    ]
    assert to_sorted_tuples(
        warehouse.read(FACT_WEATHER), "game_id", "temperature_f", "wind_speed"
    ) == [
        (1, None, 7),
        (2, 50, None),
        (3, 50, None),
    ]


def test_schema_migration_adds_columns_and_preserves_undeclared_ones_through_compaction(
    spark, tmp_path, monkeypatch
):
    legacy_table = Table("older", struct(game_id=BIGINT, umpire=STRING))
    write_parquet_file(
        tmp_path / "fact_game" / "older.parquet", legacy_table, [(1, "U")]
    )
    new_rows = [{"game_id": 2, "home_score": 3}]
    write_parquet_file(tmp_path / "fact_game" / "newer.parquet", FACT_GAME, new_rows)
    warehouse = TableFolder(spark, tmp_path)

    migrated_df = upkeep.migrate_table_schema(warehouse, FACT_GAME, warehouse)

    assert migrated_df.columns == [*FACT_GAME.columns, "umpire"]
    assert to_sorted_tuples(migrated_df, "game_id", "home_score", "umpire") == [
        (1, None, "U"),
        (2, 3, None),
    ]

    monkeypatch.setattr(folders, "MAX_PARTS", 2)
    for game_id in (1, 3, 4):
        changes_df = create_df(
            spark, FACT_GAME, [{"game_id": game_id, "home_score": 8}]
        )
        with warehouse.commit() as commit:
            commit.upsert(FACT_GAME, changes_df)
    assert len(warehouse.find(FACT_GAME).parts) == 2
    warehouse.compact(FACT_GAME)

    compacted_df = spark.read.parquet(warehouse.path(FACT_GAME))
    assert compacted_df.columns == migrated_df.columns
    actual = to_sorted_tuples(compacted_df, "game_id", "home_score", "umpire")
    assert actual == [(1, 8, "U"), (2, 3, None), (3, 8, None), (4, 8, None)]
