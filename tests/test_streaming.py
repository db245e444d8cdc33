"""Test streaming queries with late and duplicate data, restarting them between arrivals."""

import os
from datetime import date, datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from gatecast.plans import star
from gatecast.plans.ingest.documents import latest_results, parse_feeds
from gatecast.plans.reports.views import Views
from gatecast.sources.files import Location
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import (
    DIM_TEAM,
    FACT_GAME,
    FEED_DOCS,
    FORECASTS,
    PUBLICATIONS,
    SCENARIOS,
    SCHEDULE_DOCS,
    WEATHER_DOCS,
)
from gatecast.streaming import form, ingest, reporting
from gatecast.streaming.arrivals import read_file_stream, replay_as_stream
from gatecast.streaming.sinks import ROCKSDB_STATE_STORE_CONF, StreamSink
from tests.builders import (
    NOON,
    make_date_rows,
    make_document,
    make_schedule_entry,
    make_feed_doc,
    create_df,
    make_schedule_doc,
    to_sorted_tuples,
    weather,
    write_parquet_file,
    write_tables,
)

WEEKS_AGO = NOON - timedelta(weeks=5)
DAYS = [date(2025, 5, 1) + timedelta(days=n) for n in range(30)]


class StreamingHarness:
    """Manage streaming input files and an output folder that is reopened on every access."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.numbers = count()

    def arrive(self, table, *rows):
        """Write the rows to a new input file and return the table's file stream.

        Each file's modification time is 30 days before the previous one's, to simulate late arrival.
        """
        file_index = next(self.numbers)
        path = self.root / table.name / f"{file_index}.parquet"
        write_parquet_file(path, table, rows)
        os.utime(path, 2 * ((NOON - timedelta(days=30 * file_index)).timestamp(),))
        return read_file_stream(self.spark, str(self.root / table.name), table)

    @property
    def output(self):
        return TableFolder(self.spark, self.root / "output")

    @property
    def sink(self):
        return StreamSink(self.output)


@pytest.fixture
def site(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("warehouse"),
        dim_date=make_date_rows(DAYS),
        dim_team=[(1, "Owls"), (2, "Moths")],
        dim_venue=[(1, "Oval")],
        fact_game=[(1, 0, 1, 2, 1, 1000), (2, 0, 1, 2, 1, None)],
    )
    return TableFolder(spark, folder)


@pytest.mark.parametrize("files", [1, 200], ids=["written out", "in place"])
def test_replay_delivers_each_row_once_in_three_batches(spark, site, files):
    for file_index in range(files):
        site.arrive(FACT_GAME, *((n,) for n in range(file_index, 600, files)))
    batches = []

    def collect_batch(batch_df, _):
        batches.append(to_sorted_tuples(batch_df, "game_id"))

    site.sink.commit_batches(
        replay_as_stream(TableFolder(spark, site.root), FACT_GAME),
        "trial",
        collect_batch,
    )

    assert len(batches) == 3
    assert sorted(row for batch in batches for row in batch) == [
        (n,) for n in range(600)
    ]


def test_late_schedule_inserts_games_without_overwriting_newer_entries(spark, site):
    results_df = latest_results(
        parse_feeds(
            create_df(spark, FEED_DOCS, [make_feed_doc(n, n) for n in (1, 2, 3)])
        )
    )
    initial_doc = make_schedule_doc(
        5, make_schedule_entry(1, home="Current"), make_schedule_entry(2)
    )
    ingest.maintain_games(
        site.arrive(SCHEDULE_DOCS, initial_doc), results_df, site.sink
    )
    initial_teams = to_sorted_tuples(site.output.read(DIM_TEAM))

    late_doc = make_schedule_doc(
        9,
        make_schedule_entry(1, home="Ancient"),
        make_schedule_entry(3),
        fetched_at=WEEKS_AGO,
    )
    corrected_doc = make_schedule_doc(6, make_schedule_entry(2, home="Corrected"))
    ingest.maintain_games(
        site.arrive(SCHEDULE_DOCS, late_doc, corrected_doc, initial_doc),
        results_df,
        site.sink,
    )

    games = to_sorted_tuples(
        star.denormalize_games(site.output), "game_id", "home_team"
    )
    assert games == [(1, "Current"), (2, "Corrected"), (3, "Owls")]
    assert set(initial_teams) < set(to_sorted_tuples(site.output.read(DIM_TEAM)))


@pytest.fixture
def stop_right_after_a_commit(monkeypatch):
    """Return a runner that fails a stream after the sink commit, before the checkpoint commit."""
    original_create = Location.create

    def create_then_fail(location, text):
        original_create(location, text)
        raise OSError("power lost")

    def run_until_failure(run_stream, *args):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(Location, "create", create_then_fail)
            run_stream(*args)

    return run_until_failure


def test_feeds_are_deduplicated_and_latest_result_is_retained(
    site, stop_right_after_a_commit
):
    latest_doc = make_feed_doc(2, 1, attendance=200)
    # Synthetic response whose body is not valid JSON.
    malformed_doc = make_document(3, "timed out", game_pk=1)
    stop_right_after_a_commit(
        ingest.keep_results,
        site.arrive(FEED_DOCS, latest_doc, malformed_doc),
        site.sink,
    )

    late_doc = make_feed_doc(9, 1, attendance=100, fetched_at=WEEKS_AGO)
    ingest.keep_results(
        site.arrive(FEED_DOCS, late_doc, latest_doc, malformed_doc), site.sink
    )

    assert to_sorted_tuples(site.output.read(ingest.LATEST_RESULTS)) == [
        (1, 2, NOON, 2, 200, 3, 2)
    ]
    assert to_sorted_tuples(site.output.read(ingest.UNREADABLE_FEEDS)) == [(3, NOON, 1)]
    assert list(site.root.glob("output/_streams/*/state/**/*.changelog"))
    assert not any(site.spark.conf.get(name, None) for name in ROCKSDB_STATE_STORE_CONF)


def test_load_status_handles_schedule_and_feed_in_either_order(site):
    def ingest_and_get_statuses(schedules, feeds):
        streams = site.arrive(SCHEDULE_DOCS, *schedules), site.arrive(FEED_DOCS, *feeds)
        ingest.maintain_load_status(*streams, site.sink)
        return dict(
            to_sorted_tuples(
                site.output.read(ingest.LOAD_STATUS), "game_id", "load_status"
            )
        )

    assert ingest_and_get_statuses(
        [make_schedule_doc(1, make_schedule_entry(1), make_schedule_entry(3))],
        [make_feed_doc(1, 2), make_feed_doc(2, 3)],
    ) == {
        1: "awaiting_feed",
        2: "unscheduled",
        3: "ready",
    }
    late_doc = make_schedule_doc(2, make_schedule_entry(2), fetched_at=WEEKS_AGO)
    assert ingest_and_get_statuses(
        [late_doc],
        [
            make_feed_doc(3, 1, fetched_at=WEEKS_AGO),
            make_feed_doc(4, 3, attendance=None),
        ],
    ) == {
        1: "ready",
        2: "ready",
        3: "no_attendance",
    }


def test_game_weather_updates_only_for_better_matches_or_newer_revisions(spark, site):
    schema = "game_id long, start_time timestamp_ntz, latitude double, longitude double"
    games_df = create_df(
        spark, schema, [(1, datetime(2025, 6, 7, 18, 40), 40.0, -70.0)]
    )
    hour = "2025-06-07T18:00"
    half_past = "2025-06-07T18:30"
    steps = [
        (weather(1, {"2025-06-01T18:00": 0}), ("no_reading", None)),
        (weather(2, {"2025-06-07T19:00": 5}), ("nearest", 41)),
        (weather(3, {hour: 10}, fetched_at=WEEKS_AGO), ("same_hour", 50)),
        (weather(4, {hour: None}), ("same_hour", None)),
        (
            weather(5, {hour: 20, half_past: 25}, fetched_at=WEEKS_AGO),
            ("same_hour", None),
        ),
    ]
    for doc, expected in steps:
        ingest.maintain_game_weather(
            site.arrive(WEATHER_DOCS, doc), games_df, site.sink
        )
        game_weather_df = site.output.read(ingest.GAME_WEATHER)
        assert to_sorted_tuples(game_weather_df, "match_kind", "temperature_f") == [
            expected
        ]


def test_team_form_orders_by_date_and_is_idempotent_on_replay(
    site, warehouse, stop_right_after_a_commit
):
    def stream_games(days, home_won):
        return site.arrive(
            FACT_GAME,
            *((100 - day, day, 1, 2, 1, 50, int(home_won), 0) for day in days),
        )

    tied_games_df = stream_games(range(5, 27), False)
    stop_right_after_a_commit(form.keep_team_form, tied_games_df, warehouse, site.sink)
    form.keep_team_form(stream_games([0, 1, 27], True), warehouse, site.sink)

    actual = to_sorted_tuples(site.output.read(form.TEAM_FORM).drop("recent_results"))
    assert actual == [
        (1, 25, 73, DAYS[27], 0.2, 0.1, 0.05),
        (2, 25, 73, DAYS[27], 0.0, 0.0, 0.0),
    ]


def test_corrected_game_replaces_previous_result(site, warehouse):
    def ingest_and_get_form(*games):
        form.keep_team_form(site.arrive(FACT_GAME, *games), warehouse, site.sink)
        return to_sorted_tuples(
            site.output.read(form.TEAM_FORM), "team_id", "games", "win_pct_20"
        )

    first_win = (0, 0, 1, 2, 1, 50, 1, 0)
    losses = [(n, n, 1, 2, 1, 50, 0, 1) for n in range(1, 20)]
    original_win = (20, 20, 1, 3, 1, 50, 1, 0)
    corrected_loss = (20, 20, 1, 3, 1, 50, 0, 1)
    assert ingest_and_get_form(first_win, *losses, original_win, original_win) == [
        (1, 21, 0.05),
        (2, 20, 0.95),
        (3, 1, 0.0),
    ]
    assert ingest_and_get_form(corrected_loss, first_win) == [
        (1, 21, 0.0),
        (2, 20, 0.95),
        (3, 1, 1.0),
    ]
    # Zero attendance excludes the game, so the first win re-enters the 20-game window.
    assert ingest_and_get_form((20, 20, 1, 3, 1, 0, 0, 1)) == [
        (1, 20, 0.05),
        (2, 20, 0.95),
        (3, 0, None),
    ]


def test_republished_forecast_replaces_previous_version(site, warehouse):
    for attendance, run_time in ((100, NOON), (200, NOON), (300, WEEKS_AGO)):
        stream_df = site.arrive(FORECASTS, (1, "a", run_time, "m", attendance))
        reporting.keep_daily_trend(stream_df, Views(warehouse), site.sink)
    assert to_sorted_tuples(site.output.read(reporting.DAILY_TREND)) == [
        (DAYS[0], 1, 200, None, None, NOON)
    ]


def test_latest_publication_supersedes_earlier_forecasts_across_restarts(
    spark, site, warehouse, stop_right_after_a_commit
):
    stored_df = create_df(
        spark, FORECASTS, [(1, "a", NOON, "m", 100), (2, "a", NOON, "m", 300)]
    )

    def prepare_stream_args(*publications):
        return (
            site.arrive(PUBLICATIONS, *publications),
            Views(warehouse),
            site.sink,
            stored_df,
        )

    def read_trend():
        return to_sorted_tuples(
            site.output.read(reporting.DAILY_TREND), "games", "avg_pred_attendance"
        )

    reporting.keep_daily_trend(*prepare_stream_args((5, 1, "a", WEEKS_AGO, "m", 500)))
    assert read_trend() == [(2, 400)]
    second_publication = (7, 1, "a", WEEKS_AGO, "m", 700)
    stop_right_after_a_commit(
        reporting.keep_daily_trend, *prepare_stream_args(second_publication)
    )
    reporting.keep_daily_trend(
        *prepare_stream_args((6, 1, "a", WEEKS_AGO, "m", 600), (8, 2, "a", NOON, "m"))
    )
    assert read_trend() == [(2, 700)]


def test_daily_trend_includes_late_forecasts(site, warehouse):
    for rows in (
        [(1, "a", NOON, "m", 100, None, 300), (7, "a", NOON, "m", 9, 9, 9)],
        [(2, "a", WEEKS_AGO, "m", 200, None, None), (1, "b", WEEKS_AGO, "m")],
    ):
        reporting.keep_daily_trend(
            site.arrive(FORECASTS, *rows), Views(warehouse), site.sink
        )
    trend_df = site.output.read(reporting.DAILY_TREND)
    assert to_sorted_tuples(trend_df) == [(DAYS[0], 3, 150.0, None, 300.0, NOON)]


def test_each_scenario_is_processed_once(site, warehouse):
    inputs = ("Friday", "Average", 68, 0.0, 0.5, None)
    scenario = (1, NOON, "Owls", *inputs)
    for rows in (
        [scenario, scenario],
        [scenario, (2, WEEKS_AGO, "Moths", *inputs), (3, WEEKS_AGO, "Owls")],
    ):
        reporting.answer_scenarios(
            site.arrive(SCENARIOS, *rows), Views(warehouse), site.sink
        )
    results_df = site.output.read(reporting.SCENARIO_ANSWERS)
    assert to_sorted_tuples(
        results_df, "scenario_id", "outcome", "pred_attendance"
    ) == [
        (1, "scored", pytest.approx(1050)),
        (2, "unknown_team", None),
        (3, "bad_input", None),
    ]
