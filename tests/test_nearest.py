import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import collect_list, struct

from gatecast.operators.nearest import _with_adjacent_readings, with_nearest_reading
from tests.builders import create_df, to_sorted_tuples

TIME_TOLERANCE = timedelta(hours=3)


def match(spark, events, readings, tolerance=TIME_TOLERANCE):
    events = create_df(spark, "id int, place int, start timestamp_ntz", events)
    series_df = (
        create_df(spark, "place int, version int, time timestamp_ntz", readings)
        .groupBy("place", "version")
        .agg(collect_list(struct("time")).alias("readings"))
    )
    matched_df = with_nearest_reading(
        events, series_df, ["place"], ["version"], "start", "time", tolerance
    )
    return dict(to_sorted_tuples(matched_df, "id", "reading.time"))


def find_nearest_brute_force(place, start, readings):
    candidate_dates = {(start - TIME_TOLERANCE).date(), (start + TIME_TOLERANCE).date()}
    place_times = (
        time
        for reading_place, _, time in readings
        if place is not None and reading_place == place
    )
    times = sorted(time for time in place_times if time.date() in candidate_dates)
    same_hour_times = [
        t for t in times if (t.date(), t.hour) == (start.date(), start.hour)
    ]
    return (
        same_hour_times[0]
        if same_hour_times
        else min(times, key=lambda t: abs(t - start), default=None)
    )


def test_nearest_reading_matches_brute_force(spark):
    rng = random.Random(3)
    # This date range includes a daylight saving transition in the session time zone.
    base_time = datetime(2025, 3, 6)
    readings = [
        (place, rng.choice([None, 1]), base_time + timedelta(minutes=30 * step))
        for place, count in [(0, 250), (1, 40), (2, 3), (None, 50)]
        for step in rng.sample(range(6 * 48), count)
    ]
    events = [
        (
            n,
            rng.choice([0, 1, 2, 3, None]),
            base_time + timedelta(minutes=15 * rng.randrange(-99, 700)),
        )
        for n in range(1500)
    ]
    expected = {
        n: find_nearest_brute_force(place, start, readings)
        for n, place, start in events
    }
    assert match(spark, events, readings) == expected


def test_nearest_reading_edge_cases(spark):
    cases = [
        (
            "the clock hour beats a nearer reading",
            "02 18:55",
            ["02 18:00", "02 19:00"],
            "02 18:00",
        ),
        (
            "the earliest within the hour",
            "02 18:30",
            ["02 18:30", "02 18:10"],
            "02 18:10",
        ),
        ("the earlier on a tie", "02 18:00", ["02 19:00", "02 17:00"], "02 17:00"),
        (
            "a microsecond breaks a tie",
            "02 18:00:00.000001",
            ["02 19:00", "02 17:00"],
            "02 19:00",
        ),
        ("all of a day within reach counts", "02 02:59", ["01 00:00"], "01 00:00"),
        ("the day before is out of reach", "02 03:00", ["01 23:59"], None),
        ("the day after is within reach", "02 21:00", ["03 23:00"], "03 23:00"),
    ]

    def parse_june_time(text):
        return text and datetime.fromisoformat(f"2025-06-{text}")

    events = [(n, n, parse_june_time(case[1])) for n, case in enumerate(cases)]
    readings = [
        (n, 0, parse_june_time(time))
        for n, case in enumerate(cases)
        for time in case[2]
    ]
    actual = {cases[n][0]: time for n, time in match(spark, events, readings).items()}
    assert actual == {name: parse_june_time(expected) for name, _, _, expected in cases}


def test_duplicate_timestamps_resolve_to_first_reading_of_latest_version(spark):
    early = datetime(2025, 6, 2, 17)
    late = datetime(2025, 6, 2, 22)
    rows = [(0, 1, [(early, 10), (late, 11)]), (0, 2, [(early, None), (early, 21)])]
    schema = "place int, version int, readings array<struct<time: timestamp_ntz, value: int>>"
    event_rows = [(1, 0, early), (2, 0, early + timedelta(hours=1)), (3, 0, late)]
    events_df = create_df(spark, "id int, place int, start timestamp_ntz", event_rows)

    series_df = create_df(spark, schema, 2 * rows)
    matched_df = with_nearest_reading(
        events_df, series_df, ["place"], ["version"], "start", "time", TIME_TOLERANCE
    )

    actual = to_sorted_tuples(matched_df, "id", "reading.version", "reading.value")
    assert actual == [(1, 2, None), (2, 2, None), (3, 1, 11)]


def test_adjacent_readings_omit_previous_when_same_hour_reading_exists(spark):
    hour = datetime(2025, 6, 2, 18)
    early, within_hour, late = (
        hour + timedelta(minutes=minutes) for minutes in (-1, 59, 60)
    )
    days = [[early, hour], [early, within_hour], [early, late], [early]]
    rows = [
        (version, hour, [(time,) for time in day]) for version, day in enumerate(days)
    ]
    schema = (
        "version int, _hour timestamp_ntz, readings array<struct<time: timestamp_ntz>>"
    )

    adjacent_df = _with_adjacent_readings(
        create_df(spark, schema, rows), ["version"], "time"
    )

    actual = to_sorted_tuples(
        adjacent_df, "version", "_before.reading.time", "_since.reading.time"
    )
    assert actual == [
        (0, None, hour),
        (1, None, within_hour),
        (2, early, late),
        (3, early, None),
    ]


def test_rejects_tolerance_that_can_span_more_than_two_dates(spark):
    with pytest.raises(ValueError, match="reach"):
        match(spark, [], [], timedelta(hours=13))
