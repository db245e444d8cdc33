"""Tests for parsing raw documents. The malformed and edge-case bodies are synthetic."""

import random
from datetime import datetime, timedelta

from gatecast.plans.ingest import documents, queries
from gatecast.sources.schemas import FEED_DOCS, SCHEDULE_DOCS, VENUE_DOCS, WEATHER_DOCS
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
    write_tables,
)

EARLIER = NOON - timedelta(days=1)


def parse_schedule_docs(spark, *docs):
    return documents.parse_schedules(create_df(spark, SCHEDULE_DOCS, docs))


def test_only_a_single_valid_json_object_is_readable(spark):
    readable = ["{}", ' \n{"error": true}\t', '{"a": 1, "a": 2}', '{"gameData": [1]}']
    unreadable = [
        *[
            None,
            "",
            "timed out",
            "null",
            "7",
            '"{}"',
            "[]",
            "[{}]",
            '{"gameData": {"gameInfo"',
        ],
        *[
            "{} x",
            "{}{}",
            "{}}",
            "{},",
            "{'a': 1}",
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": 1,}',
        ],
    ]
    bodies = readable + unreadable
    docs_df = create_df(
        spark,
        FEED_DOCS,
        [make_document(i, body, game_pk=i) for i, body in enumerate(bodies)],
    )
    actual = to_sorted_tuples(documents.parse_feeds(docs_df), "doc_id", "readable")
    assert {bodies[i]: is_readable for i, is_readable in actual} == {
        body: body in readable for body in bodies
    }


def test_all_parsers_and_rejects_agree_on_unreadable_documents(spark, tmp_path):
    nonconforming_fields = (
        '"dates":7,"liveData":[1],"venues":{},"hourly":[],"a":1,"a":2'
    )

    def make_variants(valid_doc: dict) -> list[dict]:
        body = valid_doc["body"]
        invalid_suffixes = [
            ',"x":1',
            ',"complete":true} junk',
            "] junk",
            ",{}",
            '],"x":[1',
        ]
        bodies = [
            "{" + nonconforming_fields + "," + body[1:],
            *(body + suffix for suffix in invalid_suffixes),
        ]
        return [
            valid_doc | {"doc_id": i, "body": text} for i, text in enumerate(bodies)
        ]

    valid_docs = {
        "schedule_docs": make_schedule_doc(0, make_schedule_entry(1)),
        "feed_docs": make_feed_doc(0, 1, attendance=5),
        "venue_docs": venues(0, (1, {"city": "Here"})),
        "weather_docs": weather(0, {"2025-06-07T18:00": 20}),
    }
    input_dir = write_tables(
        tmp_path, **{name: make_variants(doc) for name, doc in valid_docs.items()}
    )

    assert to_sorted_tuples(
        queries.schedule_entries(spark, input_dir), "doc_id", "home_team"
    ) == [(0, "Owls")]
    assert to_sorted_tuples(
        queries.feed_results(spark, input_dir), "doc_id", "attendance"
    ) == [(0, 5)]
    assert to_sorted_tuples(
        queries.venue_lookup(spark, input_dir), "venue_source_id", "city"
    ) == [(1, "Here")]
    assert to_sorted_tuples(
        queries.weather_readings(spark, input_dir), "doc_id", "temperature_c"
    ) == [(0, 20)]
    rejects = to_sorted_tuples(
        queries.load_rejects(spark, input_dir), "source_table", "doc_id", "reason"
    )
    assert rejects == [
        (name, doc_id, "unreadable")
        for name in sorted(valid_docs)
        for doc_id in range(1, 6)
    ]


def test_parses_body_with_schema_mismatch_regardless_of_other_fields(spark):
    attendance_body = {"gameData": {"gameInfo": {"attendance": 5}}}
    bodies = [
        attendance_body | {"liveData": [1], "notes": 7_000_000 * 'x\\"'},
        '{"gameData":{"gameInfo":{"attendance":5}},"liveData":[1],"a":1,"a":2}',
        {"gameData": '{"gameInfo": {"attendance": 5}}'},
    ]
    docs_df = create_df(
        spark,
        FEED_DOCS,
        [make_document(i, body, game_pk=i) for i, body in enumerate(bodies)],
    )
    actual = to_sorted_tuples(
        documents.parse_feeds(docs_df), "doc_id", "readable", "attendance"
    )
    assert actual == [(0, True, 5), (1, True, 5), (2, True, None)]


def test_non_scalar_start_time_is_treated_as_missing(spark):
    parsed_df = parse_schedule_docs(
        spark,
        make_schedule_doc(
            1,
            make_schedule_entry(1, {}),
            make_schedule_entry(2, []),
            make_schedule_entry(3, 7),
        ),
    )
    actual = to_sorted_tuples(parsed_df, "game_id", "problem")
    assert actual == [(1, "no_start_time"), (2, "no_start_time"), (3, "bad_start_time")]


def test_entries_are_numbered_across_dates_even_if_malformed(spark):
    malformed_games = [
        None,
        5,
        "x",
        [make_schedule_entry(8)],
        make_schedule_entry(2) | {"teams": []},
    ]
    body = {
        "dates": [
            {"games": [make_schedule_entry(1)]},
            None,
            3,
            {"games": {}},
            {},
            {"games": malformed_games},
        ]
    }
    docs = [
        make_document(1, body),
        make_document(1, body),
        make_document(2, {"Dates": body["dates"]}),
    ]

    actual = to_sorted_tuples(
        parse_schedule_docs(spark, *docs), "entry_no", "game_id", "problem"
    )

    assert actual == [
        (0, 1, None),
        *((i, None, "no_game_id") for i in range(1, 5)),
        (5, 2, None),
    ]


def test_parses_game_ids(spark):
    cases = [(7, 7), (-7, -7), (2**63 - 1, 2**63 - 1), ("7", 7), (" +8\t", 8)]
    cases += [(raw_id, None) for raw_id in [None, 0, 7.0, 7.5, True, "x", [7], 2**63]]
    parsed_df = parse_schedule_docs(
        spark,
        make_schedule_doc(1, *(make_schedule_entry(raw_id) for raw_id, _ in cases)),
    )
    assert to_sorted_tuples(parsed_df, "entry_no", "game_id") == [
        (i, case[1]) for i, case in enumerate(cases)
    ]


def test_parses_start_times(spark):
    cases = {
        "2025-06-07T18:10:00Z": datetime(2025, 6, 7, 18, 10),
        "2025-06-07T22:10:00-04:00": datetime(2025, 6, 8, 2, 10),
        "2025-06-07T00:10:00.25+0530": datetime(2025, 6, 6, 18, 40, 0, 250_000),
        "2025-06-07T00:00-00:30": datetime(2025, 6, 7, 0, 30),
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        None: "no_start_time",
        "": "no_start_time",
        "TBD": "bad_start_time",
        "2025-06-07": "bad_start_time",
        "2025-06-07T18:10:00": "bad_start_time",
        "2025-02-30T18:10:00Z": "bad_start_time",
        "2025-06-07T25:10:00Z": "bad_start_time",
        "2025-06-07T18:10:00+25:00": "bad_start_time",
        "2025-06-07T18:10:00Z\n": "bad_start_time",
    }
    parsed_df = parse_schedule_docs(
        spark, make_schedule_doc(1, *(make_schedule_entry(1, start) for start in cases))
    )
    actual = to_sorted_tuples(parsed_df, "entry_no", "start_time", "problem")
    assert (
        dict(zip(cases, (start or reject_reason for _, start, reject_reason in actual)))
        == cases
    )


def test_names_are_preserved_or_default_to_placeholder(spark):
    entries = [
        make_schedule_entry(1, home=" Émus\t", away="", venue=(None, "{a}")),
        make_schedule_entry(2, home=None, away={}),
    ]
    entries[1]["venue"] = None
    parsed_df = parse_schedule_docs(spark, make_schedule_doc(1, *entries))
    assert to_sorted_tuples(
        parsed_df, "game_id", "home_team", "away_team", "venue_name"
    ) == [
        (1, " Émus\t", "", "{a}"),
        (2, "Unknown Home", "Unknown Away", "Unknown Venue"),
    ]


def test_parses_feed_attendance_and_scores(spark):
    cases = [
        (34567, 34567, 34567),
        ("34,567\n", 34567, None),
        ("\t+0100 ", 100, 100),
        (-1, -1, -1),
    ]
    cases += [(0, 0, 0), (2**31 - 1, 2**31 - 1, 2**31 - 1)]
    invalid_values = [
        None,
        "",
        "n/a",
        "-",
        "1 2",
        "1_0",
        "١٢",
        "12.0",
        12.0,
        1e30,
        2**31,
        True,
        [1],
        {"a": 1},
    ]
    cases += [(raw_value, None, None) for raw_value in invalid_values]
    docs = [
        make_feed_doc(i, i, attendance=case[0], home=case[0])
        for i, case in enumerate(cases)
    ]

    parsed_df = documents.parse_feeds(create_df(spark, FEED_DOCS, docs))

    actual = to_sorted_tuples(
        parsed_df, "doc_id", "attendance", "home_score", "away_score"
    )
    assert actual == [
        (i, attendance, home_score, 2)
        for i, (_, attendance, home_score) in enumerate(cases)
    ]


def test_uses_latest_readable_feed_even_if_incomplete(spark):
    docs = [
        *[
            make_feed_doc(9, 1, attendance=10, fetched_at=EARLIER),
            make_feed_doc(2, 1, attendance=20),
        ],
        *[make_feed_doc(3, 2), make_document(4, {"error": True}, game_pk=2)],
        *[
            make_feed_doc(5, 3, attendance=30),
            make_document(6, "{", game_pk=3),
            make_document(7, None, game_pk=4),
        ],
    ]
    results_df = documents.latest_results(
        documents.parse_feeds(create_df(spark, FEED_DOCS, docs))
    )
    actual = to_sorted_tuples(results_df, "game_id", "doc_id", "attendance")
    assert actual == [(1, 2, 20), (2, 4, None), (3, 5, 30)]


def test_parses_latest_venue_locations(spark):
    default_coords = {"defaultCoordinates": {"latitude": 1.5, "longitude": 2.5}}
    docs = [
        venues(9, (4, {"city": "Outdated"}), fetched_at=EARLIER),
        venues(
            1,
            (
                1,
                default_coords
                | dict(latitude=" 40.25", longitude=None, state="", stateAbbrev="ST"),
            ),
            (
                2,
                {
                    "latitude": "NaN",
                    "longitude": -7e-5,
                    "city": " A",
                    "state": "S",
                    **default_coords,
                },
            ),
            (3, {"city": "First"}),
            (3, {"city": "Second"}),
            (4, None),
            (None, {"city": "No id"}),
        ),
        make_document(
            2,
            {
                "venues": [
                    "odd",
                    {"id": 5, "location": {"latitude": 3, "longitude": "4d"}},
                ]
            },
        ),
    ]
    parsed_df = documents.parse_venues(create_df(spark, VENUE_DOCS, docs))
    assert to_sorted_tuples(documents.get_latest_locations(parsed_df)) == [
        (1, 40.25, 2.5, None, "ST"),
        (2, None, -7e-5, " A", "S"),
        (3, None, None, "Second", None),
        (4, None, None, None, None),
        (5, 3.0, None, None, None),
    ]


def test_non_scalar_coordinate_does_not_fall_back_to_default(spark):
    default_coords = {"defaultCoordinates": {"latitude": 1.5, "longitude": 2.5}}
    location = default_coords | {"latitude": [40.25], "longitude": {}}
    nonconforming_doc = make_document(
        2, {"venues": ["odd", {"id": 2, "location": location}]}
    )

    parsed_df = documents.parse_venues(
        create_df(spark, VENUE_DOCS, [venues(1, (1, location)), nonconforming_doc])
    )

    actual = to_sorted_tuples(
        documents.get_latest_locations(parsed_df),
        "venue_source_id",
        "latitude",
        "longitude",
    )
    assert actual == [(1, None, None), (2, None, None)]


def parse_weather_readings(spark, *docs):
    readings_df = documents.get_latest_readings(
        documents.parse_weather(create_df(spark, WEATHER_DOCS, docs))
    )
    rows = to_sorted_tuples(
        readings_df,
        "reading_time",
        "temperature_c",
        "precipitation_mm",
        "wind_kmh",
        "doc_id",
    )
    return [(time.strftime("%H:%M"), *rest) for time, *rest in rows]


def test_invalid_elements_do_not_misalign_weather_arrays(spark):
    times = [
        "n/a",
        "2025-06-07T01:00",
        None,
        "2025-06-31T02:00",
        "2025-06-07T03:00:00",
        {},
    ]
    times += ["2025-06-07T04:30", "2025-06-07T05:00"]
    hourly = {
        "time": times,
        "temperature_2m": [0, 1.5, [2], 3, 4, 5, "warm", 7],
        "precipitation": [True, " 0.25\n"],
        "windspeed_10m": "calm",
    }
    assert parse_weather_readings(
        spark, make_document(1, {"hourly": hourly}, latitude=1.0, longitude=2.0)
    ) == [
        ("01:00", 1.5, 0.25, None, 1),
        ("04:30", None, None, None, 1),
        ("05:00", 7.0, None, None, 1),
    ]


def test_string_measurements_are_parsed_only_if_decimal(spark):
    cases = {
        "12.5": 12.5,
        " -3\t": -3.0,
        "": None,
        "NaN": None,
        "Infinity": None,
        "1,5": None,
    }
    docs = [
        weather(i, {f"2025-06-07T0{i}:00": raw_value})
        for i, raw_value in enumerate(cases)
    ]
    assert [row[1] for row in parse_weather_readings(spark, *docs)] == list(
        cases.values()
    )


def test_uses_first_reading_of_latest_document_without_merging_fields(spark):
    one_am = "2025-06-07T01:00"
    two_am = "2025-06-07T02:00"
    old_doc = weather(
        9, {one_am: 10, two_am: 20}, fetched_at=EARLIER, precipitation=[1, 2]
    )
    new_doc = weather(1, {}, time=[one_am, one_am], windspeed_10m=[5, 6])
    assert parse_weather_readings(spark, old_doc, new_doc, new_doc) == [
        ("01:00", None, None, 5.0, 1),
        ("02:00", 20.0, 2.0, None, 9),
    ]


def test_overlapping_unordered_and_duplicate_readings_match_python_reference(spark):
    rng = random.Random(3)
    timestamps = [
        datetime(2025, 6, 7, 23) + timedelta(minutes=30 * i) for i in range(5)
    ]
    locations = [(0.0, 1.0), (-0.0, 1.0), (None, 1.0), (1.0, None), (None, None)]
    # Synthetic null, truncated and empty responses.
    docs = [
        make_document(-1, None),
        make_document(-2, '{"hourly": '),
        make_document(-3, {}),
    ]
    expected = {}
    for fetched_at, doc_id in sorted(
        (rng.choice([EARLIER, NOON]), i) for i in range(150)
    ):
        location = rng.choice([*locations, *((2.0, float(i)) for i in range(20))])
        times = rng.choices(timestamps, k=rng.randrange(7))
        temperatures = [rng.choice([None, rng.random()]) for _ in times]
        hourly = {
            "time": [f"{time:%Y-%m-%dT%H:%M}" for time in times],
            "temperature_2m": temperatures,
        }
        docs += rng.choice([1, 2]) * [
            weather(doc_id, {}, location, fetched_at, **hourly)
        ]
        for time, value in reversed(list(zip(times, temperatures))):
            expected[(*location, time)] = (value, None, None, doc_id, fetched_at)
    rng.shuffle(docs)

    parsed_df = documents.parse_weather(create_df(spark, WEATHER_DOCS, docs))
    actual = to_sorted_tuples(documents.get_latest_readings(parsed_df))

    assert (
        len(actual) == len(expected)
        and {row[:3]: row[3:] for row in actual} == expected
    )
    assert parse_weather_readings(spark) == []
