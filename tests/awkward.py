"""Synthetic edge-case tables with ties, nulls, duplicates, orphaned keys and malformed documents.

The data is skewed: one team plays half of all games at home, a third of the games fall on one day,
and one game has a third of the schedule entries.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from tests.builders import (
    NOON,
    make_date_rows,
    make_schedule_entry,
    make_feed_doc,
    make_schedule_doc,
    venues,
    weather,
)

DAYS = [date(2025, 3, 14) + timedelta(days=6 * n) for n in range(37)]
TEAMS = [
    "Quillhaven Lamplighters",
    "Owls",
    "owls",
    " Owls",
    "Émus",
    "Moths",
    "",
    "Once",
    "Steady",
]
COORDINATES = [(40.0, -70.0), (40.0, 0.0), (0.0, -70.0), (0.0, 0.0)]
# Start of the three-day window that contains the landed games and weather readings.
FIRST_HOUR = datetime(2025, 9, 21)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = Random(seed)
    dates = make_date_rows(DAYS)
    dates[5], dates[6] = (5, DAYS[5]), (6, DAYS[6], "sunday")
    games = _generate_games(rng)
    landed_ids = [*(game[0] for game in games[:30]), *range(7000, 7040)]
    return {
        "dim_date": dates,
        "dim_team": list(enumerate(TEAMS)),
        "dim_venue": [
            (1, "Dome", "X", "Y", True, *COORDINATES[0]),
            (2, 'The "Oval"', None, None, None, 0.0),
            (3, "Park", "", "", False, *COORDINATES[3]),
        ],
        "fact_game": games,
        "fact_weather": _generate_weather_facts(rng, games),
        "fact_attendance_forecast": _generate_forecasts(rng, games),
        "model_predictions": _with_duplicates(
            rng, _generate_predictions(rng, games[:120])
        ),
        "scenarios": _with_duplicates(
            rng, [_generate_scenario(rng, n) for n in range(200)]
        ),
        "schedule_docs": _simulate_landing(
            rng, [_generate_schedule_doc(rng, n, landed_ids) for n in range(60)]
        ),
        "feed_docs": _simulate_landing(
            rng, [_generate_feed_doc(rng, n, landed_ids) for n in range(200)]
        ),
        "venue_docs": _simulate_landing(
            rng, [_generate_venue_doc(rng, n) for n in range(12)]
        ),
        "weather_docs": _simulate_landing(
            rng, [_generate_weather_doc(rng, n) for n in range(40)]
        ),
        "forecast_publications": _with_duplicates(
            rng, _generate_publications(rng, games)
        ),
    }


def _generate_games(rng: Random) -> list[tuple]:
    pick, games = rng.choice, []
    for game_id in rng.sample(range(-50, 5000), 500):
        date_id = pick([28, pick(range(38)), pick(range(38))])
        home_id = pick([0, pick([1, 2, 3, 4, 5, 6, 99])])
        away_id = pick([0, 1, 2, 3, 4, 5, 6, 98])
        venue_id = pick([1, 1, 1, 2, 2, 3, 3, 4])
        attendance = pick([None, 0, -1, 500, 500, *rng.sample(range(100, 9000), 12)])
        scores = [pick([None, *range(4), *range(4), *range(4)]) for _ in range(2)]
        games.append(
            (game_id, date_id, home_id, away_id, venue_id, attendance, *scores, NOON)
        )
    single_game = (6000, 9, TEAMS.index("Once"), 1, 1, 42, 1, 0, NOON)
    constant_attendance_games = [
        (6001 + n, 10 + n, TEAMS.index("Steady"), 1, 2, 300, 1, 0, NOON)
        for n in range(4)
    ]
    return [*games, single_game, *constant_attendance_games]


def _generate_weather_facts(rng: Random, games: list[tuple]) -> list[tuple]:
    temperatures = [None, -3, 0, 1, 10, 11, 50, 60, 61, 70, 80, 90, 120, 121]
    precipitation = [None, 0, 0, 0, 1, 9]
    games_with_weather = rng.sample(games[:500], 420)
    return [
        (game[0], rng.choice(temperatures), rng.choice(precipitation), 12)
        for game in games_with_weather
    ]


def _generate_forecasts(rng: Random, games: list[tuple]) -> list[tuple]:
    pick = rng.choice
    forecasts = [
        (6000, "a", NOON, "m"),
        *((6001 + n, "a", NOON, "m", 5, 5, 5) for n in range(4)),
    ]
    for game_id, *_ in games[:500]:
        for model in pick([[], ["random_forest_v1_conformal"], ["a", "B"]]):
            predicted = pick([None, 0, 700, 700, pick(range(9000))])
            forecasts.append(
                (game_id, model, NOON, "m", predicted, pick([None, 0, 600]), 4000)
            )
    return forecasts


def _generate_publications(rng: Random, games: list[tuple]) -> list[tuple]:
    pick = rng.choice
    game_ids = [6000, *(game[0] for game in games[300:600])]
    return [
        (
            publication_id,
            pick([game_ids[1], pick(game_ids), pick(game_ids)]),
            pick(["a", "A", "B"]),
            NOON + timedelta(days=pick([-1, 0, 1])),
            "m",
            *pick([(None, None, None), (0, 0, 0), (publication_id, None, 9000)]),
        )
        for publication_id in range(600)
    ]


def _generate_predictions(rng: Random, games: list[tuple]) -> list[tuple]:
    pick = rng.choice
    edge_values = [None, float("nan"), float("inf"), -40.5, 2.5]
    rows = [(n, "constant", "valid", DAYS[0], 2025, 50, 40.0 + n) for n in range(3)]
    for model in ["random_forest", "a/b=c é", "", "valid only"]:
        for game in games:
            split = (
                "valid"
                if model == "valid only"
                else pick(["valid", "valid", "test", "Test"])
            )
            predicted = pick(
                [pick(edge_values), pick(range(9000)) / 7, pick(range(9000)) / 3]
            )
            rows.append((game[0], model, split, DAYS[0], 2025, game[5], predicted))
    return rows


def _generate_scenario(rng: Random, scenario_id: int) -> tuple:
    return (
        scenario_id,
        NOON + timedelta(hours=rng.randrange(3)),
        rng.choice([*TEAMS, "Nobody", None]),
        rng.choice(["Monday", "Friday", "Saturday", "Sunday", "sunday", None]),
        rng.choice(["Lower", "Average", "Stronger", "Stronger", "Top"]),
        rng.choice([19, 20, 20, 70, 70, 110, 110, None]),
        rng.choice([0.0, 0.0, 3.5, 15.0, 15.0, 15.5, float("nan")]),
        rng.choice([0.0, 0.4, 0.4, 1.0, 1.0, 55.0]),
        rng.choice([True, False, None]),
    )


def _generate_timestamp(rng: Random, step_minutes: int) -> str:
    timestamp = FIRST_HOUR + timedelta(minutes=rng.randrange(0, 3 * 1440, step_minutes))
    return timestamp.isoformat(timespec="minutes")


def _generate_schedule_doc(rng: Random, doc_id: int, game_ids: list[int]) -> dict:
    pick, entries = rng.choice, []
    team_names = [*TEAMS[:7], "QUILLHAVEN lamplighters\t", "Newcomers", None]
    for _ in range(rng.randrange(8)):
        game_id = pick([game_ids[0], pick(game_ids), pick([*game_ids, 0, None])])
        edge_case_start = pick(
            [None, "", [], "2025-02-30T10:00:00Z", "2025-10-19T23:30:00-01:00"]
        )
        start = pick(
            [
                edge_case_start,
                *5
                * [_generate_timestamp(rng, 15) + pick([":00Z", ":30Z", ":00-04:00"])],
            ]
        )
        venue = pick([None, *range(8)]), pick(
            ["Dome", 'The "Oval"', "Shed", "dome", None]
        )
        entries.append(
            make_schedule_entry(
                game_id, start, pick(team_names), pick(team_names), venue
            )
        )
    return make_schedule_doc(doc_id, *entries)


def _generate_feed_doc(rng: Random, doc_id: int, game_ids: list[int]) -> dict:
    attendance = rng.choice(
        [None, 0, "n/a", 12.5, "1,234", " 100 ", *rng.sample(range(1, 9000), 12)]
    )
    return make_feed_doc(
        doc_id,
        rng.choice(game_ids),
        attendance,
        rng.choice([0, 1, 2, "3", "-", None]),
        1,
    )


def _generate_venue_doc(rng: Random, doc_id: int) -> dict:
    def generate_location() -> dict:
        return {
            "latitude": rng.choice([40.0, "0", None, "north"]),
            "longitude": rng.choice([-70, 0.0, None]),
            "city": rng.choice([None, "", f"City {doc_id}"]),
            "state": rng.choice([None, "", "State"]),
            "stateAbbrev": rng.choice([None, "ST"]),
            "defaultCoordinates": rng.choice([None, {"latitude": 40.0}]),
        }

    return venues(
        doc_id,
        *((rng.choice([None, *range(6)]), generate_location()) for _ in range(3)),
    )


def _generate_weather_doc(rng: Random, doc_id: int) -> dict:
    times = [
        rng.choice(["n/a", _generate_timestamp(rng, 30), _generate_timestamp(rng, 360)])
        for _ in range(8)
    ]
    hourly_series = {
        name: [
            rng.choice([None, 0.5, " 1.5", 2.5, 17.3])
            for _ in range(rng.choice([0, 5, 8, 9]))
        ]
        for name in ("temperature_2m", "precipitation", "windspeed_10m")
    }
    return weather(doc_id, {}, rng.choice(COORDINATES), time=times, **hourly_series)


def _simulate_landing(rng: Random, documents: list[dict]) -> list[dict]:
    """Assign a few shared fetch times, deliberately corrupt some bodies and add duplicates."""
    for document in documents:
        body = document["body"]
        document["body"] = rng.choice([None, body[:-3], "{}", *20 * [body]])
        document["fetched_at"] = datetime(2025, 9, 15) + timedelta(
            days=12 * rng.randrange(3)
        )
    return _with_duplicates(rng, documents)


def _with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 3)
    return rng.sample(rows, len(rows))
