import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from gatecast.operators.keys import DuplicateKeyError
from gatecast.plans.features import form, queries, splits, table
from gatecast.plans.features.form import Period
from gatecast.plans.features.ratings import strength_ratings
from gatecast.plans.features.upcoming import upcoming_features
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import FEATURES
from tests.builders import (
    NOON,
    make_date_rows,
    make_schedule_entry,
    make_feed_doc,
    create_df,
    make_schedule_doc,
    create_file_backed_df,
    to_sorted_tuples,
    write_tables,
)

DAYS = [date(2025, 4, 1) + timedelta(days=n) for n in range(30)]


def build_season(spark, output_dir, games, **extra_tables):
    """Write a test warehouse from (day, home team, away team, home score, away score) tuples.

    Game IDs are assigned sequentially from 0.
    """
    rows = [
        (game_id, *game[:3], 1, 100, *game[3:], NOON)
        for game_id, game in enumerate(games)
    ]
    return TableFolder(
        spark,
        write_tables(
            output_dir, fact_game=rows, dim_date=make_date_rows(DAYS), **extra_tables
        ),
    )


def test_rolling_win_pct_uses_only_prior_games_and_rounds_half_up(spark, tmp_path):
    one_win_then_draws = [(day, 1, 2, int(day == 0), 0) for day in range(22)]
    features_df = table.build_game_features(
        build_season(spark, tmp_path, one_win_then_draws)
    )
    rows = to_sorted_tuples(
        features_df, "game_id", "home_win_pct_5", "home_win_pct_20", "away_win_pct_20"
    )
    assert [rows[i] for i in (0, 1, 5, 6, 16, 20, 21)] == [
        (0, None, None, None),
        (1, 1.0, 1.0, 0.0),
        (5, 0.2, 0.2, 0.0),
        (6, 0.0, 0.167, 0.0),
        (16, 0.0, 0.063, 0.0),
        (20, 0.0, 0.05, 0.0),
        (21, 0.0, 0.0, 0.0),
    ]


def test_win_pct_rounding_matches_exact_arithmetic(spark):
    records = [
        (wins, n)
        for n in range(1, max(form.FORM_WINDOW_SIZES) + 1)
        for wins in range(n + 1)
    ]
    win_pct = form.round_win_pct(col("wins") / col("n"))
    actual = to_sorted_tuples(
        create_df(spark, "wins int, n int", records).withColumn("share", win_pct)
    )
    assert actual == sorted(
        (wins, n, (2000 * wins + n) // (2 * n) / 1000) for wins, n in records
    )


def test_rolling_win_pct_excludes_out_of_period_and_unscored_games(spark, tmp_path):
    games = [
        (0, 1, 2, 1, 0),
        (1, 1, 2, 0, 1),
        (2, 1, 2, 1, None),
        (3, 2, 1, 0, 0),
        (4, 1, 2, 0, 0),
    ]
    features_df = table.build_game_features(
        build_season(spark, tmp_path, games), Period(DAYS[1], DAYS[3])
    )
    actual = to_sorted_tuples(
        features_df, "game_id", "home_win_pct_5", "away_win_pct_5"
    )
    assert actual == [(1, None, None), (3, 1.0, 0.0)]


def test_rebuild_overwrites_table_only_on_success(spark, tmp_path):
    warehouse = build_season(
        spark, tmp_path / "good", [(0, 1, 2, 1, 0), (1, 1, 2, 1, 0)]
    )
    duplicate_rows = 2 * [(9, 0, 1, 2, 1, 100, 1, 0, NOON)]
    write_tables(
        tmp_path / "bad", fact_game=duplicate_rows, dim_date=make_date_rows(DAYS)
    )
    invalid_warehouse = TableFolder(spark, tmp_path / "bad")
    output = TableFolder.scratch(spark)

    table.rebuild_features(warehouse, output)
    table.rebuild_features(warehouse, output, Period(start=DAYS[1]))
    with pytest.raises(DuplicateKeyError):
        table.rebuild_features(invalid_warehouse, output)

    assert to_sorted_tuples(
        TableFolder(spark, output.root).read(FEATURES), "game_id"
    ) == [(1,)]


def test_diff_features_reports_changed_removed_and_added_rows(spark):
    def create_features_df(*rows):
        columns = ["game_id", "attendance", "home_win_pct_5", "wind_kmh"]
        return create_df(spark, FEATURES, [dict(zip(columns, row)) for row in rows])

    before_df = create_features_df((1, 10, None, 1), (2, 10, None, 1), (3, 10, 0.2, 1))
    after_df = create_features_df((1, 10, None, 9), (2, 10, 0.0, 1), (4, 40, None, 1))
    assert to_sorted_tuples(
        table.diff_features(before_df, after_df), "game_id", "change_kind", "attendance"
    ) == [
        (2, "changed", 10),
        (3, "removed", None),
        (4, "added", 40),
    ]


def test_only_refreshed_features_are_joined_with_weather(spark, tmp_path, plans_run):
    # Game 2 has a null score and game 3 has null teams. Game 9 arrives late, in duplicate documents.
    tables = build_season(
        spark,
        tmp_path,
        [(0, 1, 2, 0, 1), (1, 1, 2, 1, 0), (2, 1, 2, None, 0), (3, None, None, 1, 0)],
        dim_team=[(1, "Owls"), (2, "Moths")],
        fact_weather=[(0, 60, 0, 5), (2,), (None, 70, 1, 6)],
        schedule_docs=2
        * [make_schedule_doc(1, make_schedule_entry(9, "2025-04-01T18:00:00Z"))],
        feed_docs=2 * [make_feed_doc(1, 9)],
    )

    changes_df = queries.feature_changes_after_load(spark, tables.root)

    assert to_sorted_tuples(
        changes_df, "game_id", "change_kind", "attendance", "home_win_pct_5"
    ) == [
        (1, "changed", 100, 0.5),
        (9, "added", 1000, 0.0),
    ]
    before_plan, after_plan = (plan for plan in plans_run if "Window [lag" in plan)
    assert (before_plan.count("LeftOuter"), after_plan.count("LeftOuter")) == (1, 2)
    assert "temperature_f" not in before_plan and "temperature_f" in after_plan


def create_dated_games_df(spark, num_games, num_days):
    rng = random.Random(num_games)
    rows = [
        (rng.choice(DAYS[:num_days]), game_id, 1)
        for game_id in rng.sample(range(-999, 999), num_games)
    ]
    return create_file_backed_df(
        spark, "game_date date, game_id long, attendance int", rows
    )


@pytest.mark.usefixtures("small_groups_are_hot")
@pytest.mark.parametrize(
    "count, days, sizes",
    # In double precision, 90 * 0.70 is slightly less than 63.
    [(30, 30, (21, 4, 5)), (90, 4, (62, 14, 14)), (1000, 1, (700, 150, 150))],
)
def test_splits_are_ordered_by_date_and_game_id(spark, count, days, sizes):
    labelled_df, reported_sizes = splits.label_splits(
        create_dated_games_df(spark, count, days)
    )
    expected = [
        name for name, size in zip(splits.SPLIT_NAMES, sizes) for _ in range(size)
    ]
    assert [row[-1] for row in to_sorted_tuples(labelled_df)] == expected
    assert tuple(reported_sizes.values()) == sizes


def test_export_splits_rejects_too_few_games(spark, tmp_path):
    with pytest.raises(ValueError, match="at least 30"):
        splits.export_splits(
            create_dated_games_df(spark, 29, 5), TableFolder(spark, tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_upcoming_features_use_latest_schedule_entry_and_only_prior_results(
    spark, tmp_path
):
    upcoming = "2025-04-03T00:00:00Z"
    past = "2025-04-02T23:59:00Z"
    tables = build_season(
        spark,
        tmp_path,
        [(0, 1, 2, 1, 0), (1, 2, 1, 1, 1), (2, 1, 2, 1, 0)],
        dim_team=[(1, "Owls"), (3, "Idle")],
        schedule_docs=[
            make_schedule_doc(
                1, make_schedule_entry(7, upcoming), make_schedule_entry(8, past)
            ),
            make_schedule_doc(
                2,
                make_schedule_entry(7, past),
                make_schedule_entry(8, upcoming),
                make_schedule_entry(9, upcoming, home="Idle", away="owls"),
            ),
        ],
    )
    features_df = upcoming_features(tables, tables, as_of=DAYS[2])
    assert to_sorted_tuples(
        features_df, "game_id", "home_team_id", "away_team_id", "home_win_pct_10"
    ) == [
        (8, 1, None, 0.5),
        (9, 3, None, None),
    ]


@pytest.mark.parametrize("iterations", [0, 5])
def test_ratings_match_python_reference(spark, tmp_path, iterations):
    rng = random.Random(2)
    games = [
        (0, rng.randrange(6), rng.randrange(6), rng.randrange(3), 1) for _ in range(40)
    ]
    results = {team: [] for team in range(6)}
    for _, home, away, home_score, away_score in games:
        results[home].append((away, home_score > away_score))
        results[away].append((home, away_score > home_score))
    ratings = win_pcts = {
        team: sum(won for _, won in outcomes) / len(outcomes)
        for team, outcomes in results.items()
    }
    for _ in range(iterations):
        avg_opponent_ratings = {
            team: sum(ratings[opponent] for opponent, _ in outcomes) / len(outcomes)
            for team, outcomes in results.items()
        }
        ratings = {
            team: win_pcts[team] + 0.8 * (avg_opponent_ratings[team] - 0.5)
            for team in results
        }

    ratings_df = strength_ratings(
        form.played_games(build_season(spark, tmp_path, games)), 0.8, iterations
    )

    assert dict(to_sorted_tuples(ratings_df, "team_id", "rating")) == pytest.approx(
        ratings
    )
