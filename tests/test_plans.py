"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, rand, when

from gatecast.operators import sizing
from gatecast.operators.lookups import join_lookup
from gatecast.plans import star
from gatecast.plans.features import queries as features
from gatecast.plans.ingest import queries as ingest
from gatecast.plans.ingest.documents import read_parsed
from gatecast.plans.ingest.weather import with_game_weather
from gatecast.plans.reports import queries as reports
from gatecast.plans.reports.views import ReportFilters
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import FACT_GAME, FACT_WEATHER, WEATHER_DOCS
from gatecast.sources.scratch import materialize
from tests.builders import NOON, create_df, create_file_backed_df, to_sorted_tuples


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large_cluster(spark):
    """Return a session with automatic broadcast joins disabled and a low AQE skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def test_skew_join_applies_between_aggregations_on_join_key(large_cluster, plan_of):
    key = when(rand(1) < 1 / 3, -1).otherwise(floor(col("id") / 100))
    df = large_cluster.range(0, 90_000, numPartitions=8).withColumn("key", key)
    means_df = df.groupBy("key").agg(avg("id").alias("mean"))
    deviation = avg(F.abs(col("id") - col("mean")))

    deviations_df = join_lookup(df, means_df, ["key"]).groupBy("key").agg(deviation)
    deviations_df.collect()

    assert "skew=true" in plan_of(deviations_df)


def test_lookup_does_not_match_null_join_keys(spark):
    df = create_df(spark, "a int, b int", [(1, 1), (1, None), (2, 2)])
    lookup_df = create_df(
        spark, "a int, b int, found string", [(1, 1, "yes"), (1, None, "no")]
    )
    actual = to_sorted_tuples(join_lookup(df, lookup_df, ["a", "b"]))
    assert actual == [(1, 1, "yes"), (1, None, None), (2, 2, None)]


@pytest.mark.parametrize(
    "query",
    [
        ingest.schedule_entries,
        ingest.feed_results,
        ingest.venue_lookup,
        ingest.weather_readings,
    ],
)
def test_json_body_is_parsed_once(spark, data_dir, plan_of, query):
    plan = plan_of(query(spark, data_dir), "simple")
    assert (
        plan.count("from_json(StructField(content,")
        == plan.count("lengthOfJsonArray(")
        == 1
    )


def test_daily_readings_are_deduplicated_and_shuffled_before_explode(
    spark, data_dir, plan_of
):
    plan = plan_of(ingest.weather_readings(spark, data_dir), "simple")

    after_explode, before_explode = plan.split("posexplode(arrays_zip")
    assert "Exchange" not in after_explode and after_explode.count("Sort ") == 1
    assert before_explode.rindex("Exchange hashpartitioning") < before_explode.index(
        "partial_max_by"
    )


def test_unneeded_weather_days_are_filtered_before_deduplicating_revisions(
    spark, data_dir, plan_of
):
    schema = "start_time timestamp_ntz, latitude double, longitude double"
    games_df = create_file_backed_df(spark, schema, [(NOON, 40.0, -70.0)])
    weather_df = materialize(read_parsed(TableFolder(spark, data_dir), WEATHER_DOCS))

    # Plans are printed with the final operator first and the scans last.
    plan = plan_of(with_game_weather(games_df, weather_df), "simple")
    dedup_pos = plan.index("partial_max")
    scan_pos = re.search(r"FileScan .*readings", plan).start()

    assert re.search(r"Join \[.*_day", plan[dedup_pos:scan_pos])
    assert "Exchange" not in plan[dedup_pos:scan_pos]


@pytest.mark.parametrize("count", [1, 200_000])
def test_sort_inputs_exclude_daily_reading_arrays(
    large_cluster, data_dir, plan_of, count
):
    columns = [
        f"timestamp_ntz'{NOON}' as start_time",
        "id / 1d as latitude",
        "0d as longitude",
    ]
    games_df = materialize(large_cluster.range(count).selectExpr(*columns))
    weather_df = materialize(
        read_parsed(TableFolder(large_cluster, data_dir), WEATHER_DOCS)
    )

    plan = plan_of(with_game_weather(games_df, weather_df))

    sort_inputs = re.findall(r"\) Sort\b.*\nInput .*", plan)
    assert sort_inputs and not any(
        "readings#" in sort_input for sort_input in sort_inputs
    )


def test_filters_are_pushed_down_to_scans(spark, data_dir, plan_of):
    plan = plan_of(
        reports.base_view_filtered(spark, data_dir, ReportFilters(home_team="Owls"))
    )
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan))
    assert (
        "EqualTo(team_name,Owls)" in pushed_filters
        and "GreaterThan(attendance,0)" in pushed_filters
    )


def test_report_prunes_unused_columns(spark, data_dir, plan_of):
    plan = plan_of(reports.top_teams_by_attendance(spark, data_dir))
    read_schemas = " ".join(re.findall(r"ReadSchema: .*", plan))
    assert not re.search(
        "temperature_f|home_score|start_time|venue_name|league", read_schemas
    )
    assert "TakeOrderedAndProject" in plan


def test_per_team_limit_is_applied_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(reports.team_priority_games(spark, data_dir), "simple")
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_game_details_are_joined_before_dimension_names(
    large_cluster, data_dir, plan_of
):
    tables = TableFolder(large_cluster, data_dir)

    plan = plan_of(star.denormalize_games(tables, tables.read(FACT_WEATHER)))

    sort_inputs = re.findall(r"\) Sort\b.*\n(Input .*)\nArguments: \[game_id", plan)
    assert sort_inputs and not any(
        "venue_name" in sort_input for sort_input in sort_inputs
    )


@pytest.mark.parametrize(
    ("threshold", "join"),
    [("-1", "ShuffledHash"), ("100b", "ShuffledHash"), ("10MB", "BroadcastHash")],
)
def test_dimension_lookups_use_hash_joins(
    spark, large_cluster, awkward_dir, plan_of, threshold, join
):
    large_cluster.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)

    games_df = star.denormalize_games(TableFolder(large_cluster, awkward_dir))

    assert re.findall(r"\) (\w+)Join\b", plan_of(games_df)) == 4 * [join]
    assert to_sorted_tuples(games_df) == to_sorted_tuples(
        star.denormalize_games(TableFolder(spark, awkward_dir))
    )


def test_detail_join_partition_count_scales_with_table_size(
    large_cluster, data_dir, monkeypatch
):
    tables = TableFolder(large_cluster, data_dir)
    monkeypatch.setattr(star, "with_calendar", lambda games, *_: games)
    monkeypatch.setattr(star, "with_names", lambda games, *_: games)
    expected = to_sorted_tuples(
        star.denormalize_games(tables, tables.read(FACT_WEATHER))
    )
    monkeypatch.setattr(sizing, "FILE_BYTES_PER_TASK", tables.size(FACT_GAME) // 150)

    games_df = star.denormalize_games(tables, tables.read(FACT_WEATHER))

    assert games_df.rdd.getNumPartitions() >= 150
    assert to_sorted_tuples(games_df) == expected


def test_backfill_partition_count_scales_with_table_size(
    spark, large_cluster, awkward_dir, plan_of, monkeypatch
):
    expected = to_sorted_tuples(ingest.backfill_missing_weather(spark, awkward_dir))
    tables = TableFolder(large_cluster, awkward_dir)
    min_table_bytes = min(tables.size(FACT_GAME), tables.size(FACT_WEATHER))
    monkeypatch.setattr(sizing, "FILE_BYTES_PER_TASK", min_table_bytes // 150)
    df_class, plans = type(tables.read(FACT_GAME)), []
    get_writer = df_class.write.fget

    def capture_plan_and_get_writer(df):
        plans.append(plan_of(df))
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan_and_get_writer))

    result_df = ingest.backfill_missing_weather(large_cluster, awkward_dir)

    partition_counts = re.findall(
        r"hashpartitioning\(game_id#\w+, (\d+)\)", "".join(plans)
    )
    assert len(partition_counts) == 4 and min(map(int, partition_counts)) >= 150
    assert to_sorted_tuples(result_df) == expected


def test_small_upserts_are_merged_without_shuffling_base_table(
    spark, data_dir, plan_of, monkeypatch
):
    tables = TableFolder(spark, data_dir)
    warehouse = TableFolder.scratch(spark, seed=tables)
    for _ in range(2):
        with warehouse.commit() as commit:
            commit.upsert(FACT_WEATHER, tables.read(FACT_WEATHER).limit(1))
    monkeypatch.setattr(sizing, "FILE_BYTES_PER_TASK", 1)

    plan = plan_of(warehouse.read(FACT_WEATHER))

    assert "BroadcastHashJoin" in plan and "ENSURE_REQUIREMENTS" not in plan


def test_feature_diff_plan_excludes_feature_computation(
    large_cluster, awkward_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(features, "load_documents", lambda *_: None)

    changes_df = features.feature_changes_after_load(large_cluster, awkward_dir)

    plan = plan_of(changes_df)
    assert len(re.findall(r"\) Sort\b", plan)) == 2 and "Aggregate" not in plan
    assert changes_df.isEmpty()
