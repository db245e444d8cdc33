import shlex
from pathlib import Path

import pytest

from gatecast import cli
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import FEED_DOCS, FORECASTS
from tests.builders import make_feed_doc, to_sorted_tuples, write_parquet_file


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> str:
        args = cli.build_parser().parse_args(shlex.split(command))
        args.run(spark, args)
        return capsys.readouterr().out

    return run_command


def test_warehouse_to_report_end_to_end(spark, run, data_dir, tmp_path):
    warehouse_args = f"--warehouse {tmp_path}/warehouse --seed-from {data_dir}"
    model_args = f"--splits {tmp_path}/splits --models {tmp_path}/models"

    run(f"build-features {warehouse_args} --season-start 2025-04-01")
    run(f"split {warehouse_args} --splits {tmp_path}/splits")
    run(f"train {model_args} --trees 10 --max-depth 4")
    assert "random_forest" in run(
        f"evaluate {model_args} --output {tmp_path}/evaluation"
    )
    predictions_path = run(
        f"locate {tmp_path}/evaluation test_predictions_with_intervals"
    ).strip()
    run(
        f"publish {warehouse_args} --predictions {predictions_path}/model=random_forest --model-name trial"
    )
    report_output = run(
        f"report executive {warehouse_args} --output {tmp_path}/page --weekend-only"
    )
    assert "latest_run" in report_output

    forecasts_df = TableFolder(spark, tmp_path / "warehouse").read(FORECASTS)
    split_sizes = TableFolder(spark, tmp_path / "splits").notes["split_sizes"]
    assert forecasts_df.filter("model_name = 'trial'").count() == split_sizes["test"]
    assert "card_rank" in run(f"show {tmp_path}/page priority_cards")


def test_runs_query_by_name(spark, run, data_dir, tmp_path):
    assert "home_team_list: The choices" in run("list-queries")
    assert "list_position" in run(
        f"query home_team_list --tables {data_dir} --output {tmp_path}"
    )
    assert not TableFolder(spark, tmp_path).read("home_team_list").isEmpty()


def test_stream_processes_available_data_and_terminates(spark, run, tmp_path):
    write_parquet_file(
        tmp_path / "feed_docs" / "first.parquet",
        FEED_DOCS,
        [make_feed_doc(1, 7, attendance=5)],
    )
    run(f"stream-results --arrivals {tmp_path} --output {tmp_path}/live")
    results_df = TableFolder(spark, tmp_path / "live").read("latest_results")
    assert to_sorted_tuples(results_df, "game_id", "attendance") == [(7, 5)]


def test_readme_commands_are_valid():
    readme = (
        (Path(__file__).parent.parent / "README.md")
        .read_text("utf-8")
        .replace("\\\n", " ")
    )
    prefix = "python -m gatecast "
    commands = [line for line in readme.splitlines() if line.startswith(prefix)]
    assert commands
    for command in commands:
        cli.build_parser().parse_args(shlex.split(command.removeprefix(prefix)))
