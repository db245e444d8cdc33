from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gatecast.operators import slicing
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Daylight saving and a half-hour offset expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        # The tests run many tiny jobs, so compilation and memory allocation dominate the runtime.
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.shuffle.sort.bypassMergeThreshold": "1",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def plans_run(spark, monkeypatch) -> list[str]:
    """Capture the physical plan on every DataFrame ``write`` or ``first()``, in any thread."""
    df_class, plans = type(spark.range(0)), []

    def capture_plan(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    monkeypatch.setattr(df_class, "first", capture_plan(df_class.first))
    return plans


@pytest.fixture
def small_groups_are_hot(monkeypatch):
    """Lower the hot-key threshold so that small datasets exercise the slicing of skewed groups."""
    monkeypatch.setattr(slicing, "MIN_HOT_ROWS", 20)
