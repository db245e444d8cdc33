import pytest

from gatecast.plans.ingest.parsed import ParsedDocuments, compute_landing_digest
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import WEATHER_DOCS
from tests.builders import to_sorted_tuples, weather, write_tables


@pytest.mark.parametrize("still_landed", ["true", "doc_id % 2 = 0"])
def test_cached_read_never_sorts_and_joins_only_after_deletions(
    spark, awkward_dir, capsys, still_landed
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = TableFolder(session, awkward_dir)
    landing = TableFolder.scratch(session, seed=tables)
    parsed = ParsedDocuments(landing, TableFolder.scratch(session))
    initial_df = parsed.read(WEATHER_DOCS)
    with landing.commit() as commit:
        commit.replace(
            WEATHER_DOCS.name, tables.read(WEATHER_DOCS).filter(still_landed)
        )

    reloaded_df = parsed.read(WEATHER_DOCS)

    reloaded_df.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan and ("Join" in plan) == (still_landed != "true")
    assert to_sorted_tuples(reloaded_df, "doc_id") == to_sorted_tuples(
        initial_df.filter(still_landed), "doc_id"
    )


def test_ids_are_compared_only_when_landing_digest_changes(spark, tmp_path, plans_run):
    cache_folder = TableFolder.scratch(spark)

    def land_and_read_ids(*doc_ids):
        docs = [weather(doc_id, {}) for doc_id in doc_ids]
        landing = TableFolder(spark, write_tables(tmp_path, weather_docs=docs))
        parsed = ParsedDocuments(landing, cache_folder, compute_landing_digest(landing))
        plans_run.clear()
        return [
            doc_id
            for (doc_id,) in to_sorted_tuples(parsed.read(WEATHER_DOCS), "doc_id")
        ]

    assert land_and_read_ids(1, 2) == [1, 2] and plans_run
    assert land_and_read_ids(2, 1) == [1, 2] and not plans_run
    assert land_and_read_ids(2) == [2]
    assert land_and_read_ids(1, 2, 3) == [1, 2, 3]
    assert land_and_read_ids(1, 2) == [1, 2]
