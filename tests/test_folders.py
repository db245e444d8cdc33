import json
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from gatecast.operators.keys import DuplicateKeyError
from gatecast.parallel import run_in_parallel
from gatecast.sources import folders
from gatecast.sources.folders import TableFolder
from gatecast.sources.schemas import BIGINT, STRING, Table, struct
from gatecast.sources.scratch import materialize, scratch_path, scratch_scope
from tests.builders import create_df, to_sorted_tuples, write_parquet_file

ITEMS = Table("items", struct(id=BIGINT, name=STRING), key=("id",))


def upsert(folder, rows, **metadata):
    with folder.commit(**metadata) as commit:
        commit.upsert(ITEMS, create_df(folder.spark, ITEMS, rows))


def test_commit_publishes_tables_and_metadata_atomically(spark, tmp_path):
    with TableFolder(spark, tmp_path).commit(batch=1) as commit:
        commit.replace(ITEMS, create_df(spark, ITEMS, [(1, "a")]))
        commit.replace("other", spark.range(1))
        assert not TableFolder(spark, tmp_path).has(ITEMS)

    reopened = TableFolder(spark, tmp_path)
    assert (
        to_sorted_tuples(reopened.read(ITEMS)),
        to_sorted_tuples(reopened.read("other")),
    ) == ([(1, "a")], [(0,)])
    assert reopened.notes == {"batch": 1}


def test_failed_commit_leaves_tables_and_metadata_unchanged(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    upsert(folder, [(1, "a")])
    with pytest.raises(DuplicateKeyError), folder.commit(batch=2) as commit:
        commit.replace("other", spark.range(1))
        commit.replace(ITEMS, create_df(spark, ITEMS, [(2, "b"), (2, "c")]))

    reopened = TableFolder(spark, tmp_path)
    assert to_sorted_tuples(reopened.read(ITEMS)) == [(1, "a")]
    assert not reopened.has("other") and not reopened.notes


def test_conflicting_commit_from_second_writer_is_rejected(spark, tmp_path):
    first_writer = TableFolder(spark, tmp_path)
    second_writer = TableFolder(spark, tmp_path)
    upsert(first_writer, [(1, "first")])
    with pytest.raises(FileExistsError):
        upsert(second_writer, [(2, "second")])
    assert to_sorted_tuples(TableFolder(spark, tmp_path).read(ITEMS)) == [(1, "first")]


def test_folder_opens_at_latest_commit_version(spark, tmp_path):
    for version in range(1, 20):
        TableFolder(spark, tmp_path).note(number=version)
        assert TableFolder(spark, tmp_path).version == version


@pytest.mark.parametrize("rewrite_share, base_is_kept", [(0.0, False), (1e9, True)])
def test_upserts_keep_latest_value_per_key_across_compactions(
    spark, tmp_path, monkeypatch, rewrite_share, base_is_kept
):
    monkeypatch.setattr(folders, "MAX_PARTS", 3)
    monkeypatch.setattr(folders, "REWRITE_SHARE", rewrite_share)
    rng = random.Random(5)
    folder = TableFolder(spark, tmp_path)
    expected = {}
    for batch in range(6):
        changes = {
            key: rng.choice([None, f"v{batch}"]) for key in rng.sample(range(12), 4)
        }
        upsert(folder, changes.items())
        expected |= changes
        assert to_sorted_tuples(TableFolder(spark, tmp_path).read("items")) == sorted(
            expected.items()
        )

    manifest = json.loads((tmp_path / "_commits/00000006.json").read_text())
    parts = manifest["tables"]["items"]["parts"]
    assert len(parts) <= 3
    assert parts[0].startswith("00000001") == base_is_kept


@pytest.mark.parametrize("in_place", [True, False])
def test_upsert_does_not_modify_existing_files(spark, tmp_path, in_place):
    original_path = tmp_path / "stored" / "items.parquet"
    write_parquet_file(original_path, Table("items", struct(id=BIGINT)), [(1,), (2,)])
    original_bytes = original_path.read_bytes()
    source_folder = TableFolder(spark, original_path.parent)
    folder = (
        source_folder
        if in_place
        else TableFolder(spark, tmp_path / "copy", seed=source_folder)
    )

    upsert(folder, [(2, "b")])

    assert to_sorted_tuples(TableFolder(spark, folder.root).read(ITEMS)) == [
        (1, None),
        (2, "b"),
    ]
    assert original_path.read_bytes() == original_bytes


@pytest.mark.parametrize(
    "name, text",
    [
        ("items.json/part.json", '{"id": 1, "name": "a,\\"b"}'),
        ("items.csv", 'id,name\n1,"a,""b"'),
    ],
)
def test_reads_json_and_csv_tables(spark, tmp_path, name, text):
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text(text)
    assert to_sorted_tuples(TableFolder(spark, tmp_path).read(ITEMS)) == [(1, 'a,"b')]


def test_compacted_table_is_readable_as_plain_parquet(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    upsert(folder, [(1, "a"), (2, "a")])
    upsert(folder, [(2, "b")])
    with pytest.raises(ValueError, match="compact"):
        folder.path(ITEMS)
    folder.compact(ITEMS)
    assert to_sorted_tuples(spark.read.parquet(folder.path(ITEMS))) == [
        (1, "a"),
        (2, "b"),
    ]


def test_missing_table_raises_or_reads_as_empty(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    with pytest.raises(FileNotFoundError, match="items"):
        folder.read(ITEMS)
    assert folder.read_or_empty(ITEMS).schema == ITEMS.schema
    assert folder.read_or_empty(ITEMS).isEmpty()


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        [scoped_file] = run_in_parallel(
            spark, lambda: get_first_input_file(materialize(spark.range(3)))
        )
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "table")
