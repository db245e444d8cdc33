import zlib
from random import Random

import pytest

from gatecast.llm.sharding import assign_shards, read_shards, write_shards
from tests.builders import create_df, to_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS

DIMENSIONS = ["source", "year"]


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a skewed corpus in which one source has a third of the documents."""
    rng = Random(0)
    rows = [
        (
            doc_id,
            "é" * rng.randrange(50),
            f"s{max(rng.randrange(-20, 40), 0):02}",
            rng.randrange(64),
        )
        for doc_id in range(4001)
    ]
    return create_df(spark, "doc_id long, text string, source string, year int", rows)


@pytest.fixture(scope="module")
def layout(corpus):
    return assign_shards(corpus, DIMENSIONS, 16, bits=5)


def test_shards_are_contiguous_hilbert_ranges_balanced_by_bytes(layout):
    actual = layout.toArrow().to_pandas().sort_values(["shard", "slot"])
    assert sorted(actual.doc_id) == list(range(4001))
    assert actual.set_index(["curve_index", "doc_id"]).index.is_monotonic_increasing
    assert (actual.slot == actual.groupby("shard").cumcount()).all()
    shard_sizes = actual.groupby("shard")["size"].sum()
    assert (
        len(shard_sizes) == 16
        and (shard_sizes - shard_sizes.mean()).abs().max() <= actual["size"].max()
    )


def test_filter_on_either_dimension_prunes_most_files(spark, corpus, layout, tmp_path):
    output_dir = str(tmp_path / "a folder+name")
    write_shards(corpus, layout, DIMENSIONS, output_dir, rows_per_file=60)

    unfiltered_df = read_shards(spark, output_dir, {})
    assert to_sorted_tuples(unfiltered_df, *corpus.columns) == to_sorted_tuples(corpus)
    for dimension, bounds in {"source": ("s21", "s22"), "year": (10, 12)}.items():
        filtered_df = read_shards(spark, output_dir, {dimension: bounds})
        assert (
            filtered_df.count()
            == corpus.where(corpus[dimension].between(*bounds)).count()
        )
        assert len(filtered_df.inputFiles()) < len(unfiltered_df.inputFiles()) / 3
    assert read_shards(spark, output_dir, {"year": (70, 80)}).isEmpty()


def test_edge_case_rows_are_all_assigned_and_balanced_by_row_count(
    spark, odd, tmp_path
):
    layout_df = assign_shards(odd, ["lang", "size"], 4, balance="rows", bits=2)

    encoded_texts = [(row[1] or "").encode() for row in EDGE_CASE_ROWS]
    expected = sorted(
        (len(text_bytes) + 1, zlib.crc32(text_bytes)) for text_bytes in encoded_texts
    )
    assert to_sorted_tuples(layout_df, "size", "text_crc32") == expected
    assert to_sorted_tuples(layout_df.groupBy("slot").count()) == [
        (0, 4),
        (1, 4),
        (2, 3),
    ]
    write_shards(odd, layout_df, ["lang", "size"], str(tmp_path))
    assert to_sorted_tuples(
        read_shards(spark, str(tmp_path), {}), "doc_id"
    ) == to_sorted_tuples(odd, "doc_id")


def test_rejects_zero_shards(corpus):
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(corpus, DIMENSIONS, 0)
