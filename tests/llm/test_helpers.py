import unicodedata
from itertools import accumulate, groupby, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex

from gatecast.llm import arrays
from gatecast.llm.batches import add_columns, split_by_weight
from gatecast.llm.hilbert import hilbert_keys, with_hilbert_index
from gatecast.llm.ordering import with_offsets
from gatecast.llm.spans import Span, mask_spans
from gatecast.llm.words import Words
from tests.builders import create_df, to_sorted_tuples


@settings(deadline=None, database=None)
@given(st.lists(st.text(), max_size=5))
def test_words_and_offsets_match_reference_tokenization(texts):
    expected = []
    for text in texts:
        groups = groupby(
            enumerate(text), lambda item: unicodedata.category(item[1])[0] in "LMN"
        )
        word_offsets = [[i for i, _ in group] for is_word, group in groups if is_word]
        expected.append([(offsets[0], offsets[-1] + 1) for offsets in word_offsets])

    words = Words.of(pa.array(["skipped", *texts])[1:])

    word_indexes = np.arange(len(words))
    assert list(zip(*words.extent(word_indexes, word_indexes))) == sum(expected, [])
    assert np.diff(words.bounds).tolist() == [len(spans) for spans in expected]
    raw_words = [
        text[start:end] for text, spans in zip(texts, expected) for start, end in spans
    ]
    assert words.vocabulary.take(words.ids) == pc.utf8_lower(
        pa.array(raw_words, pa.string())
    )


def test_hash_table_looks_up_present_and_missing_keys():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**20, 5000)) << 32
    table = arrays.HashTable(keys[::2], np.arange(len(keys[::2])), missing=-1)
    assert table[keys].tolist() == [-1 if n % 2 else n // 2 for n in range(len(keys))]


@pytest.mark.parametrize("capacity, asked_again", [(2**24, False), (64, True)])
def test_worker_cache_is_correct_with_and_without_overflow(
    monkeypatch, capacity, asked_again
):
    monkeypatch.setattr(arrays, "MEMO_BYTES", capacity)
    cache_misses = []

    def to_upper(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_upper(words)

    cache = arrays.WorkerCache(to_upper)
    for count in (0, 30, 20, 40):
        words = pa.array([f"word{n}" for n in range(count)], pa.string())
        assert cache(words) == pc.utf8_upper(words)
    assert (len(cache_misses) > 40) == asked_again


def test_split_by_weight_covers_all_rows():
    assert list(split_by_weight(np.array([3, 3, 3, 50, 0, 1]), 5)) == [
        (0, 2),
        (2, 4),
        (4, 6),
    ]
    assert list(split_by_weight(np.array([], int), 5)) == []


def test_invalid_utf8_does_not_fail_task(spark):
    df = spark.range(1).select(unhex(lit("61ff62")).cast("string").alias("text"))
    result_df = add_columns(
        df, lambda texts: [texts.to_pylist()], "seen string", keep_source=False
    )
    assert to_sorted_tuples(result_df) == [("a�b",)]


def test_offsets_accumulate_across_range_partitions_and_ties(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = sorted(n * n % 41 for n in range(300))
    df = create_df(session, "value int", [(value,) for value in values[::-1]])

    result_df, totals = with_offsets(
        df, ["value"], {"number": lit(1), "before": col("value")}
    )

    assert to_sorted_tuples(result_df) == list(
        zip(values, range(300), accumulate(values, initial=0))
    )
    assert totals == {"number": 300, "before": sum(values)}


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    axis_cols = [f"x{n}" for n in range(axes)]
    cells = [(list(cell), *cell) for cell in product(range(2**bits), repeat=axes)]
    grid_df = create_df(
        spark,
        ", ".join(["cell array<int>", *(f"{name} int" for name in axis_cols)]),
        cells,
    )

    indexes, path = zip(
        *to_sorted_tuples(
            with_hilbert_index(grid_df, axis_cols, bits, "index"), "index", "cell"
        )
    )

    assert indexes == tuple(range(len(cells)))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_spark_hilbert_index_matches_numpy_hilbert_keys(spark):
    cells = np.random.default_rng(0).integers(0, 256, (200, 3))
    keys = [int.from_bytes(key.tobytes()) for key in hilbert_keys(cells)]
    grid_df = create_df(
        spark, "key long, x int, y int, z int", np.column_stack([keys, cells]).tolist()
    )
    assert (
        with_hilbert_index(grid_df, ["x", "y", "z"], 8, "index")
        .filter("index != key")
        .isEmpty()
    )


def test_mask_spans_merges_overlapping_spans():
    spans = [
        Span("a", 0, 3),
        Span("b", 1, 2),
        Span("c", 2, 4),
        Span("d", 4, 5),
        Span("e", 6, 7),
    ]
    assert mask_spans("0123456", spans, "#") == "##5#"
