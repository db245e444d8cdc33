from random import Random

import numpy as np
import pytest

from gatecast.llm.decontamination import LeakSearchConfig, drop_contaminated, with_leaks
from gatecast.llm.hamming_windows import HammingIndex, SlidingSimHash
from tests.builders import create_df, to_sorted_tuples
from tests.llm.corpora import LONG_TEXT, REPEATED_TEXT, documents, generate_text, words


def create_benchmark_df(spark, items):
    return create_df(
        spark, "item_id long, text string", list(enumerate(items))
    ).coalesce(1)


def detect_leaks(spark, texts, items, **settings):
    leaks_df = with_leaks(
        documents(spark, texts),
        create_benchmark_df(spark, items),
        LeakSearchConfig(**settings),
    )
    return [row[1] for row in to_sorted_tuples(leaks_df, "doc_id", "leaks")]


@pytest.mark.parametrize("size", [1, 4, 255, 300])
def test_sliding_simhash_matches_per_window_simhash(size):
    hashes = np.random.default_rng(0).integers(0, 2**64, 900, np.uint64) | np.uint64(
        0xFF
    )
    hash_bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
    expected = [
        sum(
            1 << bit
            for bit in np.flatnonzero(
                2 * hash_bits[i : i + size].sum(0) > size
            ).tolist()
        )
        for i in range(901 - size)
    ]
    assert SlidingSimHash(hashes, size).windows(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = Random(radius)
    fingerprints = np.array([rng.getrandbits(64) for _ in range(300)], np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 15)) for n in range(3000)
    ]
    probes = np.tile(fingerprints, 10) ^ np.array(flip_masks, np.uint64)

    actual = np.unique(HammingIndex(fingerprints, radius).within_radius(probes), axis=0)

    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert actual.tolist() == expected.tolist()


@pytest.mark.parametrize("settings", [{}, {"index_words": 1500, "size_step": 1}])
def test_detects_copies_of_any_length_with_correct_offsets(spark, settings):
    rng = Random(0)
    items = [" ".join(words(rng, length)) for length in [*range(5, 70), 400]]
    copies = [
        item.upper().replace(" ", ",\n") if n % 2 else item
        for n, item in enumerate(items)
    ]
    contaminated = [
        f"{generate_text(rng, n % 3 * 200, 'east')} {copy} {generate_text(rng, n % 4)}"
        for n, copy in enumerate(copies)
    ]
    clean = [generate_text(rng, 300) for _ in range(50)]

    leaks = detect_leaks(spark, contaminated + clean, items, **settings)

    assert leaks[len(contaminated) :] == len(clean) * [[]]
    for item_id, ([leak], text) in enumerate(
        zip(leaks[: len(contaminated)], contaminated)
    ):
        assert (leak.item_id, leak.similarity) == (item_id, 1.0)
        assert text[leak.start : leak.end] == copies[item_id]


def test_detects_near_duplicates_but_not_fragments(spark):
    rng = Random(1)
    items = [words(rng, rng.randrange(45, 70)) for _ in range(60)]
    edits = [
        lambda item: [*item[:20], "replaced", *item[21:]],
        lambda item: [*item[:9], "inserted", *item[9:]],
        lambda item: item[3:],
    ]
    edited = [" ".join(edits[n % 3](item)) for n, item in enumerate(items)]
    # Split each benchmark item across two adjacent documents.
    halves = [" ".join(half) for item in items for half in (item[:28], item[28:])]

    leaks = detect_leaks(spark, edited + halves, [" ".join(item) for item in items])

    assert sum(map(bool, leaks[:60])) >= 57 and not any(leaks[60:])
    assert all(0.8 <= leak.similarity < 1 for doc_leaks in leaks for leak in doc_leaks)


def test_boilerplate_shared_by_all_items_is_downweighted(spark):
    template = " ".join(f"common{n}" for n in range(50))
    items = [
        " ".join([template, *(f"own{item}x{n}" for n in range(4))])
        for item in range(30)
    ]
    leaks = detect_leaks(spark, [f"{template} and four more words", items[7]], items)
    assert [[leak.item_id for leak in doc_leaks] for doc_leaks in leaks] == [[], [7]]


def test_handles_edge_case_rows_and_benchmark_items(spark, odd):
    rows = [
        (1, None),
        (2, ""),
        (3, "one"),
        *2 * [(4, REPEATED_TEXT)],
        (None, "a row without id from"),
    ]
    benchmark_df = create_df(spark, "item_id long, text string, words int", rows)

    actual = to_sorted_tuples(
        with_leaks(odd, benchmark_df).filter("size(leaks) > 0"), "doc_id", "leaks"
    )

    def make_expected_leaks(start):
        return [(4, 1.0, start, start + len(REPEATED_TEXT) - 1)]

    long_doc_row = (2**63 - 1, make_expected_leaks(len(LONG_TEXT) + 1))
    assert actual == [
        (7, make_expected_leaks(0)),
        (7, make_expected_leaks(0)),
        long_doc_row,
        (None, [(None, 1.0, 0, 22)]),
    ]
    assert to_sorted_tuples(drop_contaminated(odd, benchmark_df)) == to_sorted_tuples(
        odd.filter("doc_id < 7")
    )


def test_empty_benchmark_drops_no_documents(spark):
    corpus_df = documents(spark, [REPEATED_TEXT])
    assert drop_contaminated(corpus_df, create_benchmark_df(spark, [])).count() == 1
