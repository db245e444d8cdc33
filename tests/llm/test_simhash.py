from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatecast.llm import simhash
from gatecast.llm.components import connected_components
from tests.builders import create_df, to_sorted_tuples
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, documents, words


@settings(deadline=None, database=None)
@given(st.text("aAbÉé \t\n\x0b\x0c\r\x1c\x85\xa0\x00"))
def test_fingerprint_matches_reference_implementation(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == plain.simhash(text)


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_blocking_connects_all_near_duplicates_in_skewed_buckets(
    spark, monkeypatch, distance
):
    monkeypatch.setattr(simhash, "PART_SIZE", 64)
    rng = Random(distance)

    def flip_random_bits(value, positions, count):
        return value ^ sum(1 << bit for bit in rng.sample(positions, count))

    random_values = [rng.getrandbits(64) for _ in range(200)]
    near_duplicates = [
        flip_random_bits(value, range(64), 1 + i % 5)
        for i, value in enumerate(random_values)
    ]
    skewed_values = [
        flip_random_bits(0, range(0, 64, 2), rng.randrange(6)) for _ in range(500)
    ]
    values = sorted(
        {value - 2**63 for value in random_values + near_duplicates + skewed_values}
    )

    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in values]
    )
    edges = to_sorted_tuples(
        simhash.find_near_duplicate_edges(fingerprints_df, distance)
    )

    expected = plain.cluster_fingerprints(dict(zip(values, values)), distance)
    assert plain.find_connected_components(values, edges) == expected
    assert len(edges) < 8 * len(values)


def test_connected_components_of_chain_star_and_small_subgraphs(spark):
    edges = [*((n, n + 1) for n in range(60)), *((500, n) for n in range(100, 400))]
    edges += [(700, 701), (701, 700), (800, 800), (-5, 900), (900, 901), (901, -5)]

    actual = to_sorted_tuples(
        connected_components(create_df(spark, "node long, other long", edges))
    )

    nodes = sorted({node for edge in edges for node in edge} - {800})
    assert [node for node, _ in actual] == nodes
    expected = plain.find_connected_components(
        nodes, [edge for edge in edges if 800 not in edge]
    )
    assert len({(expected[node], component_id) for node, component_id in actual}) == 4
    assert len({component_id for _, component_id in actual}) == 4


def test_groups_near_duplicates_and_keeps_lowest_doc_id(spark):
    rng, texts = Random(0), []
    for _ in range(15):
        tokens = words(rng, 900)
        for _ in range(8):
            tokens[rng.randrange(900)] = "changed"
            texts.append(rng.choice([" ", "\n "]).join(tokens))
    rng.shuffle(texts)
    expected = plain.cluster_fingerprints(dict(enumerate(map(plain.simhash, texts))))
    assert 15 <= len(set(expected.values())) < 40

    docs_df = documents(spark, texts)

    assert (
        dict(
            to_sorted_tuples(
                simhash.near_duplicate_groups(docs_df), "doc_id", "component_id"
            )
        )
        == expected
    )
    expected_rows = [
        (doc_id, texts[doc_id]) for doc_id in sorted(set(expected.values()))
    ]
    assert to_sorted_tuples(simhash.drop_near_duplicates(docs_df)) == expected_rows


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    deduplicated_df = simhash.drop_near_duplicates(
        documents(spark, ["one text", "another", "One text"])
    )

    assert sorted(deduplicated_df.collect()) == [(0, "one text"), (1, "another")]
    final_plan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert "hashpartitioning" not in final_plan


def test_deduplicates_edge_case_rows(odd):
    groups = simhash.near_duplicate_groups(odd).collect()
    expected = {
        doc_id: (plain.simhash(text), 1 if doc_id in (2, 3) else doc_id)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    }
    assert len(groups) == len(EDGE_CASE_ROWS)
    assert {
        row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in groups
    } == expected

    expected_df = odd.filter("doc_id is null or doc_id not in (2, 3)").distinct()
    assert to_sorted_tuples(simhash.drop_near_duplicates(odd)) == to_sorted_tuples(
        expected_df
    )
