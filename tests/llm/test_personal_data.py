"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

from random import Random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from gatecast.llm.personal_data import (
    BootstrapConfig,
    redact_personal_data,
    find_rule_spans,
    with_personal_data,
)
from tests.builders import create_df, to_sorted_tuples
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

FRAGMENTS = [
    *"@@..+-_ ()aé😀019",
    "255.",
    "256.",
    "007.",
    "b.c",
    "4111 1111 1111 1111",
    "+1 555",
]


def detect_context_pii(spark, texts, **options):
    rows = with_personal_data(documents(spark, texts), **options).collect()
    return sorted(
        r.text[s.start : s.end] for r in rows for s in r.spans if s.kind == "context"
    )


def surround_with_random_text(phrases):
    rng = Random(0)
    return [
        f"{generate_text(rng, 9)} {phrase} {generate_text(rng, 9)}"
        for phrase in phrases
    ]


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=20).map("".join))
@example(
    "a@b.c_d@e.f @b.c@d.e 1.2.3.4.5.6.7.8 999.1.1.1.1 +4111111111111111 1.1.1.1@x.y"
)
def test_rule_spans_match_reference_regexes(text):
    assert find_rule_spans(text) == plain.rule_spans(text, plain.PII_RULES)


def test_long_repetitive_inputs_are_scanned_in_linear_time(spark):
    prefixes = [
        "a" * 10**6 + "@",
        "7" * 10**6,
        "+1" + " " * 10**6,
        "1." * 10**5,
        "a." * 10**5 + "_",
    ]
    result_df = with_personal_data(
        documents(spark, [f"{prefix} x 1.2.3.4" for prefix in prefixes])
    )
    assert [row.spans[-1].kind for row in result_df.select("spans").collect()] == len(
        prefixes
    ) * ["ip"]


@pytest.mark.parametrize("iterations, beyond", [(1, []), (4, ["KL5-0199"])])
def test_bootstrapping_learns_new_patterns_from_detected_identifiers(
    spark, iterations, beyond
):
    local_numbers = [f"(555) 010-77{n:02}" for n in range(9)]
    phrases = [
        *(f"please ring +1 202 555 01{n:02}" for n in range(20)),
        *(
            f"{prefix} {number}"
            for number in local_numbers
            for prefix in ("please ring", "fax line")
        ),
        *["fax line KL5-0199", "invoice 555-0123", "or 1-202-555-0107"],
    ]
    actual = detect_context_pii(
        spark,
        surround_with_random_text(phrases),
        bootstrap=BootstrapConfig(iterations=iterations),
    )
    assert actual == sorted([*local_numbers, *local_numbers, "1-202-555-0107", *beyond])


def test_patterns_are_not_learned_from_duplicates_mixed_kinds_or_dates(spark):
    phrases = [
        *(f"see {n}@example.org" for n in range(10)),
        *(f"see 10.0.0.{n}" for n in range(10)),
        *(f"from 10.1.1.{n}" for n in range(10)),
        *(f"from 2024-01-1{n}" for n in range(5)),
        *30 * ["mail to same@example.org"],
        *["see part_0042", "from build_0042", "mail to room_0042"],
    ]
    assert detect_context_pii(spark, surround_with_random_text(phrases)) == []


def test_custom_seeds_bootstrap_new_identifier_kind(spark):
    employee_ids = [f"EMP-{n:05}" for n in range(12)]
    seeds_df = create_df(
        spark,
        "kind string, value string",
        [("staff", n) for n in [*employee_ids[:9], None]],
    )
    assert (
        detect_context_pii(
            spark,
            surround_with_random_text(f"badge {n}" for n in employee_ids),
            seeds=seeds_df,
        )
        == employee_ids
    )


def test_handles_edge_case_rows(odd):
    rows = with_personal_data(odd).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(row.spans == plain.rule_spans(row.text, plain.PII_RULES) for row in rows)

    redacted_df = redact_personal_data(odd)
    assert redacted_df.dtypes == odd.dtypes
    assert to_sorted_tuples(redacted_df.filter("doc_id < 7")) == to_sorted_tuples(
        odd.filter("doc_id < 7")
    )
    expected = [("A row without id, from [PERSONAL]", 33)]
    assert (
        to_sorted_tuples(redacted_df.filter("doc_id is null"), "text", "n_chars")
        == expected
    )
