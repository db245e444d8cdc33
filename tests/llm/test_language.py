from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from gatecast.llm.chain_crf import Lattice
from gatecast.llm.language import (
    LanguageTrainingConfig,
    train_language_model,
    with_languages,
)
from tests.builders import create_df, to_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text, words

LANGUAGES = list(SYLLABLES)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (generate_text(rng, 100, language), language) for language in 40 * LANGUAGES
    ]
    return train_language_model(
        create_df(spark, "text string, lang string", rows).coalesce(2)
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 2, 2, 7, 8, 11])
    scores = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths, positions = list(product(range(3), repeat=end - start)), range(
            start, end
        )
        path_scores = [
            scores[positions, p].sum() + transitions[p[:-1], p[1:]].sum() for p in paths
        ]
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)

    lattice = Lattice(scores, bounds, transitions)

    np.testing.assert_allclose(lattice.marginals(), marginals)
    np.testing.assert_allclose(lattice.expected_transitions(), transition_counts)


def test_locates_language_switches_in_unseen_texts(spark, model):
    rng, texts, expected = Random(1), [], []
    for _ in range(40):
        languages = rng.sample(LANGUAGES, 3)
        segments = [
            " ".join(words(rng, n, language))
            for n, language in zip((5, 20, 7), languages)
        ]
        texts.append(" – ".join(segments))
        expected.append(list(zip(languages, segments)))

    rows = with_languages(documents(spark, texts), model).orderBy("doc_id").collect()

    actual = [[(s.kind, row.text[s.start : s.end]) for s in row.spans] for row in rows]
    assert (
        sum(spans == expected_spans for spans, expected_spans in zip(actual, expected))
        >= 38
    )
    assert [row.lang_pred for row in rows] == [
        expected_spans[1][0] for expected_spans in expected
    ]
    assert [row.score for row in rows] == pytest.approx(40 * [20 / 32], abs=0.04)


def test_unknown_word_inherits_surrounding_language(spark, model):
    texts = [
        f"{generate_text(Random(2), 4, lang)} 世 {generate_text(Random(3), 4, lang)}"
        for lang in LANGUAGES
    ]
    actual = to_sorted_tuples(
        with_languages(documents(spark, texts), model), "doc_id", "spans.kind"
    )
    assert actual == [(n, [lang]) for n, lang in enumerate(LANGUAGES)]


def test_learns_language_with_mostly_duplicate_documents(spark):
    rng = Random(4)
    rows = [(generate_text(rng, 100, "north"), "north") for _ in range(20)]
    rows += 1000 * [(generate_text(rng, 100, "south"), "south") for _ in range(3)]
    train_df = create_df(spark, "text string, lang string", rows).coalesce(2)

    model = train_language_model(train_df, LanguageTrainingConfig(documents=20))

    test_df = documents(
        spark, [generate_text(rng, 30, language) for language in ("north", "south")]
    )
    actual = to_sorted_tuples(with_languages(test_df, model), "doc_id", "lang_pred")
    assert actual == [(0, "north"), (1, "south")]


def test_handles_edge_case_rows(odd):
    rows = with_languages(
        odd, train_language_model(odd, LanguageTrainingConfig(epochs=1))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (["north", "south"] if has_letter else ["und"])
        assert 0.5 <= row.score <= 1 if has_letter else row.score == 0


def test_predicts_undetermined_without_training_labels(spark, empty):
    result_df = with_languages(
        documents(spark, ["some words"]), train_language_model(empty)
    )
    assert to_sorted_tuples(result_df, "lang_pred", "score", "spans") == [
        ("und", 0.0, [])
    ]


def test_rejects_more_labels_than_max_languages(odd):
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(odd, LanguageTrainingConfig(max_languages=1))
