"""Toxicity model tests. The insults and their obfuscated variants are synthetic test data."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from gatecast.llm.string_kernel import LandmarkKernel, fit_svm
from gatecast.llm.toxicity import drop_toxic, train_toxicity_model, with_toxicity
from tests.builders import create_df, to_sorted_tuples
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text

INSULTS = ["idiot", "stupid", "worthless", "loser", "pathetic"]
THRESHOLD = 0.3


def generate_text_with_words(rng, extra_words, length=150):
    tokens = generate_text(rng, length).split(" ")
    for word in extra_words:
        tokens.insert(rng.randrange(len(tokens)), word)
    return " ".join(tokens)


def example(rng, is_toxic):
    return generate_text_with_words(
        rng, rng.sample(INSULTS, rng.randint(1, 3)) if is_toxic else ["closer"]
    )


def score_texts(spark, model, texts):
    scored_df = with_toxicity(documents(spark, texts), model)
    return np.array(
        [score for _, score in to_sorted_tuples(scored_df, "doc_id", "score")]
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on documents of which a third are near-duplicates of one toxic example."""
    rng = Random(0)
    labels = [int(i % 4 == 0) for i in range(400)] + 200 * [1]
    texts = [example(rng, label) for label in labels[:400]]
    texts += [
        f"{texts[0]} A harmless umbrella. {generate_text(rng, 3)}" for _ in range(200)
    ]
    labels_df = create_df(spark, "doc_id long, toxic int", list(enumerate(labels)))
    return train_toxicity_model(documents(spark, texts), labels_df)


def test_kernel_matches_brute_force_subsequence_sum():
    def compute_subsequence_weights(word):
        weights, padded = Counter(), f" {word} "
        for indices in combinations(range(len(padded)), 3):
            gap = indices[2] - indices[0] - 2
            weights["".join(padded[i] for i in indices)] += 0.7**gap * (gap <= 3)
        return weights

    def dot(a, b):
        return sum(
            weight * compute_subsequence_weights(b)[key]
            for key, weight in compute_subsequence_weights(a).items()
        )

    landmarks = ["idiot", "banana", "ä"]
    words = ["idiot", "idxiiot", "nanana", "ä", "жук"]
    kernel = LandmarkKernel(landmarks, decay=0.7, max_gap=3, degree=2)

    [actual] = kernel.rows(pa.array(words))
    expected = [
        [dot(a, b) ** 2 / dot(a, a) / dot(b, b) for b in landmarks] for a in words
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-6)
    [gram] = kernel.rows(pa.array(landmarks))
    features = gram @ kernel.whitening()
    np.testing.assert_allclose(features @ features.T, gram, atol=1e-5)


def test_svm_minimizes_squared_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 5)).astype(np.float32)
    labels = features[:, 0] + rng.normal(scale=0.3, size=300) > 0.5

    weights, bias = fit_svm(features, labels, cost=2.0)

    signs = np.where(labels, 1, -1)
    dual_coefs = (
        2 * 2.0 * signs * np.maximum(1 - signs * (features @ weights + bias), 0)
    )
    np.testing.assert_allclose(
        [*(dual_coefs @ features), dual_coefs.sum()], [*weights, 0], atol=0.05
    )


def test_classifies_unseen_documents(spark, model):
    rng, labels = Random(1), np.arange(300) % 3 == 0
    scores = score_texts(spark, model, [example(rng, label) for label in labels])
    assert ((scores >= THRESHOLD) == labels).mean() >= 0.99


def test_flags_obfuscated_insults_but_not_similar_benign_words(spark, model):
    obfuscated = [
        "IDIOT!!",
        "i d i o t",
        "s.t.u.p.i.d",
        "worth-less",
        "stu*pid",
        "stuupid",
    ]
    obfuscated += ["idiiot", "patxhetic", "worthhlesss", "lo7ser"]
    rng = Random(2)
    texts = [
        generate_text_with_words(rng, [word])
        for word in [*obfuscated, "closer", "umbrella", "studio"]
    ]
    scores = score_texts(spark, model, texts)
    assert (scores >= THRESHOLD).tolist() == 10 * [True] + 3 * [False]


def test_long_documents_cause_no_false_positives_or_negatives(spark, model):
    single_sentence = LONG_TEXT.replace(".", "").replace("\n", " ")
    scores = score_texts(
        spark,
        model,
        [LONG_TEXT, single_sentence, f"{single_sentence} you worthless idiot"],
    )
    assert (scores >= THRESHOLD).tolist() == [False, False, True]


def test_edge_case_rows_are_scored_and_pass_filter_unchanged(odd, model):
    scores = [row.score for row in with_toxicity(odd, model).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < THRESHOLD for score in scores
    )
    filtered_df = drop_toxic(odd, model, THRESHOLD)
    assert filtered_df.dtypes == odd.dtypes and to_sorted_tuples(
        filtered_df
    ) == to_sorted_tuples(odd)


def test_uninformative_labels_produce_zero_scores(spark, odd):
    label_rows = [
        (1, 1),
        (2, 1),
        (2, 0),
        (3, None),
        (None, 1),
        (6, 7),
        (7, 0),
        (7, 0),
        (99, 1),
    ]
    model = train_toxicity_model(
        odd, create_df(spark, "doc_id long, toxic int, text int", label_rows)
    )
    assert score_texts(spark, model, [None, "you idiot"]).tolist() == [0, 0]
