"""Toxicity classification using a sentence-level SVM with a subsequence string kernel.

Sentence similarity is the sum of pairwise word similarities. Words are compared by their gapped
subsequences, which makes the model robust to inserted characters. The Nyström method approximates
the full kernel. Its landmarks are cue words, which are predictive of toxic documents, and hard
negatives, the benign words most similar to those cues.

Labels are per document, but often only one sentence is toxic. Sentence labels are therefore
inferred by multiple-instance learning (Andrews, Tsochantaridis and Hofmann, 2002): all sentences in
a clean document are clean, and those in a toxic document are labelled by the current model.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    isnotnull,
    left,
    lit,
    log,
    log1p,
    sort_array,
    split,
    struct,
    xxhash64,
    zeroifnull,
)

from gatecast.llm.arrays import (
    WorkerCache,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from gatecast.llm.batches import Columns, add_columns, map_chunks, get_texts
from gatecast.llm.string_kernel import LandmarkKernel, fit_sigmoid, fit_svm, sigmoid
from gatecast.llm.words import LETTERS, Words
from gatecast.operators.lookups import join_lookup
from gatecast.sources.scratch import materialize, scratch_scope

# Maximum words per sentence. Longer sentences are split into segments of this length.
SENTENCE_WORDS = 32
# Score only the top-k sentences, so document length neither dilutes nor inflates toxicity.
TOP_K_SENTENCES = 3

_SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?\n"))
_OBFUSCATION_CHARACTERS = np.isin(np.arange(256), list(b".-_*+~^#|!@$0123456789"))
_STEM_LENGTHS = (5, 7)
# The SVM scores toxic sentences at least 2 above clean ones. Much larger margins add no signal.
_CONFIDENT_TOXIC_MARGIN = 3.0

WordScorer = Callable[[pa.StringArray], np.ndarray]


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for training the toxicity model.

    Training uses a deduplicated sample of at most ``toxic_documents`` and ``clean_documents`` full
    texts. A word is a cue if it, or its stem, is ``min_lift`` times as frequent in toxic documents,
    with a log-likelihood ratio of at least ``min_evidence``. Up to two thirds of the ``landmarks``
    are cues. ``decay``, ``max_gap`` and ``degree`` are kernel parameters. Each cue confirmed by the
    initial fit is augmented with ``misspellings`` variants that have one character inserted.
    """

    toxic_documents: int = 2000
    clean_documents: int = 5000
    landmarks: int = 300
    min_lift: float = 6.0
    min_evidence: float = 8.0
    decay: float = 0.95
    max_gap: int = 3
    degree: int = 3
    cost: float = 8.0
    relabellings: int = 1
    misspellings: int = 16


@dataclass(frozen=True)
class ToxicityModel:
    """Kernel SVM scoring a sentence as ``bias`` plus word kernel values times ``coefficients``.

    ``slope`` and ``intercept`` calibrate the margins of a text's top-k sentences to a probability.
    """

    kernel: LandmarkKernel
    coefficients: np.ndarray
    bias: float = -1.0
    slope: float = 0.0
    intercept: float = -np.inf

    def word_scores(self, vocabulary: pa.StringArray) -> np.ndarray:
        batch_scores = (
            batch @ self.coefficients for batch in self.kernel.rows(vocabulary)
        )
        return np.concatenate([np.empty(0, np.float32), *batch_scores])


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on documents joined by ``doc_id`` to ``labels``, where ``toxic`` is 1 or 0.

    Other values and nulls are ignored, and conflicting labels resolve to 1. If no cue words are
    found, for example because a class is missing, the model scores every text as 0.
    """
    with scratch_scope(documents.sparkSession):
        sample = materialize(_sample_training_documents(documents, labels, config))
        vocabulary = materialize(_vocabulary(sample))
        cues = _select_cue_words(vocabulary, config)
        if not cues:
            return ToxicityModel(_build_kernel([], config), np.empty(0, np.float32))
        cue_kernel = _build_kernel(cues, config)
        kernel = _build_kernel(
            cues + _select_hard_negatives(vocabulary, cue_kernel, config), config
        )
        return _calibrate_model(_fit(sample, cue_kernel, kernel, config), sample)


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the toxicity probability computed from the text alone.

    Null texts and texts without words get the same score as a text with no evidence of toxicity.
    """
    return add_columns(documents, _build_scorer(model), "score double")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    # Make the name longer than any existing column name to avoid a collision.
    score_column = "score" + "_" * max(map(len, documents.columns))
    scored = add_columns(documents, _build_scorer(model), f"{score_column} double")
    return scored.filter(col(score_column) < threshold).drop(score_column)


class _Sentences:
    """The sentences in a batch of texts, each represented as a set of word IDs."""

    def __init__(self, texts: pa.StringArray):
        words = _deobfuscate_words(texts)
        terminators = np.flatnonzero(_SENTENCE_ENDS.take(words.data))
        next_words = np.searchsorted(words.ends, terminators, "right")
        between_words = (
            np.append(words.starts, len(words.data))[next_words] > terminators
        )
        boundaries = np.union1d(next_words[between_words], words.bounds)
        segment_counts = -(-np.diff(boundaries) // SENTENCE_WORDS)
        offsets = (
            concat_ranges(np.zeros_like(segment_counts), segment_counts)
            * SENTENCE_WORDS
        )
        starts = np.repeat(boundaries[:-1], segment_counts) + offsets
        self.texts = np.searchsorted(words.bounds, starts, "right") - 1

        sentence_ids, self._ids = _distinct_occurrences(
            words, np.append(starts, len(words))
        )
        self._vocabulary = words.vocabulary
        self._bounds = lengths_to_offsets(np.bincount(sentence_ids))

    def worst(self, word_scorer: WordScorer) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and summed word scores of each text's top-k sentences."""
        word_scores = np.asarray(word_scorer(self._vocabulary)).take(self._ids)
        sentence_scores = np.add.reduceat(word_scores, self._bounds[:-1])
        order = np.lexsort((-sentence_scores, self.texts))
        ranks = np.arange(len(order)) - np.searchsorted(self.texts, self.texts)
        top_indices = order[ranks < TOP_K_SENTENCES]
        return top_indices, sentence_scores[top_indices]

    def kernel_rows(self, kernel: LandmarkKernel, indices: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between the sentences at ``indices`` and the landmarks."""
        lengths = np.diff(self._bounds)[indices]
        word_ids = self._ids[concat_ranges(self._bounds[indices], lengths)]
        parent_indices = offsets_to_parent_indices(lengths_to_offsets(lengths))
        kernel_matrix = np.zeros((len(indices), len(kernel.landmarks)), np.float32)
        for batch in kernel.rows(self._vocabulary.take(word_ids)):
            row_indices, starts = np.unique(
                parent_indices[: len(batch)], return_index=True
            )
            kernel_matrix[row_indices] += np.add.reduceat(batch, starts)
            parent_indices = parent_indices[len(batch) :]
        return kernel_matrix


def _deobfuscate_words(texts: pa.StringArray) -> Words:
    """Tokenize and rejoin obfuscated words such as ``stu*pid``, ``lo7ser`` or ``i d i o t``."""
    words = Words.of(texts, LETTERS)
    lengths = words.ends - words.starts
    next_lengths = np.append(lengths[1:], 0)[: len(words)]
    separators = words.data[words.ends]
    is_adjacent = np.append(words.starts[1:], -1)[: len(words)] == words.ends + 1
    is_obfuscated = _OBFUSCATION_CHARACTERS[separators] & (
        np.minimum(lengths, next_lengths) <= 4
    )
    is_spelled_out = (separators == ord(" ")) & (lengths == 1) & (next_lengths == 1)
    return words.joined(is_adjacent & (is_obfuscated | is_spelled_out))


def _distinct_occurrences(
    words: Words, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (segment index, word ID) pairs for the segments in ``offsets``."""
    pairs = np.sort(offsets_to_parent_indices(offsets) << 32 | words.ids)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _aggregate_margins(
    texts: pa.StringArray, word_scorer: WordScorer, bias: float
) -> np.ndarray:
    """Aggregate, per text, how far the top-k sentences exceed the clean-class margin."""
    sentences = _Sentences(texts)
    top_indices, scores = sentences.worst(word_scorer)
    excess = np.clip(scores + bias + 1, 0, _CONFIDENT_TOXIC_MARGIN)
    return np.log1p(np.bincount(sentences.texts[top_indices], excess**2, len(texts)))


def _build_scorer(model: ToxicityModel) -> Callable[[pa.StringArray], Columns]:
    cached_scorer = WorkerCache(model.word_scores)

    def score_texts(texts: pa.StringArray) -> Columns:
        return [
            sigmoid(
                model.slope * _aggregate_margins(texts, cached_scorer, model.bias)
                + model.intercept
            )
        ]

    return score_texts


def _sample_training_documents(
    documents: DataFrame, labels: DataFrame, config: ToxicityTrainingConfig
) -> DataFrame:
    """Sample training documents from each class, returning ``doc_id, text, toxic``."""
    valid_labels = labels.filter(
        col("toxic").cast("int").isin(0, 1) & isnotnull("doc_id")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("boolean").alias("toxic")
    )
    doc_labels = doc_labels.join(documents.select("doc_id"), "doc_id", "semi")
    toxic, clean = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(count)
        for label, count in (
            (True, config.toxic_documents),
            (False, config.clean_documents),
        )
    )
    # Safe to broadcast: the row count is bounded by the sample size.
    sampled_labels = broadcast(toxic.union(clean))
    sample = documents.select("doc_id", col("text").cast("string")).join(
        sampled_labels, "doc_id"
    )
    return _deduplicate_sentences(sample)


def _deduplicate_sentences(sample: DataFrame) -> DataFrame:
    """Deduplicate sentences within each class, keeping each in the document with the lowest ID.

    Documents that lose at least half their sentences are dropped. Without deduplication, every word
    in a frequently copied toxic text would look like a cue.
    """
    sentences = array_distinct(split("text", r"[.\n]\s*+(?!$)"))
    exploded = sample.withColumn("sentences", sentences).select(
        struct("doc_id", F.size("sentences").alias("sentences")).alias("document"),
        explode("sentences").alias("sentence"),
        "toxic",
    )
    deduplicated = exploded.groupBy("sentence", "toxic").agg(
        F.min("document").alias("first")
    )
    return (
        deduplicated.groupBy("first", "toxic")
        .agg(sort_array(collect_list("sentence")).alias("own"))
        .filter("2 * size(own) > first.sentences")
        .select("first.doc_id", array_join("own", "\n").alias("text"), "toxic")
        .repartition(sample.sparkSession.sparkContext.defaultParallelism)
    )


def _vocabulary(sample: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``toxic`` and ``clean`` document frequencies."""

    def count_documents(batch: pa.RecordBatch) -> Columns:
        words = _deobfuscate_words(get_texts(batch))
        text_indices, ids = _distinct_occurrences(words, words.bounds)
        is_toxic = np.asarray(batch["toxic"])[text_indices]
        size = len(words.vocabulary)
        return [
            words.vocabulary,
            *(np.bincount(ids[mask], None, size) for mask in (is_toxic, ~is_toxic)),
        ]

    counts = map_chunks(sample, count_documents, "word string, toxic long, clean long")
    return counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _select_cue_words(
    vocabulary: DataFrame, config: ToxicityTrainingConfig
) -> list[str]:
    """Select words predictive of toxicity, ordered by descending log-likelihood ratio.

    Counts are also pooled by stem to detect word forms that are too rare to qualify individually.
    """
    toxic_total, clean_total = vocabulary.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return []
    toxic = col("toxic")
    clean = col("clean")
    prior = toxic_total / (toxic_total + clean_total)
    has_min_lift = toxic / toxic_total >= config.min_lift * clean / clean_total
    llr = sum(
        zeroifnull(observed * log(observed / (expected_rate * (toxic + clean))))
        for observed, expected_rate in ((toxic, prior), (clean, 1 - prior))
    )
    stems = [concat(left("word", lit(length)), lit("-")) for length in _STEM_LENGTHS]
    forms = vocabulary.withColumn(
        "stem", explode(array_distinct(array("word", *stems)))
    )
    stem_counts = forms.groupBy("stem").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    cue_stems = stem_counts.filter(has_min_lift & (llr >= config.min_evidence)).select(
        "stem"
    )
    cues = join_lookup(forms.filter(has_min_lift), cue_stems, ["stem"], "semi")
    scored_cues = cues.select("word", llr.alias("evidence")).distinct()
    top_cues = scored_cues.orderBy(desc("evidence"), "word").take(
        config.landmarks * 2 // 3
    )
    return [row["word"] for row in top_cues]


def _select_hard_negatives(
    vocabulary: DataFrame, cue_kernel: LandmarkKernel, config: ToxicityTrainingConfig
) -> list[str]:
    """Select the words in clean documents that are most likely to cause false positives."""
    candidates = vocabulary.filter(
        (col("clean") > 0) & ~col("word").isin(cue_kernel.landmarks)
    )
    scored = add_columns(
        candidates,
        lambda words: [_max_similarity(cue_kernel, words)],
        "likeness float",
        source="word",
    )
    risk = col("likeness") * log1p("clean")
    num_negatives = config.landmarks - len(cue_kernel.landmarks)
    return [
        row["word"] for row in scored.orderBy(desc(risk), "word").take(num_negatives)
    ]


def _max_similarity(kernel: LandmarkKernel, words: pa.StringArray) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, np.float32), *(r.max(axis=1) for r in kernel.rows(words))]
    )


def _build_kernel(
    landmarks: list[str], config: ToxicityTrainingConfig
) -> LandmarkKernel:
    return LandmarkKernel(landmarks, config.decay, config.max_gap, config.degree)


def _fit(
    sample: DataFrame,
    cue_kernel: LandmarkKernel,
    kernel: LandmarkKernel,
    config: ToxicityTrainingConfig,
) -> ToxicityModel:
    """Alternate between labelling each document's top-k sentences and fitting the SVM."""

    def score_by_cues(words: pa.StringArray) -> np.ndarray:
        similarity = _max_similarity(cue_kernel, words)
        return np.where(similarity > 0.999, 2, similarity / SENTENCE_WORDS)

    whitening = kernel.whitening()
    cues = pa.array(cue_kernel.landmarks)
    word_scorer, bias, clean = score_by_cues, -1.0, whitening[:0]
    for _ in range(1 + config.relabellings):
        top_k = _top_sentence_features(sample, word_scorer, kernel, whitening)
        features = (
            top_k["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(top_k), -1)
        )
        in_toxic_doc = top_k["toxic"].to_numpy()
        is_positive = top_k["sum"].to_numpy() + bias > 0
        clean, toxic = (
            np.concatenate([clean, features[~in_toxic_doc]]),
            features[in_toxic_doc & is_positive],
        )
        del top_k, features

        # Features are additive, so summing them simulates a misspelled cue in a clean sentence.
        base_model = ToxicityModel(
            kernel, whitening @ _fit_classifier(clean, [toxic], config)[0]
        )
        misspellings = _generate_misspellings(
            cues.filter(base_model.word_scores(cues) > _CONFIDENT_TOXIC_MARGIN / 2),
            config,
        )
        augmented = [
            batch @ whitening + clean.take(range(len(batch)), axis=0, mode="wrap")
            for batch in kernel.rows(misspellings)
        ]
        weights, bias = _fit_classifier(clean, [toxic, *augmented], config)

        model = ToxicityModel(kernel, whitening @ weights, bias)
        # Of the clean sentences, keep only the support vectors, which are all the next fit needs.
        word_scorer, clean = model.word_scores, clean[clean @ weights + bias > -1]
    return model


def _fit_classifier(
    clean: np.ndarray, toxic: list[np.ndarray], config: ToxicityTrainingConfig
) -> tuple[np.ndarray, float]:
    features = np.concatenate([clean, *toxic])
    return fit_svm(features, np.arange(len(features)) >= len(clean), config.cost)


def _calibrate_model(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    def compute_margins(texts: pa.StringArray) -> Columns:
        return [_aggregate_margins(texts, model.word_scores, model.bias)]

    margins = add_columns(
        sample, compute_margins, "evidence double", keep_source=False
    ).toArrow()
    slope, intercept = fit_sigmoid(
        margins["evidence"].to_numpy(), margins["toxic"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def _generate_misspellings(
    words: pa.StringArray, config: ToxicityTrainingConfig
) -> pa.StringArray:
    rng = Random(0)
    insertions = [
        (w, rng.randint(1, len(w))) for w in words.to_pylist() * config.misspellings
    ]
    return pa.array(
        [w[:i] + rng.choice(ascii_lowercase) + w[i:] for w, i in insertions], "string"
    )


def _top_sentence_features(
    sample: DataFrame,
    word_scorer: WordScorer,
    kernel: LandmarkKernel,
    whitening: np.ndarray,
) -> pa.Table:
    """Compute Nyström features for up to ``TOP_K_SENTENCES`` sentences per sampled document."""

    def extract_features(batch: pa.RecordBatch) -> Columns:
        sentences = _Sentences(get_texts(batch))
        indices, scores = sentences.worst(word_scorer)
        features = sentences.kernel_rows(kernel, indices) @ whitening
        vectors = to_list_array(
            features.ravel(), np.arange(len(indices) + 1) * len(whitening)
        )
        return [
            *batch.select(["document", "toxic"]).take(sentences.texts[indices]),
            scores,
            vectors,
        ]

    keyed_sample = sample.withColumn("document", xxhash64("doc_id", "text"))
    schema = "document long, toxic boolean, sum float, features array<float>"
    feature_table = map_chunks(keyed_sample, extract_features, schema).toArrow()
    return feature_table.sort_by([("document", "ascending"), ("sum", "descending")])
