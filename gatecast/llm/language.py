"""Word- and document-level language identification with a linear-chain CRF.

Each word is scored from its affixes, character n-grams and frequency in each language's lexicon.
Learned transition weights encourage adjacent words to share a label, and forward-backward computes
per-word language probabilities, so code-switching can be detected anywhere in a text.

Training documents have a single label. To learn code-switching, short passages are concatenated
into synthetic sequences in which each word keeps the label of its source document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from gatecast.llm.arrays import to_list_array, mix64, offsets_to_parent_indices
from gatecast.llm.batches import Columns, add_columns, map_chunks, get_texts
from gatecast.llm.chain_crf import Lattice
from gatecast.llm.spans import SPANS_TYPE
from gatecast.llm.words import LETTERS, Words, to_padded_code_points
from gatecast.operators.ranking import top_rows

UNDETERMINED = "und"

_GRAM_SIZES = (1, 2, 3)
_AFFIX_SIZES = (1, 2, 3, 4)
_LEXICON_BANDS = 8
# Clip scores so that no single word can rule out a language. This also prevents float32 underflow.
_MAX_SCORE_GAP = 25.0
_PASSAGE_PATTERN = r"(?:\S{1,40}\s{0,4}){1,12}"
_PASSAGES_PER_SEQUENCE = 4
_PASSAGES_PER_STEP = 128


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training hyperparameters for the language identification model.

    The lexicon holds the ``lexicon_size`` most frequent words across all labelled documents.
    Weights are trained on a bounded sample: for each of at most ``max_languages`` languages, up to
    ``passages`` twelve-word passages sampled from about ``documents`` distinct full texts.
    """

    lexicon_size: int = 30_000
    min_word_count: int = 3
    documents: int = 500
    passages: int = 1000
    max_languages: int = 250
    feature_bits: int = 17
    epochs: int = 6
    learning_rate: float = 0.1
    seed: int = 0


class LanguageModel:
    """CRF with hashed feature, lexicon and transition weights, one column per language."""

    def __init__(self, languages: Sequence[str], lexicon: pa.Table, feature_bits: int):
        self.languages = list(languages)
        num_languages = len(languages)
        self._hashed = 2**feature_bits
        self.weights = np.zeros(
            (self._hashed + num_languages * _LEXICON_BANDS, num_languages), np.float32
        )
        self.transitions = np.zeros((num_languages, num_languages), np.float32)

        words = lexicon["word"].combine_chunks().dictionary_encode()
        self._lexicon = words.dictionary
        # Band 0 means absent from that language's lexicon. The last row is for out-of-vocabulary words.
        self._bands = np.zeros((len(self._lexicon) + 1, num_languages), np.int8)
        log_ranks = np.log(np.arange(len(lexicon)) + 1) / np.log(len(lexicon) + 1)
        bands = 1 + log_ranks * (_LEXICON_BANDS - 1)
        self._bands[words.indices.to_numpy(), lexicon["language"].to_numpy()] = bands

    def features(self, vocabulary: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return sparse features as parallel arrays of word indices and ``weights`` row indices."""
        code_points, offsets = to_padded_code_points(vocabulary)
        parent_ids = offsets_to_parent_indices(offsets)
        hashed_features = []
        ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
        for size in range(1, max(*_GRAM_SIZES, *_AFFIX_SIZES) + 1):
            ngram_hashes = mix64(ngram_hashes[:-1] + code_points[size - 1 :])
            if size in _GRAM_SIZES:
                in_word = parent_ids[: len(ngram_hashes)] == parent_ids[size - 1 :]
                hashed_features.append(
                    (parent_ids[: len(ngram_hashes)][in_word], ngram_hashes[in_word])
                )
            if size in _AFFIX_SIZES:
                word_ids = np.flatnonzero(np.diff(offsets) - 2 >= size)
                # Use different hash bits to distinguish prefixes, suffixes and n-grams.
                hashed_features.append(
                    (word_ids, ngram_hashes[offsets[word_ids] + 1] >> 20)
                )
                hashed_features.append(
                    (word_ids, ngram_hashes[offsets[word_ids + 1] - 1 - size] >> 40)
                )
        pairs = [
            (ids, hashes.view(np.int64) & (self._hashed - 1))
            for ids, hashes in hashed_features
        ]

        bands = self._bands[
            pc.index_in(vocabulary, self._lexicon).fill_null(-1).to_numpy()
        ]
        word_ids, lang_ids = np.nonzero(bands)
        pairs.append(
            (
                word_ids,
                self._hashed + lang_ids * _LEXICON_BANDS + bands[word_ids, lang_ids],
            )
        )
        word_ids, feature_ids = zip(*pairs)
        return np.concatenate(word_ids), np.concatenate(feature_ids)

    def word_scores(self, word_ids: np.ndarray, feature_ids: np.ndarray) -> np.ndarray:
        """Compute per-language emission scores from ``features``, relative to each word's maximum."""
        scores = np.stack(
            [
                np.bincount(word_ids, column.take(feature_ids))
                for column in self.weights.T
            ]
        )
        relative_scores = np.maximum(scores - scores.max(axis=0), -_MAX_SCORE_GAP)
        return np.array(relative_scores.T, np.float32, order="C")

    def label(self, texts: pa.StringArray) -> Columns:
        label_names = pa.array([*self.languages, UNDETERMINED])
        words = Words.of(texts, LETTERS)
        if not len(words) or not self.languages:
            return [[UNDETERMINED] * len(texts), [0.0] * len(texts), [[]] * len(texts)]
        scores = self.word_scores(*self.features(words.vocabulary)).take(
            words.ids, axis=0
        )
        marginals = Lattice(scores, words.bounds, self.transitions).marginals()

        word_counts = np.diff(words.bounds)
        fractions = np.zeros((len(texts), len(self.languages)))
        sums = np.add.reduceat(
            marginals, words.bounds[:-1][word_counts > 0], dtype=np.float64
        )
        fractions[word_counts > 0] = sums / sums.sum(axis=1, keepdims=True)
        fractions *= np.asarray(pc.match_substring_regex(texts, r"\p{L}"))[:, None]
        predicted = np.where(
            fractions.any(axis=1), fractions.argmax(axis=1), len(self.languages)
        )
        return [
            label_names.take(predicted),
            fractions.max(axis=1),
            _labels_to_spans(words, marginals.argmax(1), label_names),
        ]


def train_language_model(
    labelled_df: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with no label or no letters."""
    labelled_df = labelled_df.select("text", col("lang").cast("string")).dropna(
        subset=["lang"]
    )
    labelled_df = labelled_df.filter(col("text").cast("string").rlike(r"\p{L}"))
    distinct_count = approx_count_distinct("text").alias("texts")
    stats_df = labelled_df.groupBy("lang").agg(count("*").alias("rows"), distinct_count)
    stats = sorted(stats_df.take(config.max_languages + 1))
    if len(stats) > config.max_languages:
        raise ValueError(
            f"There are more than max_languages={config.max_languages} labels."
        )

    languages = [row["lang"] for row in stats]
    lang_id = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    indexed_df = labelled_df.select("text", lang_id.cast("int").alias("language"))

    def get_language_stat(name: str) -> Column:
        return get(lit([row[name] for row in stats]).cast("array<long>"), "language")

    lexicon = _lexicon(indexed_df, get_language_stat("rows"), config).toArrow()
    model = LanguageModel(languages, lexicon, config.feature_bits)
    _fit(
        model,
        _sample_passages(indexed_df, get_language_stat("texts"), config).toArrow(),
        config,
    )
    return model


def with_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, predicted from the text alone.

    ``score`` is the expected fraction of words in the most likely language, with ties broken
    alphabetically. ``spans`` are contiguous runs of words in one language, stored in ``kind``.
    Texts that are null or have no letters are labelled ``und`` with score 0, as are all texts if
    the training set was empty.
    """
    added_schema = f"lang_pred string, score double, spans {SPANS_TYPE}"
    return add_columns(documents, model.label, added_schema)


def _lexicon(
    labelled_df: DataFrame, doc_count: Column, config: LanguageTrainingConfig
) -> DataFrame:
    """Return the top ``word``, ``language`` pairs by descending count per document in that language."""

    def count_words(chunk: pa.RecordBatch) -> Columns:
        words = Words.of(get_texts(chunk), LETTERS)
        lang_ids = np.repeat(chunk["language"].to_numpy(), np.diff(words.bounds))
        keys, counts = np.unique(
            lang_ids.astype(np.int64) << 32 | words.ids, return_counts=True
        )
        return [words.vocabulary.take(keys & 0xFFFFFFFF), keys >> 32, counts]

    chunk_counts_df = map_chunks(
        labelled_df, count_words, "word string, language int, uses long"
    )
    totals_df = chunk_counts_df.groupBy("word", "language").agg(
        F.sum("uses").alias("uses")
    )
    frequent_df = totals_df.filter(col("uses") >= config.min_word_count)
    rates_df = frequent_df.withColumn("rate", col("uses") / doc_count)
    return rates_df.orderBy(desc("rate"), "word", "language").limit(config.lexicon_size)


def _sample_passages(
    labelled_df: DataFrame, distinct_count: Column, config: LanguageTrainingConfig
) -> DataFrame:
    """Sample passages per language. Duplicate texts share a hash, so the rate uses ``distinct_count``."""
    sampled_df = labelled_df.filter(
        pmod(xxhash64("text"), distinct_count) < config.documents
    ).distinct()
    passage = explode(regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0)).alias(
        "text"
    )
    passages_df = sampled_df.select("language", passage).distinct()
    return top_rows(
        passages_df, [xxhash64("text")], config.passages, "draw", ["language"]
    )


class _TrainingBatch:
    """A mini-batch of concatenated passages with a ground-truth language for each word."""

    def __init__(self, model: LanguageModel, passages: pa.Table):
        words = Words.of(passages["text"].combine_chunks(), LETTERS)
        self.ids = words.ids
        self.bounds = np.append(words.bounds[:-1:_PASSAGES_PER_SEQUENCE], len(words))
        self.words, self.rows = model.features(words.vocabulary)
        self.used_rows, self.row_numbers = np.unique(self.rows, return_inverse=True)

        labels = np.repeat(passages["language"].to_numpy(), np.diff(words.bounds))
        self.truth = np.eye(len(model.languages), dtype=np.float32)[labels]
        non_start_idx = np.setdiff1d(np.arange(len(words)), self.bounds)
        self.true_transitions = (
            self.truth[non_start_idx - 1].T @ self.truth[non_start_idx]
        )

    def gradients(self, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
        """Return log-likelihood gradients for the weights in ``used_rows`` and the transitions."""
        scores = model.word_scores(self.words, self.rows)[self.ids]
        lattice = Lattice(scores, self.bounds, model.transitions)
        word_grads = (
            np.bincount(self.ids, errors)
            for errors in (self.truth - lattice.marginals()).T
        )
        weight_grads = [
            np.bincount(self.row_numbers, errors[self.words]) for errors in word_grads
        ]
        return (
            np.stack(weight_grads, axis=1),
            self.true_transitions - lattice.expected_transitions(),
        )


def _fit(
    model: LanguageModel, passages: pa.Table, config: LanguageTrainingConfig
) -> None:
    """Maximise the conditional likelihood with AdaGrad."""
    rng = np.random.default_rng(config.seed)
    passages = passages.sort_by([("language", "ascending"), ("draw", "ascending")])
    weight_sum_sq = np.full_like(model.weights, 1e-2)
    transition_sum_sq = np.full_like(model.transitions, 1e-2)
    for _ in range(config.epochs):
        order = rng.permutation(len(passages))
        for start in range(0, len(order), _PASSAGES_PER_STEP):
            batch = _TrainingBatch(
                model, passages.take(order[start : start + _PASSAGES_PER_STEP])
            )
            if not len(batch.ids):
                continue
            weight_grads, transition_grads = batch.gradients(model)
            feature_ids = batch.used_rows
            lr = config.learning_rate
            weight_sum_sq[feature_ids] += weight_grads**2
            model.weights[feature_ids] += (
                lr * weight_grads / np.sqrt(weight_sum_sq[feature_ids])
            )
            # Each word has dozens of features but one transition, so transitions need a higher learning rate.
            transition_sum_sq += transition_grads**2
            model.transitions += 3 * lr * transition_grads / np.sqrt(transition_sum_sq)


def _labels_to_spans(
    words: Words, labels: np.ndarray, label_names: pa.Array
) -> pa.ListArray:
    boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, words.bounds)
    first, last = boundaries[:-1], boundaries[1:] - 1
    fields = [
        label_names.take(labels[first]),
        *words.extent(first, last).astype(np.int32),
    ]
    spans = pa.StructArray.from_arrays(fields, ["kind", "start", "end"])
    return to_list_array(spans, np.searchsorted(boundaries, words.bounds))
