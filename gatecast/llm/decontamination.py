"""Benchmark contamination detection using sliding-window SimHash.

Windows of roughly the item length slide over each document with a stride of one word. Each window
is fingerprinted with a SimHash of its word bigrams, and a multi-index returns all item windows
within the Hamming radius. Candidates are then verified by exact weighted-shingle similarity. A
verbatim copy has distance 0 and is always found; case, punctuation and whitespace are ignored.

The index is sent to the executors, so the scan does not shuffle documents. Index size is bounded: a
benchmark that is too large for one index is searched in multiple passes.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    log1p,
    sort_array,
    struct,
)

from gatecast.llm.arrays import to_list_array, hash_strings, mix64
from gatecast.llm.batches import Columns, add_columns, map_chunks, row_key, get_texts
from gatecast.llm.hamming_windows import HammingIndex, SlidingSimHash
from gatecast.llm.ordering import with_offsets
from gatecast.llm.words import Words
from gatecast.operators.lookups import join_lookup
from gatecast.sources.scratch import materialize

_WINDOWS_PER_BATCH = 65_536


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds and index settings for leak detection.

    Similarity is the fraction of an item's shingle weight contained in a passage of similar length.
    A shingle's weight is the sum of its words' inverse item frequencies (IDF), which down-weights
    wording common to many items. Window sizes grow by a factor of ``size_step``, and each item is
    indexed by all its windows of the largest size that fits; a factor of 1 gives one size per
    length. Each index holds up to ``index_words`` words in total, plus at most one extra item.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    size_step: float = 1.25
    index_words: int = 100_000

    @property
    def min_words(self) -> int:
        return max(self.shingle_words, 2)

    def window_words(self, item_length: int) -> int:
        size = self.min_words
        while (next_size := max(size + 1, int(size * self.size_step))) <= item_length:
            size = next_size
        return size


def with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Add ``leaks``, with ``item_id, similarity, start, end`` for each benchmark item in the text.

    ``benchmark`` has the columns ``item_id`` and ``text``. An item that occurs several times in a
    text is reported once, with the code point offsets of its earliest best match. Items that are
    null or shorter than a shingle are not evidence of contamination and are ignored; duplicate
    items count once. ``leaks`` is empty if the text is null or empty, or the benchmark is empty.
    """
    leak = struct("item_id", "similarity", "start", "end")
    grouped_leaks = _find_leaks(documents, benchmark, config).groupBy("key")
    leaks_df = grouped_leaks.agg(sort_array(collect_set(leak)).alias("leaks"))
    empty_array = array().cast(leaks_df.schema["leaks"].dataType)
    joined_df = join_lookup(_with_row_key(documents.drop("leaks")), leaks_df, ["key"])
    return joined_df.select("document.*", coalesce("leaks", empty_array).alias("leaks"))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the rows in which ``with_leaks`` finds a leak, leaving the rest unchanged."""
    contaminated = materialize(
        _find_leaks(documents, benchmark, config).select("key").distinct()
    )
    return (
        _with_row_key(documents).join(contaminated, "key", "anti").select("document.*")
    )


def _with_row_key(documents: DataFrame) -> DataFrame:
    return documents.select(row_key().alias("key"), struct("*").alias("document"))


def _find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    texts = documents.select(row_key().alias("key"), "text")
    schema = texts.select("key").schema.add(
        "item_id", benchmark.schema["item_id"].dataType
    )
    schema = (
        schema.add("similarity", "double").add("start", "integer").add("end", "integer")
    )
    scan_results = [
        materialize(map_chunks(texts, index.scan, schema.toNullable()))
        for index in _build_indexes(benchmark, config)
    ]
    return reduce(DataFrame.union, scan_results)


def _build_indexes(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[_ItemIndex]:
    def tokenize(texts: pa.StringArray) -> Columns:
        words = Words.of(texts)
        return [to_list_array(words.vocabulary.take(words.ids), words.bounds)]

    texts = benchmark.select("item_id", "text")
    items = add_columns(texts, tokenize, "words array<string>", keep_source=False)
    items = items.withColumn("length", F.size("words")).filter(
        col("length") >= config.min_words
    )
    # Sort items by length so that each pass needs only a few window sizes.
    items, totals = with_offsets(
        items.distinct(),
        ["length", "item_id", "words"],
        {"offset": col("length"), "number": lit(1)},
    )
    items = materialize(
        items.withColumn("part", expr(f"offset div {config.index_words}"))
    )
    words_df = items.select("part", explode(array_distinct("words")).alias("word"))
    idf_weights = words_df.groupBy("word").agg(log1p(totals["number"] / count("*")))

    for shard in range(totals["offset"] // config.index_words + 1):
        shard_items = items.filter(col("part") == shard).select(
            "number", "item_id", "words"
        )
        shard_weights = idf_weights.join(
            words_df.filter(col("part") == shard), "word", "semi"
        )
        if (rows := sorted(shard_items.collect())) or not shard:
            yield _ItemIndex(
                [row[1:] for row in rows], dict(shard_weights.collect()), config
            )


class _ItemIndex:
    """A shard of benchmark items, with one Hamming index per window size."""

    def __init__(
        self,
        items: Sequence[tuple[Any, list[str]]],
        idf_weights: Mapping[str, float],
        config: LeakSearchConfig,
    ):
        self._items = items
        self._rarities = idf_weights
        self._search = config
        windows_by_size = defaultdict(list)
        for item_idx, (_, words) in enumerate(items):
            size = config.window_words(len(words))
            simhash = SlidingSimHash(
                _bigram_hashes(hash_strings(pa.array(words))), size
            )
            fingerprints, offsets = np.unique(
                simhash.windows(size - 1), return_index=True
            )
            windows_by_size[size].append(
                (fingerprints, np.full(len(fingerprints), item_idx), offsets)
            )
        self._by_size = {}
        for size, entries in windows_by_size.items():
            fingerprints, item_indices, offsets = map(np.concatenate, zip(*entries))
            self._by_size[size] = (
                HammingIndex(fingerprints, config.radius),
                item_indices,
                offsets,
            )

    def scan(self, chunk: pa.RecordBatch) -> Columns:
        """Return one row per matching (document, benchmark item) pair."""
        words = Words.of(get_texts(chunk))
        best_matches: dict[tuple[int, int], tuple[float, int, int]] = {}
        for doc_idx, item_idx, start in self._candidates(words).tolist():
            best_similarity = best_matches.get((doc_idx, item_idx), (0.0,))[0]
            if best_similarity < 1:
                match = self._verify(words, doc_idx, item_idx, start)
                if (
                    match[0] > best_similarity
                    and match[0] >= self._search.min_similarity
                ):
                    best_matches[doc_idx, item_idx] = match

        similarities, first, last = (
            np.array(list(best_matches.values())).reshape(-1, 3).T
        )
        keys = chunk["key"].take(
            pa.array([doc_idx for doc_idx, _ in best_matches], pa.int64())
        )
        item_ids = [self._items[item_idx][0] for _, item_idx in best_matches]
        return [
            keys,
            item_ids,
            similarities,
            *words.extent(first.astype(int), last.astype(int)),
        ]

    def _candidates(self, words: Words) -> np.ndarray:
        """Return sorted rows of (document index, item index, implied start word of the item)."""
        candidates = [np.empty((0, 3), np.int64)]
        for size, first, last, fingerprints in self._windows(words):
            index, item_indices, offsets = self._by_size[size]
            window_idx, match_idx = index.within_radius(fingerprints).T
            doc_indices = np.searchsorted(words.bounds, first[window_idx], "right") - 1
            rows = np.stack(
                [
                    doc_indices,
                    item_indices[match_idx],
                    first[window_idx] - offsets[match_idx],
                ],
                axis=1,
            )
            candidates.append(rows[last[window_idx] < words.bounds[doc_indices + 1]])
        return np.unique(np.concatenate(candidates), axis=0)

    def _windows(
        self, words: Words
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield window batches over all texts as (size, first words, last words, fingerprints)."""
        hashes = _bigram_hashes(hash_strings(words.lowered))
        max_size = max(self._by_size, default=0)
        starts = words.bounds[:-1]
        lengths = np.diff(words.bounds)
        for offset in range(0, len(hashes), _WINDOWS_PER_BATCH):
            simhash = SlidingSimHash(
                hashes[offset : offset + _WINDOWS_PER_BATCH + max_size], max_size
            )
            positions = np.arange(offset, offset + _WINDOWS_PER_BATCH + max_size)
            in_batch = (
                (starts >= offset)
                & (starts < offset + _WINDOWS_PER_BATCH)
                & (lengths > 1)
            )
            for size in self._by_size:
                yield size, positions, positions[size - 1 :], simhash.windows(size - 1)[
                    :_WINDOWS_PER_BATCH
                ]
                # A text slightly shorter than the window may still contain most of an item.
                is_short = (
                    in_batch
                    & (lengths < size)
                    & (lengths >= size * self._search.min_similarity)
                )
                if is_short.any():
                    first = starts[is_short]
                    last = starts[is_short] + lengths[is_short] - 1
                    yield size, first, last, simhash.between(
                        first - offset, last - offset
                    )

    def _verify(
        self, words: Words, doc_idx: int, item_idx: int, start: int
    ) -> tuple[float, int, int]:
        """Return the passage's similarity to the item and its first and last matching word index."""
        item_words = self._items[item_idx][1]
        size = self._search.shingle_words
        # Extend the passage on both sides to allow for inserted words.
        margin = math.ceil(len(item_words) * (1 - self._search.min_similarity))
        low = max(start - margin, words.bounds[doc_idx])
        high = min(start + len(item_words) + margin, words.bounds[doc_idx + 1])
        passage_shingles = _shingles(words.lowered[low:high].to_pylist(), size)

        item_counts = Counter(_shingles(item_words, size))
        match_positions = [
            i for i, shingle in enumerate(passage_shingles) if shingle in item_counts
        ]
        if not match_positions:
            return 0.0, low, low
        similarity = self._weight(
            item_counts & Counter(passage_shingles)
        ) / self._weight(item_counts)
        return (
            similarity,
            low + match_positions[0],
            low + match_positions[-1] + size - 1,
        )

    def _weight(self, shingles: Counter[tuple[str, ...]]) -> float:
        return sum(
            n * sum(map(self._rarities.get, shingle)) for shingle, n in shingles.items()
        )


def _bigram_hashes(word_hashes: np.ndarray) -> np.ndarray:
    return mix64(3 * word_hashes[:-1] + word_hashes[1:])


def _shingles(words: Sequence[str], size: int) -> list[tuple[str, ...]]:
    return list(zip(*(words[offset:] for offset in range(size))))
