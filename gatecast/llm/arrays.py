"""Vectorized NumPy and Arrow utilities for ragged arrays, hashing and caching."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from uuid import UUID, uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each worker holds one cache at a time and resets it once its entries exceed this size.
MEMO_BYTES = 40 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def unpack_arrow_array(
    values: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, ...]:
    """Return flat values and row offsets of a list, string or binary array; nulls become empty."""
    if pa.types.is_list(values.type):
        lengths = pc.list_value_length(values).fill_null(0).to_numpy()
        return values.flatten().to_numpy().astype(
            dtype, copy=False
        ), lengths_to_offsets(lengths)
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    flat_values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat_values, (offsets - offsets[0]).astype(np.int64) // flat_values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the raw bytes of each numeric list into one binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values using SplitMix64."""
    values = values.astype(np.uint64) + _GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing the hashes of its 8-byte chunks."""
    data, offsets = unpack_arrow_array(strings)
    chunk_counts = (np.diff(offsets) + 7) >> 3
    chunk_offsets = lengths_to_offsets(chunk_counts)
    starts = 8 * np.arange(chunk_offsets[-1]) + np.repeat(
        offsets[:-1] - 8 * chunk_offsets[:-1], chunk_counts
    )
    remaining = (np.repeat(offsets[1:], chunk_counts) - starts).view(np.uint64)
    sliding_windows = np.ndarray(
        len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
    )
    # The shift drops the bytes that belong to the next string.
    chunks = sliding_windows[starts] << (64 - 8 * np.minimum(remaining, 8))
    prefix_sums = np.cumulative_sum(
        mix64(chunks + remaining * _GOLDEN_GAMMA), include_initial=True
    )
    return np.diff(prefix_sums[chunk_offsets])


class HashTable:
    """Open-addressing hash table with linear probing. Keys must be unique and non-negative."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        self._bits = max(8 * len(keys), 2).bit_length()
        self._keys = np.full(2**self._bits, -1, np.int64)
        self._values = np.full(2**self._bits, missing, values.dtype)
        slots = self._home(keys)
        while len(keys):
            is_empty = self._keys[slots] == -1
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._next(slots[~inserted])

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._home(keys)
        collisions = np.flatnonzero(self._taken_by_other(slots, keys))
        while len(collisions):
            slots[collisions] = self._next(slots[collisions])
            collisions = collisions[
                self._taken_by_other(slots[collisions], keys[collisions])
            ]
        return self._values[slots]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _GOLDEN_GAMMA) >> (64 - self._bits)).view(
            np.int64
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)

    def _taken_by_other(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        stored_keys = self._keys[slots]
        return (stored_keys != keys) & (stored_keys != -1)


class WorkerCache:
    """Caches the result of ``compute`` for each string across tasks on the same worker."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array | np.ndarray]):
        self._compute, self._name = compute, uuid4()

    def __call__(self, unique_keys: pa.StringArray) -> pa.Array:
        store = _get_cache_store(self._name)
        if (
            store.entries is None
            or store.entries.nbytes > MEMO_BYTES
            or not len(store.entries)
        ):
            store.places[:], store.entries = 0, self._entries(unique_keys[:1])
        slots = (hash_strings(unique_keys) % len(store.places)).view(np.int64)
        indices = store.places.take(slots)
        misses = np.flatnonzero(
            pc.not_equal(store.entries["key"].take(indices), unique_keys)
        )
        indices[misses] = store.places[slots[misses]] = len(store.entries) + np.arange(
            len(misses)
        )
        store.entries = pa.concat_batches(
            [store.entries, self._entries(unique_keys.take(misses))]
        )
        return store.entries["value"].take(indices)

    def _entries(self, keys: pa.Array) -> pa.RecordBatch:
        return pa.record_batch({"key": keys, "value": self._compute(keys)})


class _CacheStore:
    """Cached key-value entries, plus the index of the most recent entry for each hash slot."""

    def __init__(self) -> None:
        self.entries: pa.RecordBatch | None = None
        self.places = np.zeros(MEMO_BYTES // 8, np.int32)


@lru_cache(maxsize=1)
def _get_cache_store(memo: UUID) -> _CacheStore:
    return _CacheStore()


def expand(
    pieces: pa.ListArray, encode: Callable[[pa.Array], pa.Array]
) -> tuple[np.ndarray, ...]:
    """Expand each piece into its list of ids, encoding each distinct piece only once.

    Returns the flattened ids and their offsets for each row of ``pieces``.
    """
    dict_array = pieces.flatten().dictionary_encode()
    ids, piece_offsets = unpack_arrow_array(
        encode(dict_array.dictionary).take(dict_array.indices), np.int32
    )
    return (
        ids,
        piece_offsets[lengths_to_offsets(pc.list_value_length(pieces).to_numpy())],
    )
