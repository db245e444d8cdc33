"""Sliding-window SimHash fingerprints and Hamming radius search."""

from __future__ import annotations

import numpy as np

from gatecast.llm.arrays import lengths_to_offsets, concat_ranges

_BLOCKS, _BLOCK_VALUES = 4, 2**16
_GROUPS = 4
# Sized so that the bit counts for one chunk fit in the CPU cache.
_WINDOWS_PER_CHUNK = 2048


class SlidingSimHash:
    """SimHash fingerprints for windows of up to ``max_size`` 64-bit feature hashes.

    Per-bit prefix sums are computed once, so a window's bit counts are the difference of two sums.
    Several counters are packed into each machine word. They overflow into each other, but the
    overflow cancels out in the subtraction.
    """

    def __init__(self, hashes: np.ndarray, max_size: int):
        self._counter = np.min_scalar_type(max_size)
        self._sums = np.zeros((len(hashes) + 1, 64), self._counter).view(np.uint64)
        for chunk in _chunk_slices(len(hashes)):
            bits = np.unpackbits(hashes[chunk].view(np.uint8)).reshape(-1, 64)
            bit_counts = bits.astype(self._counter, copy=False).view(np.uint64)
            bit_counts[0] += self._sums[chunk.start]
            np.cumsum(bit_counts, axis=0, out=self._sums[1:][chunk])

    def windows(self, size: int) -> np.ndarray:
        """Return one fingerprint per window of ``size`` consecutive features."""
        end_sums = self._sums[size:]
        start_sums = self._sums[:-size]
        fingerprints = np.empty(len(end_sums), np.uint64)
        for chunk in _chunk_slices(len(fingerprints)):
            fingerprints[chunk] = self._majority(
                end_sums[chunk] - start_sums[chunk], size // 2
            )
        return fingerprints

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._majority(
            self._sums[ends] - self._sums[starts], (ends - starts)[:, None] // 2
        )

    def _majority(
        self, bit_counts: np.ndarray, threshold: int | np.ndarray
    ) -> np.ndarray:
        return np.packbits(bit_counts.view(self._counter) > threshold).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four 16-bit blocks.

    Fingerprints within ``radius`` bits differ by at most ``radius // 4`` in at least one block.
    Each is indexed under every block value within that distance, so four lookups find all matches.

    Most probes are pruned before the lookups. For each of four groups of fingerprints, a table
    stores the minimum distance to every block value; summing over the blocks gives a lower bound.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self._tables = []
        self._least = [_min_distances(b) for b in _split_into_blocks(fingerprints)]
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            postings = np.argsort(keys, kind="stable") // len(flip_masks)
            self._tables.append(
                (lengths_to_offsets(sizes).astype(np.int32), postings.astype(np.int32))
            )

    def within_radius(self, probes: np.ndarray) -> np.ndarray:
        """Return matching (probe index, fingerprint index) rows. A pair may appear once per block."""
        lower_bounds = np.zeros(len(probes), np.uint32)
        for min_distances, block in zip(self._least, _split_into_blocks(probes)):
            lower_bounds += min_distances.take(block, mode="wrap")
        candidates = np.flatnonzero(
            (lower_bounds.view(np.uint8) <= self._radius).view(np.uint32) != 0
        )
        pairs = []
        for block, (offsets, postings) in zip(
            _split_into_blocks(probes[candidates]), self._tables
        ):
            starts = offsets.take(block)
            counts = offsets[1:].take(block) - offsets.take(block)
            probe_idx = np.repeat(candidates, counts)
            stored_idx = postings.take(concat_ranges(starts, counts))
            distances = np.bitwise_count(
                probes.take(probe_idx) ^ self._fingerprints.take(stored_idx)
            )
            matches = np.flatnonzero(distances <= self._radius)
            pairs.append((probe_idx[matches], stored_idx[matches]))
        return np.concatenate(pairs, axis=1).T


def _chunk_slices(count: int) -> list[slice]:
    return [
        slice(start, start + _WINDOWS_PER_CHUNK)
        for start in range(0, count, _WINDOWS_PER_CHUNK)
    ]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T


def _min_distances(block: np.ndarray) -> np.ndarray:
    """Return each block value's minimum Hamming distance to each group, one byte per group."""
    distances = np.full((_BLOCK_VALUES, _GROUPS), 16, np.uint8)
    distances[block, np.arange(len(block)) * _GROUPS // max(len(block), 1)] = 0
    for bit in range(16):
        neighbour_pairs = distances.reshape(-1, 2, _GROUPS << bit)
        np.minimum(neighbour_pairs, neighbour_pairs[:, ::-1] + 1, out=neighbour_pairs)
    return distances.view(np.uint32).ravel()
