"""A subsequence string kernel over landmark words, and an SVM trained on its features."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gatecast.llm.arrays import (
    HashTable,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
)
from gatecast.llm.batches import split_by_weight
from gatecast.llm.words import to_padded_code_points

# Each sort key packs the word index, the subsequence hash and the number of skipped characters.
_WORD_SHIFT, _GAP_BITS = 52, 4
_HASH_MASK = 2 ** (_WORD_SHIFT - _GAP_BITS) - 1
_CHARACTERS_PER_BATCH = 8000


class LandmarkKernel:
    """The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and landmarks.

    Words are similar if they share three-character subsequences, including word boundaries. An
    occurrence may skip up to ``max_gap`` characters, each multiplying its weight by ``decay``, so
    ``stuupid`` stays close to ``stupid``. The kernel is normalized and raised to ``degree`` to
    suppress the weak background similarity between all words of a language.
    """

    def __init__(
        self, landmarks: Sequence[str], decay: float, max_gap: int, degree: int
    ):
        self.landmarks = list(landmarks)
        self._gap_weights = decay ** np.arange(max_gap + 1)
        self._degree = degree
        landmark_indices, hashes, weights = self._subsequences(
            pa.array(self.landmarks, pa.string())
        )
        order = np.argsort(hashes, kind="stable")
        unique_hashes, starts, counts = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        self._numbers = HashTable(
            unique_hashes, np.arange(len(unique_hashes)), missing=-1
        )
        self._starts, self._counts = starts, counts
        self._owners = landmark_indices[order]
        self._weights = weights[order]

    def rows(self, words: pa.StringArray) -> Iterator[np.ndarray]:
        """Yield the kernel matrix in batches, with one row per word and one column per landmark."""
        num_landmarks = len(self.landmarks)
        for start, end in split_by_weight(
            pc.utf8_length(words).to_numpy() + 2, _CHARACTERS_PER_BATCH
        ):
            word_indices, hashes, weights = self._subsequences(words[start:end])
            subsequence_ids = self._numbers[hashes]
            matches = np.flatnonzero(subsequence_ids >= 0)
            counts = self._counts[subsequence_ids[matches]]
            entries = concat_ranges(self._starts[subsequence_ids[matches]], counts)
            flat_indices = np.repeat(
                word_indices[matches] * num_landmarks, counts
            ) + self._owners.take(entries)
            products = np.repeat(weights[matches], counts) * self._weights.take(entries)
            cosines = np.bincount(
                flat_indices, products, (end - start) * num_landmarks
            ).astype(np.float32)
            kernel_values = cosines.copy()
            for _ in range(self._degree - 1):
                kernel_values *= cosines
            yield kernel_values.reshape(end - start, num_landmarks)

    def whitening(self) -> np.ndarray:
        """Return the matrix that projects kernel rows to Nystroem features.

        Inner products of these features approximate the kernel.
        """
        gram = np.concatenate([*self.rows(pa.array(self.landmarks))], dtype=np.float64)
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        return (eigenvectors / np.sqrt(np.maximum(eigenvalues, 1e-4))).astype(
            np.float32
        )

    def _subsequences(
        self, words: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct subsequence's word index, hash and weight, normalized per word."""
        if len(words) > 2 ** (64 - _WORD_SHIFT):
            raise ValueError(
                f"There can be at most {2 ** (64 - _WORD_SHIFT)} landmarks."
            )
        code_points, offsets = to_padded_code_points(words)
        word_indices = (
            offsets_to_parent_indices(offsets).astype(np.uint64) << _WORD_SHIFT
        )
        first, second, third = (
            (mix64(3 * code_points + i) & _HASH_MASK) << _GAP_BITS for i in range(3)
        )
        first |= word_indices
        keys = []
        for middle, last in combinations(range(1, len(self._gap_weights) + 2), 2):
            candidates = (
                first[:-last]
                ^ second[middle : middle - last]
                ^ third[last:]
                ^ (last - 2)
            )
            keys.append(candidates[word_indices[:-last] == word_indices[last:]])
        keys = np.sort(np.concatenate(keys))

        occurrence_weights = self._gap_weights.take(
            keys.view(np.int64) & (2**_GAP_BITS - 1)
        )
        keys = (keys >> _GAP_BITS).view(np.int64)
        is_new_key = np.diff(keys, prepend=-1) != 0
        weights = np.bincount(np.cumsum(is_new_key) - 1, occurrence_weights)
        keys = keys[is_new_key]
        word_indices = keys >> (_WORD_SHIFT - _GAP_BITS)
        return (
            word_indices,
            keys & _HASH_MASK,
            weights / np.sqrt(np.bincount(word_indices, weights**2))[word_indices],
        )


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimize ``|w|^2 / 2 + cost * sum(max(0, 1 - y * f(x))^2)``.

    Uses Newton's method in the primal (Chapelle, 2007): solve least squares on the support vectors,
    step towards that solution, and repeat until convergence.
    """
    signed_labels = np.where(labels, 1, -1).astype(np.float32)
    ridge = np.diag([1.0] * features.shape[1] + [1e-6]) / (2 * cost)

    def slack(params: np.ndarray) -> np.ndarray:
        return np.maximum(1 - signed_labels * (features @ params[:-1] + params[-1]), 0)

    def loss(params: np.ndarray) -> float:
        return np.square(params[:-1]).sum() / 2 + cost * np.square(slack(params)).sum()

    params = np.zeros(len(ridge), np.float32)
    for _ in range(50):
        support_indices = np.flatnonzero(slack(params))
        normal_matrix = ridge.copy()
        rhs = np.zeros(len(ridge))
        for batch_indices in np.array_split(
            support_indices, len(support_indices) // 2048 + 1
        ):
            design_matrix = np.column_stack(
                [features[batch_indices], np.ones(len(batch_indices))]
            )
            normal_matrix += design_matrix.T @ design_matrix
            rhs += signed_labels[batch_indices] @ design_matrix
        step = np.linalg.solve(normal_matrix, rhs).astype(np.float32) - params
        best_params = min(
            (params + step / 2**halvings for halvings in range(6)), key=loss
        )
        if loss(best_params) >= loss(params) * (1 - 1e-5):
            break
        params = best_params
    return params[:-1], float(params[-1])


def fit_sigmoid(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map scores to probabilities (Platt, 1999)."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs, params = np.column_stack([scores, np.ones(len(scores))]), np.zeros(2)

    def loss(params: np.ndarray) -> float:
        return (np.logaddexp(0, inputs @ params) - targets * (inputs @ params)).sum()

    for _ in range(30):
        probabilities = sigmoid(inputs @ params)
        hessian = (
            inputs.T * (probabilities * (1 - probabilities))
        ) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, (targets - probabilities) @ inputs)
        params = min((params + step / 2**halvings for halvings in range(8)), key=loss)
    return float(params[0]), float(params[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
