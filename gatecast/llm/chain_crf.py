"""Batched forward-backward algorithm for linear-chain conditional random fields (CRFs)."""

from __future__ import annotations

import numpy as np

from gatecast.llm.arrays import lengths_to_offsets, offsets_to_parent_indices


class Lattice:
    """Label probabilities for a batch of concatenated sequences delimited by ``offsets``.

    ``scores`` has one row per position and one column per label; ``transitions[a, b]`` is added
    where label ``b`` follows ``a``. Positions are packed in time-major order, longest sequence
    first, so that one matrix product advances all active sequences.
    """

    def __init__(
        self, scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
    ):
        lengths = np.diff(offsets)
        sequence_ids = offsets_to_parent_indices(offsets)
        self._steps = np.arange(len(scores)) - offsets[sequence_ids]
        step_offsets = lengths_to_offsets(np.bincount(self._steps))
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self._places = step_offsets[self._steps] + length_ranks[sequence_ids]

        self._moves = np.exp(transitions - transitions.max())
        self._ones = np.ones_like(self._moves)
        weights = np.empty(scores.shape, self._moves.dtype)
        weights[self._places] = np.exp(scores)
        self._weights = weights
        self._forward = weights.copy()
        self._backward = weights.copy()

        # Both messages include their position's emission weight and are normalised to sum to one.
        boundaries = step_offsets.tolist()
        reverse_transitions = self._moves.T.copy()
        for prev_start, start, end in zip(boundaries, boundaries[1:], boundaries[2:]):
            active_messages = self._forward[prev_start : prev_start + end - start]
            self._pass_on(active_messages, self._moves, self._forward[start:end])
        boundaries.reverse()
        for end, start, prev_start in zip(boundaries, boundaries[1:], boundaries[2:]):
            active_messages = self._backward[prev_start : prev_start + end - start]
            self._pass_on(
                self._backward[start:end], reverse_transitions, active_messages
            )

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self._forward / self._weights * self._backward
        return (joint / joint.dot(self._ones)).take(self._places, axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label transition, summed over all sequences."""
        indices = np.flatnonzero(self._steps)
        alpha = self._forward[self._places[indices - 1]]
        beta = self._backward[self._places[indices]]
        totals = (alpha.dot(self._moves) * beta).dot(self._ones)
        return self._moves * alpha.T.dot(beta / totals)

    def _pass_on(
        self, source: np.ndarray, transitions: np.ndarray, target: np.ndarray
    ) -> None:
        target *= source.dot(transitions)
        target /= target.dot(self._ones)
