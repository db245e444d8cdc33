"""Probabilistic automata learned from example strings by state merging.

Implements ALERGIA (Carrasco and Oncina, 1994). The examples are stored in a frequency prefix tree.
Starting from the root, each candidate (blue) state is merged into a confirmed (red) state if a
Hoeffding test cannot distinguish their suffix distributions, and is promoted to red otherwise.
"""

from __future__ import annotations

import math
from collections import Counter, deque
from collections.abc import Mapping
from dataclasses import dataclass, field

_END_SYMBOL = ""


@dataclass(frozen=True)
class Automaton:
    """Probabilistic automaton whose states map each symbol to (log2 probability, next state)."""

    states: list[dict[str, tuple[float, int]]]

    @classmethod
    def infer(
        cls, examples: Mapping[str, int], significance: float = 0.05
    ) -> Automaton:
        """Learn an automaton from string counts. A smaller ``significance`` merges more states."""
        hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
        red_states = {_build_prefix_tree(examples): 0}
        while frontier := [
            (parent, symbol, state)
            for parent in red_states
            for symbol, state in parent.following.items()
            if state not in red_states
        ]:
            parent, symbol, state = max(frontier, key=lambda edge: edge[2].visits)
            scores = {
                red_state: _compatibility_score(red_state, state, hoeffding_factor)
                for red_state in red_states
            }
            best_match = max(scores, key=scores.get)
            if scores[best_match] > 0:
                parent.following[symbol] = best_match
                _merge_states(best_match, state)
            else:
                red_states[state] = len(red_states)
        return cls([state.exits(red_states) for state in red_states])

    def log_probability(self, string: str) -> float:
        """Return the string's log2 probability, or ``-inf`` if the automaton cannot generate it."""
        total, state = 0.0, 0
        for symbol in (*string, _END_SYMBOL):
            if symbol not in self.states[state]:
                return -math.inf
            log_prob, state = self.states[state][symbol]
            total += log_prob
        return total


@dataclass(eq=False)
class _State:
    visits: int = 0
    counts: Counter[str] = field(default_factory=Counter)
    following: dict[str, _State] = field(default_factory=dict)

    def share(self, symbol: str) -> float:
        return self.counts[symbol] / self.visits

    def exits(self, state_ids: Mapping[_State, int]) -> dict[str, tuple[float, int]]:
        return {
            symbol: (
                math.log2(self.share(symbol)),
                state_ids[self.following.get(symbol, self)],
            )
            for symbol in self.counts
        }


def _build_prefix_tree(examples: Mapping[str, int]) -> _State:
    root = _State()
    for string, count in sorted(examples.items()):
        state = root
        for symbol in (*string, _END_SYMBOL):
            state.visits += count
            state.counts[symbol] += count
            if symbol != _END_SYMBOL:
                state = state.following.setdefault(symbol, _State())
    return root


def _compatibility_score(
    red_state: _State, blue_state: _State, hoeffding_factor: float
) -> float:
    """Return the expected number of blue subtree transitions that ``red_state`` predicts.

    Incompatible states score 0. The Hoeffding test always passes on small samples, but the score
    still identifies the best merge. States with no outgoing symbol in common are never merged.
    """
    if red_state.counts.keys().isdisjoint(blue_state.counts):
        return 0.0
    score = 0.0
    queue = deque([(red_state, blue_state)])
    while queue:
        target, source = queue.popleft()
        bound = hoeffding_factor * (target.visits**-0.5 + source.visits**-0.5)
        if bound < 1 and any(
            abs(target.share(symbol) - source.share(symbol)) > bound
            for symbol in target.counts.keys() | source.counts
        ):
            return 0.0
        for symbol, count in source.counts.items():
            score += count * target.share(symbol)
            if symbol in target.following:
                queue.append((target.following[symbol], source.following[symbol]))
    return score


def _merge_states(red_state: _State, blue_state: _State) -> None:
    stack = [(red_state, blue_state)]
    while stack:
        target, source = stack.pop()
        target.visits += source.visits
        target.counts.update(source.counts)
        for symbol, state in source.following.items():
            if target.following.setdefault(symbol, state) is not state:
                stack.append((target.following[symbol], state))
