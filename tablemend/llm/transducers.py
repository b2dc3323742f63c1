"""Deterministic weighted finite-state transducers (Mohri 1997). Weights are summed along a path."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from itertools import accumulate
from typing import NamedTuple

import numpy as np

Arc = tuple[Hashable, int, float]


class Transducer(NamedTuple):
    """A transducer whose ``arc`` function maps (state, input symbol) to (next state, output symbol, weight)."""

    start: Hashable
    arc: Callable[[Hashable, int], Arc]


class ArcTable(NamedTuple):
    """A transducer's transition and weight tables, indexed by (state, input symbol). The start state is 0."""

    next_state: list[list[int]]
    weight: np.ndarray

    def weights_along(self, symbols: np.ndarray) -> np.ndarray:
        """Return the weight of each arc traversed while consuming ``symbols``."""
        transitions = self.next_state
        states = accumulate(
            symbols.tolist(),
            lambda state, symbol: transitions[state][symbol],
            initial=0,
        )
        return self.weight[np.fromiter(states, np.intp, len(symbols)), symbols]


def compose(*transducers: Transducer) -> Transducer:
    """Compose transducers so that the output of each is the input of the next."""

    def arc(states: tuple, symbol: int) -> Arc:
        next_states, total_weight = [], 0.0
        for transducer, state in zip(transducers, states):
            state, symbol, weight = transducer.arc(state, symbol)
            next_states.append(state)
            total_weight += weight
        return tuple(next_states), symbol, total_weight

    return Transducer(tuple(transducer.start for transducer in transducers), arc)


def build_arc_table(transducer: Transducer, alphabet: Iterable[int]) -> ArcTable:
    """Assign IDs to the reachable states and tabulate their arcs. The alphabet must be consecutive integers from 0."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    transitions = []
    weights = []
    for state in states:
        arcs = [transducer.arc(state, symbol) for symbol in alphabet]
        for next_state, _, _ in arcs:
            if state_ids.setdefault(next_state, len(states)) == len(states):
                states.append(next_state)
        transitions.append([state_ids[next_state] for next_state, _, _ in arcs])
        weights.append([weight for _, _, weight in arcs])
    return ArcTable(transitions, np.array(weights))
