"""Batched Viterbi decoding over a lattice of subword pieces, in the max-plus semiring.

The *state* at a boundary between two chunks is the piece that covers the last character before it, together with its
overhang (how far it extends past the boundary). Given that state, the best paths on the two sides are independent.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablemend.llm.pieces import CODE_POINT_BITS, Vocabulary
from tablemend.llm.texts import lengths_to_offsets, sum_segments, iter_slices

LATTICE_CHARS = 1 << 17
OVERHANG_BITS = 16

_END_OF_STRING = (1 << CODE_POINT_BITS) - 1

# Sparse matrix of a chunk's finite best-path scores, keyed by (entry state, exit state).
Matrix = dict[tuple[int, int], float]


class Chunk(NamedTuple):
    """The span ``text[start:end]``. The surrounding text is context, as long as the longest piece."""

    text: str
    start: int
    end: int


def find_best_paths(vocabulary: Vocabulary, strings: Sequence[str]) -> pa.ListArray:
    """Return the piece ids on each string's best path, with byte fallback for out-of-vocabulary characters."""
    lattices = (
        _Lattice(vocabulary, strings[batch]) for batch in _iter_batch_slices(strings)
    )
    return pa.concat_arrays([lattice.backtrace() for lattice in lattices])


def compute_transfer_matrices(
    vocabulary: Vocabulary, chunks: Sequence[Chunk]
) -> list[Matrix]:
    """Compute each chunk's transfer matrix up to an additive constant, which does not affect the best path."""
    reduced_chunks = [
        _drop_inner_words(chunk) if vocabulary.splits_at_words else chunk
        for chunk in chunks
    ]
    matrices: dict[Chunk, Matrix] = {chunk: {} for chunk in reduced_chunks}
    unique_chunks = list(matrices)

    prefix_lattice = _Lattice(
        vocabulary,
        [chunk.text[: chunk.start + vocabulary.longest] for chunk in unique_chunks],
    )
    entries = [
        (chunk, vocabulary.unknown << OVERHANG_BITS)
        for chunk in unique_chunks
        if not chunk.start
    ]
    chunk_indices, states, _ = prefix_lattice.states_at(
        np.array([chunk.start for chunk in unique_chunks])
    )
    entries += [
        (unique_chunks[i], state)
        for i, state in zip(chunk_indices.tolist(), states.tolist())
    ]

    for batch in _iter_batch_slices([chunk.text for chunk, _ in entries]):
        runs = [
            (chunk, entry_state, chunk.start + get_overhang(entry_state))
            for chunk, entry_state in entries[batch]
        ]
        previous_pieces = np.array(
            [entry_state >> OVERHANG_BITS for _, entry_state, _ in runs]
        )
        lattice = _Lattice(
            vocabulary,
            [chunk.text[start:] for chunk, _, start in runs],
            previous_pieces,
        )
        exits = lattice.states_at(
            np.array([chunk.end - start for chunk, _, start in runs])
        )
        for i, state, score in zip(*(values.tolist() for values in exits)):
            if score > -np.inf:
                chunk, entry_state, _ = runs[i]
                matrices[chunk][entry_state, state] = score
    return [matrices[chunk] for chunk in reduced_chunks]


def find_boundary_states(matrices: Sequence[Matrix]) -> list[tuple[int, int]]:
    """Return each chunk's entry and exit states on the best path through all chunks.

    Adjacent matrices are multiplied in a tree reduction, and the best entry of the final product is backtracked down
    the tree.
    """
    levels = []
    while len(matrices) > 1:
        products = [
            _max_plus_product(left, right)
            for left, right in zip(matrices[::2], matrices[1::2])
        ]
        levels.append([backpointers for _, backpointers in products])
        matrices = [
            *(product for product, _ in products),
            *matrices[2 * len(products) :],
        ]
    spans = [max(sorted(matrices[0]), key=matrices[0].get)]
    for level in reversed(levels):
        paths = (
            (span[0], backpointers[span], span[1]) if backpointers else span
            for span, backpointers in zip_longest(spans, level)
        )
        spans = [subspan for path in paths for subspan in pairwise(path)]
    return spans


def get_overhang(state: int) -> int:
    """Return the number of characters by which the state's piece extends past the boundary."""
    return state & (1 << OVERHANG_BITS) - 1


def _max_plus_product(
    left: Matrix, right: Matrix
) -> tuple[Matrix, dict[tuple[int, int], int]]:
    """Return the max-plus product and, for each entry, a backpointer to the best intermediate state."""
    right_rows = defaultdict(list)
    for (mid_state, exit_state), score in right.items():
        right_rows[mid_state].append((exit_state, score))
    product, backpointers = {}, {}
    for (entry_state, mid_state), left_score in sorted(left.items()):
        for exit_state, right_score in right_rows[mid_state]:
            if left_score + right_score > product.get(
                (entry_state, exit_state), -np.inf
            ):
                (
                    product[entry_state, exit_state],
                    backpointers[entry_state, exit_state],
                ) = (left_score + right_score, mid_state)
    return product, backpointers


def _drop_inner_words(chunk: Chunk) -> Chunk:
    """Remove the complete words from the interior of a chunk.

    No piece crosses the start of a word, so these words add the same score to every path.
    """
    match = re.compile(r"(?<=[^ ]) .*[^ ](?= )", re.DOTALL).search(
        chunk.text, chunk.start, chunk.end
    )
    if not match:
        return chunk
    return Chunk(
        chunk.text[: match.start()] + chunk.text[match.end() :],
        chunk.start,
        chunk.end - len(match[0]),
    )


def _iter_batch_slices(strings: Sequence[str]) -> Iterator[slice]:
    return iter_slices(
        lengths_to_offsets([len(string) + 1 for string in strings]), LATTICE_CHARS
    )


class _Lattice:
    """A lattice over concatenated strings, with one edge per piece occurrence. Construction runs the forward pass.

    A position that no edge crosses is a *cut*. All paths pass through it, so scores reset to 0 there and the segments
    between cuts are processed in parallel. ``previous_pieces`` holds the id of the piece that precedes each string.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        strings: Sequence[str],
        previous_pieces: np.ndarray | None = None,
    ) -> None:
        self._vocabulary = vocabulary
        self._offsets = lengths_to_offsets([len(string) + 1 for string in strings])
        self._chars = np.frombuffer(
            "\0".join([*strings, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        self._chars[self._offsets[1:] - 1] = _END_OF_STRING

        positions = np.arange(len(self._chars))
        self._starts, self._pieces = self._edges()
        self._ends = self._starts + vocabulary.lengths[self._pieces]
        max_ends = np.zeros(len(positions) + 1, np.intp)
        np.maximum.at(max_ends, self._starts + 1, self._ends)
        self._is_cut = np.maximum.accumulate(max_ends)[:-1] <= positions

        self._best = np.full(len(positions), -np.inf)
        self._best[self._offsets[:-1]] = 0
        self._last = np.full(len(positions), vocabulary.unknown, np.int32)
        if previous_pieces is not None:
            self._last[self._offsets[:-1]] = previous_pieces
        self._scores = vocabulary.weights[self._pieces]
        self._advance(
            (positions - np.maximum.accumulate(positions * self._is_cut))[self._starts]
        )

    def backtrace(self) -> pa.ListArray:
        """Return the piece ids along each string's best path."""
        vocabulary = self._vocabulary
        is_piece_end = self._is_cut.copy()
        is_piece_end[self._offsets[:-1]] = False
        frontier = np.flatnonzero(is_piece_end)
        while len(frontier):
            frontier = frontier - vocabulary.lengths[self._last[frontier]]
            frontier = frontier[~self._is_cut[frontier]]
            is_piece_end[frontier] = True

        ends = np.flatnonzero(is_piece_end)
        pieces = self._last[ends]
        n_ids = np.ones(len(ends), np.intp)
        unknown_chars = self._chars[ends[pieces == vocabulary.unknown] - 1]
        n_ids[pieces == vocabulary.unknown] += np.searchsorted(
            [0x7F, 0x7FF, 0xFFFF], unknown_chars
        )
        ids = np.repeat(pieces, n_ids)
        fallback_bytes = (
            unknown_chars.astype("<u4").tobytes().decode("utf-32-le").encode()
        )
        ids[ids == vocabulary.unknown] = vocabulary.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(n_ids)[np.searchsorted(ends, self._offsets)], ids
        )

    def states_at(
        self, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Given one boundary per string, return the string index, state and best score of every edge reaching it."""
        boundaries = self._offsets[:-1] + boundaries
        position_to_string = np.repeat(
            np.arange(len(boundaries)), np.diff(self._offsets)
        )
        is_prior_cut = self._is_cut & (
            np.arange(len(position_to_string)) < boundaries[position_to_string]
        )
        prefix_scores = sum_segments(
            np.where(is_prior_cut, self._best, 0), self._offsets
        )
        string_idx = position_to_string[self._starts]
        edges = np.flatnonzero(
            (self._starts < boundaries[string_idx])
            & (self._ends >= boundaries[string_idx])
        )
        string_idx = string_idx[edges]
        states = (
            self._pieces[edges].astype(np.int64) << OVERHANG_BITS
            | self._ends[edges] - boundaries[string_idx]
        )
        return string_idx, states, prefix_scores[string_idx] + self._scores[edges]

    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece id of every edge, traversing the trie from all positions at once."""
        vocabulary = self._vocabulary
        starts = np.flatnonzero(self._chars != _END_OF_STRING)
        nodes = np.zeros(len(starts), np.int64)
        matches = []
        for depth in range(vocabulary.longest):
            nodes = (
                vocabulary.trie.get_indexer(
                    nodes << CODE_POINT_BITS | self._chars[starts + depth]
                )
                + 1
            )
            pieces = vocabulary.piece_at_node[nodes]
            if depth == 0:
                pieces[pieces < 0] = vocabulary.unknown
            matches.append((starts[pieces >= 0], pieces[pieces >= 0]))
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
        starts, pieces = map(np.concatenate, zip(*matches))
        return starts, pieces

    def _advance(self, steps: np.ndarray) -> None:
        """Relax edges in order of distance from the previous cut. Edges in one step have distinct end positions."""
        merges = self._vocabulary.merges
        order = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )
        for step, (step_start, step_end) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(steps)))
        ):
            edges = order[step_start:step_end]
            starts = self._starts[edges]
            ends = self._ends[edges]
            pieces = self._pieces[edges]
            scores = self._scores[edges]
            if step:
                scores += self._best[starts]
            if merges:
                scores[~merges.allow(self._last[starts], pieces)] = -np.inf
            self._scores[edges] = scores
            improved = np.flatnonzero(scores > self._best[ends])
            self._best[ends[improved]], self._last[ends[improved]] = (
                scores[improved],
                pieces[improved],
            )
