"""Compressed random forests that use a few bytes per node and are decompressed one tree at a time."""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np

from tablemend.models.dataset import BINS
from tablemend.models.scorers import LEAF, TreeEnsemble

# A forest with more nodes than this is never decompressed all at once.
MAX_UNPACKED_NODES = 200_000

_ROWS_PER_BATCH = 8_192


@dataclass(frozen=True)
class BinnedTree:
    """A decision tree stored in breadth-first order: the children of split ``n`` are nodes ``2n + 1`` and ``2n + 2``.

    A row goes to the left child if its bin for ``feature`` is at most ``cut``. ``leaf_counts`` holds the per-class
    training row counts of each leaf, from which all other node statistics are derived.
    """

    feature: np.ndarray
    cut: np.ndarray
    leaf_counts: np.ndarray

    @classmethod
    def unpack(cls, packed: bytes | np.ndarray) -> BinnedTree:
        return cls(**np.load(io.BytesIO(packed), allow_pickle=False))

    def pack(self) -> bytes:
        counts = self.leaf_counts.astype(
            np.min_scalar_type(int(self.leaf_counts.max())), order="F"
        )
        feature = self.feature.astype(np.min_scalar_type(-2 - int(self.feature.max())))
        np.savez_compressed(
            buffer := io.BytesIO(), feature=feature, cut=self.cut, leaf_counts=counts
        )
        return buffer.getvalue()

    @cached_property
    def is_split(self) -> np.ndarray:
        return self.feature != LEAF

    @cached_property
    def levels(self) -> list[slice]:
        levels = [slice(0, 1)]
        while n_splits := np.count_nonzero(self.is_split[levels[-1]]):
            levels.append(slice(levels[-1].stop, levels[-1].stop + 2 * n_splits))
        return levels

    @cached_property
    def counts(self) -> np.ndarray:
        """Per-class training row counts for every node."""
        counts = np.zeros((len(self.feature), self.leaf_counts.shape[1]))
        counts[~self.is_split] = self.leaf_counts
        for level, child_level in zip(self.levels[-2::-1], self.levels[::-1]):
            counts[level][self.is_split[level]] = (
                counts[child_level][::2] + counts[child_level][1::2]
            )
        return counts

    def pruned(self, max_depth: int | None, min_split: int) -> BinnedTree:
        """Return the tree pruned at ``max_depth``, if set, and at nodes with fewer than ``min_split`` rows."""
        splits = self.is_split & (self.counts.sum(axis=1) >= min_split)
        reachable = np.ones(len(self.feature), bool)
        for level, child_level, depth in zip(
            self.levels, self.levels[1:], range(len(self.levels))
        ):
            splits[level] &= reachable[level] & (max_depth is None or depth < max_depth)
            reachable[child_level] = splits[level][self.is_split[level]].repeat(2)
        feature = np.where(splits, self.feature, LEAF)
        split_bin = self.cut * splits
        return BinnedTree(
            feature[reachable], split_bin[reachable], self.counts[reachable & ~splits]
        )

    def vote(self, bins: np.ndarray, votes: np.ndarray) -> None:
        """Route each row of ``bins`` to a leaf and add that leaf's class probabilities to ``votes`` in place."""
        n_splits = np.cumsum(self.is_split)
        nodes = np.arange(len(self.feature))
        left_child = np.where(self.is_split, 2 * n_splits - 1, nodes)
        leaf_index = nodes - n_splits
        feature = np.maximum(self.feature, 0).astype(np.intp)
        split_bin = np.where(self.is_split, self.cut, BINS)
        probabilities = _counts_to_probabilities(
            self.leaf_counts.astype(float, order="C")
        )
        for start in range(0, len(bins), _ROWS_PER_BATCH):
            batch = bins[start : start + _ROWS_PER_BATCH]
            node = np.zeros(len(batch), np.intp)
            row_offsets = np.arange(len(batch)) * batch.shape[1]
            for _ in self.levels[1:]:
                node = left_child.take(node) + (
                    batch.take(row_offsets + feature.take(node)) > split_bin.take(node)
                )
            votes[start : start + _ROWS_PER_BATCH] += probabilities.take(
                leaf_index.take(node), axis=0
            )

    def as_ensemble(self, edges: np.ndarray) -> TreeEnsemble:
        """Convert to a single-tree ensemble. Each threshold is just above the edge of the last bin that goes left."""
        cover = self.counts.sum(axis=1)
        gain = np.zeros(len(self.feature))
        purity = (self.counts**2).sum(axis=1) / np.maximum(cover, 1)
        gain[self.is_split] = purity[1::2] + purity[2::2] - purity[self.is_split]
        children = np.zeros((len(cover), 2), np.int32)
        children[self.is_split] = np.arange(1, len(cover)).reshape(-1, 2)
        return TreeEnsemble(
            n_classes=self.counts.shape[1],
            roots=np.zeros(1, int),
            first_class=np.zeros(1, int),
            feature=self.feature.astype(np.int32),
            threshold=np.nextafter(edges, np.inf)[self.feature, self.cut],
            children=children,
            gap_side=np.zeros(len(cover), np.int8),
            cover=cover,
            gain=gain,
            values=_counts_to_probabilities(self.counts),
        )


@dataclass(frozen=True)
class PackedForest:
    """Compressed trees concatenated in ``content``, with end offsets in ``ends`` and a row of bin edges per feature."""

    n_classes: int
    edges: np.ndarray
    content: np.ndarray
    ends: np.ndarray
    n_nodes: int

    @classmethod
    def of(
        cls,
        trees: Sequence[bytes],
        n_nodes: int,
        n_classes: int,
        edges: Sequence[np.ndarray],
    ) -> PackedForest:
        padded_edges = np.array(
            [np.pad(row, (0, BINS - len(row)), constant_values=np.inf) for row in edges]
        )
        content = np.frombuffer(b"".join(trees), np.uint8)
        return cls(
            n_classes,
            padded_edges,
            content,
            np.cumsum([len(tree) for tree in trees]),
            n_nodes,
        )

    @property
    def n_trees(self) -> int:
        return len(self.ends)

    def trees(self) -> Iterator[BinnedTree]:
        return map(BinnedTree.unpack, np.split(self.content, self.ends[:-1]))

    def parts(self) -> Iterator[TreeEnsemble]:
        """Iterate over single-tree ensembles whose scores sum to the forest's scores."""
        return (tree.as_ensemble(self.edges) for tree in self.trees())

    def scores(self, x: np.ndarray) -> np.ndarray:
        bins = np.empty(x.shape, np.uint8)
        votes = np.zeros((len(x), self.n_classes))
        for feature_bins, edges, values in zip(bins.T, self.edges, x.T):
            feature_bins[:] = np.where(
                np.isnan(values), 0, np.searchsorted(edges, values)
            )
        for tree in self.trees():
            tree.vote(bins, votes)
        return votes

    def compacted(self) -> TreeEnsemble | PackedForest:
        """Return the representation to store in a model: uncompressed arrays, unless the forest is too large."""
        return (
            self
            if self.n_nodes > MAX_UNPACKED_NODES
            else TreeEnsemble.joined(list(self.parts()))
        )


@dataclass(frozen=True)
class PrunedForest:
    """A lazily pruned view of a larger forest. Views serialised together share one copy of the nodes."""

    forest: PackedForest
    n_trees: int
    max_depth: int | None
    min_split: int

    def scores(self, x: np.ndarray) -> np.ndarray:
        return self.compacted().scores(x)

    def compacted(self) -> TreeEnsemble | PackedForest:
        """Materialise the view as a standalone forest."""
        trees = (
            tree.pruned(self.max_depth, self.min_split)
            for tree in islice(self.forest.trees(), self.n_trees)
        )
        packed_trees, node_counts = zip(
            *((tree.pack(), len(tree.feature)) for tree in trees)
        )
        return PackedForest.of(
            packed_trees, sum(node_counts), self.forest.n_classes, self.forest.edges
        ).compacted()


def _counts_to_probabilities(counts: np.ndarray) -> np.ndarray:
    """Normalise class counts. Empty nodes get uniform probabilities, as bootstrapping a few rows may draw none."""
    cover = counts.sum(axis=1, keepdims=True)
    return np.where(cover > 0, counts / np.maximum(cover, 1), 1 / counts.shape[1])
