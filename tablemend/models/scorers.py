"""Fitted models stored as NumPy arrays, which map encoded features to one score per class."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tablemend.functions.batches import map_matrix

LEAF = -1
# Ensembles are sent to every executor, so any larger than this are rejected.
MAX_MODEL_BYTES = 1 << 30

_NODE_BYTES = 40
_NODE_FIELDS = ("feature", "threshold", "gap_side", "cover", "gain", "values")


class Scorer(Protocol):
    def scores(self, x: np.ndarray) -> np.ndarray:
        """Return one score per class for each row of encoded features."""


@dataclass(frozen=True)
class LinearScorer:
    """A linear model with one row of ``coefficients`` and one intercept per class."""

    coefficients: np.ndarray
    intercepts: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        return x @ self.coefficients.T + self.intercepts


def rbf_kernel(
    x: np.ndarray, landmarks: np.ndarray, gamma: float | np.ndarray
) -> np.ndarray:
    """Compute the RBF kernel between each row and each landmark, using one matrix product for all exponents."""
    augmented_x = np.column_stack([x, (x * x).sum(axis=1), np.ones(len(x))])
    augmented_landmarks = np.vstack(
        [-2 * landmarks.T, np.ones(len(landmarks)), (landmarks * landmarks).sum(axis=1)]
    )
    exponents = augmented_x @ (-gamma * augmented_landmarks)
    return np.exp(exponents, out=exponents)


@dataclass(frozen=True)
class RadialScorer:
    """A linear model over each row's RBF kernel similarities to the ``landmarks``."""

    coefficients: np.ndarray
    intercepts: np.ndarray
    landmarks: np.ndarray
    gamma: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        return (
            rbf_kernel(x, self.landmarks, self.gamma) @ self.coefficients.T
            + self.intercepts
        )


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble that scores rows by summing leaf values. The nodes of all trees are concatenated in flat arrays.

    Each node has a ``feature`` (``LEAF`` for leaves), a ``threshold``, two ``children`` (left for values below the
    threshold, right otherwise), a default direction for missing values, its training weight (``cover``), its split
    ``gain`` and a row of ``values``. The values are added to consecutive classes starting at the tree's ``first_class``.
    """

    n_classes: int
    roots: np.ndarray
    first_class: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    gap_side: np.ndarray
    cover: np.ndarray
    gain: np.ndarray
    values: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pa.Table, n_classes: int) -> TreeEnsemble:
        """Build an ensemble from the result of ``collect_nodes``."""
        nodes = nodes.sort_by([("tree", "ascending"), ("position", "ascending")])
        arrays = {
            name: nodes[name].to_numpy()
            for name in nodes.column_names
            if name != "values"
        }
        node_ids = np.arange(len(nodes))
        roots = np.flatnonzero(arrays["position"] == 0)
        children = (
            np.column_stack([arrays["below"], arrays["not_below"]])
            + (node_ids - arrays["position"])[:, None]
        )
        return cls(
            n_classes=n_classes,
            roots=roots,
            first_class=arrays["first_class"][roots],
            feature=arrays["feature"],
            threshold=arrays["threshold"],
            children=children.astype(np.int32),
            gap_side=arrays["gap_side"].astype(np.int8),
            cover=arrays["cover"],
            gain=arrays["gain"],
            values=nodes["values"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(nodes), -1),
        )

    @classmethod
    def joined(cls, parts: Sequence[TreeEnsemble]) -> TreeEnsemble:
        """Concatenate the trees of all ``parts`` into one ensemble."""
        offsets = np.cumsum([0, *(len(part.feature) for part in parts)]).tolist()
        return cls(
            n_classes=parts[0].n_classes,
            roots=np.concatenate(
                [part.roots + offset for part, offset in zip(parts, offsets)]
            ),
            children=np.concatenate(
                [part.children + offset for part, offset in zip(parts, offsets)]
            ),
            **{
                name: np.concatenate([getattr(part, name) for part in parts])
                for name in ("first_class", *_NODE_FIELDS)
            },
        )

    @property
    def n_trees(self) -> int:
        return len(self.roots)

    def parts(self) -> Iterator[TreeEnsemble]:
        """Yield this ensemble as its only additive component."""
        yield self

    def class_ranges(self) -> list[slice]:
        """Return the slice of class indices that each tree scores."""
        return [
            slice(start, start + self.values.shape[1]) for start in self.first_class
        ]

    def paths(self, x: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Yield each tree's decision paths as every row's node at each depth. Shorter paths repeat their leaf."""
        n_rows, n_features = x.shape
        # Copy the features twice, with NaN as -inf and as +inf, so the same comparison also routes missing values.
        flat_x = np.concatenate(
            [
                np.where(np.isnan(x.T), fill_value, x.T)
                for fill_value in (-np.inf, np.inf)
            ]
        ).ravel()
        offsets = (
            self.feature.astype(np.intp) + n_features * self.gap_side.astype(np.intp)
        ) * n_rows
        is_split = self.feature != LEAF
        row_indices = np.arange(n_rows)
        children = np.where(
            is_split[:, None], self.children, np.arange(len(is_split))[:, None]
        ).ravel()
        depths = np.zeros(len(self.roots), dtype=int)
        for depth, level in enumerate(self.levels()):
            depths[np.searchsorted(self.roots, level, side="right") - 1] = depth
        for root, depth in zip(self.roots, depths):
            path = [nodes := np.full(n_rows, root)]
            for _ in range(depth):
                goes_right = flat_x.take(
                    offsets.take(nodes) + row_indices
                ) >= self.threshold.take(nodes)
                path.append(nodes := children.take(2 * nodes + goes_right))
            yield path

    def scores(self, x: np.ndarray) -> np.ndarray:
        scores = np.zeros((self.n_classes, len(x)))
        for path, classes in zip(self.paths(x), self.class_ranges()):
            scores[classes] += self.values.take(path[-1], axis=0).T
        return scores.T

    def levels(self) -> list[np.ndarray]:
        """Return the reachable nodes, grouped by depth."""
        levels = [self.roots]
        while len(splits := levels[-1][self.feature[levels[-1]] != LEAF]):
            levels.append(self.children[splits].ravel())
        return levels

    def first_trees(self, n_trees: int) -> TreeEnsemble:
        """Return an ensemble of the first ``n_trees`` trees that shares this ensemble's arrays."""
        return replace(
            self, roots=self.roots[:n_trees], first_class=self.first_class[:n_trees]
        )

    def compacted(self) -> TreeEnsemble:
        """Return an equivalent ensemble with unreachable nodes removed."""
        reachable = np.sort(np.concatenate(self.levels()))
        new_ids = np.zeros(len(self.feature), dtype=np.int32)
        new_ids[reachable] = np.arange(len(reachable))
        arrays = {name: getattr(self, name)[reachable] for name in _NODE_FIELDS}
        return replace(
            self,
            roots=new_ids[self.roots],
            children=new_ids[self.children[reachable]],
            **arrays,
        )


def score_column(
    scorer: Scorer, input_cols: Sequence[str], min_rows: int = 0
) -> Column:
    """Build an array column of class scores from the encoded ``input_cols``. Executors get only what scoring needs."""
    if isinstance(scorer, TreeEnsemble):
        validate_node_count(*scorer.values.shape)
        scorer = replace(scorer, cover=np.empty(0), gain=np.empty(0))
    return map_matrix(scorer.scores, input_cols, "array<double>", min_rows)


def validate_node_count(n_nodes: int, values_per_node: int) -> None:
    """Raise ``ValueError`` if a tree model's uncompressed arrays would be too large."""
    validate_model_size(n_nodes, n_nodes * (_NODE_BYTES + 8 * values_per_node))


def validate_model_size(n_nodes: int, size: int) -> None:
    """Raise ``ValueError`` if a tree model exceeds ``MAX_MODEL_BYTES``."""
    if size > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {n_nodes} nodes takes {size} bytes, but only {MAX_MODEL_BYTES} can be sent to every executor;"
            " ask for fewer or smaller trees"
        )


def collect_nodes(nodes: DataFrame) -> pa.Table:
    """Collect a DataFrame with one row per node to the driver, raising if it is empty or too large for a model.

    The expected columns are ``tree``, ``position`` (0 for the root), the child positions ``below`` and ``not_below``,
    and the remaining fields of ``TreeEnsemble``, all non-null.
    """
    node_table = nodes.limit(MAX_MODEL_BYTES // _NODE_BYTES + 1).toArrow()
    if not len(node_table):
        raise ValueError("A tree model must have nodes")
    validate_node_count(len(node_table), len(node_table["values"][0]))
    return node_table
