"""Batched Newton solver that fits many linear models in a few shared passes over the training data.

MLlib scans the data dozens of times per model, and a hyperparameter search has hundreds of models. Here a single pass
sums the loss, gradient and Hessian of every model that has not yet converged, and each then takes a Newton step.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa

from tablemend.functions.batches import to_matrix
from tablemend.models.dataset import FitSpec, TrainingSet
from tablemend.plans.sums import Terms, sum_arrays

# Takes a batch's features and labels, plus the targets and weights (indexed by model, score and feature) of several
# models. Returns each model's summed loss, gradient and Hessian.
Loss = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray],
    Iterable[tuple[float, np.ndarray, np.ndarray]],
]

_BACKTRACKING = 3
# Intercepts are unpenalised. This damping, far less than one row's curvature, keeps their steps finite.
_INTERCEPT_DAMPING = 0.01
_PRODUCTS_PER_BATCH = 1 << 16


class FeatureMap(Protocol):
    """Defines model features as ``mapped rows @ basis``. It is cheaper to apply ``basis`` to the weights and sums."""

    basis: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Return the mapped rows with a trailing column of ones for the intercept."""


class OptimizationProblem:
    """Minimises ``c * sum(loss) + ||w||^2 / 2`` for a convex loss. The last column holds the unpenalised intercepts.

    ``weights`` holds the best weights so far, and ``trial`` the candidate weights to evaluate in the next pass. For a
    one-vs-rest model, ``target`` is the positive class.
    """

    def __init__(
        self,
        fit: FitSpec,
        loss: Loss,
        start: np.ndarray,
        target: int | None = None,
        feature_map: FeatureMap | None = None,
    ) -> None:
        if fit.params["c"] <= 0:
            raise ValueError(
                f"The inverse penalty strength c must be positive, not {fit.params['c']}"
            )
        self.params = fit.params
        self.held_out = fit.held_out
        self.loss = loss
        self.feature_map = feature_map
        self.target = target
        self.weights = start
        self.trial = start
        self.objective = np.inf
        self.passes_left = fit.params["max_iterations"]

    @property
    def mapped_trial(self) -> np.ndarray:
        """The trial weights, transformed by the basis so that they apply directly to the mapped rows."""
        return self.trial @ self.feature_map.basis.T if self.feature_map else self.trial

    def next_step(self, sums: np.ndarray) -> np.ndarray:
        """Compute the trial's objective, the predicted decrease and the Newton step from the sums over all rows."""
        c, n_weights = self.params["c"], self.trial.size
        [loss], gradient, hessian = np.split(c * sums, [1, 1 + self.mapped_trial.size])
        if self.feature_map:
            basis = np.kron(np.eye(len(self.trial)), self.feature_map.basis)
            gradient = gradient @ basis
            hessian = basis.T @ hessian.reshape(len(basis), -1) @ basis
        is_intercept = np.arange(1, n_weights + 1) % self.trial.shape[1] == 0
        penalised_weights = np.where(is_intercept, 0, self.trial.ravel())
        objective = loss + penalised_weights @ penalised_weights / 2
        objective_gradient = gradient + penalised_weights
        objective_hessian = hessian.reshape(n_weights, n_weights) + np.diag(
            np.where(is_intercept, c * _INTERCEPT_DAMPING, 1)
        )
        step = np.linalg.solve(objective_hessian, objective_gradient)
        return np.concatenate([[objective, step @ objective_gradient / 2], step])

    def advance(self, step_result: np.ndarray) -> None:
        """Apply the step computed by ``next_step``, or backtrack if the previous step did not reduce the objective."""
        (objective, predicted_decrease), step = step_result[:2], step_result[
            2:
        ].reshape(self.trial.shape)
        self.passes_left -= 1
        if not objective < self.objective:
            self.trial = self.weights + (self.trial - self.weights) / _BACKTRACKING
            return
        self.weights, self.objective, self.trial = (
            self.trial,
            objective,
            self.trial - step,
        )
        if predicted_decrease <= self.params["tolerance"] * max(
            objective, self.params["c"]
        ):
            self.passes_left = 0


def solve_batched(
    data: TrainingSet, problems_by_fit: Sequence[Sequence[OptimizationProblem]]
) -> list[np.ndarray]:
    """Solve all problems in shared passes and return each fit's final weights, stacked vertically."""
    problems = [problem for fit_problems in problems_by_fit for problem in fit_problems]
    while active := {
        key: problem for key, problem in enumerate(problems) if problem.passes_left > 0
    }:
        n_values = sum(problem.mapped_trial.size**2 for problem in active.values())
        compute_terms = partial(_sum_derivatives, active, data.inputs)
        steps = sum_arrays(
            data.rows,
            compute_terms,
            data.n_partitions,
            n_values,
            partial(_next_step, active),
        )
        for key, step in steps.items():
            active[key].advance(step)
    return [
        np.vstack([problem.weights for problem in fit_problems])
        for fit_problems in problems_by_fit
    ]


def weighted_gram_matrices(features: np.ndarray, row_weights: np.ndarray) -> np.ndarray:
    """Compute ``features.T * weights @ features`` per weight vector, reusing feature products if there are many."""
    n_features = features.shape[1]
    columns = np.ascontiguousarray(features.T)
    if 2 * len(row_weights) < n_features:
        return np.array([columns * weights @ features for weights in row_weights])
    left, right = np.triu_indices(n_features)
    sums = np.zeros((len(row_weights), len(left)))
    batch_size = max(n_features, _PRODUCTS_PER_BATCH // len(left))
    for start in range(0, len(features), batch_size):
        rows = slice(start, start + batch_size)
        sums += row_weights[:, rows] @ (columns[left, rows] * columns[right, rows]).T
    gram_matrices = np.empty((len(row_weights), n_features, n_features))
    gram_matrices[:, left, right] = gram_matrices[:, right, left] = sums
    return gram_matrices


def _next_step(
    problems: Mapping[int, OptimizationProblem], key: int, sums: np.ndarray
) -> np.ndarray:
    return problems[key].next_step(sums)


def _sum_derivatives(
    problems: Mapping[int, OptimizationProblem],
    inputs: Sequence[str],
    batch: pa.RecordBatch,
) -> Terms:
    """Yield partial sums of each problem's loss, gradient and Hessian for one batch.

    Each fold's rows are mapped once per feature map and loss, then evaluated for all problems that train on them.
    """
    x = to_matrix(batch.select(inputs).columns)
    labels = batch["label"].to_numpy()
    folds = batch["fold"].to_numpy(zero_copy_only=False)
    held_out = {problem.held_out for problem in problems.values()}
    fold_masks = {fold: folds == fold for fold in held_out - {None}}
    for fold, mask in [*fold_masks.items(), (None, ~np.isin(folds, list(fold_masks)))]:
        if not mask.any():
            continue
        # Deduplicate problems with the same target and weights, as in the first pass, since their sums are identical.
        groups = defaultdict(lambda: defaultdict(list))
        for key, problem in problems.items():
            if fold is None or problem.held_out != fold:
                groups[problem.feature_map, problem.loss][
                    problem.target, problem.trial.tobytes()
                ].append(key)
        fold_x, fold_labels = x[mask], labels[mask]
        for (feature_map, loss), keys_by_trial in groups.items():
            features = (
                feature_map(fold_x)
                if feature_map
                else np.pad(fold_x, [(0, 0), (0, 1)], constant_values=1.0)
            )
            targets = np.array([target for target, _ in keys_by_trial])
            weights = np.array(
                [problems[keys[0]].mapped_trial for keys in keys_by_trial.values()]
            )
            for keys, sums in zip(
                keys_by_trial.values(), loss(features, fold_labels, targets, weights)
            ):
                yield from dict.fromkeys(keys, np.concatenate(sums, axis=None)).items()
