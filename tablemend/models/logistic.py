"""L2-regularised logistic regression, minimising ``c * sum(loss) + ||w||^2 / 2`` with unpenalised intercepts.

Models with few weights converge in about ten passes of Newton's method, shared by all fits in a search. Larger models
fall back to MLlib, which reaches the same optimum in many more, but cheaper, passes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression

from tablemend.functions.columns import require_choice
from tablemend.models.dataset import FitSpec, TrainingSet
from tablemend.models.newton import (
    OptimizationProblem,
    solve_batched,
    weighted_gram_matrices,
)
from tablemend.models.scorers import LinearScorer, Scorer
from tablemend.plans.concurrency import get_job_parallelism, map_concurrently

FORMS = ("ovr", "multinomial")

# The per-row cost of a batched Newton pass is quadratic in the number of model weights.
MAX_SHARED_WEIGHTS = 500
# MLlib gives a class with no rows an intercept of -inf. This finite bound has the same effect on predictions.
_MAX_LOGIT = 500.0
_PAIRS_PER_BATCH = 1 << 17


def fit_logistic(data: TrainingSet, fits: Sequence[FitSpec]) -> list[Scorer]:
    """Fit softmax (``form`` 'multinomial') or one-vs-rest ('ovr') logistic regression models."""
    for fit in fits:
        require_choice("form", fit.params["form"], FORMS)
    initial_weights = np.zeros((len(data.classes), len(data.inputs) + 1))
    if initial_weights.size <= MAX_SHARED_WEIGHTS:
        fitted_weights = solve_batched(
            data, [_build_problems(fit, initial_weights) for fit in fits]
        )
    else:
        fitted_weights = [_fit_with_mllib(data, fit) for fit in fits]
    return [LinearScorer(weights[:, :-1], weights[:, -1]) for weights in fitted_weights]


def _fit_with_mllib(data: TrainingSet, fit: FitSpec) -> np.ndarray:
    def fit_weights(label: int | None) -> np.ndarray:
        model = LogisticRegression(
            family="multinomial" if label is None else "binomial",
            # MLlib averages the loss over the rows, so divide the penalty by the row count.
            regParam=1 / (fit.params["c"] * data.size_without(fit.held_out)),
            standardization=False,
            maxIter=fit.params["max_iterations"],
            tol=fit.params["tolerance"],
        ).fit(data.labelled_vectors(fit.held_out, against_rest=label))
        return np.column_stack(
            [model.coefficientMatrix.toArray(), model.interceptVector.toArray()]
        )

    labels = range(len(data.classes)) if fit.params["form"] == "ovr" else [None]
    parallelism = get_job_parallelism(data.spark, data.n_partitions)
    weights = np.vstack(map_concurrently(data.spark, fit_weights, labels, parallelism))
    return np.nan_to_num(
        weights[: len(data.classes)], posinf=_MAX_LOGIT, neginf=-_MAX_LOGIT
    )


def _build_problems(
    fit: FitSpec, initial_weights: np.ndarray
) -> list[OptimizationProblem]:
    if fit.params["form"] == "multinomial":
        return [OptimizationProblem(fit, _softmax_loss, initial_weights)]
    return [
        OptimizationProblem(fit, _logistic_loss, initial_weights[:1], label)
        for label in range(len(initial_weights))
    ]


def _logistic_loss(
    features: np.ndarray, labels: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    logits = weights[:, 0] @ features.T
    is_positive = labels == targets[:, None]
    max_probs = 1 / (1 + np.exp(-np.abs(logits)))
    probs = 0.5 + np.copysign(max_probs - 0.5, logits)
    losses = (np.maximum(logits, 0) - logits * is_positive - np.log(max_probs)).sum(
        axis=1
    )
    return zip(
        losses,
        (probs - is_positive) @ features,
        weighted_gram_matrices(features, probs * (1 - probs)),
    )


def _softmax_loss(
    features: np.ndarray, labels: np.ndarray, _targets: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    n_models, n_classes, n_features = weights.shape
    logits = weights @ features.T
    one_hot = labels == np.arange(n_classes)[:, None]
    logits -= logits.max(axis=1, keepdims=True)
    exp_logits = np.exp(logits)
    probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
    losses = np.log(exp_logits.sum(axis=1)).sum(axis=1) - (logits * one_hot).sum(
        axis=(1, 2)
    )

    # The Hessian has one block per pair of classes. Probabilities sum to 1, so each row of blocks sums to 0.
    class_i, class_j = np.triu_indices(n_classes, 1)
    blocks = np.zeros((n_models, n_classes, n_classes, n_features, n_features))
    batch_size = 1 + _PAIRS_PER_BATCH // n_classes**2
    for rows in (
        slice(start, start + batch_size)
        for start in range(0, len(features), batch_size)
    ):
        batch = features[rows]
        prob_products = (probs[:, class_i, rows] * probs[:, class_j, rows]).reshape(
            -1, len(batch)
        )
        blocks[:, class_i, class_j] -= weighted_gram_matrices(
            batch, prob_products
        ).reshape(n_models, len(class_i), n_features, n_features)
    blocks[:, class_j, class_i] = blocks[:, class_i, class_j]
    blocks[:, range(n_classes), range(n_classes)] = -blocks.sum(axis=2)
    return zip(losses, (probs - one_hot) @ features, blocks.transpose(0, 1, 3, 2, 4))
