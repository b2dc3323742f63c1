"""Shared utilities for trained operators: label extraction, bounded training samples and score calibration."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.functions.columns import column, nested_literal
from tablemend.llm.texts import DOC_ID, TEXT, text_or_empty
from tablemend.sources.storage import stage

MAX_CLASSES = 2000

_HASH_RANGE = 1 << 53
_NEWTON_STEPS = 100
_PRIOR_STRENGTH = 0.1


def uniform(salt: str, *keys: Column | str) -> Column:
    """Return a deterministic pseudo-random value in [0, 1) by hashing ``salt`` and the keys."""
    return F.pmod(F.xxhash64(F.lit(salt), *keys), F.lit(_HASH_RANGE)) / _HASH_RANGE


def extract_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``(doc_id, label)`` row per id labelled 0 or 1 in ``label_col``, dropping ids with both labels."""
    int_labels = labels.select(DOC_ID, column(label_col).try_cast("int").alias("label"))
    return (
        int_labels.filter(f"{DOC_ID} IS NOT NULL AND label IN (0, 1)")
        .groupBy(DOC_ID)
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def downsample_by_class(
    df: DataFrame, key: Column, max_rows: int, seed: int
) -> DataFrame:
    """Downsample each ``label`` to a roughly equal share of ``max_rows``, using a hash of ``key``.

    Adds ``weight``, the inverse of the row's sampling probability, and ``rank``, a random sort key for applying a hard
    limit.
    """
    label = F.col("label").cast("string")
    counts = dict(df.groupBy(label).count().limit(MAX_CLASSES + 1).collect())
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"A model can learn at most {MAX_CLASSES} labels")
    weights = {
        class_name: max(1.0, n_rows * len(counts) / max_rows)
        for class_name, n_rows in counts.items()
    }
    weighted_df = df.withColumn(
        "weight",
        F.try_element_at(nested_literal(weights, "map<string, double>"), label),
    )
    return weighted_df.withColumn(
        "rank", uniform(f"{seed}:training", key) * F.col("weight")
    ).filter("rank < 1")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Return a staged sample of at most ``max_rows`` full texts with their ``label``, ``weight`` and ``rank``.

    If several documents share an id, the first text in byte order is kept.
    """
    sampled_labels = (
        downsample_by_class(
            extract_binary_labels(labels, label_col), F.col(DOC_ID), max_rows, seed
        )
        .orderBy("rank")
        .limit(max_rows)
    )
    texts = docs.select(DOC_ID, text_or_empty().alias(TEXT)).join(
        F.broadcast(sampled_labels), DOC_ID
    )
    return stage(
        texts.groupBy(DOC_ID, "label", "weight", "rank").agg(F.min(TEXT).alias(TEXT)),
        "labelled-sample",
    )


class Calibration(NamedTuple):
    """Platt scaling: a logistic function mapping a raw score to the probability of label 1 (Platt 1999)."""

    slope: float = 1.0
    intercept: float = 0.0

    def probability(self, raw_scores: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.slope * raw_scores + self.intercept)))

    def refitted(self, sample: DataFrame, raw_score: Column) -> Calibration:
        """Fit a new calibration to the output of ``sample_labelled_documents``.

        The fit is regularised towards the current parameters, which are returned unchanged if the sample is empty.
        """
        scored_sample = (
            sample.select(raw_score.alias("raw"), "label", "weight", "rank")
            .toArrow()
            .sort_by("rank")
        )
        scores, labels, weights = (
            scored_sample[name].to_numpy() for name in ("raw", "label", "weight")
        )
        features = np.column_stack([scores, np.ones(len(scores))])

        def loss(params: np.ndarray) -> float:
            log_losses = np.logaddexp(0, (1 - 2 * labels) * (features @ params))
            return weights @ log_losses + _PRIOR_STRENGTH / 2 * np.sum(
                (params - self) ** 2
            )

        params = np.array(self)
        for _ in range(_NEWTON_STEPS):
            probabilities = Calibration(*params).probability(scores)
            gradient = features.T @ (
                weights * (probabilities - labels)
            ) + _PRIOR_STRENGTH * (params - self)
            hessian = (
                features.T * weights * probabilities * (1 - probabilities)
            ) @ features + _PRIOR_STRENGTH * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            while loss(params - step) > loss(params):
                step /= 2
            params -= step
            if np.abs(step).max() < 1e-7:
                break
        return Calibration(*params.tolist())
