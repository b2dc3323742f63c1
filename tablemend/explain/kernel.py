"""Kernel SHAP: model-agnostic Shapley values estimated from class probabilities (Lundberg and Lee 2017).

The value of a feature coalition (the ``worth`` column) is the mean probability when its features come from the
explained row and the rest from each background row in turn. Attributions are a weighted least-squares fit to the
coalition values, so they are fixed linear combinations of those values. Spark builds the perturbed rows, scores them
and runs both aggregations.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.functions.columns import (
    ROW_ID,
    nested_literal,
    nullify_non_finite,
    select_columns,
    quoted,
    require_columns,
)
from tablemend.models.classifier import Classifier
from tablemend.operators.rows import head_rows
from tablemend.plans.lookup import as_sorted_literal
from tablemend.session import get_shuffle_partition_count
from tablemend.sources.storage import checkpoint

SAMPLE_ROWS = 100
DEFAULT_COALITIONS = 1_024


def explain_first_rows(
    model: Classifier,
    df: DataFrame,
    n: int = SAMPLE_ROWS,
    n_coalitions: int = DEFAULT_COALITIONS,
    seed: int = 42,
) -> DataFrame:
    """Explain the first ``n`` rows, using the same rows as the background dataset."""
    sample_df = checkpoint(
        head_rows(select_columns(df, require_columns(df, [ROW_ID, *model.features])), n)
    )
    return compute_kernel_shap(model, sample_df, sample_df, n, n_coalitions, seed)


def compute_kernel_shap(
    model: Classifier,
    df: DataFrame,
    background_df: DataFrame,
    n_background: int = SAMPLE_ROWS,
    n_coalitions: int = DEFAULT_COALITIONS,
    seed: int = 42,
) -> DataFrame:
    """Return each row once per ``class_name``, with ``base_value``, ``score`` (the probability) and ``attributions``.

    Each row requires ``n_coalitions`` times ``n_background`` predictions. The result is exact if the budget covers all
    coalitions. The base value and the attributions always sum to the probability.
    """
    features = require_columns(df, model.features)
    masks, coefficients = build_coalition_design(len(features), n_coalitions, seed)
    background = as_sorted_literal(
        nullify_non_finite(
            select_columns(head_rows(background_df, n_background), features)
        )
    )
    masked_exprs = [
        f"IF(_mask[{index}], {name}, _donor.{name}) AS {name}"
        for index, name in enumerate(map(quoted, features))
    ]
    perturbed_df = (
        select_columns(df, [ROW_ID, *features])
        .withColumn("_coalition", F.expr(f"explode(sequence(0, {len(masks) - 1}))"))
        .repartition(get_shuffle_partition_count(df.sparkSession), ROW_ID, "_coalition")
        .withColumn(
            "_mask",
            nested_literal(masks.tolist(), "array<array<boolean>>")[
                F.col("_coalition")
            ],
        )
        .withColumn("_donor", F.explode(background))
        .selectExpr(ROW_ID, "_coalition", *masked_exprs)
    )

    means_sql = ", ".join(
        f"avg(probabilities[{index}])" for index in range(len(model.classes))
    )
    attributions_sql = ", ".join(
        f"sum(worth * weights[{index}])" for index in range(len(features))
    )
    shap_df = (
        model.transform(perturbed_df)
        .groupBy(ROW_ID, "_coalition")
        .agg(F.expr(f"array({means_sql}) AS worths"))
        .withColumn(
            "weights",
            nested_literal(coefficients.tolist(), "array<array<double>>")[
                F.col("_coalition")
            ],
        )
        .select("*", F.posexplode("worths").alias("class_no", "worth"))
        .groupBy(ROW_ID, "class_no")
        .agg(
            F.expr("max(IF(_coalition = 0, worth, NULL)) AS base_value"),
            F.expr("max(IF(_coalition = 1, worth, NULL)) AS score"),
            F.expr(f"array({attributions_sql}) AS attributions"),
        )
    )
    return df.join(
        shap_df.withColumn("class_name", model.class_name(F.col("class_no"))).drop(
            "class_no"
        ),
        ROW_ID,
    )


def build_coalition_design(
    n_features: int, budget: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return about ``budget`` coalition masks, empty and full first, and their coefficients in each attribution.

    Each coalition is paired with its complement. The smallest sizes have the highest kernel weight and are fully
    enumerated while the budget allows; the remaining sizes are randomly sampled.
    """
    rng = np.random.default_rng(seed)
    sizes = range(1, n_features // 2 + 1)
    size_weights = {
        size: (1 if 2 * size == n_features else 2) / (size * (n_features - size))
        for size in sizes
    }
    masks = []
    weights = []
    remaining_pairs = budget // 2
    for size in sizes:
        pair_quota = round(
            remaining_pairs
            * size_weights[size]
            / sum(size_weights[k] for k in sizes[size - 1 :])
        )
        n_pairs = max(pair_quota, n_features)
        if math.comb(n_features, size) <= n_pairs or 2**n_features <= budget:
            coalitions = set(itertools.combinations(range(n_features), size))
        else:
            coalitions = set()
            while len(coalitions) < n_pairs:
                coalitions.add(
                    tuple(sorted(rng.choice(n_features, size, replace=False)))
                )
        for coalition in sorted(coalitions):
            mask = np.isin(np.arange(n_features), coalition)
            masks += [mask, ~mask]
            weights += [size_weights[size] / len(coalitions)] * 2
        remaining_pairs -= len(coalitions)

    # Solve the normal equations, with the constraint that the attributions sum to value(full) - value(empty).
    design = np.array(masks, dtype=float).reshape(-1, n_features)
    ones = np.ones((1, n_features))
    weighted = design.T * np.array(weights)
    inverse = np.linalg.inv(
        np.block([[weighted @ design, ones.T], [ones, np.zeros((1, 1))]])
    )[:n_features]
    partial_coefs = (inverse[:, :n_features] @ weighted).T
    full_coefs = inverse[:, n_features]
    empty_coefs = -partial_coefs.sum(axis=0) - full_coefs
    return np.vstack([0 * ones, ones, design]).astype(bool), np.vstack(
        [empty_coefs, full_coefs, partial_coefs]
    )
