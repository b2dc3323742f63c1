"""Preprocessing stored with a model, which encodes raw columns as the numeric features it was trained on."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame

from tablemend.functions.columns import (
    column,
    nested_literal,
    cast_to_finite_doubles,
    melt_text,
    quoted,
    require_columns,
    with_sql_columns,
)
from tablemend.operators.scaling import Scaler

# Class labels and categories are stored in the model, so their combined cardinality must stay low.
MAX_LABELS = 20_000
_DIGITS = 11


def count_labels(df: DataFrame, names: Sequence[str]) -> dict[str, dict[str, int]]:
    """Count the rows per distinct non-null value of each named column. Values are strings sorted by code point."""
    counts = (
        melt_text(df, names)
        .filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .count()
    )
    rows = counts.limit(MAX_LABELS + 1).collect()
    if len(rows) > MAX_LABELS:
        raise ValueError(
            f"{list(names)} have too many distinct values for a model; encode features with a Codebook"
        )
    counts_by_column: dict[str, dict[str, int]] = {name: {} for name in names}
    for col_index, value, n_rows in sorted(rows):
        counts_by_column[names[col_index]][value] = n_rows
    return counts_by_column


def rounded(value: float | None) -> float | None:
    """Round to keep refits reproducible, since the last digits of floating-point sums vary with task finish order."""
    return None if value is None else float(f"{value:.{_DIGITS}g}")


@dataclass(frozen=True)
class FeatureEncoder:
    """Ordinal-encodes categorical ``features`` by their index in ``categories``, then applies ``scaling``.

    After scaling, missing values and unseen categories are imputed with 0, the training mean. Without ``scaling``,
    values are left unscaled and missing values stay null.
    """

    features: Sequence[str]
    categories: Mapping[str, Sequence[str]] = field(default_factory=dict)
    scaling: Mapping[str, Sequence[float | None]] | None = None

    @classmethod
    def standardising(
        cls,
        features: Sequence[str],
        scaler: Scaler,
        category_counts: Mapping[str, Mapping[str, int]],
    ) -> FeatureEncoder:
        """Build an encoder that standardises numeric features with ``scaler`` and category codes using their counts."""
        scaling_params = {
            **scaler.terms,
            **{
                name: _compute_code_scaling(list(counts.values()))
                for name, counts in category_counts.items()
            },
        }
        unscaled = cls(
            list(features),
            {name: list(counts) for name, counts in category_counts.items()},
        )
        scaling = {
            output: list(map(rounded, scaling_params[name]))
            for output, name in zip(unscaled.outputs, features)
        }
        return replace(unscaled, scaling=scaling)

    @property
    def outputs(self) -> list[str]:
        """The names of the encoded columns, in the order of ``features``."""
        return [f"_x{index}" for index in range(len(self.features))]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``outputs`` columns. Features are matched by name, and a missing column raises an error."""
        require_columns(df, self.features)
        feature_by_output = dict(zip(self.outputs, self.features))
        encoded = with_sql_columns(
            df, {output: quoted(name) for output, name in feature_by_output.items()}
        )
        for output, name in feature_by_output.items():
            if name in self.categories:
                codes = {
                    value: code for code, value in enumerate(self.categories[name])
                }
                encoded = encoded.withColumn(
                    output,
                    nested_literal(codes, "map<string, int>")[
                        column(name).cast("string")
                    ],
                )
        if self.scaling is None:
            return cast_to_finite_doubles(encoded, self.outputs)
        scaled = Scaler(self.scaling).transform(encoded)
        return with_sql_columns(
            scaled, {output: f"coalesce({output}, 0D)" for output in self.outputs}
        )


def _compute_code_scaling(counts: Sequence[int]) -> tuple[float | None, float]:
    if not counts:
        return None, 1.0
    codes = np.arange(len(counts))
    mean = np.average(codes, weights=counts)
    return (
        float(mean),
        float(np.sqrt(np.average((codes - mean) ** 2, weights=counts))) or 1.0,
    )
