"""Standard and min-max scaling, fitted once and applied to any batch or streaming DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablemend.functions.columns import (
    Columns,
    double_sql,
    cast_to_finite_doubles,
    quoted,
    require_choice,
    resolve_columns,
    with_sql_columns,
)
from tablemend.operators.summary import ColumnSummary, collect_summary

SCALING_METHODS = ("standard", "minmax")


@dataclass(frozen=True)
class Scaler:
    """Scale each column by a fitted ``(offset, divisor)``. Missing values stay missing, and new values are not clipped.

    A constant column scales to 0, and a column that had no values when fitted scales to null.
    """

    terms: Mapping[str, Sequence[float | None]]

    @classmethod
    def fit(cls, df: DataFrame, methods: Mapping[str, str]) -> Scaler:
        """Fit each named column with its method in a single pass. 'standard' uses the population standard deviation."""
        for method in methods.values():
            require_choice("scaling method", method, SCALING_METHODS)
        summaries = collect_summary(df, list(methods))
        return cls(
            {
                name: _get_offset_and_divisor(summaries[name], method)
                for name, method in methods.items()
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values."""
        scale_exprs = {
            name: f"({quoted(name)} - {double_sql(offset)}) / {double_sql(divisor)}"
            for name, (offset, divisor) in self.terms.items()
        }
        return with_sql_columns(
            cast_to_finite_doubles(df, list(self.terms)), scale_exprs
        )


def scale(
    df: DataFrame, columns: Columns = None, method: str = "standard"
) -> DataFrame:
    """Fit a scaler on ``df`` and apply it to the numeric columns."""
    require_choice("scaling method", method, SCALING_METHODS)
    return Scaler.fit(
        df, dict.fromkeys(resolve_columns(df, columns, "numeric"), method)
    ).transform(df)


def _get_offset_and_divisor(
    summary: ColumnSummary, method: str
) -> tuple[float | None, float]:
    if summary.n == 0:
        return None, 1.0
    if method == "standard":
        return summary.mean, summary.population_sd or 1.0
    return summary.min_value, (summary.max_value - summary.min_value) or 1.0
