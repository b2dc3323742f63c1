"""Univariate outlier detection using interquartile range (IQR) fences or z-scores.

Flags are added as boolean columns, so several can be computed up front and applied in any order.
Missing values are never outliers.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemend.functions.arrays import search_sorted_right
from tablemend.functions.batches import to_matrix
from tablemend.functions.columns import (
    Columns,
    as_list,
    column,
    create_column_index_df,
    nested_literal,
    double_sql,
    nullify_non_finite,
    melt_numeric,
    add_missing_report_rows,
    lookup_by_column_index,
    quoted,
    require_columns,
    resolve_columns,
    with_sql_columns,
    with_column_names,
)
from tablemend.operators.summary import (
    Quartiles,
    collect_summary,
    fit_quartiles,
    quartile_columns,
)
from tablemend.plans.lookup import lookup_join
from tablemend.plans.quantiles import QUARTILES, grouped_quantiles
from tablemend.sources.storage import checkpoint

# Tolerance for fence comparisons, so that floating-point error cannot flag a value that lies exactly on a fence.
FENCE_TOLERANCE = 1e-9

_BELOW_LOWER_FENCE = f"value < lower_fence - {double_sql(FENCE_TOLERANCE)}"
_ABOVE_UPPER_FENCE = f"value > upper_fence + {double_sql(FENCE_TOLERANCE)}"


@dataclass(frozen=True)
class IqrFences:
    """Per-column outlier bounds at ``Q1 - k * IQR`` and ``Q3 + k * IQR``, for any batch or streaming DataFrame."""

    quartiles: Quartiles
    k: float = 1.5

    @classmethod
    def fit(cls, df: DataFrame, columns: Columns = None, k: float = 1.5) -> IqrFences:
        """Fit fences from the exact quartiles of the numeric columns."""
        return cls(fit_quartiles(df, columns), k)

    @property
    def columns(self) -> list[str]:
        return list(self.quartiles)

    def only(self, columns: str | Sequence[str]) -> IqrFences:
        """Return the fences for a subset of the columns."""
        return IqrFences(
            {name: self.quartiles[name] for name in as_list(columns)}, self.k
        )

    def bounds(self, name: str) -> tuple[float | None, float | None]:
        """Return a column's lower and upper fences, or ``(None, None)`` if it had no values when fitted."""
        q1, _, q3 = self.quartiles[name]
        return (
            (None, None)
            if q1 is None
            else (q1 - self.k * (q3 - q1), q3 + self.k * (q3 - q1))
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of each column's quartiles and fences."""
        quartiles_df = create_column_index_df(spark, self.columns).select(
            "*", *quartile_columns(self.quartiles)
        )
        return with_column_names(
            quartiles_df.withColumns(self._fence_columns()), self.columns
        )

    def flag(self, df: DataFrame, suffix: str = "_outlier") -> DataFrame:
        """Add a flag per column, named with ``suffix``, that is true outside the fences and never null."""
        flags = {}
        for name in self.columns:
            lower, upper, tolerance = *map(double_sql, self.bounds(name)), double_sql(
                FENCE_TOLERANCE
            )
            value = quoted(name)
            flags[name + suffix] = (
                f"({value} < {lower} - {tolerance} OR {value} > {upper} + {tolerance}) IS TRUE"
            )
        return with_sql_columns(nullify_non_finite(df, self.columns), flags)

    def judge_values(self, df: DataFrame, id_columns: Sequence[str] = ()) -> DataFrame:
        """Unpivot to one row per value, with its ``column_no``, fences and outlier ``side`` ('low', 'high' or null)."""
        values_df = melt_numeric(df, self.columns, id_columns).withColumns(
            self._fence_columns()
        )
        return values_df.withColumn(
            "side",
            F.expr(
                f"CASE WHEN {_BELOW_LOWER_FENCE} THEN 'low' WHEN {_ABOVE_UPPER_FENCE} THEN 'high' END"
            ),
        )

    def _fence_columns(self) -> Mapping[str, Column]:
        bounds = [self.bounds(name) for name in self.columns]
        return {
            "lower_fence": lookup_by_column_index(
                (lower for lower, _ in bounds), "double"
            ),
            "upper_fence": lookup_by_column_index(
                (upper for _, upper in bounds), "double"
            ),
        }


def flag_iqr(
    df: DataFrame, columns: Columns = None, k: float = 1.5, suffix: str = "_outlier"
) -> DataFrame:
    """Fit IQR fences on ``df`` and flag the values outside them."""
    return IqrFences.fit(df, columns, k).flag(df, suffix)


def flag_zscore(
    df: DataFrame,
    columns: Columns = None,
    threshold: float = 3.0,
    suffix: str = "_outlier",
) -> DataFrame:
    """Add a z-score column ``NAME_z`` and a flag that is true where its absolute value exceeds ``threshold``.

    Scores use the population standard deviation. A constant column has null scores and no outliers.
    """
    names = resolve_columns(df, columns, "numeric")
    new_columns = {}
    for name, summary in collect_summary(df, names).items():
        score = f"try_divide({quoted(name)} - {double_sql(summary.mean)}, {double_sql(summary.population_sd)})"
        new_columns[f"{name}_z"] = score
        new_columns[name + suffix] = f"(abs({score}) > {double_sql(threshold)}) IS TRUE"
    return with_sql_columns(nullify_non_finite(df, names), new_columns)


def remove_outliers(df: DataFrame, flag_col: str) -> DataFrame:
    """Filter out flagged rows and drop the flag column."""
    if dict(df.dtypes).get(flag_col) != "boolean":
        raise ValueError(
            f"No outlier flag {flag_col!r} has been computed for this table"
        )
    return df.filter(f"{quoted(flag_col)} IS NOT TRUE").drop(flag_col)


def trim_until_stable(df: DataFrame, name: str, threshold: float = 3.0) -> DataFrame:
    """Run z-score trimming until convergence and add ``removed_in_round`` (1-based, null for retained rows).

    Each iteration retains the values in an interval nested within the previous one. The loop therefore runs on the
    column's value counts, and the full DataFrame is compared with the intervals only once, at the end.
    """
    if threshold <= 1:
        raise ValueError(
            f"A threshold of {threshold} deviations could remove every row; it must exceed 1"
        )
    counts_df = checkpoint(
        melt_numeric(df, [name]).groupBy("value").agg(F.count("*").alias("n"))
    )
    intervals = _compute_trim_bounds(counts_df, threshold)
    lower_bounds = nested_literal([lower for lower, _ in intervals], "array<double>")
    negated_upper_bounds = nested_literal(
        [-upper for _, upper in intervals], "array<double>"
    )
    value = column(name).cast("double")
    n_rounds = len(intervals)
    rounds_retained = F.least(
        search_sorted_right(lower_bounds, n_rounds, value),
        search_sorted_right(negated_upper_bounds, n_rounds, -value),
    )
    return nullify_non_finite(df, name).withColumn(
        "removed_in_round",
        F.when(value.isNotNull() & (rounds_retained < n_rounds), rounds_retained + 1),
    )


def _compute_trim_bounds(
    counts_df: DataFrame, threshold: float
) -> list[tuple[float, float]]:
    intervals, remaining_df = [], counts_df
    mean = counts_df.selectExpr("sum(value * n) / sum(n)").first()[0]
    while mean is not None:
        # Moments about the previous mean lose precision after a large mean shift, so they are recomputed in that case.
        deviation = f"(value - {double_sql(mean)})"
        mean_shift, second_moment, min_value, max_value = remaining_df.selectExpr(
            f"sum({deviation} * n) / sum(n)",
            f"sum({deviation} * {deviation} * n) / sum(n)",
            "min(value)",
            "max(value)",
        ).first()
        if min_value == max_value:
            break
        previous_mean = mean
        mean = mean + mean_shift
        variance = second_moment - mean_shift * mean_shift
        if variance < 0.01 * second_moment and mean != previous_mean:
            continue
        max_deviation = threshold * max(variance, 0.0) ** 0.5
        lower = max(min_value, mean - max_deviation)
        upper = min(max_value, mean + max_deviation)
        if (lower, upper) == (min_value, max_value):
            break
        intervals.append((lower, upper))
        remaining_df = counts_df.filter(F.col("value").between(lower, upper))
    return intervals


def get_outlier_rows(df: DataFrame, name: str, k: float = 1.5) -> DataFrame:
    """Return the rows where column ``name`` is outside its IQR fences, with the fences added as columns."""
    fences = IqrFences.fit(df, name, k)
    if not fences.columns:
        raise ValueError(f"Column {name!r} is not numeric")
    lower, upper = map(double_sql, fences.bounds(name))
    outliers_df = (
        fences.flag(df, suffix="_is_outside")
        .filter(quoted(f"{name}_is_outside"))
        .drop(f"{name}_is_outside")
    )
    return with_sql_columns(outliers_df, {"lower_fence": lower, "upper_fence": upper})


def outlier_impact(df: DataFrame, fences: IqrFences, category: str) -> DataFrame:
    """Count each column's outliers by ``category``, alongside the column's overall outlier count, min and max."""
    outliers_df = fences.judge_values(df, [category]).filter("side IS NOT NULL")
    counts_df = outliers_df.groupBy("column_no", quoted(category)).agg(
        F.count("*").alias("n_outliers"),
        F.min("value").alias("smallest"),
        F.max("value").alias("largest"),
    )
    counts_df = checkpoint(counts_df)
    totals_df = counts_df.groupBy("column_no").agg(
        F.sum("n_outliers").alias("column_outliers"),
        F.min("smallest").alias("column_min"),
        F.max("largest").alias("column_max"),
    )
    return with_column_names(
        counts_df.drop("smallest", "largest").join(F.broadcast(totals_df), "column_no"),
        fences.columns,
    )


def box_stats(df: DataFrame, fences: IqrFences) -> DataFrame:
    """Compute box plot statistics. Whiskers extend to the most extreme non-outliers, and at least to Q1 and Q3."""
    by_column = fences.judge_values(df).groupBy("column_no")
    stats_df = by_column.agg(
        F.expr("count(*) AS n"),
        F.expr("min(value) FILTER (WHERE side IS NULL) AS lowest"),
        F.expr("max(value) FILTER (WHERE side IS NULL) AS highest"),
        F.expr("count_if(side = 'low') AS n_below"),
        F.expr("count_if(side = 'high') AS n_above"),
    )
    return (
        fences.table(df.sparkSession)
        .join(
            F.broadcast(with_column_names(stats_df, fences.columns)),
            "column_name",
            "left",
        )
        .fillna(0, ["n", "n_below", "n_above"])
        .selectExpr(
            "column_name",
            "n",
            "q1",
            "median",
            "q3",
            "lower_fence",
            "upper_fence",
            "least(lowest, q1) AS whisker_low",
            "greatest(highest, q3) AS whisker_high",
            "n_below",
            "n_above",
        )
    )


def count_outliers_by_group(
    df: DataFrame, name: str, by: Sequence[str], k: float = 1.5
) -> DataFrame:
    """Return ``n_outliers`` for each ``by`` group using per-group IQR fences. Groups with no values are omitted."""
    values_df = melt_numeric(df, [name], by).drop("column_no")
    scaled_iqr = f"{double_sql(k)} * (quantiles[1] - quantiles[0])"
    fences_df = grouped_quantiles(values_df, by, [0.25, 0.75]).selectExpr(
        *map(quoted, by),
        f"quantiles[0] - {scaled_iqr} AS lower_fence",
        f"quantiles[1] + {scaled_iqr} AS upper_fence",
    )
    joined_df = lookup_join(values_df, checkpoint(fences_df), by)
    return joined_df.groupBy(*map(quoted, by)).agg(
        F.expr(f"count_if({_BELOW_LOWER_FENCE} OR {_ABOVE_UPPER_FENCE}) AS n_outliers")
    )


def approx_quartiles(
    df: DataFrame, columns: Columns = None, rank_error: float = 0.0005, k: float = 1.5
) -> DataFrame:
    """Estimate quartiles and IQR fences in a single pass, with a relative rank error of at most ``rank_error``."""
    names = resolve_columns(df, columns, "numeric")
    by_column = melt_numeric(df, names).groupBy("column_no")
    stats_df = by_column.agg(
        F.count("*").alias("n"),
        F.min("value").alias("min_value"),
        F.percentile_approx("value", list(QUARTILES), math.ceil(1 / rank_error)).alias(
            "found"
        ),
        F.max("value").alias("max_value"),
    )
    scaled_iqr = f"{double_sql(k)} * (found[2] - found[0])"
    return with_column_names(
        add_missing_report_rows(stats_df, names, ["n"]), names
    ).selectExpr(
        "column_name",
        "n",
        "min_value",
        "found[0] AS q1",
        "found[1] AS median",
        "found[2] AS q3",
        "max_value",
        f"found[0] - {scaled_iqr} AS lower_fence",
        f"found[2] + {scaled_iqr} AS upper_fence",
    )


def get_extreme_values(
    df: DataFrame, columns: str | Sequence[str], n: int = 50
) -> DataFrame:
    """Return each column's ``n`` smallest ('low') and largest ('high') values; ``place`` ranks each side ascending."""
    names = require_columns(df, columns)
    values_df = df.selectExpr(*(f"double({quoted(name)})" for name in names))
    candidates_df = values_df.mapInArrow(
        partial(_find_partition_extremes, n), "column_no int, side string, value double"
    )
    side_window = Window.partitionBy("column_no", "side")
    ranked_df = candidates_df.withColumn(
        "rank",
        F.row_number().over(
            side_window.orderBy(F.expr("IF(side = 'low', value, -value)"))
        ),
    )
    position = F.row_number().over(side_window.orderBy("value")).alias("place")
    return with_column_names(
        ranked_df.filter(F.col("rank") <= n).select(
            "column_no", "side", position, "value"
        ),
        names,
    )


def _find_partition_extremes(
    n: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield every column's bottom and top ``n`` values in one scan; Spark's built-in top-k needs a scan for each."""
    extremes: dict[int, np.ndarray] = {}
    for batch in batches:
        for index, values in enumerate(to_matrix(batch.columns).T):
            values = np.sort(
                np.append(extremes.get(index, ()), values[np.isfinite(values)])
            )
            extremes[index] = np.delete(values, slice(n, -n))
    for index, values in extremes.items():
        for side, tail in (("low", values[:n]), ("high", values[-n:])):
            labels = {
                "column_no": np.full(len(tail), index, np.int32),
                "side": pa.repeat(side, len(tail)),
            }
            yield pa.record_batch(labels | {"value": tail})
