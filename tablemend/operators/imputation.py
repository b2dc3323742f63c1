"""Missing value imputation. Observed values never change, and all-null columns stay null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablemend.functions.columns import (
    ROW_ID,
    Columns,
    double_sql,
    cast_to_finite_doubles,
    nullify_non_finite,
    melt_numeric,
    select_columns,
    quoted,
    require_choice,
    require_columns,
    resolve_columns,
    with_sql_columns,
)
from tablemend.operators import frequencies
from tablemend.operators.rows import drop_columns
from tablemend.operators.summary import collect_summary, missing_counts
from tablemend.plans.lookup import lookup_join
from tablemend.plans.ordering import with_bucket
from tablemend.plans.quantiles import column_quantiles, grouped_quantiles
from tablemend.sources.storage import checkpoint


def fill_numeric_nulls(
    df: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Cast numeric columns to double and fill their nulls with previously fitted statistics."""
    fill_exprs = {
        name: f"coalesce({quoted(name)}, {double_sql(value)})"
        for name, value in fill_values.items()
    }
    return with_sql_columns(cast_to_finite_doubles(df, list(fill_values)), fill_exprs)


def fit_medians(df: DataFrame, columns: Columns = None) -> dict[str, float | None]:
    """Return the exact median of each numeric column, averaging the two middle values for even counts."""
    return {
        name: quantiles[0]
        for name, quantiles in column_quantiles(
            df, resolve_columns(df, columns, "numeric"), [0.5]
        ).items()
    }


def impute_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill missing values with the constant given for each column."""
    cleaned_df = nullify_non_finite(df, list(values))
    return cleaned_df.withColumns(
        {name: F.coalesce(quoted(name), F.lit(value)) for name, value in values.items()}
    )


def impute_mean(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Fill missing values with the column mean. Non-numeric columns are skipped."""
    summaries = collect_summary(df, resolve_columns(df, columns, "numeric"))
    return fill_numeric_nulls(
        df, {name: summary.mean for name, summary in summaries.items()}
    )


def impute_median(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Fill missing values with the exact column median. Non-numeric columns are skipped."""
    return fill_numeric_nulls(df, fit_medians(df, columns))


def impute_group_median(
    df: DataFrame, by: Sequence[str], columns: Columns = None
) -> DataFrame:
    """Fill missing numeric values with the exact median of each ``by`` group. Null keys also form a group."""
    by = require_columns(df, by)
    names = [name for name in resolve_columns(df, columns, "numeric") if name not in by]
    if not names:
        return df
    medians_df = grouped_quantiles(
        melt_numeric(df, names, by), ["column_no", *by], [0.5]
    )
    median_exprs = [
        F.expr(f"max(IF(column_no = {index}, quantiles[0], NULL)) AS _median_{index}")
        for index in range(len(names))
    ]
    joined_df = lookup_join(
        cast_to_finite_doubles(df, names),
        checkpoint(medians_df.groupBy(*map(quoted, by)).agg(*median_exprs)),
        by,
    )
    fill_exprs = {
        name: f"coalesce({quoted(name)}, _median_{index})"
        for index, name in enumerate(names)
    }
    return select_columns(with_sql_columns(joined_df, fill_exprs), df.columns)


def impute_mode(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Fill missing values in columns of any type with the mode. Ties resolve to the smallest value."""
    names = resolve_columns(df, columns)
    return (
        impute_constant(
            df, frequencies.compute_modes(nullify_non_finite(df, names), names)
        )
        if names
        else df
    )


def impute_random(df: DataFrame, columns: Columns = None, seed: int = 42) -> DataFrame:
    """Fill missing values by sampling observed values with replacement, preserving each column's distribution.

    Sampling depends only on the seed and the data, not on storage layout or partitioning.
    """
    require_columns(df, ROW_ID)
    names = resolve_columns(df, columns)
    return (
        frequencies.fill_with_random_samples(nullify_non_finite(df, names), names, seed)
        if names
        else df
    )


def fill_forward(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Forward-fill each column with its last observed value. Leading nulls stay null."""
    return _fill_directional(df, resolve_columns(df, columns), downwards=True)


def fill_backward(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Backward-fill each column with its next observed value. Trailing nulls stay null."""
    return _fill_directional(df, resolve_columns(df, columns), downwards=False)


def _fill_directional(
    df: DataFrame, names: Sequence[str], downwards: bool
) -> DataFrame:
    """Fill within ``row_id`` buckets, prepending to each a seed row of the last non-null values from prior buckets."""
    if not names:
        return df
    bucketed_df = with_bucket(nullify_non_finite(df, names), [ROW_ID], df.count())
    sort_order = F.asc_nulls_first if downwards else F.desc_nulls_first
    last_value_agg = "max_by" if downwards else "min_by"

    def get_last_non_null(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.last(quoted(name), ignorenulls=True).over(window) for name in names
        }

    last_values_df = bucketed_df.groupBy("_bucket").agg(
        *[
            F.expr(
                f"{last_value_agg}({name}, IF({name} IS NULL, NULL, {ROW_ID})) AS {name}"
            )
            for name in map(quoted, names)
        ]
    )
    # An unpartitioned window is safe here: there is one row per bucket, and the bucket count is bounded.
    prior_buckets_window = Window.orderBy(sort_order("_bucket")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_rows_df = last_values_df.withColumns(get_last_non_null(prior_buckets_window))
    fill_window = (
        Window.partitionBy("_bucket")
        .orderBy(sort_order(ROW_ID))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = bucketed_df.unionByName(
        seed_rows_df, allowMissingColumns=True
    ).withColumns(get_last_non_null(fill_window))
    return filled_df.filter(F.col(ROW_ID).isNotNull()).drop("_bucket")


def drop_null_columns(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Drop each listed column that contains a missing value. All rows are kept."""
    counts = missing_counts(df, columns).collect()
    return drop_columns(df, [row.column_name for row in counts if row.n_missing])


FILL_STRATEGIES = {
    "mean": impute_mean,
    "median": impute_median,
    "mode": impute_mode,
    "random": impute_random,
    "forward": fill_forward,
    "backward": fill_backward,
}


def handle_missing_values(
    df: DataFrame, strategy: str = "mean", columns: Columns = None
) -> DataFrame:
    """Apply one of ``FILL_STRATEGIES`` by name, or 'drop_columns'."""
    strategies = {**FILL_STRATEGIES, "drop_columns": drop_null_columns}
    require_choice("strategy for gaps", strategy, strategies)
    return strategies[strategy](df, columns)
