"""Detect and repair negative values in columns that should be non-negative. Zero and missing values are not negative."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.functions.columns import (
    Columns,
    nullify_non_finite,
    melt_numeric,
    quoted,
    require_choice,
    resolve_columns,
    with_sql_columns,
    with_column_names,
)

NEGATIVE_STRATEGIES = ("abs", "zero", "drop_rows")


def any_negative(names: Sequence[str]) -> Column:
    """Return a predicate that is true if any of the named columns is negative. It is never null."""
    return F.expr(
        " OR ".join(["false", *(f"({quoted(name)} < 0) IS TRUE" for name in names)])
    )


def repair_negatives(
    df: DataFrame, strategy: str = "abs", columns: Columns = None
) -> DataFrame:
    """Repair negative values with the ``abs``, ``zero`` or ``drop_rows`` strategy. Non-numeric columns are skipped."""
    require_choice("strategy for negative values", strategy, NEGATIVE_STRATEGIES)
    names = resolve_columns(df, columns, "numeric")
    cleaned_df = nullify_non_finite(df, names)
    if strategy == "drop_rows":
        return cleaned_df.filter(~any_negative(names))
    if strategy == "abs":
        return with_sql_columns(
            cleaned_df, {name: f"abs({quoted(name)})" for name in names}
        )
    dtypes = dict(df.dtypes)
    clip_exprs = {
        name: f"IF({quoted(name)} < 0, CAST(0 AS {dtypes[name]}), {quoted(name)})"
        for name in names
    }
    return with_sql_columns(cleaned_df, clip_exprs)


def negative_report(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Count rows per distinct negative value (``n_rows``) and in total (``column_negatives``) for each numeric column."""
    names = resolve_columns(df, columns, "numeric")
    counts_df = (
        melt_numeric(df, names)
        .filter("value < 0")
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("n_rows"))
    )
    totals_df = counts_df.groupBy("column_no").agg(
        F.sum("n_rows").alias("column_negatives")
    )
    return with_column_names(counts_df.join(F.broadcast(totals_df), "column_no"), names)
