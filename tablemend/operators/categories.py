"""Value counts for categorical columns. Values are reported as strings and compared exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.functions.columns import (
    Columns,
    as_list,
    melt_numeric,
    melt_text,
    add_missing_report_rows,
    resolve_columns,
    with_column_names,
)
from tablemend.sources.storage import checkpoint


def category_counts(
    df: DataFrame, columns: Columns = None, count_gaps: bool = False
) -> DataFrame:
    """Return ``n_rows`` for each value of each column. Defaults to the string columns."""
    names = resolve_columns(df, columns, "text" if columns is None else None)
    long_df = melt_text(df, names)
    filtered_df = long_df if count_gaps else long_df.filter("value IS NOT NULL")
    return with_column_names(
        filtered_df.groupBy("column_no", "value").agg(F.count("*").alias("n_rows")),
        names,
    )


def category_proportions(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Return value counts, including null, with each as a proportion of all rows and of non-null rows."""
    counts = checkpoint(category_counts(df, columns, count_gaps=True))
    column_totals = counts.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_all"),
        F.expr("sum(n_rows) FILTER (WHERE value IS NOT NULL) AS n_present"),
    )
    return counts.join(F.broadcast(column_totals), "column_name").selectExpr(
        "column_name",
        "value",
        "n_rows",
        "n_rows / n_all AS share_of_all",
        "IF(value IS NULL, NULL, n_rows / n_present) AS share_of_present",
    )


def binary_counts(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Count zeros (``n_no``) and ones (``n_yes``) in binary columns. Columns not in ``df`` are skipped."""
    names = [name for name in as_list(columns) if name in df.columns]
    grouped = melt_numeric(df, names).groupBy("column_no")
    report = grouped.agg(
        F.expr("count_if(value = 0) AS n_no"), F.expr("count_if(value = 1) AS n_yes")
    )
    return with_column_names(
        add_missing_report_rows(report, names, ["n_no", "n_yes"]), names
    )
