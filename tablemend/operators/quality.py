"""Combined duplicate, missing value, negative value and outlier checks for each data source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.functions.columns import nullify_non_finite, quoted, require_columns
from tablemend.operators.negatives import any_negative
from tablemend.operators.outliers import count_outliers_by_group
from tablemend.operators.rows import null_count
from tablemend.plans.lookup import join_null_safe


def quality_by_group(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    *,
    target: str,
    non_negative: Sequence[str],
    measure: str,
) -> DataFrame:
    """Count the total rows and the rows failing each data quality check per ``by`` group.

    ``n_surplus`` (duplicates) and ``n_incomplete`` are computed over ``columns``, which must include ``target``
    (``n_unlabelled``) and the ``non_negative`` columns (``n_negative``). ``n_outliers`` counts outliers in ``measure``
    using per-group IQR fences.
    """
    group_keys = require_columns(df, [*by, *columns])
    distinct_df = (
        nullify_non_finite(df, columns)
        .groupBy(*map(quoted, group_keys))
        .agg(F.count("*").alias("_copies"))
    )
    checks = {
        "n_incomplete": null_count(columns) > 0,
        "n_unlabelled": null_count([target]) > 0,
        "n_negative": any_negative(non_negative),
    }
    counts_df = distinct_df.groupBy(*map(quoted, by)).agg(
        F.sum("_copies").alias("n_rows"),
        F.expr("sum(_copies - 1) AS n_surplus"),
        *[
            F.sum(F.when(failed, F.col("_copies")).otherwise(0)).alias(name)
            for name, failed in checks.items()
        ],
    )
    return join_null_safe(
        counts_df, count_outliers_by_group(df, measure, by), by, "left"
    ).fillna(0, ["n_outliers"])
