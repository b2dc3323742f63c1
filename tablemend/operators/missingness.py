"""Assess whether missingness is random by comparing each column's *cohort* with the complete rows.

A column's cohort is the set of rows in which only that column is missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.functions.columns import (
    Columns,
    nested_literal,
    nullify_non_finite,
    melt_numeric,
    melt_text,
    lookup_by_column_index,
    quoted,
    resolve_columns,
    create_local_df,
)
from tablemend.operators.rows import null_count
from tablemend.operators.summary import summarise_values
from tablemend.plans.concurrency import run_concurrently
from tablemend.plans.quantiles import grouped_quantiles

# A cohort's ID is the index of its missing column; this sentinel identifies the complete rows.
_COMPLETE_COHORT = -1


def null_impact_numeric(
    df: DataFrame, columns: Columns = None, features: Columns = None
) -> DataFrame:
    """Report the relative change in each numeric feature's mean, median and variance per cohort vs. complete rows."""
    names = resolve_columns(df, columns)
    features = resolve_columns(df, names if features is None else features, "numeric")
    # Summarise the cohort ID along with the features: it is never null, so its count is the cohort size.
    values_df = melt_numeric(_with_cohort(df, names), [*features, "cohort"], ["cohort"])
    group_keys = ["cohort", "column_no"]
    moments, medians = run_concurrently(
        df.sparkSession,
        lambda: summarise_values(values_df, group_keys)
        .withColumn("variance", F.expr("sd * sd"))
        .collect(),
        lambda: grouped_quantiles(values_df, group_keys, [0.5]).collect(),
    )
    cohort_sizes = {
        row.cohort: row.n for row in moments if row.column_no == len(features)
    }
    statistics = {
        "mean": {(row.cohort, row.column_no): row.mean for row in moments},
        "median": {(row.cohort, row.column_no): row.quantiles[0] for row in medians},
        "variance": {(row.cohort, row.column_no): row.variance for row in moments},
    }
    report_rows = (
        {
            "missing_column": names[cohort],
            "feature": feature,
            "n_cohort": size,
            "n_complete": cohort_sizes.get(_COMPLETE_COHORT, 0),
        }
        | {
            f"{stat_name}_change": _relative_change(
                stat_values.get((_COMPLETE_COHORT, index)),
                stat_values.get((cohort, index)),
            )
            for stat_name, stat_values in statistics.items()
        }
        for cohort, size in sorted(cohort_sizes.items())
        if cohort != _COMPLETE_COHORT
        for index, feature in enumerate(features)
    )
    schema = """missing_column string, feature string, n_cohort bigint, n_complete bigint,
                mean_change double, median_change double, variance_change double"""
    return create_local_df(df.sparkSession, report_rows, schema)


def null_impact_categorical(
    df: DataFrame, features: Sequence[str], columns: Columns = None
) -> DataFrame:
    """Report the count and proportion of each feature value in each cohort and in the complete rows."""
    names = resolve_columns(df, columns)
    features = resolve_columns(df, features)
    cohort_df = _with_cohort(df, names)
    cohort_sizes = dict(cohort_df.groupBy("cohort").count().collect())
    values_df = melt_text(cohort_df, features, ["cohort"]).filter("value IS NOT NULL")
    counts_df = values_df.groupBy("cohort", "column_no", "value").agg(
        F.count("*").alias("n")
    )

    # Replicate the complete-row counts for every cohort. Fan-out is bounded: there is at most one cohort per column.
    is_complete = F.col("cohort") == _COMPLETE_COHORT
    cohort_ids = nested_literal(
        [cohort for cohort in cohort_sizes if cohort != _COMPLETE_COHORT], "array<int>"
    )
    comparison_cohort = F.explode(
        F.when(is_complete, cohort_ids).otherwise(F.array("cohort"))
    )
    cohort_size = lookup_by_column_index(
        map(cohort_sizes.get, range(len(names))), "bigint", "cohort"
    )
    return (
        counts_df.select(
            "column_no",
            "value",
            "n",
            is_complete.alias("is_complete"),
            comparison_cohort.alias("cohort"),
        )
        .groupBy("cohort", "column_no", "value")
        .agg(
            F.expr("sum(IF(is_complete, 0, n)) AS n_cohort"),
            F.expr("sum(IF(is_complete, n, 0)) AS n_complete"),
        )
        .select(
            lookup_by_column_index(names, "string", "cohort").alias("missing_column"),
            lookup_by_column_index(features, "string").alias("feature"),
            "value",
            "n_cohort",
            "n_complete",
            (F.col("n_cohort") / cohort_size).alias("cohort_share"),
            F.try_divide(
                "n_complete", F.lit(cohort_sizes.get(_COMPLETE_COHORT, 0))
            ).alias("complete_share"),
        )
        .filter("feature != missing_column")
    )


def _with_cohort(df: DataFrame, names: Sequence[str]) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {quoted(name)} IS NULL THEN {index}" for index, name in enumerate(names)
    )
    cohort = F.when(
        null_count(names) <= 1,
        F.expr(f"CASE {when_clauses} ELSE {_COMPLETE_COHORT} END"),
    )
    # Use explode instead of a plain projection so that the filter does not re-evaluate the cohort expression.
    return (
        nullify_non_finite(df, names)
        .withColumn("cohort", F.explode(F.array(cohort)))
        .filter("cohort IS NOT NULL")
    )


def _relative_change(baseline: float | None, observed: float | None) -> float | None:
    return (
        (observed - baseline) / baseline if baseline and observed is not None else None
    )
