"""Data profiling job: builds all reports for a raw table and publishes each to its own directory."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.columns import ROW_ID, select_columns, resolve_columns
from tablemend.jobs.spec import TableSpec
from tablemend.operators import (
    categories,
    correlation,
    density,
    duplicates,
    missingness,
    outliers,
    rows,
    summary,
)
from tablemend.operators.imputation import fill_numeric_nulls, fit_medians
from tablemend.operators.negatives import negative_report
from tablemend.plans.concurrency import map_concurrently, run_concurrently
from tablemend.sources.files import publish_table
from tablemend.sources.storage import checkpoint, stage


def profile_table(
    spark: SparkSession, path: str, spec: TableSpec, output: str
) -> DataFrame:
    """Publish all reports on the table at ``path`` as ``NAME.parquet`` in ``output``, and return the overview."""
    builders = _get_report_builders(spec.read(spark, path), spec)
    dfs = map_concurrently(
        spark,
        lambda name: publish_table(builders[name](), f"{output}/{name}.parquet"),
        builders,
    )
    return dict(zip(builders, dfs))["overview"]


class SharedProfileStats(NamedTuple):
    """Quartiles, moments and duplicate groups, computed once and shared across reports."""

    quartiles: summary.Quartiles
    moments: DataFrame
    repeats: DataFrame

    @classmethod
    def of(cls, df: DataFrame, spec: TableSpec) -> SharedProfileStats:
        results = run_concurrently(
            df.sparkSession,
            lambda: summary.fit_quartiles(df, spec.columns),
            lambda: checkpoint(
                summary.column_moments(df, resolve_columns(df, spec.columns, "numeric"))
            ),
            lambda: duplicates.duplicate_groups(df, spec.columns),
        )
        return cls(*results)


def build_overview(
    df: DataFrame, spec: TableSpec, shared_stats: SharedProfileStats | None = None
) -> DataFrame:
    """Return one row per column with its type, missingness, numeric statistics and the table's duplicate row count."""
    quartiles, moments, duplicate_groups_df = shared_stats or SharedProfileStats.of(
        df, spec
    )
    n_duplicates = (
        duplicate_groups_df.agg(F.sum(F.col("group_size") - 1)).first()[0] or 0
    )
    info_df = summary.table_info(df, spec.columns).withColumn(
        "n_surplus_rows", F.lit(n_duplicates).cast("bigint")
    )
    stats_df = summary.describe_numeric(df, spec.columns, quartiles, moments).drop("n")
    return info_df.join(F.broadcast(stats_df), "column_name", "left")


def compute_label_correlations(
    df: DataFrame, spec: TableSpec, medians: Mapping[str, float | None] | None = None
) -> DataFrame:
    """Rank the numeric columns by correlation with the label.

    Incomplete rows are kept only if all their missing values are in median-imputed or randomly imputed string columns.
    """
    imputed_df = fill_numeric_nulls(
        df, medians or fit_medians(df, spec.filled_by("median"))
    )
    random_fill_text_cols = resolve_columns(df, spec.filled_by("random"), "text")
    required_cols = [name for name in spec.columns if name not in random_fill_text_cols]
    return correlation.target_correlation(imputed_df, spec.target, required_cols)


def select_incomplete_row_noise(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the noise columns of incomplete rows. The result is materialized because the filter scans every column."""
    return stage(
        select_columns(rows.filter_any_null(df, spec.columns), [ROW_ID, *spec.noise]),
        "noise",
    )


def _get_report_builders(
    df: DataFrame, spec: TableSpec
) -> dict[str, Callable[[], DataFrame]]:
    """Return a mapping from report name to the function that builds it."""
    shared_stats, incomplete_df = run_concurrently(
        df.sparkSession,
        lambda: SharedProfileStats.of(df, spec),
        lambda: select_incomplete_row_noise(df, spec),
    )
    quartiles = shared_stats.quartiles
    fences = outliers.IqrFences(quartiles)
    medians = {
        name: quartiles[name][1]
        for name in spec.filled_by("median")
        if name in quartiles
    }
    text_cols = resolve_columns(df, spec.columns, "text")
    category_cols = [name for name in text_cols if name not in spec.noise]
    builders = {
        "null_impact_numeric": lambda: missingness.null_impact_numeric(
            df, spec.columns, spec.features
        ),
        "target_correlation": lambda: compute_label_correlations(df, spec, medians),
        "density_curves": lambda: density.density_curves(
            df, spec.columns, moments=shared_stats.moments
        ),
        "noise_profile": lambda: density.profile_distributions(
            incomplete_df, spec.noise
        ),
        "overview": lambda: build_overview(df, spec, shared_stats),
        "repeated_rows": lambda: duplicates.get_duplicate_rows(
            df, spec.columns, shared_stats.repeats
        ),
        "correlation_matrix": lambda: correlation.correlation_matrix(df, spec.columns),
        "null_impact_categorical": lambda: missingness.null_impact_categorical(
            df, category_cols, spec.columns
        ),
        "outlier_impact": lambda: outliers.outlier_impact(
            df, fences.only(spec.watched), spec.target
        ),
        "box_stats": lambda: outliers.box_stats(df, fences),
        "category_shares": lambda: categories.category_proportions(
            df, [*text_cols, *spec.categorical]
        ),
        "noise_values": lambda: categories.category_counts(
            incomplete_df, resolve_columns(df, spec.noise, "text")
        ),
        "negative_values": lambda: negative_report(df, spec.non_negative),
        "first_rows": lambda: rows.head_rows(df),
        "emptiest_rows": lambda: rows.filter_all_null(df, [*spec.fills, spec.target]),
    }
    if spec.watched:
        builders["extreme_values"] = lambda: outliers.get_extreme_values(
            df, spec.watched
        )
    return builders
