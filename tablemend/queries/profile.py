"""Profiling queries for the raw patient table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.jobs import profiling
from tablemend.operators import (
    categories,
    correlation,
    density,
    missingness,
    negatives,
    summary,
)
from tablemend.operators.rows import union_tables
from tablemend.queries.patients import (
    PATIENTS,
    TEXT_COLUMNS,
    BINARY_COLUMNS,
    load,
    resolve_output_dir,
    load_patients,
    records,
    table_path,
)
from tablemend.sources.files import publish_table


def profile_session(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all profiling reports for the patient table and return the column summary."""
    return profiling.profile_table(
        spark,
        table_path(data_dir, "patients"),
        PATIENTS,
        resolve_output_dir(spark, output),
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the patient table."""
    return summary.table_shape(load_patients(spark, data_dir))


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and non-missing count of each column in the patient table."""
    patients_df = load_patients(spark, data_dir)
    return summary.table_info(patients_df, patients_df.columns)


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each record column."""
    return summary.missing_counts(records(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return summary.describe_numeric(records(spark, data_dir))


def detect_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each column of the patient and visit notes tables as numeric, datetime, categorical or free text."""
    return _detect_column_types(spark, data_dir, approximate=False)


def approx_detect_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each string column as categorical or free text using approximate distinct counts."""
    return _detect_column_types(spark, data_dir, approximate=True).filter(
        "kind IN ('categorical', 'text')"
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value counts of each string column."""
    return categories.category_counts(records(spark, data_dir))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts and proportions for the string and binary columns, with and without missing values."""
    return categories.category_proportions(
        load_patients(spark, data_dir), [*TEXT_COLUMNS, *BINARY_COLUMNS]
    )


def binary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the yes and no answers for smoking, alcohol and family history."""
    return categories.binary_counts(load_patients(spark, data_dir), BINARY_COLUMNS)


def negative_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report negative values in columns that must be non-negative."""
    return negatives.negative_report(
        load_patients(spark, data_dir), PATIENTS.non_negative
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram for each measurement column."""
    return density.histogram(load_patients(spark, data_dir), PATIENTS.measures)


def normal_fit_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a normal curve to each measurement column. Compare it with the histogram to choose a scaling method."""
    return density.fit_normal_curves(load_patients(spark, data_dir), PATIENTS.measures)


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the kernel density estimate of each numeric column at 1,000 points."""
    return density.density_curves(records(spark, data_dir))


def noise_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the numeric noise column's distribution over incomplete records and publish their note value counts."""
    incomplete_df = profiling.select_incomplete_row_noise(
        load_patients(spark, data_dir), PATIENTS
    )
    note_counts_df = categories.category_counts(incomplete_df, "random_notes")
    publish_table(
        note_counts_df, f"{resolve_output_dir(spark, output)}/note_counts.parquet"
    )
    return density.profile_distributions(incomplete_df, "noise_col").drop("column_name")


def null_impact_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare numeric feature statistics between records with exactly one missing value and complete records."""
    return missingness.null_impact_numeric(
        records(spark, data_dir), features=PATIENTS.features
    )


def null_impact_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gender and condition between records with exactly one missing value and complete records."""
    return missingness.null_impact_categorical(
        records(spark, data_dir), ["gender", PATIENTS.target]
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric columns over complete records."""
    return correlation.correlation_matrix(records(spark, data_dir))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric columns by their correlation with the label-encoded condition."""
    return profiling.compute_label_correlations(records(spark, data_dir), PATIENTS)


def _detect_column_types(
    spark: SparkSession, data_dir: str, approximate: bool
) -> DataFrame:
    def detect_table_types(table_name: str) -> DataFrame:
        types_df = summary.detect_types(
            load(spark, data_dir, table_name), approximate=approximate
        )
        return types_df.select(F.lit(table_name).alias("table_name"), "*")

    return union_tables(
        detect_table_types("patients"), detect_table_types("visit_notes")
    )
