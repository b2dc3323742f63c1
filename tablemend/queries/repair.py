"""Queries that handle missing and invalid negative values in the patient table, by one strategy or the full pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.columns import ROW_ID, nullify_non_finite
from tablemend.operators import imputation
from tablemend.operators.encoding import NULL_TOKEN
from tablemend.operators.negatives import repair_negatives
from tablemend.operators.summary import missing_counts
from tablemend.queries.patients import (
    NUMERIC_FEATURES,
    PATIENTS,
    build_cleaning_pipeline,
    resolve_output_dir,
    load_patients,
    records,
)
from tablemend.sources.files import publish_table


def clean_patients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove duplicates, negatives and noise columns, impute often-missing features (not the label) and publish."""
    return publish_table(
        build_cleaning_pipeline(spark, data_dir).rows,
        f"{resolve_output_dir(spark, output)}/cleaned.parquet",
    )


def drop_null_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop columns with missing values, publish the result and report which columns were dropped."""
    patients_df = load_patients(spark, data_dir)
    pruned_df = imputation.drop_null_columns(patients_df, PATIENTS.columns)
    published_df = publish_table(
        pruned_df, f"{resolve_output_dir(spark, output)}/without_gaps.parquet"
    )
    is_dropped = ~F.col("column_name").isin(published_df.columns)
    report_columns = {
        "is_dropped": is_dropped,
        "n_rows": F.lit(published_df.count()).cast("bigint"),
    }
    return missing_counts(patients_df, PATIENTS.columns).withColumns(report_columns)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with the column mean."""
    return imputation.impute_mean(records(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with the exact column median."""
    return imputation.impute_median(records(spark, data_dir))


def impute_median_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features with the exact per-clinic median."""
    features_df = load_patients(spark, data_dir).select(
        ROW_ID, "clinic_id", *NUMERIC_FEATURES
    )
    return imputation.impute_group_median(features_df, ["clinic_id"])


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with the column mode."""
    return imputation.impute_mode(records(spark, data_dir))


def impute_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the often-missing features alongside copies imputed by randomly sampling observed values."""
    column_copies = {f"{name}_filled": F.col(name) for name in PATIENTS.fills}
    features_df = nullify_non_finite(
        load_patients(spark, data_dir).select(ROW_ID, *PATIENTS.fills)
    ).withColumns(column_copies)
    return imputation.impute_random(features_df, column_copies)


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing categories with a sentinel value and missing notes with an empty string."""
    fill_values = {
        "gender": NULL_TOKEN,
        PATIENTS.target: NULL_TOKEN,
        "random_notes": "",
    }
    return imputation.impute_constant(
        nullify_non_finite(records(spark, data_dir)), fill_values
    )


def fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing values from the previous non-missing value in each column."""
    return imputation.fill_forward(records(spark, data_dir))


def fill_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill missing values from the next non-missing value in each column."""
    return imputation.fill_backward(records(spark, data_dir))


def negatives_to_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace invalid negative values with their absolute values."""
    return nullify_non_finite(
        repair_negatives(records(spark, data_dir), "abs", PATIENTS.non_negative)
    )


def negatives_to_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace invalid negative values with zero."""
    return nullify_non_finite(
        repair_negatives(records(spark, data_dir), "zero", PATIENTS.non_negative)
    )


def drop_negative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records that contain an invalid negative value."""
    return nullify_non_finite(
        repair_negatives(records(spark, data_dir), "drop_rows", PATIENTS.non_negative)
    )
