"""Drift queries: labelled vs. unlabelled visits, new arrivals vs. existing visits, and each clinic vs. the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.jobs.comparison import compare_label_halves, compare_tables
from tablemend.operators import density, drift
from tablemend.queries.patients import (
    PATIENTS,
    load_arrivals,
    build_cleaning_pipeline,
    filter_labelled,
    resolve_output_dir,
    load_patients,
    filter_unlabelled,
)

NUMERIC_DRIFT_COLUMNS = (*PATIENTS.measures, "noise_col")
CATEGORICAL_DRIFT_COLUMNS = (*PATIENTS.categorical, "clinic_id")


def label_drift_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Test each cleaned feature for drift between labelled and unlabelled visits. Label prediction assumes no drift."""
    return compare_label_halves(
        build_cleaning_pipeline(spark, data_dir), resolve_output_dir(spark, output)
    )


def arrival_drift_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Test each raw feature for drift between the patient table and new arrivals, and write a single report."""
    input_dfs = load_patients(spark, data_dir), load_arrivals(spark, data_dir)
    return compare_tables(
        spark, *input_dfs, PATIENTS, resolve_output_dir(spark, output)
    )


def ks_two_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact Kolmogorov-Smirnov test on each numeric column, comparing new arrivals with the patient table."""
    return drift.ks_two_sample(
        load_patients(spark, data_dir),
        load_arrivals(spark, data_dir),
        NUMERIC_DRIFT_COLUMNS,
    )


def chi_square_two_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test on each categorical column, comparing new arrivals with the patient table."""
    return drift.chi_square_two_sample(
        load_patients(spark, data_dir),
        load_arrivals(spark, data_dir),
        CATEGORICAL_DRIFT_COLUMNS,
    )


def share_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of each category in the patient table and in new arrivals."""
    return drift.share_comparison(
        load_patients(spark, data_dir),
        load_arrivals(spark, data_dir),
        CATEGORICAL_DRIFT_COLUMNS,
    )


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled and unlabelled visits in each category."""
    patients_df = load_patients(spark, data_dir)
    return drift.contingency_table(
        filter_labelled(patients_df),
        filter_unlabelled(patients_df),
        PATIENTS.categorical,
    )


def density_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density curve of each measure separately for labelled and unlabelled visits."""
    patients_df = load_patients(spark, data_dir)
    return density.compare_densities(
        {
            "labelled": filter_labelled(patients_df),
            "unlabelled": filter_unlabelled(patients_df),
        },
        PATIENTS.measures,
    )


def drift_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one-vs-rest KS tests on each clinic's measurements to detect miscalibrated devices."""
    return drift.ks_group_against_rest(
        load_patients(spark, data_dir), "clinic_id", PATIENTS.watched
    )


def approx_ks_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the KS statistic for each measure, comparing each month's arrivals with the patient table."""
    arrivals_df = load_arrivals(spark, data_dir).withColumn(
        "month_start", F.trunc(F.col("admitted_at").cast("date"), "month")
    )
    return drift.approx_ks_by_group(
        load_patients(spark, data_dir), arrivals_df, "month_start", PATIENTS.measures
    )
