"""Queries that detect, summarise and remove outliers in the patient table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.columns import ROW_ID, nullify_non_finite
from tablemend.operators import isolation, outliers
from tablemend.operators.outliers import IqrFences
from tablemend.operators.quality import quality_by_group
from tablemend.queries.patients import (
    PATIENTS,
    resolve_output_dir,
    load_patients,
    records,
)
from tablemend.sources.files import publish_table


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and IQR fences of each clinical measure."""
    return IqrFences.fit(load_patients(spark, data_dir), PATIENTS.watched).table(spark)


def flag_iqr(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag the clinical measures of each visit that fall outside their IQR fences, and publish the fences."""
    patients_df = load_patients(spark, data_dir)
    fences = IqrFences.fit(patients_df, PATIENTS.watched)
    publish_table(
        fences.table(spark), f"{resolve_output_dir(spark, output)}/fences.csv"
    )
    flags = [f"{name}_outlier" for name in fences.columns]
    return fences.flag(patients_df).selectExpr(
        ROW_ID, *flags, " + ".join(f"int({flag})" for flag in flags) + " AS n_flags"
    )


def flag_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for each visit's clinical measures and flag values beyond three standard deviations."""
    flagged_df = outliers.flag_zscore(load_patients(spark, data_dir), PATIENTS.watched)
    return flagged_df.select(
        ROW_ID,
        *[name + suffix for name in PATIENTS.watched for suffix in ("_z", "_outlier")],
    )


def flag_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visit's isolation forest anomaly score across all measures and flag the top 1%."""
    measures_df = load_patients(spark, data_dir).select(ROW_ID, *PATIENTS.measures)
    return isolation.flag_isolation_forest(measures_df).select(
        ROW_ID, "is_scored", "score", "is_outlier"
    )


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove records with a glucose IQR outlier or a cholesterol z-score outlier, flagging both before filtering."""
    records_df = records(spark, data_dir)
    flagged_df = outliers.flag_zscore(
        outliers.flag_iqr(records_df, "glucose"), "cholesterol"
    )
    for flag in ("glucose_outlier", "cholesterol_outlier"):
        flagged_df = outliers.remove_outliers(flagged_df, flag)
    return nullify_non_finite(flagged_df.select(records_df.columns))


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the round, if any, in which iterative z-score trimming removes each triglyceride value.

    Multiple rounds are needed because extreme outliers initially mask smaller ones.
    """
    return outliers.trim_until_stable(
        load_patients(spark, data_dir).select(ROW_ID, "triglycerides"), "triglycerides"
    )


def glucose_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rows of visits whose glucose falls outside the IQR fences."""
    return nullify_non_finite(
        outliers.get_outlier_rows(load_patients(spark, data_dir), "glucose")
    )


def outlier_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rows of visits that are labelled healthy but have a cholesterol outlier."""
    outliers_df = outliers.get_outlier_rows(
        load_patients(spark, data_dir), "cholesterol"
    )
    return nullify_non_finite(outliers_df.filter(F.col(PATIENTS.target) == "Healthy"))


def outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers by medical condition to help distinguish illness from data entry errors."""
    patients_df = load_patients(spark, data_dir)
    return outliers.outlier_impact(
        patients_df, IqrFences.fit(patients_df, PATIENTS.watched), PATIENTS.target
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric column."""
    records_df = records(spark, data_dir)
    return outliers.box_stats(records_df, IqrFences.fit(records_df))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and IQR fences for each numeric column in a single pass."""
    return outliers.approx_quartiles(records(spark, data_dir))


def extreme_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 smallest and 50 largest values of each clinical measure to show whether outliers are isolated."""
    return outliers.get_extreme_values(load_patients(spark, data_dir), PATIENTS.watched)


def clinic_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, missing values, negative values and glucose outliers per clinic to trace bad data."""
    report_df = quality_by_group(
        load_patients(spark, data_dir),
        ["clinic_id"],
        PATIENTS.columns,
        target=PATIENTS.target,
        non_negative=PATIENTS.non_negative,
        measure="glucose",
    )
    return report_df.withColumnRenamed("n_outliers", "n_glucose_outliers")
