"""Queries that select, filter, split, union and deduplicate the patient table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.columns import ROW_ID, nullify_non_finite
from tablemend.operators import duplicates, rows
from tablemend.plans.concurrency import map_concurrently
from tablemend.queries.patients import (
    OFTEN_MISSING_COLUMNS,
    PATIENTS,
    load,
    resolve_output_dir,
    load_patients,
    records,
)
from tablemend.sources.files import publish_table


def drop_noise_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the noise columns, which carry no patient information."""
    return nullify_non_finite(
        rows.drop_columns(load_patients(spark, data_dir), PATIENTS.noise)
    )


def select_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric record columns."""
    return nullify_non_finite(rows.select_by_type(records(spark, data_dir), "numeric"))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feature columns in training order, followed by the label."""
    return nullify_non_finite(
        rows.select_features(
            load_patients(spark, data_dir), PATIENTS.target, PATIENTS.features
        )
    )


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five visits as a preview of the table."""
    return nullify_non_finite(rows.head_rows(load_patients(spark, data_dir)))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with no missing values."""
    return rows.filter_complete_rows(records(spark, data_dir))


def rows_any_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with at least one missing value."""
    return rows.filter_any_null(records(spark, data_dir))


def rows_all_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records where all five often-missing columns are null. A high count suggests a common cause."""
    return nullify_non_finite(
        rows.filter_all_null(records(spark, data_dir), OFTEN_MISSING_COLUMNS)
    )


def rows_only_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records where only the label is missing."""
    return rows.filter_only_null(records(spark, data_dir), PATIENTS.target)


def incomplete_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the complete visits and report which values are missing from each incomplete visit."""
    patients_df = load_patients(spark, data_dir)
    publish_table(
        rows.filter_complete_rows(patients_df, PATIENTS.columns),
        f"{resolve_output_dir(spark, output)}/complete_rows.parquet",
    )
    all_five_missing = (
        rows.null_count(OFTEN_MISSING_COLUMNS) == len(OFTEN_MISSING_COLUMNS)
    ).alias("all_five_missing")
    incomplete_df = rows.describe_incomplete_rows(patients_df, PATIENTS.columns)
    return incomplete_df.select(
        ROW_ID, "n_missing", "missing_columns", "only_missing", all_five_missing
    )


def split_and_restore(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish labelled and unlabelled records separately, then union the published tables in the original row order."""
    output = resolve_output_dir(spark, output)
    splits = dict(
        zip(
            ("missing", "present"),
            rows.split_by_null(records(spark, data_dir), PATIENTS.target),
        )
    )

    def publish_split(split: str) -> DataFrame:
        return publish_table(splits[split], f"{output}/{split}.parquet").withColumn(
            "half", F.lit(split)
        )

    restored_df = rows.restore_after_split(
        *map_concurrently(spark, publish_split, splits)
    )
    return restored_df.select(ROW_ID, "row_position", "half", *PATIENTS.columns)


def union_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all visits and arrivals, including redeliveries, by column name."""
    source_dfs = [
        load(spark, data_dir, name).withColumn("origin", F.lit(name))
        for name in ("patients", "arrivals")
    ]
    metadata_columns = [
        "origin",
        ROW_ID,
        "arrival_id",
        "patient_id",
        "clinic_id",
        "admitted_at",
        "sent_at",
    ]
    return nullify_non_finite(rows.union_tables(*source_dfs)).select(
        *metadata_columns, *PATIENTS.columns
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate visits by patient, keeping the first in row order."""
    return nullify_non_finite(
        duplicates.drop_duplicates(
            load_patients(spark, data_dir), "patient_id", keep="first"
        )
    )


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate visits by clinic and patient, keeping the last in row order."""
    return nullify_non_finite(
        duplicates.drop_duplicates(
            load_patients(spark, data_dir), ["clinic_id", "patient_id"], keep="last"
        )
    )


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, distinct and duplicate record counts."""
    return duplicates.duplicate_count(records(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows in each duplicate group, flagging all but the first with ``is_surplus``."""
    duplicates_df = duplicates.get_duplicate_rows(records(spark, data_dir))
    return duplicates_df.select(
        ROW_ID, "first_row_id", "group_size", "is_surplus", *PATIENTS.columns
    )
