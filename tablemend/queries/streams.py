"""Streaming queries that replay archived arrivals and file deliveries until all available input is processed.

Replay files are stored in ``output`` alongside the checkpoint, so rerunning with the same ``output`` resumes the job.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.operators.outliers import IqrFences
from tablemend.plans.concurrency import run_concurrently
from tablemend.queries.files import load_archived_lines
from tablemend.queries.patients import (
    PATIENTS,
    RECORD_LAYOUT,
    SCHEMAS,
    build_cleaning_pipeline,
    load,
    resolve_output_dir,
    load_patients,
    load_stored_model,
)
from tablemend.sources import versions
from tablemend.sources.replay import count_files, restore_deliveries, restore_feed
from tablemend.streaming import monitors
from tablemend.streaming.feed import read_parquet_stream
from tablemend.streaming.ingest import ingest_csv

REPLAY_BATCHES = 3


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the CSV files as a stream and count the labelled, unlabelled and quarantined lines per file."""
    output = resolve_output_dir(spark, output)
    lines_df = load_archived_lines(spark, data_dir, ".csv")
    landing_dir, files_per_batch = _ensure_replay_files(
        spark, output, partial(restore_deliveries, lines_df)
    )
    ingested_df = ingest_csv(
        spark, landing_dir, RECORD_LAYOUT, PATIENTS.target, output, files_per_batch
    ).catch_up()
    return ingested_df.groupBy("file_name", "route").agg(F.count("*").alias("n_lines"))


def stream_score_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate arrivals, impute them with the patient table's medians and score them with the stored model."""
    output = resolve_output_dir(spark, output)
    stream_df, medians, model = run_concurrently(
        spark,
        lambda: _read_arrivals_stream(spark, data_dir, output),
        lambda: build_cleaning_pipeline(spark, data_dir).medians,
        lambda: load_stored_model(spark, data_dir),
    )
    predictions_df = monitors.score_arrivals(
        stream_df, "arrival_id", PATIENTS, medians, model, output
    ).catch_up()
    return predictions_df.select("arrival_id", *medians, "predicted", "probability")


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert for each incoming measurement outside the IQR fences fitted on the patient table."""
    output = resolve_output_dir(spark, output)
    stream_df, fences = run_concurrently(
        spark,
        lambda: _read_arrivals_stream(spark, data_dir, output),
        lambda: IqrFences.fit(load_patients(spark, data_dir), PATIENTS.watched),
    )
    alerts_df = monitors.alert_on_outliers(
        stream_df, "arrival_id", fences, ["clinic_id"], output
    ).catch_up()
    return alerts_df.select(
        "arrival_id",
        "feature",
        "clinic_id",
        "value",
        "lower_fence",
        "upper_fence",
        "side",
    )


def stream_latest_per_patient(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest arrival per patient. Late or redelivered older records never overwrite a newer one."""
    output = resolve_output_dir(spark, output)
    return monitors.upsert_latest_records(
        _read_arrivals_stream(spark, data_dir, output),
        ["patient_id"],
        "arrival_id",
        output,
    ).catch_up()


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running counts of arrivals, missing values and negative values per clinic and admission date."""
    output = resolve_output_dir(spark, output)
    group_keys = ["clinic_id", "admitted_date"]
    stream_df = _read_arrivals_stream(spark, data_dir, output).withColumn(
        "admitted_date", F.col("admitted_at").cast("date")
    )
    job = monitors.monitor_data_quality(
        stream_df,
        "arrival_id",
        group_keys,
        list(PATIENTS.fills),
        PATIENTS.non_negative,
        output,
    )
    return job.catch_up()


def stream_monthly_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a chi-square drift test of each month's arrivals against the patient table, per categorical feature."""
    output = resolve_output_dir(spark, output)
    stream_df = _read_arrivals_stream(spark, data_dir, output)
    baseline_df = load_patients(spark, data_dir)
    job = monitors.monitor_monthly_drift(
        stream_df,
        "arrival_id",
        "admitted_at",
        baseline_df,
        PATIENTS.categorical,
        output,
    )
    return job.catch_up()


def _read_arrivals_stream(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    write_files = partial(
        restore_feed, load(spark, data_dir, "arrivals"), n_files=REPLAY_BATCHES
    )
    landing_dir, files_per_batch = _ensure_replay_files(spark, output, write_files)
    return read_parquet_stream(spark, landing_dir, SCHEMAS["arrivals"], files_per_batch)


def _ensure_replay_files(
    spark: SparkSession, output: str, write_files: Callable[[str], None]
) -> tuple[str, int]:
    """Write the replay files unless an earlier run did, and return their directory and the file count per batch."""
    path = f"{output}/landing"
    if not versions.get_latest_version(spark, path):
        with versions.new_version(spark, path) as landing_dir:
            write_files(landing_dir)
    landing_dir = versions.resolve_current_folder(spark, path)
    return landing_dir, max(1, round(count_files(spark, landing_dir) / REPLAY_BATCHES))
