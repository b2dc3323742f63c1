"""Queries for file ingestion and lossless write/read round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.columns import ROW_ID, nullify_non_finite
from tablemend.operators.rows import union_tables
from tablemend.plans.concurrency import run_concurrently
from tablemend.plans.lookup import lookup_join
from tablemend.plans.ordering import with_running_totals, with_position
from tablemend.plans.spreading import spread_if_narrow
from tablemend.queries.patients import (
    PATIENTS,
    RECORD_LAYOUT,
    load,
    resolve_output_dir,
    load_patients,
    records,
    table_path,
)
from tablemend.sources import deliveries
from tablemend.sources.files import (
    publish_indexed_csv,
    publish_json_arrays,
    publish_table,
    read_table,
)
from tablemend.sources.replay import restore_deliveries
from tablemend.sources.storage import checkpoint, new_shared_path


def load_archived_lines(
    spark: SparkSession, data_dir: str, extension: str = ""
) -> DataFrame:
    """Load the lines of the archived input files, optionally filtered by file extension."""
    return load(spark, data_dir, "intake_lines").filter(
        F.col("file_name").endswith(extension)
    )


def read_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the CSV input files into typed records, quarantining malformed lines."""
    landing_dir = _prepare_landing_dir(spark, data_dir, ".csv")
    return deliveries.load_csv_files(
        spark, landing_dir, RECORD_LAYOUT, resolve_output_dir(spark, output)
    ).records


def read_json_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the JSON input files into typed records, quarantining malformed lines."""
    landing_dir = _prepare_landing_dir(spark, data_dir, ".json")
    return deliveries.load_json_files(
        spark, landing_dir, RECORD_LAYOUT, resolve_output_dir(spark, output)
    ).records


def load_folder_by_extension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all input files into one table and return a per-file ingestion summary."""
    landing_dir = _prepare_landing_dir(spark, data_dir)
    loaded = deliveries.load_folder(
        spark, landing_dir, RECORD_LAYOUT, resolve_output_dir(spark, output)
    )
    return deliveries.summarize_loaded_files(
        deliveries.list_input_files(spark, landing_dir), loaded, PATIENTS.target
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field types of each CSV file to identify sources that send invalid values in numeric fields."""
    archive_df = load_archived_lines(spark, data_dir, ".csv")
    lines_df = archive_df.selectExpr(
        "file_name", "line_text AS raw_text", "line_no = 1 AS is_header"
    )
    return deliveries.infer_csv_types(spread_if_narrow(lines_df), RECORD_LAYOUT)


def number_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each archived CSV data line a per-file index and a global index, ordered by file name and line number."""
    lines_df = (
        load_archived_lines(spark, data_dir, ".csv")
        .filter("line_no != 1 AND line_text != ''")
        .drop("line_text")
    )
    counts_df = checkpoint(lines_df.groupBy("file_name").agg(F.count("*").alias("n")))
    offsets_df = checkpoint(
        with_running_totals(counts_df, ["n"], ["file_name"]).selectExpr(
            "file_name", "n_through - n AS start"
        )
    )
    indexed_df = lookup_join(
        with_position(lines_df, "file_index", ["line_no"], ["file_name"]),
        offsets_df,
        ["file_name"],
    )
    return indexed_df.selectExpr(
        "file_name", "line_no", "file_index", "start + file_index AS row_index"
    )


def number_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all arrival rows with a ``row_id`` derived from file position, which distinguishes duplicates."""
    return nullify_non_finite(
        read_table(spark, table_path(data_dir, "arrivals"), row_id=True)
    )


def write_csv_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the patient table as CSV with its ``row_id``, and read it back."""
    return publish_table(
        load_patients(spark, data_dir),
        f"{resolve_output_dir(spark, output)}/patients.csv",
    )


def write_json_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the patient table as JSON records without ``row_id``, and read it back."""
    return publish_table(
        load_patients(spark, data_dir),
        f"{resolve_output_dir(spark, output)}/patients.json",
        with_row_id=False,
    )


def load_saved_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip the records through CSV and JSON, and union the results.

    Uses the formats that single-machine tools write: CSV with an unnamed index column, and JSON arrays.
    """
    path = f"{resolve_output_dir(spark, output)}/patients"
    records_df = records(spark, data_dir)

    def roundtrip_csv() -> DataFrame:
        publish_indexed_csv(records_df, f"{path}.csv")
        loaded_df = read_table(
            spark, f"{path}.csv", types=dict(records_df.dtypes), row_id=0, lineSep="\n"
        )
        return loaded_df.selectExpr("'csv' AS file_format", "*")

    def roundtrip_json() -> DataFrame:
        publish_json_arrays(records_df, f"{path}.json")
        loaded_df = read_table(
            spark,
            f"{path}.json",
            schema=records_df.drop(ROW_ID).schema,
            row_id=0,
            multiLine=True,
        )
        return loaded_df.selectExpr("'json' AS file_format", "*")

    return union_tables(*run_concurrently(spark, roundtrip_csv, roundtrip_json))


def _prepare_landing_dir(
    spark: SparkSession, data_dir: str, extension: str = ""
) -> str:
    landing_dir = new_shared_path(spark, "intake")
    restore_deliveries(load_archived_lines(spark, data_dir, extension), landing_dir)
    return landing_dir
