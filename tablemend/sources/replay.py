"""Restore archived input to source files, for reloading or for backfilling a stream."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.session import get_shuffle_partition_count
from tablemend.sources.deliveries import NAME_MAPPING_FOLDER

LINES_PER_FILE = 500_000
ROWS_PER_FILE = 2_000_000


def restore_deliveries(lines: DataFrame, folder: str) -> None:
    """Write archived ``(file_name, line_no, line_text)`` rows as a folder of deliveries.

    Large deliveries are split into several files so that no single task has to write one in full. Each CSV file starts
    with a copy of the delivery's header (line 1), or an empty line if it is missing. A file name may be too long or
    invalid as a folder name, so folders are named by its hash and extension, and a mapping table stores the original.
    """
    parts = lines.withColumn("part", F.expr(f"line_no DIV {LINES_PER_FILE}"))
    has_header = F.col("file_name").endswith(".csv")
    is_header = has_header & (F.col("line_no") == 1)
    headers = (
        parts.filter(has_header)
        .select("file_name", "part")
        .distinct()
        .join(lines.filter(is_header).drop("line_no"), "file_name", "left")
        .fillna("", ["line_text"])
    )
    hashed_name = F.concat(
        F.sha2("file_name", 224),
        F.regexp_extract("file_name", r"\.[A-Za-z0-9]{1,10}\z", 0),
    )
    (
        parts.filter(~is_header)
        .unionByName(headers, allowMissingColumns=True)
        .withColumn("delivery", hashed_name)
        .repartition(
            get_shuffle_partition_count(lines.sparkSession), "delivery", "part"
        )
        .sortWithinPartitions("delivery", "part", F.asc_nulls_first("line_no"))
        .select("delivery", "part", "line_text")
        .write.partitionBy("delivery", "part")
        .text(folder)
    )
    mapping_df = (
        lines.select("file_name")
        .distinct()
        .select(F.concat(F.lit("delivery="), hashed_name), "file_name")
    )
    mapping_df.toDF("file_name", "real_name").write.parquet(
        f"{folder}/{NAME_MAPPING_FOLDER}"
    )


def restore_feed(df: DataFrame, folder: str, n_files: int) -> None:
    """Write ``df`` as at least ``n_files`` Parquet files of bounded size, without a shuffle."""
    rows_per_file = min(ROWS_PER_FILE, math.ceil(df.count() / n_files))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the data files in a folder and its subfolders."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder)
        .count()
    )
