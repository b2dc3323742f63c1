"""Stream incoming CSV deliveries into labelled, unlabelled and quarantine tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tablemend.functions.columns import column
from tablemend.sources.deliveries import Field, parse_csv_lines, stream_lines
from tablemend.streaming.feed import StreamJob
from tablemend.streaming.sinks import append_rows


def ingest_csv(
    spark: SparkSession,
    folder: str,
    layout: Sequence[Field],
    target: str,
    output: str,
    files_per_batch: int,
) -> StreamJob:
    """Ingest the '.csv' deliveries in ``folder`` exactly once, assigning each line a ``route``.

    Parsed records go to 'labelled', or to 'unlabelled' if ``target`` is null. Malformed lines go to 'quarantine' with
    their ``raw_text``. The three tables are partitions of one sink, so each batch commits to all of them atomically.
    """
    parsed_df = parse_csv_lines(
        stream_lines(spark, folder, ".csv", files_per_batch), layout
    )
    route = F.when(F.col("raw_text").isNotNull(), "quarantine").when(
        column(target).isNull(), "unlabelled"
    )
    return append_rows(
        parsed_df.withColumn("route", route.otherwise("labelled")),
        output,
        partition_by=["route"],
    )
