"""Streaming sinks. Each job checkpoints to its ``output`` directory and resumes from there after a restart."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from tablemend.functions.columns import quoted
from tablemend.sources import storage, versions
from tablemend.sources.files import publish_table, read_table
from tablemend.streaming.feed import StreamJob

# Reading an upsert table merges at most this many micro-batches into its latest snapshot.
SNAPSHOT_EVERY = 32


def append_rows(
    df: DataFrame, output: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append each row to a Parquet table exactly once."""
    spark, path = df.sparkSession, f"{output}/rows"
    writer = (
        _checkpointed_writer(df, output)
        .format("parquet")
        .partitionBy(*partition_by)
        .option("path", path)
    )
    return StreamJob(writer, lambda: spark.read.schema(df.schema).parquet(path))


def upsert_rows(
    df: DataFrame, output: str, keys: Sequence[str], sequence: str | None = None
) -> StreamJob:
    """Upsert by ``keys``, keeping the row with the highest ``sequence`` value (by default, the latest batch ID)."""
    table = _UpsertTable(
        df.sparkSession, output, df.schema, keys, sequence or "_batch_id"
    )
    return StreamJob(
        _checkpointed_writer(df, output)
        .outputMode("update")
        .foreachBatch(table.upsert),
        table.read,
    )


def refresh_report(
    totals_df: DataFrame, output: str, build_report: Callable[[DataFrame], DataFrame]
) -> StreamJob:
    """Rebuild and publish the report from the complete running totals after each micro-batch."""
    spark = totals_df.sparkSession
    path = f"{output}/report.parquet"

    def refresh(batch_df: DataFrame, _: int) -> None:
        publish_table(build_report(storage.checkpoint(batch_df)), path)

    def read() -> DataFrame:
        if versions.has_content(spark, path):
            return read_table(spark, path)
        return build_report(spark.createDataFrame([], totals_df.schema))

    return StreamJob(
        _checkpointed_writer(totals_df, output)
        .outputMode("complete")
        .foreachBatch(refresh),
        read,
    )


def _checkpointed_writer(stream_df: DataFrame, output: str) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", f"{output}/progress")


@dataclass(frozen=True)
class _UpsertTable:
    """Merge-on-read table. Each batch writes only its own rows, so its cost does not grow with the table.

    Writes are idempotent: directories are versioned by batch ID, so a replayed batch replaces its first attempt.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    sequence: str

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        with versions.new_version(
            self.spark, f"{self.path}/changes", batch_id
        ) as version_dir:
            self._newest(
                batch_df.withColumn("_batch_id", F.lit(batch_id).cast("bigint"))
            ).write.parquet(version_dir)
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            with versions.new_version(
                self.spark, f"{self.path}/snapshots", batch_id
            ) as version_dir:
                self._current().write.parquet(version_dir)

    def read(self) -> DataFrame:
        return self._current().drop("_batch_id")

    def _current(self) -> DataFrame:
        to_merge = versions.iter_versions_newest_first(
            self.spark, f"{self.path}/changes"
        )
        if snapshot := versions.get_latest_version(
            self.spark, f"{self.path}/snapshots"
        ):
            to_merge = [
                *takewhile(lambda change: change.number > snapshot.number, to_merge),
                snapshot,
            ]
        stored_schema = StructType([*self.schema, StructField("_batch_id", LongType())])
        return self._newest(
            self.spark.read.schema(stored_schema).parquet(*dict(to_merge).values())
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*map(quoted, df.columns)), quoted(self.sequence))
        return (
            df.groupBy(*map(quoted, self.keys))
            .agg(latest_row.alias("_newest"))
            .select("_newest.*")
        )
