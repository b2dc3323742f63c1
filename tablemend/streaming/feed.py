"""Read a feed of files as a stream and deduplicate its records."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


class StreamJob(NamedTuple):
    """An unstarted stream ``writer`` and a function that reads the current contents of its sink."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available input in micro-batches, then stop and return the contents of the sink."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicate rows by ``keys``, no matter how late they arrive.

    A watermark would evict keys and let very late duplicates through, so every key stays in the state store. Only the
    keys are stored, but a long-running feed should use the RocksDB state store provider. Spark shuffles all rows with
    the same key to one task, so each Arrow batch is deduplicated locally first to limit skew.
    """
    return stream.mapInArrow(
        partial(_deduplicate_batches, list(keys)), stream.schema
    ).dropDuplicates(list(keys))


def _deduplicate_batches(
    keys: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "_place", pa.array(np.arange(len(batch)))
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_place", "min")]
        )
        yield batch.take(first_indices["_place_min"].to_numpy())
