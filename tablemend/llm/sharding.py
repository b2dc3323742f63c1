"""Uniform random shuffle into shards of exact sizes, using a single exchange of the rows (Gustedt 2003).

Under a uniform shuffle, the row counts sent from each input partition to each shard form a hypergeometric matrix.
That matrix is sampled first, using only the partition sizes. Each partition then permutes its rows and assigns them to
shards according to its matrix row, and each shard permutes its input. Rows only pass through built-in Spark functions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping
from itertools import count, islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemend.functions.arrays import search_sorted_right
from tablemend.llm.texts import pack_documents, set_conf_if_unset, unpack_documents
from tablemend.plans.lookup import TableSize, lookup_join
from tablemend.session import get_core_count, get_shuffle_partition_count
from tablemend.sources import storage
from tablemend.sources.versions import new_version

MATRIX_CELLS_PER_FILE = 1 << 20

# monotonically_increasing_id() stores a row's position in this many low bits, and its partition id above them.
_POSITION_BITS = 33


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 42, from_files: bool = False
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard. Shard sizes differ by at most one.

    Assignment ignores row values, so nulls, long texts and duplicates are treated like any other row. With fewer rows
    than shards, the last shards stay empty. The number of tasks per shard scales with shard size. Empty input gives
    empty output, and existing ``shard`` and ``slot`` columns are overwritten.

    The algorithm requires deterministic partitions, even after executor loss, so the input is materialized first.
    Pass ``from_files`` to skip this for a plain, optionally filtered, file scan. If its partitions do change, the job
    fails rather than miscounting. The same files and seed produce the same shuffle.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    spark = docs.sparkSession
    # By default, file splits depend on the current core count, which changes when an executor is lost.
    set_conf_if_unset(spark, "spark.sql.files.minPartitionNum", get_core_count(spark))
    docs = docs if from_files else storage.stage(docs, "unshuffled")
    sizes = dict(docs.groupBy(F.spark_partition_id()).count().collect())
    matrix = _materialize_cumulative_counts(
        spark, draw_matrix(sizes, n_shards, seed), n_shards
    )
    tasks_per_shard = math.ceil(
        max(len(sizes), get_shuffle_partition_count(spark)) / n_shards
    )
    n_receivers = n_shards * tasks_per_shard

    def assign_receivers(rows: DataFrame) -> DataFrame:
        """Assign target partitions by row position alone, so their sizes can be counted without reading any column."""
        indexed = rows.withColumn("place", F.monotonically_increasing_id())
        indexed = indexed.withColumn("sender", F.shiftright("place", _POSITION_BITS))
        indexed = lookup_join(
            indexed,
            matrix,
            ["sender"],
            size=TableSize(len(sizes), 4 * len(sizes) * (n_shards + 8)),
        )
        rank = F.col("place") % (1 << _POSITION_BITS)
        error = F.raise_error(
            F.lit("The partitions of the input changed between two reads")
        )
        shard = F.when(
            rank < F.element_at("ends", -1),
            search_sorted_right(F.col("ends"), n_shards, rank),
        ).otherwise(error)
        hashed = indexed.withColumn(
            "draw", F.xxhash64(F.lit(f"{seed}:receiver"), "place")
        )
        receiver = shard * tasks_per_shard + F.pmod(
            "draw", F.lit(tasks_per_shard)
        ).cast("int")
        return hashed.select(*rows.columns, "draw", receiver.alias("receiver"))

    shard = F.expr(f"int(receiver DIV {tasks_per_shard})")
    first_slot = F.sum("count").over(
        Window.partitionBy(shard).orderBy("receiver")
    ) - F.col("count")
    offsets = (
        assign_receivers(docs.select())
        .groupBy("receiver")
        .count()
        .select("receiver", first_slot.alias("first_slot"))
    )

    sort_key = F.xxhash64(F.lit(f"{seed}:sender"), F.monotonically_increasing_id())
    routed = assign_receivers(
        pack_documents(docs, sort_key.alias("order"))
        .sortWithinPartitions("order")
        .drop("order")
    )
    routed = lookup_join(
        routed,
        storage.checkpoint(offsets),
        ["receiver"],
        size=TableSize(n_receivers, 16 * n_receivers),
    )
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("receiver").orderBy("draw"))
        - 1
    )
    return unpack_documents(
        routed.repartitionById(n_receivers, "receiver"), shard=shard, slot=slot
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Publish shuffled rows as Parquet partitioned by shard. Each file holds a sorted, contiguous range of slots."""
    with new_version(sharded.sparkSession, path) as output_dir:
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(output_dir)


def draw_matrix(
    sizes: Mapping[int, int], n_shards: int, seed: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each partition's row counts per shard, sampled without replacement from the remaining shard capacity."""
    rng = np.random.default_rng(seed)
    base_size, remainder = divmod(sum(sizes.values()), n_shards)
    capacity = base_size + (np.arange(n_shards) < remainder)
    for partition, n_rows in sorted(sizes.items()):
        counts = _multivariate_hypergeometric(capacity, n_rows, rng)
        capacity -= counts
        yield partition, counts


def _multivariate_hypergeometric(
    capacity: np.ndarray, sample_size: int, random: np.random.Generator
) -> np.ndarray:
    """Draw an exact sample from a population of any size; NumPy's implementation is limited to a billion.

    Bernoulli sampling selects a uniform subset of about the right size, and further rounds add or remove items.
    """
    counts = np.zeros_like(capacity)
    while delta := sample_size - int(counts.sum()):
        pool = capacity - counts if delta > 0 else counts
        counts = counts + np.sign(delta) * random.binomial(
            pool, abs(delta) / pool.sum()
        )
    return counts


def _materialize_cumulative_counts(
    spark: SparkSession, rows: Iterator[tuple[int, np.ndarray]], n_shards: int
) -> DataFrame:
    """Stream each matrix row's cumulative sums to storage, so the full matrix is never held in memory."""
    output_dir = storage.new_shared_path(spark, "shard-matrix")
    lines = (
        json.dumps({"sender": partition, "ends": np.cumsum(counts).tolist()})
        for partition, counts in rows
    )
    rows_per_file = math.ceil(MATRIX_CELLS_PER_FILE / n_shards)
    for file_index in count():
        batch = list(islice(lines, rows_per_file))
        storage.write_bytes(
            spark, f"{output_dir}/rows-{file_index}.json", "\n".join(batch).encode()
        )
        if len(batch) < rows_per_file:
            return spark.read.schema("sender long, ends array<int>").json(output_dir)
