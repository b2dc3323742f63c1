"""Distributed summation of NumPy arrays over DataFrame rows, for example to aggregate gradients in model training."""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructType

Terms = Iterable[tuple[int, np.ndarray]]
CondenseFn = Callable[[int, np.ndarray], np.ndarray]

# Fitting a model takes a hundred or more passes, so limit how much each one collects to the driver.
MAX_COLLECTED_BYTES = 2 << 20
# Merge tasks add partial sums incrementally, so the fan-in limits their run time rather than their memory use.
MERGE_FAN_IN = 256

_MERGE_TASK_BYTES = 8 << 20
# The interpreter freezes a few hundred objects on its own, while the imported libraries hold far more than this.
_GC_FREEZE_THRESHOLD = 10_000
_PARTIAL_SUMS_SCHEMA = StructType().add("key", IntegerType()).add("total", BinaryType())


def sum_arrays(
    df: DataFrame,
    terms: Callable[[pa.RecordBatch], Terms],
    n_partials: int,
    n_values: int,
    condense: CondenseFn | None = None,
) -> dict[int, np.ndarray]:
    """Sum, by key, the 1-D float64 arrays that ``terms`` yields for each record batch.

    Each task emits one partial sum per key. ``n_partials`` is the expected number of partial sums per key, and
    ``n_values`` is the expected total array length across all keys. Partial sums are tree-aggregated on the cluster
    until they are small enough to collect, so neither task size nor result size grows with the input.

    ``condense`` reduces a key's final sum to what the caller needs. It runs wherever the sum is completed: in the last
    merge or, if ``n_partials`` is 1, in the first task. Only pass 1 if each key is guaranteed to come from one task.
    """

    def get_condense_if_final() -> CondenseFn | None:
        return condense if n_partials == 1 else None

    partials_df = df.mapInArrow(
        partial(_sum_batches, terms, get_condense_if_final()), _PARTIAL_SUMS_SCHEMA
    )
    while (
        n_partials > 1 and (n_bytes := n_partials * n_values * 8) > MAX_COLLECTED_BYTES
    ):
        n_tasks = min(n_partials, math.ceil(n_bytes / _MERGE_TASK_BYTES))
        n_partials = math.ceil(n_partials / MERGE_FAN_IN)
        repartitioned_df = partials_df.withColumn(
            "part", F.spark_partition_id() % n_partials
        ).repartition(n_tasks, "key", "part")
        partials_df = repartitioned_df.mapInArrow(
            partial(_sum_batches, _deserialize_sums, get_condense_if_final()),
            _PARTIAL_SUMS_SCHEMA,
        )
    driver_condense = None if n_partials == 1 else condense
    return _apply_condense(
        _sum_by_key(_deserialize_sums(partials_df.toArrow())), driver_condense
    )


def _sum_batches(
    terms: Callable[[pa.RecordBatch], Terms],
    condense: CondenseFn | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    _freeze_gc()
    totals = _sum_by_key(term for batch in batches for term in terms(batch))
    yield from _serialize_sums(_apply_condense(totals, condense)).to_batches()


def _freeze_gc() -> None:
    """Exclude existing objects from garbage collection, once per worker.

    Workers run the GC after every task, and traversing the imported libraries takes longer than a short task.
    """
    if gc.get_freeze_count() < _GC_FREEZE_THRESHOLD:
        gc.freeze()


def _apply_condense(
    totals: dict[int, np.ndarray], condense: CondenseFn | None
) -> dict[int, np.ndarray]:
    return (
        {key: condense(key, total) for key, total in totals.items()}
        if condense
        else totals
    )


def _sum_by_key(terms: Terms) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for key, term in terms:
        totals[key] = totals[key] + term if key in totals else term
    return totals


def _serialize_sums(totals: dict[int, np.ndarray]) -> pa.Table:
    buffers = [total.tobytes() for total in totals.values()]
    return pa.table(
        {
            "key": pa.array(totals.keys(), pa.int32()),
            "total": pa.array(buffers, pa.binary()),
        }
    )


def _deserialize_sums(partials: pa.Table | pa.RecordBatch) -> Terms:
    return zip(
        partials["key"].to_pylist(), map(np.frombuffer, partials["total"].to_pylist())
    )
