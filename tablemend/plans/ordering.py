"""Running totals and row numbers that avoid sorting a whole table or group in a single task.

Rows are range-partitioned into similarly sized buckets using sampled boundaries. Window functions run within each
bucket, and offsets from earlier buckets come from a table with at most two rows per bucket. The boundaries are
literals, so they are consistent across plan branches and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tablemend.functions.columns import nested_literal, quoted, require_columns
from tablemend.functions.parsing import PRECISE_TIMESTAMP_OPTIONS
from tablemend.plans.lookup import join_null_safe
from tablemend.session import get_shuffle_partition_count
from tablemend.sources.storage import checkpoint

MIN_BUCKET_ROWS = 1_000
MAX_BUCKET_ROWS = 1_000_000
MAX_BUCKETS = 1 << 17
# Sampled boundaries and hash partitioning both introduce skew; using many buckets per task averages it out.
BUCKETS_PER_TASK = 16
SAMPLES_PER_BUCKET = 4
# Any string is a valid boundary, so truncating boundaries limits their size without affecting results.
MAX_BOUNDARY_CHARS = 128
# Grouped input with at most this many rows in total does not need bucketing.
WHOLE_GROUP_ROWS = 100_000


def with_bucket(df: DataFrame, sort_keys: Sequence[str], n_rows: int) -> DataFrame:
    """Add a ``_bucket`` ID, non-decreasing in ``sort_keys``, that splits the ``n_rows`` into similarly sized ranges."""
    sort_keys, dtypes = require_columns(df, sort_keys), dict(df.dtypes)
    target_buckets = max(
        BUCKETS_PER_TASK * get_shuffle_partition_count(df.sparkSession),
        n_rows // MAX_BUCKET_ROWS,
    )
    n_buckets = min(target_buckets, MAX_BUCKETS, math.ceil(n_rows / MIN_BUCKET_ROWS))
    if n_buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))

    truncated_keys = [
        (
            f"left({quoted(key)}, {MAX_BOUNDARY_CHARS})"
            if dtypes[key] == "string"
            else quoted(key)
        )
        for key in sort_keys
    ]
    sample_df = (
        df.selectExpr(*truncated_keys)
        .toDF(*sort_keys)
        .sample(min(1.0, SAMPLES_PER_BUCKET * n_buckets / n_rows), seed=0)
    )
    sorted_sample_df = sample_df.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("keys")
    )
    boundaries_by_level = [
        F.expr(
            f"transform(sequence(1, {2 << level}, 2), n -> get(keys, int(n / {2 << level} * size(keys))))"
        )
        for level in range(math.ceil(math.log2(n_buckets)))
    ]

    # Binary search with one projection per level. Unlike looping over an array, this stays in whole-stage codegen.
    key_type = StructType(
        [StructField(field.name, field.dataType) for field in sample_df.schema]
    )
    bucketed_df = df.withColumns(
        {"_key": F.struct(*map(quoted, sort_keys)).cast(key_type), "_bucket": F.lit(0)}
    )
    for boundaries_json in sorted_sample_df.select(
        *[
            F.to_json(boundaries, PRECISE_TIMESTAMP_OPTIONS)
            for boundaries in boundaries_by_level
        ]
    ).first():
        boundary = F.get(
            F.from_json(
                F.lit(boundaries_json), ArrayType(key_type), PRECISE_TIMESTAMP_OPTIONS
            ),
            F.col("_bucket"),
        )
        bucketed_df = bucketed_df.withColumn(
            "_bucket",
            2 * F.col("_bucket") + F.when(boundary <= F.col("_key"), 1).otherwise(0),
        )
    return bucketed_df.drop("_key")


def with_running_totals(
    df: DataFrame,
    count_cols: Sequence[str],
    order: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum ``<name>_through`` and a total ``<name>_total`` for each of ``count_cols``.

    Sums are computed per ``group_cols`` group, within which ``order`` must be unique. ``df`` is read more than once,
    so it should be materialised.
    """
    n_rows = df.count()
    group_keys = [quoted(name) for name in group_cols]
    if n_rows <= (WHOLE_GROUP_ROWS if group_cols else MIN_BUCKET_ROWS):
        return df.withColumns(
            _build_window_sums(
                count_cols, Window.partitionBy(*group_keys).orderBy(*map(quoted, order))
            )
        )

    # Groups are contiguous in sort order, so only the first and last group in a bucket can span other buckets.
    # This limits the broadcast to two rows per bucket, regardless of the number of groups.
    bucketed_df = with_bucket(df, [*group_cols, *order], n_rows)
    subtotals_df = bucketed_df.groupBy("_bucket", *group_keys).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    cumulative_df = subtotals_df.withColumns(
        _build_window_sums(
            count_cols, Window.partitionBy(*group_keys).orderBy("_bucket")
        )
    )
    offsets_df = cumulative_df.filter(
        " OR ".join(f"{name} != {name}_total" for name in count_cols)
    ).selectExpr(
        "_bucket",
        *group_keys,
        *[
            f"{name}_{suffix} - {name} AS _others_{name}_{suffix}"
            for name in count_cols
            for suffix in ("through", "total")
        ],
    )

    local_sums = _build_window_sums(
        count_cols,
        Window.partitionBy("_bucket", *group_keys).orderBy(*map(quoted, order)),
    )
    global_sums = {
        name: local_sum + F.coalesce(f"_others_{name}", F.lit(0))
        for name, local_sum in local_sums.items()
    }
    joined_df = join_null_safe(
        bucketed_df, F.broadcast(offsets_df), ["_bucket", *group_cols], "left"
    )
    return joined_df.withColumns(global_sums).drop(
        "_bucket", *[f"_others_{name}" for name in global_sums]
    )


def with_position(
    df: DataFrame, output_col: str, order: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Add a consecutive, zero-based row number within each ``group_cols`` group, sorted by ``order``."""
    running_counts_df = with_running_totals(
        df.withColumn("_one", F.lit(1)), ["_one"], order, group_cols
    )
    return running_counts_df.withColumn(output_col, F.expr("_one_through - 1")).drop(
        "_one", "_one_through", "_one_total"
    )


def checkpoint_sorted(
    df: DataFrame, output_col: str, order: Sequence[str]
) -> DataFrame:
    """Sort and checkpoint ``df``, then add a zero-based row number. Writing the result preserves the sort order."""
    helper_exprs = {
        "_part": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*map(quoted, order)).withColumns(helper_exprs))
    offsets, n_preceding = [], 0
    for partition_id, min_id, n_rows in sorted(
        sorted_df.groupBy("_part").agg(F.min("_serial"), F.count("*")).collect()
    ):
        offsets += [n_preceding - min_id] * (partition_id + 1 - len(offsets))
        n_preceding += n_rows
    position = F.col("_serial") + F.get(
        nested_literal(offsets, "array<bigint>"), F.col("_part")
    )
    return sorted_df.withColumn(output_col, position).drop(*helper_exprs)


def _build_window_sums(
    count_cols: Sequence[str], window: WindowSpec
) -> dict[str, Column]:
    frame_ends = {"through": Window.currentRow, "total": Window.unboundedFollowing}
    return {
        f"{name}_{suffix}": F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for name in count_cols
        for suffix, frame_end in frame_ends.items()
    }
