"""Find and remove duplicate rows. Comparisons are null-safe, strings must match exactly, and ``row_id`` is ignored.

All operators partially aggregate before shuffling, so even a heavily duplicated record shuffles one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.functions.columns import (
    ROW_ID,
    Columns,
    nullify_non_finite,
    select_columns,
    quoted,
    require_choice,
    require_columns,
    resolve_columns,
)
from tablemend.plans.lookup import lookup_join
from tablemend.sources.storage import checkpoint

KEEP_CHOICES = ("first", "last")


def drop_duplicates(
    df: DataFrame, keys: Columns = None, keep: str = "first"
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the ``first`` or ``last`` row of each group in ``row_id`` order."""
    require_choice("duplicate strategy", keep, KEEP_CHOICES)
    require_columns(df, ROW_ID)
    keys = [name for name in resolve_columns(df, keys) if name != ROW_ID]
    grouped = nullify_non_finite(df, keys).groupBy(*map(quoted, keys))
    agg_fn, agg_by_fn = (F.min, F.min_by) if keep == "first" else (F.max, F.max_by)
    non_key_cols = [name for name in df.columns if name not in keys]
    if non_key_cols == [ROW_ID]:
        # A fixed-width buffer lets Spark use hash aggregation instead of sort aggregation.
        return select_columns(grouped.agg(agg_fn(ROW_ID).alias(ROW_ID)), df.columns)
    deduped_df = grouped.agg(
        agg_by_fn(F.struct(*map(quoted, non_key_cols)), ROW_ID).alias("_kept")
    )
    return deduped_df.selectExpr(
        *[
            quoted(name) if name in keys else f"_kept.{quoted(name)}"
            for name in df.columns
        ]
    )


def duplicate_count(
    df: DataFrame, keys: Columns = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows``, ``n_distinct`` and the duplicate count ``n_surplus``, overall or per ``by`` group."""
    keys = require_columns(df, [*by, *resolve_columns(df, keys)])
    key_counts = (
        nullify_non_finite(df, keys)
        .groupBy(*map(quoted, keys))
        .agg(F.count("*").alias("_copies"))
    )
    totals = key_counts.groupBy(*map(quoted, by)).agg(
        F.expr("coalesce(sum(_copies), 0) AS n_rows"), F.count("*").alias("n_distinct")
    )
    return totals.withColumn("n_surplus", F.expr("n_rows - n_distinct"))


def duplicate_groups(df: DataFrame, keys: Columns = None) -> DataFrame:
    """Return a checkpointed DataFrame of duplicated ``keys``, with their ``first_row_id`` and ``group_size``."""
    keys = resolve_columns(df, keys)
    grouped = nullify_non_finite(df, keys).groupBy(*map(quoted, keys))
    group_sizes = grouped.agg(
        F.min(ROW_ID).alias("first_row_id"), F.count("*").alias("group_size")
    )
    return checkpoint(group_sizes.filter("group_size > 1"))


def get_duplicate_rows(
    df: DataFrame, keys: Columns = None, groups: DataFrame | None = None
) -> DataFrame:
    """Return all rows in the ``duplicate_groups``, with ``first_row_id``, ``group_size`` and ``is_surplus``."""
    keys = resolve_columns(df, keys)
    duplicates = lookup_join(
        nullify_non_finite(df, keys),
        duplicate_groups(df, keys) if groups is None else groups,
        keys,
        "inner",
    )
    return duplicates.withColumn("is_surplus", F.col(ROW_ID) != F.col("first_row_id"))
