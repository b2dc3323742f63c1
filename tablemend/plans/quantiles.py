"""Exact quantiles without sorting a whole column or collecting a group into a single task.

Spark's ``percentile`` keeps every distinct value of a group in one buffer. This module instead builds a histogram
with log-scale bins, which allows partial aggregation before the shuffle. The counts identify the few bins that
contain the target ranks, and only those bins are refined. Quantile ``p`` of ``n`` values is linearly interpolated at
the zero-based position ``p * (n - 1)``.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemend.functions.columns import double_sql, melt_numeric, quoted
from tablemend.plans.lookup import lookup_join, estimate_table_size
from tablemend.sources.storage import checkpoint, stage

QUARTILES = (0.25, 0.5, 0.75)
MAX_COLLECTED_VALUES = 200_000

# Bins per factor of e. For grouped quantiles, each refinement splits a bin into about 65,536 sub-bins, and the last
# splits it into individual values.
_COLUMN_RESOLUTION = 2**8
_GROUP_RESOLUTIONS = (2**5, 2**21, 2**37, None)


class _Bin(NamedTuple):
    lowest: float
    highest: float
    n: int
    key: int


def column_quantiles(
    df: DataFrame, names: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles for each of the given columns. All quantiles are ``None`` for a column with no values.

    The first scan builds the histogram, and the second counts each distinct value in the target bins. If there are
    too many values to collect to the driver, they are refined on the cluster instead.
    """
    values_df = melt_numeric(df, names).withColumn(
        "key", _cell(_COLUMN_RESOLUTION) * len(names) + F.col("column_no")
    )
    bins_by_column = _group_bins_by_column(
        _aggregate_bins(values_df, "key").toArrow().to_pylist()
    )
    target_keys = {
        bin_.key
        for bins in bins_by_column.values()
        for lower, upper, _ in _find_bracketing_bins(bins, probabilities)
        for bin_ in (lower, upper)
        if bin_.lowest < bin_.highest
    }

    quantiles = {}
    if target_keys:
        in_target_bin = f"key IN ({', '.join(f'{key}L' for key in target_keys)})"
        value_counts = (
            _aggregate_bins(values_df.filter(in_target_bin), "key", "value")
            .limit(MAX_COLLECTED_VALUES + 1)
            .toArrow()
        )
        if len(value_counts) > MAX_COLLECTED_VALUES:
            # A bin with no target rank can be collapsed to one weighted value without shifting any ranks.
            refined_bins_df = _aggregate_bins(
                values_df, "key", F.expr(f"IF({in_target_bin}, value, NULL)")
            )
            weighted_df = stage(
                refined_bins_df.selectExpr("column_no", "lowest AS value", "n"),
                "quantiles",
            )
            quantiles = dict(
                grouped_quantiles(
                    weighted_df, ["column_no"], probabilities, weight="n"
                ).collect()
            )
        else:
            for index, bins in _group_bins_by_column(value_counts.to_pylist()).items():
                bins_by_column[index] = sorted(
                    [
                        *bins,
                        *(
                            bin_
                            for bin_ in bins_by_column[index]
                            if bin_.key not in target_keys
                        ),
                    ]
                )
    quantiles = quantiles or {
        index: _interpolate(bins, probabilities)
        for index, bins in bins_by_column.items()
    }
    return {
        name: quantiles.get(index, [None] * len(probabilities))
        for index, name in enumerate(names)
    }


def grouped_quantiles(
    values: DataFrame,
    group_cols: Sequence[str],
    probabilities: Sequence[float],
    weight: str | None = None,
) -> DataFrame:
    """Compute exact quantiles of the finite ``value`` column, returning one ``(*group_cols, quantiles)`` row per group.

    Scales to any number and size of groups. Values with up to six digits take two scans, and the worst case is four.
    Each window partition contains only the sub-bins of one bin, so its size is independent of the group size.
    ``weight`` optionally names a column of frequency weights.
    """
    group_keys = [quoted(name) for name in group_cols]
    values = values.selectExpr(*group_keys, "value", f"{weight or '1L'} AS _n")
    positions = [
        f"({double_sql(probability)} * (_total - 1))" for probability in probabilities
    ]
    contains_target_rank = " OR ".join(
        f"({position} > _before - 1 AND {position} < _before + _n)"
        for position in positions
    )
    is_resolved = F.expr("_lowest = _highest OR _n = 2")

    parent_window = Window.partitionBy(*group_keys, "_before").orderBy("_lowest")
    running_count = F.sum("_n").over(
        parent_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_count = F.sum("_n").over(
        parent_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    rank_exprs = {
        "_before": F.col("_before") + running_count - F.col("_n"),
        "_total": F.coalesce("_total", total_count),
    }

    candidates_df = values.selectExpr("*", "0L AS _before", "bigint(NULL) AS _total")
    resolved_dfs = []
    for resolution in _GROUP_RESOLUTIONS:
        bin_id = _cell(resolution).alias("_cell")
        bins_df = candidates_df.groupBy(*group_keys, "_before", "_total", bin_id).agg(
            F.min("value").alias("_lowest"),
            F.max("value").alias("_highest"),
            F.sum("_n").alias("_n"),
        )
        target_bins_df = checkpoint(
            bins_df.withColumns(rank_exprs).filter(contains_target_rank)
        )
        resolved_dfs.append(target_bins_df.filter(is_resolved).drop("_cell"))
        unresolved_df = target_bins_df.filter(~is_resolved).select(
            *group_keys, "_cell", "_before", "_total"
        )
        size = estimate_table_size(unresolved_df)
        if size.n_rows == 0:
            break
        candidates_df = lookup_join(
            values.select("*", bin_id),
            unresolved_df,
            [*group_cols, "_cell"],
            "inner",
            size,
        )

    def build_rank_value_sql(rank: str) -> str:
        return f"max(IF({rank} = _before, _lowest, IF({rank} > _before AND {rank} < _before + _n, _highest, NULL)))"

    def build_quantile_sql(position: str) -> str:
        lower = build_rank_value_sql(f"floor{position}")
        upper = build_rank_value_sql(f"ceil{position}")
        return f"{lower} + max({position} - floor{position}) * ({upper} - {lower})"

    quantiles = F.expr(
        f"array({', '.join(map(build_quantile_sql, positions))}) AS quantiles"
    )
    return (
        reduce(DataFrame.unionByName, resolved_dfs).groupBy(*group_keys).agg(quantiles)
    )


def _cell(resolution: int | None) -> Column:
    """Build a bin ID shared by values with the same sign and log-scale interval. Zero has its own bin."""
    if resolution is None:
        return F.col("value")
    return F.expr(
        f"IF(value = 0, 0L, floor(ln(abs(value)) * {resolution}D) * 3 + IF(value > 0, 1, 2))"
    )


def _aggregate_bins(values: DataFrame, *keys: str | Column) -> DataFrame:
    grouped = values.groupBy("column_no", *keys)
    return grouped.agg(
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        F.count("*").alias("n"),
    )


def _group_bins_by_column(rows: Sequence[dict]) -> dict[int, list[_Bin]]:
    bins_by_column = defaultdict(list)
    for row in rows:
        bins_by_column[row["column_no"]].append(
            _Bin(row["lowest"], row["highest"], row["n"], row["key"])
        )
    return {index: sorted(bins) for index, bins in bins_by_column.items()}


def _find_bracketing_bins(
    bins: Sequence[_Bin], probabilities: Sequence[float]
) -> list[tuple[_Bin, _Bin, float]]:
    """For each quantile, return the bins containing its lower and upper ranks, and the interpolation fraction."""
    cumulative_counts = list(accumulate(bin_.n for bin_ in bins))
    positions = [
        probability * (cumulative_counts[-1] - 1) for probability in probabilities
    ]
    return [
        (
            bins[bisect_right(cumulative_counts, math.floor(position))],
            bins[bisect_right(cumulative_counts, math.ceil(position))],
            position % 1,
        )
        for position in positions
    ]


def _interpolate(bins: Sequence[_Bin], probabilities: Sequence[float]) -> list[float]:
    bracketing_bins = _find_bracketing_bins(bins, probabilities)
    return [
        lower.lowest + fraction * (upper.lowest - lower.lowest)
        for lower, upper, fraction in bracketing_bins
    ]
