"""Data for distribution plots: histograms, fitted normal curves and kernel density estimates (KDE).

A column with fewer than two distinct values has no spread to plot and produces no rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.functions.columns import (
    Columns,
    double_sql,
    melt_numeric,
    resolve_columns,
    with_column_names,
)
from tablemend.functions.distributions import ROOT_TWO_PI, normal_density
from tablemend.operators.rows import union_tables
from tablemend.operators.summary import summarise_values
from tablemend.sources.storage import checkpoint

_CELLS_PER_BANDWIDTH = 8
_SERIES_TERMS = 12
# Beyond this many bandwidths the Gaussian kernel underflows to zero.
_KERNEL_CUTOFF = 39


@dataclass(frozen=True)
class Grid:
    """Evenly spaced points, padded at both ends by a fraction of the data range plus a multiple of the bandwidth."""

    points: int
    range_margin: float = 0.0
    bandwidth_margin: float = 0.0


WIDE_GRID = Grid(points=1000, range_margin=0.5)
TIGHT_GRID = Grid(points=200, bandwidth_margin=3.0)


class _Distributions:
    """Distributions of the ``value`` column of a long-format DataFrame, with one curve per combination of ``keys``.

    One row of statistics per curve is broadcast, so the keys must be low-cardinality, such as column or table indices.
    """

    def __init__(
        self,
        values: DataFrame,
        keys: Sequence[str] = ("column_no",),
        moments: DataFrame | None = None,
    ) -> None:
        self._keys = list(keys)
        summary = (
            summarise_values(values, keys) if moments is None else moments
        ).filter("max_value > min_value")
        self._curves = checkpoint(
            summary.withColumn("bandwidth", F.expr("sd * pow(n, -0.2D)"))
        )
        self._values = values.join(F.broadcast(self._curves), self._keys)

    def histogram(self, bins: int = 30) -> DataFrame:
        """Compute equal-width bins, including empty ones. Bins are left-closed at ``x``; the last is fully closed."""
        width = f"((max_value - min_value) / {bins})"
        index = f"int((value - min_value) / {width})"
        # Floating-point division can round across a bin edge, so correct the index against the reported edges.
        below_bin = f"value < min_value + {index} * {width}"
        above_bin = f"value >= min_value + ({index} + 1) * {width}"
        point_no = F.expr(
            f"least({index} - int({below_bin}) + int({above_bin}), {bins - 1}) AS point_no"
        )
        counts = self._values.groupBy(*self._keys, point_no).agg(
            F.count("*").alias("n_rows")
        )
        all_bins = (
            self._points(bins)
            .join(F.broadcast(counts), [*self._keys, "point_no"], "left")
            .fillna(0, ["n_rows"])
        )
        return all_bins.selectExpr(
            *self._keys,
            "point_no",
            f"min_value + point_no * {width} AS x",
            "n_rows",
            f"n_rows / (n * {width}) AS density",
        )

    def normal_fit(self, points: int = 100) -> DataFrame:
        """Evaluate the normal density over the data range, using the sample mean and standard deviation."""
        x = F.expr(f"min_value + point_no * ((max_value - min_value) / {points - 1})")
        density = normal_density(x, F.col("mean"), F.col("sd"))
        return self._points(points).select(
            *self._keys, "point_no", x.alias("x"), density.alias("density")
        )

    def kernel_density(self, grid: Grid) -> DataFrame:
        """Compute a near-exact Gaussian KDE with Scott's bandwidth, without cross joining rows and grid points.

        Uses the fast Gauss transform (Greengard and Strain 1991). Let ``d`` be a value's offset from the centre of its
        narrow cell and ``u`` a grid point's offset from that centre, both in bandwidths. The kernel is then
        ``exp(-u*u/2)`` times a power series in ``u`` whose coefficients, ``exp(-d*d/2) * d**k / k!``, can be summed
        per cell before any shuffle.
        """
        margin = (
            f"({double_sql(grid.range_margin)} * (max_value - min_value)"
            f" + {double_sql(grid.bandwidth_margin)} * bandwidth)"
        )
        step = f"((max_value - min_value + 2 * {margin}) / {grid.points - 1})"
        offset = f"((value - min_value + {margin}) / bandwidth)"
        centre = f"(floor({offset} * {_CELLS_PER_BANDWIDTH}) + 0.5D) / {_CELLS_PER_BANDWIDTH}"
        coefficients = [
            F.expr(
                f"sum({' * '.join(['weight', *['d'] * k])}) / {math.factorial(k)} AS c{k}"
            )
            for k in range(_SERIES_TERMS)
        ]
        cells = (
            self._values.selectExpr(
                *self._keys, f"{centre} AS centre", f"{offset} - {centre} AS d"
            )
            .withColumn("weight", F.expr("exp(-d * d / 2)"))
            .groupBy(*self._keys, "centre")
            .agg(*coefficients)
        )

        first_point = (
            f"int(greatest((centre - {_KERNEL_CUTOFF}) * bandwidth / {step}, 0))"
        )
        last_point = f"int(least((centre + {_KERNEL_CUTOFF}) * bandwidth / {step}, {grid.points - 1}))"
        series = f"c{_SERIES_TERMS - 1}"
        for k in reversed(range(_SERIES_TERMS - 1)):
            series = f"c{k} + u * ({series})"
        kernel_sums = (
            cells.join(F.broadcast(self._curves), self._keys)
            .withColumn(
                "point_no", F.expr(f"explode(sequence({first_point}, {last_point}))")
            )
            .withColumn("u", F.expr(f"point_no * {step} / bandwidth - centre"))
            .groupBy(*self._keys, "point_no")
            .agg(F.expr(f"sum(exp(-u * u / 2) * ({series})) AS kernel_sum"))
        )
        return (
            self._points(grid.points)
            .join(F.broadcast(kernel_sums), [*self._keys, "point_no"], "left")
            .selectExpr(
                *self._keys,
                "point_no",
                f"min_value - {margin} + point_no * {step} AS x",
                "bandwidth",
                f"coalesce(kernel_sum, 0) / (n * bandwidth * {double_sql(ROOT_TWO_PI)}) AS density",
            )
        )

    def _points(self, n_points: int) -> DataFrame:
        return self._curves.withColumn(
            "point_no", F.expr(f"explode(sequence(0, {n_points - 1}))")
        )


def histogram(df: DataFrame, columns: Columns = None, bins: int = 30) -> DataFrame:
    """Compute a histogram for each numeric column."""
    names = resolve_columns(df, columns, "numeric")
    return with_column_names(
        _Distributions(melt_numeric(df, names)).histogram(bins), names
    )


def fit_normal_curves(
    df: DataFrame, columns: Columns = None, points: int = 100
) -> DataFrame:
    """Fit a normal curve to each numeric column."""
    names = resolve_columns(df, columns, "numeric")
    return with_column_names(
        _Distributions(melt_numeric(df, names)).normal_fit(points), names
    )


def density_curves(
    df: DataFrame,
    columns: Columns = None,
    grid: Grid = WIDE_GRID,
    moments: DataFrame | None = None,
) -> DataFrame:
    """Compute a KDE for each numeric column. Pass precomputed ``column_moments`` to avoid an extra scan."""
    names = resolve_columns(df, columns, "numeric")
    return with_column_names(
        _Distributions(melt_numeric(df, names), moments=moments).kernel_density(grid),
        names,
    )


def compare_densities(
    tables: Mapping[str, DataFrame], columns: Sequence[str], grid: Grid = TIGHT_GRID
) -> DataFrame:
    """Compute one KDE per feature and named table, for overlay plots."""
    long_dfs = [
        melt_numeric(df, columns).withColumn("side", F.lit(index))
        for index, df in enumerate(tables.values())
    ]
    curves = _Distributions(
        union_tables(*long_dfs), ["column_no", "side"]
    ).kernel_density(grid)
    return with_column_names(curves, columns, "feature").withColumn(
        "side", F.get(F.lit(list(tables)), F.col("side"))
    )


def profile_distributions(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Return the 'histogram', 'normal' and 'kde' series for each numeric column, to help identify pure noise."""
    names = resolve_columns(df, columns, "numeric")
    distribution = _Distributions(melt_numeric(df, names))
    curves = {
        "histogram": distribution.histogram(),
        "normal": distribution.normal_fit(),
        "kde": distribution.kernel_density(TIGHT_GRID),
    }
    combined_df = union_tables(
        *[curve.withColumn("series", F.lit(series)) for series, curve in curves.items()]
    )
    return with_column_names(
        combined_df.select("column_no", "series", "point_no", "x", "n_rows", "density"),
        names,
    )
