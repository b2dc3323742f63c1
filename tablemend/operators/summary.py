"""Per-column summary statistics. Each report takes a fixed number of scans, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.functions.columns import (
    Columns,
    nested_literal,
    nullify_non_finite,
    melt_numeric,
    melt_text,
    add_missing_report_rows,
    lookup_by_column_index,
    quoted,
    resolve_columns,
    with_column_names,
)
from tablemend.plans.quantiles import QUARTILES, column_quantiles

Quartiles = Mapping[str, Sequence[float | None]]

# An HLL sketch with 2^14 registers estimates a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14


class ColumnSummary(NamedTuple):
    """The moments and range of a column's values. Standard deviations are exactly zero for a constant column."""

    n: int = 0
    mean: float | None = None
    sd: float | None = None
    population_sd: float | None = None
    min_value: float | None = None
    max_value: float | None = None


def summarise_values(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the ``ColumnSummary`` fields of the non-null ``value`` column, grouped by ``group_cols``."""
    # Merging partial aggregates adds floating-point error, which would give a constant column non-zero variance.
    is_constant = "min(value) = max(value)"
    return values.groupBy(*map(quoted, group_cols)).agg(
        F.expr("count(*) AS n"),
        F.expr(f"IF({is_constant}, min(value), avg(value)) AS mean"),
        F.expr(f"IF({is_constant} AND count(*) > 1, 0D, stddev_samp(value)) AS sd"),
        F.expr(f"IF({is_constant}, 0D, stddev_pop(value)) AS population_sd"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )


def column_moments(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the ``ColumnSummary`` fields per ``column_no``, omitting columns that have no values."""
    return summarise_values(melt_numeric(df, names), ["column_no"])


def collect_summary(df: DataFrame, names: Sequence[str]) -> dict[str, ColumnSummary]:
    """Collect a ``ColumnSummary`` for each of the given numeric columns."""
    rows = column_moments(df, names).collect()
    return dict.fromkeys(names, ColumnSummary()) | {
        names[index]: ColumnSummary(*stats) for index, *stats in rows
    }


def fit_quartiles(df: DataFrame, columns: Columns = None) -> Quartiles:
    """Compute the exact first quartile, median and third quartile of each numeric column."""
    return column_quantiles(df, resolve_columns(df, columns, "numeric"), QUARTILES)


def quartile_columns(quartiles: Quartiles) -> list[Column]:
    """Build ``q1``, ``median`` and ``q3`` columns for a report whose ``column_no`` indexes into ``quartiles``."""
    quartile_array = lookup_by_column_index(quartiles.values(), "array<double>")
    return [
        quartile_array[index].alias(name)
        for index, name in enumerate(("q1", "median", "q3"))
    ]


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def table_info(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Return each column's ``data_type``, ``n_present`` and ``n_missing``, along with the table's ``n_rows``."""
    names = resolve_columns(df, columns)
    dtypes = dict(df.dtypes)
    counts_sql = ", ".join(f"count({quoted(name)})" for name in names)
    totals_df = nullify_non_finite(df, names).selectExpr(
        "count(*) AS n_rows", f"CAST(array({counts_sql}) AS array<bigint>) AS counts"
    )
    column_metadata = nested_literal(
        [[name, dtypes[name]] for name in names], "array<array<string>>"
    )
    return totals_df.select(
        "*", F.posexplode(column_metadata).alias("number", "described")
    ).selectExpr(
        "described[0] AS column_name",
        "described[1] AS data_type",
        "n_rows",
        "counts[number] AS n_present",
        "n_rows - counts[number] AS n_missing",
    )


def missing_counts(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Count the missing values in each column."""
    return table_info(df, columns).select("column_name", "n_missing")


def describe_numeric(
    df: DataFrame,
    columns: Columns = None,
    quartiles: Quartiles | None = None,
    moments: DataFrame | None = None,
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, range and exact quartiles of each numeric column.

    Pass precomputed ``quartiles`` or ``moments`` (from ``column_moments``) for the same columns to skip those scans.
    """
    names = resolve_columns(df, columns, "numeric")
    summary_df = add_missing_report_rows(
        column_moments(df, names) if moments is None else moments, names, ["n"]
    )
    quartile_exprs = quartile_columns(
        {name: quartiles[name] for name in names}
        if quartiles
        else fit_quartiles(df, names)
    )
    return with_column_names(
        summary_df.select(
            "column_no", "n", "mean", "sd", "min_value", *quartile_exprs, "max_value"
        ),
        names,
    )


def detect_types(
    df: DataFrame, distinct_ratio_threshold: float = 0.5, approximate: bool = False
) -> DataFrame:
    """Classify each column's ``kind`` as numeric, datetime, categorical or text.

    Numeric and datetime columns are identified from the schema. Any other column is categorical if its ratio of
    distinct values to rows is below ``distinct_ratio_threshold``. With ``approximate``, HLL sketches are shuffled
    instead of the values.
    """
    schema_kinds = {
        name: kind
        for kind in ("numeric", "datetime")
        for name in resolve_columns(df, df.columns, kind)
    }
    names = [*(name for name in df.columns if name not in schema_kinds), *schema_kinds]
    values_df = melt_text(df, names[: len(names) - len(schema_kinds)])
    if approximate:
        # Hash the values first because the HLL sketch ignores empty strings.
        value_hash = F.when(F.col("value").isNotNull(), F.xxhash64("value"))
        n_distinct = F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, _SKETCH_BITS))
    else:
        n_distinct = F.count_distinct("value")
    counts_df = add_missing_report_rows(
        values_df.groupBy("column_no").agg(n_distinct.alias("n_distinct")),
        names,
        ["n_distinct"],
    )
    n_rows = df.count()
    kind_from_schema = lookup_by_column_index(map(schema_kinds.get, names), "string")
    kind_from_cardinality = F.when(
        F.col("n_distinct") < distinct_ratio_threshold * n_rows, "categorical"
    ).otherwise("text")
    report_df = counts_df.select(
        "column_no",
        F.coalesce(kind_from_schema, kind_from_cardinality).alias("kind"),
        F.lit(n_rows).cast("bigint").alias("n_rows"),
        F.when(kind_from_schema.isNull(), F.col("n_distinct")).alias("n_distinct"),
    )
    return with_column_names(report_df, names)
