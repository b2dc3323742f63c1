"""Helpers for selecting, quoting and reshaping columns.

Throughout the library, a *missing value* is a null, NaN or infinity. Operators pass their input through
``nullify_non_finite`` so that they only need to handle nulls.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

ROW_ID = "row_id"

Columns = str | Iterable[str] | None

TYPES_BY_KIND = {
    "numeric": (NumericType,),
    "text": (StringType,),
    "datetime": (TimestampType, TimestampNTZType, DateType),
}


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so that spaces, dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quoted(name))


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their literal names, in the given order."""
    return df.selectExpr(*map(quoted, names))


def double_sql(value: float | None) -> str:
    """Format ``value`` as a SQL double literal that round-trips exactly, or as null if it is None or non-finite."""
    return (
        f"({float(value)!r}D)"
        if value is not None and math.isfinite(value)
        else "double(NULL)"
    )


def nested_literal(value: object, data_type: str) -> Column:
    """Build a literal from nested lists and dicts, sent to the JVM in a single call regardless of size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def as_list(names: str | Iterable[str]) -> list[str]:
    """Normalize one or more names to a deduplicated list."""
    return [names] if isinstance(names, str) else list(dict.fromkeys(names))


def require_choice(description: str, value: object, choices: Collection) -> None:
    """Raise ``ValueError`` if ``value`` is not in ``choices``."""
    if value not in choices:
        raise ValueError(
            f"Unknown {description} {value!r}; choose from {list(choices)}"
        )


def require_columns(df: DataFrame, names: str | Iterable[str]) -> list[str]:
    """Validate that all named columns exist in ``df`` and return their names as a list."""
    names, available = as_list(names), df.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise ValueError(
            f"The table has no column {', '.join(map(repr, missing))}; it has {available}"
        )
    return names


def require_distinct_names(names: Sequence[str]) -> None:
    """Raise ``ValueError`` if generated column names collide under Spark's case-insensitive name resolution."""
    name_counts = Counter(name.lower() for name in names)
    collisions = [name for name in names if name_counts[name.lower()] > 1]
    if collisions:
        raise ValueError(f"These column names clash when case is ignored: {collisions}")


def resolve_columns(
    df: DataFrame, columns: Columns = None, kind: str | None = None
) -> list[str]:
    """Resolve an operator's input columns, defaulting to all but ``row_id`` and optionally filtering by ``kind``."""
    names = (
        [name for name in df.columns if name != ROW_ID]
        if columns is None
        else require_columns(df, columns)
    )
    if kind is None:
        return names
    require_choice("kind of column", kind, TYPES_BY_KIND)
    schema = df.schema
    return [
        name for name in names if isinstance(schema[name].dataType, TYPES_BY_KIND[kind])
    ]


def with_sql_columns(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Replace columns in place, or append new ones, from SQL expressions in a single projection."""
    if not expressions:
        return df
    merged = {name: quoted(name) for name in df.columns} | expressions
    return df.selectExpr(
        *[
            f"{sql} AS {quoted(name)}" if name in expressions else sql
            for name, sql in merged.items()
        ]
    )


def get_float_columns(df: DataFrame, columns: Columns = None) -> list[str]:
    """Return the names of the float and double columns, which can hold NaN and infinity."""
    types = dict(df.dtypes)
    return [
        name
        for name in resolve_columns(df, columns)
        if types[name] in ("float", "double")
    ]


def nullify_non_finite(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Replace NaN and infinite values with null."""
    names = get_float_columns(df, columns)
    return with_sql_columns(
        df,
        {
            name: f"IF(abs({quoted(name)}) < double('inf'), {quoted(name)}, NULL)"
            for name in names
        },
    )


def cast_to_finite_doubles(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast the named columns to double, replacing non-finite values with null."""
    casts = {name: f"double({quoted(name)})" for name in require_columns(df, names)}
    return with_sql_columns(
        df,
        {
            name: f"IF(abs({sql}) < double('inf'), {sql}, NULL)"
            for name, sql in casts.items()
        },
    )


def melt_numeric(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the named columns into ``(*keep, column_no, value)`` rows as doubles, dropping missing values.

    ``column_no`` is the index in ``names``, a much cheaper grouping and join key than the name. Use
    ``with_column_names`` to restore the names once the result is small.
    """
    return _melt(df, names, keep, "double").filter("abs(value) < double('inf')")


def melt_text(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the named columns into ``(*keep, column_no, value)`` rows as strings. Missing values become null."""
    return _melt(nullify_non_finite(df, names), names, keep, "string")


def _melt(
    df: DataFrame, names: Sequence[str], keep: Sequence[str], data_type: str
) -> DataFrame:
    require_columns(df, [*keep, *names])
    require_distinct_names([*keep, "column_no", "value"])
    values_sql = ", ".join(f"{data_type}({quoted(name)})" for name in names)
    explode_sql = f"posexplode(CAST(array({values_sql}) AS array<{data_type}>)) AS (column_no, value)"
    return df.selectExpr(*map(quoted, keep), explode_sql)


def lookup_by_column_index(
    values: Iterable, data_type: str, index_col: str = "column_no"
) -> Column:
    """Look up a per-column constant in ``values`` using the column index stored in ``index_col``."""
    return F.get(nested_literal(list(values), f"array<{data_type}>"), F.col(index_col))


def with_column_names(
    report: DataFrame, names: Sequence[str], alias: str = "column_name"
) -> DataFrame:
    """Replace the ``column_no`` index with the corresponding column name."""
    return report.withColumn(
        "column_no", lookup_by_column_index(names, "string")
    ).withColumnRenamed("column_no", alias)


def create_column_index_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Create a DataFrame with one ``column_no`` row per name."""
    return spark.range(0, len(names), 1, 1).selectExpr("int(id) AS column_no")


def add_missing_report_rows(
    report: DataFrame, names: Sequence[str], count_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each ``column_no`` missing from the report, with zeros in ``count_cols`` and nulls elsewhere."""
    joined_df = create_column_index_df(report.sparkSession, names).join(
        F.broadcast(report), "column_no", "left"
    )
    return joined_df.fillna(0, list(count_cols)) if count_cols else joined_df


def create_local_df(
    spark: SparkSession, rows: Iterable[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as model scores, without needing a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(nested_literal(list(rows), f"array<struct<{schema}>>"))
    )
