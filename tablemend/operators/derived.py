"""Features derived from a single column: calendar fields from timestamps and weight classes from body mass index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.functions.bands import BMI_COARSE, BMI_DETAILED
from tablemend.functions.columns import (
    column,
    cast_to_finite_doubles,
    require_columns,
    resolve_columns,
)
from tablemend.functions.parsing import parse_columns, parse_timestamp

# Weekdays are numbered from Monday = 0.
_CALENDAR_PARTS = {
    "year": F.year,
    "month": F.month,
    "day": F.dayofmonth,
    "weekday": F.weekday,
    "hour": F.hour,
}


def coerce_numeric(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Cast columns to double, replacing the originals. Unparseable and infinite values become null."""
    parsed_df = parse_columns(
        df, dict.fromkeys(resolve_columns(df, columns, "text"), "double")
    )
    return cast_to_finite_doubles(parsed_df, require_columns(df, columns))


def coerce_timestamp(
    df: DataFrame, columns: str | Sequence[str], layout: str | None = None
) -> DataFrame:
    """Replace string columns with timezone-naive timestamps. Values that do not match ``layout`` become null."""
    return df.withColumns(
        {
            name: parse_timestamp(name, layout)
            for name in resolve_columns(df, columns, "text")
        }
    )


def add_calendar_features(
    df: DataFrame, columns: str | Sequence[str], layout: str | None = None
) -> DataFrame:
    """Add ``NAME_year``, ``_month``, ``_day``, ``_weekday`` and ``_hour`` for timestamp or string columns."""
    calendar_cols = {
        f"{name}_{part}": extract(column(name))
        for name in require_columns(df, columns)
        for part, extract in _CALENDAR_PARTS.items()
    }
    return coerce_timestamp(df, columns, layout).withColumns(calendar_cols)


def add_weight_class(
    df: DataFrame, bmi_col: str, name: str = "weight_class", detailed: bool = True
) -> DataFrame:
    """Add the weight class for ``bmi_col`` and its zero-based rank. ``detailed`` splits obesity into three classes."""
    require_columns(df, bmi_col)
    bands = BMI_DETAILED if detailed else BMI_COARSE
    bmi = F.col("_bmi")
    numeric_df = coerce_numeric(df.withColumn("_bmi", column(bmi_col)), "_bmi")
    return numeric_df.withColumns(
        {name: bands.label(bmi), f"{name}_rank": bands.rank(bmi)}
    ).drop("_bmi")
