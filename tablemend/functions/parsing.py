"""Parsing of numbers and timestamps from manually entered or ingested strings. Unparseable values become null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.functions.columns import column, quoted, with_sql_columns

# Placeholders that upstream sources use for missing values in CSV fields.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# Candidate types for schema inference, from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")

# CSV and JSON options that preserve microsecond precision; the default is milliseconds.
PRECISE_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_INTEGER_PATTERN = r"r'\A *[+-]?[0-9]+ *\z'"
_DECIMAL_PATTERN = r"r'\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z'"
_INFINITY_PATTERN = r"r'\A *-?inf *\z'"
_TIMESTAMP_PATTERN = (
    r"r'\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z'"
)

_AS_DOUBLE = "try_cast(text AS double)"
_AS_DECIMAL = "try_cast(text AS decimal(38, 18))"
_NUMERIC_PARSE_EXPRS = {
    "double": f"IF(text RLIKE {_DECIMAL_PATTERN} AND abs({_AS_DOUBLE}) < double('inf'), {_AS_DOUBLE}, NULL)",
    "bigint": f"""CASE WHEN NOT text RLIKE {_DECIMAL_PATTERN} OR {_AS_DOUBLE} % 1 != 0 THEN NULL
                       WHEN abs({_AS_DOUBLE}) < {2**53} THEN try_cast({_AS_DOUBLE} AS bigint)
                       WHEN {_AS_DECIMAL} % 1 = 0 THEN try_cast({_AS_DECIMAL} AS bigint) END""",
}


def nullify_tokens(name: str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Return the string column ``name`` with exact matches of ``tokens`` replaced by null."""
    literals = ", ".join(
        "'" + token.replace("\\", "\\\\").replace("'", "\\'") + "'" for token in tokens
    )
    return F.expr(f"IF({quoted(name)} IN ({literals or 'NULL'}), NULL, {quoted(name)})")


def parse_timestamp(name: str, timestamp_format: str | None = None) -> Column:
    """Parse a ``timestamp_ntz``. The whole string must match the format, by default ``yyyy-MM-dd HH:mm:ss``."""
    if timestamp_format is None:
        return F.expr(
            f"IF({quoted(name)} RLIKE {_TIMESTAMP_PATTERN}, try_cast({quoted(name)} AS timestamp_ntz), NULL)"
        )
    # try_to_timestamp would use the session time zone and shift times that fall in a daylight saving gap.
    json_col = F.to_json(F.struct(column(name).alias("time")))
    return F.from_json(
        json_col, "time timestamp_ntz", {"timestampNTZFormat": timestamp_format}
    )["time"]


def parse_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse each string column in ``types`` to its target type, replacing the original column.

    'double' accepts a finite decimal number with optional sign, exponent and surrounding spaces. 'bigint' accepts the
    same syntax if the value is an integer that fits in 64 bits, such as ``3``, ``3.0`` or ``0.3e1``.
    """
    column_exprs = {
        name: f"try_cast({quoted(name)} AS {data_type})"
        for name, data_type in types.items()
    }
    # Parse all columns of a type in one transform(). Per-column codegen quickly exceeds the JVM's compilation limits.
    array_exprs = {}
    for data_type, parse_sql in _NUMERIC_PARSE_EXPRS.items():
        if names := [name for name in types if types[name] == data_type]:
            array_exprs[f"_{data_type}s"] = (
                f"transform(array({', '.join(map(quoted, names))}), text -> {parse_sql})"
            )
            column_exprs |= {
                name: f"_{data_type}s[{index}]" for index, name in enumerate(names)
            }
    return with_sql_columns(with_sql_columns(df, array_exprs), column_exprs).drop(
        *array_exprs
    )


def infer_type_index(name: str) -> Column:
    """Return the ``INFERRED_TYPES`` index of each value's narrowest type. The maximum gives the column's type.

    Nulls are inferred as double, so integer columns with missing values can later be imputed with a mean or median.
    """
    col_sql = quoted(name)
    return F.expr(f"""
        CASE WHEN {col_sql} RLIKE {_INTEGER_PATTERN} AND try_cast({col_sql} AS bigint) IS NOT NULL THEN 0
             WHEN {col_sql} IS NULL OR {col_sql} RLIKE {_DECIMAL_PATTERN} OR {col_sql} RLIKE {_INFINITY_PATTERN} THEN 1
             ELSE 2 END""")
