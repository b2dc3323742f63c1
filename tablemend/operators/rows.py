"""Select columns, filter rows, and split and recombine DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.functions.columns import (
    ROW_ID,
    Columns,
    as_list,
    nullify_non_finite,
    get_float_columns,
    select_columns,
    quoted,
    require_columns,
    resolve_columns,
)
from tablemend.plans.ordering import checkpoint_sorted


def drop_columns(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Drop the named columns, ignoring any that do not exist."""
    columns_to_drop = as_list(columns)
    return select_columns(
        df, [name for name in df.columns if name not in columns_to_drop]
    )


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Select ``row_id`` and the ``numeric``, ``text`` or ``datetime`` columns."""
    columns_to_keep = {ROW_ID, *resolve_columns(df, kind=kind)}
    return select_columns(df, [name for name in df.columns if name in columns_to_keep])


def get_feature_names(
    df: DataFrame, target: str, features: Columns = None
) -> list[str]:
    """Return the listed features in order (all columns by default), always excluding the target and ``row_id``."""
    require_columns(df, target)
    return [
        name for name in resolve_columns(df, features) if name not in (target, ROW_ID)
    ]


def select_features(df: DataFrame, target: str, features: Columns = None) -> DataFrame:
    """Select ``row_id``, the features and the target, in that order."""
    return select_columns(
        df,
        require_columns(df, [ROW_ID, *get_feature_names(df, target, features), target]),
    )


def head_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows ordered by ``row_id``."""
    return df.orderBy(ROW_ID).limit(n)


def null_count(names: Sequence[str]) -> Column:
    """Return the per-row count of nulls across the named columns."""
    return F.expr(
        " + ".join(["0", *(f"int({quoted(name)} IS NULL)" for name in names)])
    )


def null_column_names(names: Sequence[str]) -> Column:
    """Return the comma-separated names of each row's null columns, in the order given."""
    return F.concat_ws(
        ",", *[F.when(F.expr(f"{quoted(name)} IS NULL"), name) for name in names]
    )


def is_complete(df: DataFrame, columns: Columns = None) -> Column:
    """Return a never-null predicate for rows with no missing values. Its null checks support predicate pushdown."""
    not_null_checks = [
        f"{quoted(name)} IS NOT NULL" for name in resolve_columns(df, columns)
    ]
    finite_checks = [
        f"abs({quoted(name)}) < double('inf')"
        for name in get_float_columns(df, columns)
    ]
    return F.expr(" AND ".join(["true", *not_null_checks, *finite_checks]))


def filter_complete_rows(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Return the rows with no missing values."""
    return df.filter(is_complete(df, columns))


def filter_any_null(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Return the rows with at least one missing value."""
    return nullify_non_finite(df.filter(~is_complete(df, columns)), columns)


def filter_all_null(df: DataFrame, columns: str | Sequence[str]) -> DataFrame:
    """Return the rows with a missing value in every listed column.

    Unknown columns are ignored; if none remain, every row matches.
    """
    names = [name for name in as_list(columns) if name in df.columns]
    return nullify_non_finite(df, names).filter(null_count(names) == len(names))


def filter_only_null(df: DataFrame, name: str, columns: Columns = None) -> DataFrame:
    """Return the rows with a missing value in column ``name`` but in none of the other ``columns``."""
    names = require_columns(df, [name, *resolve_columns(df, columns)])
    return nullify_non_finite(df, names).filter(
        (null_count([name]) == 1) & (null_count(names) == 1)
    )


def describe_incomplete_rows(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Return incomplete rows with ``n_missing``, ``missing_columns`` and, if ``n_missing`` is 1, ``only_missing``."""
    names = resolve_columns(df, columns)
    incomplete_df = filter_any_null(df, names).withColumns(
        {"n_missing": null_count(names), "missing_columns": null_column_names(names)}
    )
    return incomplete_df.withColumn(
        "only_missing", F.expr("IF(n_missing = 1, missing_columns, NULL)")
    )


def split_by_null(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Split into rows with and without a missing value in column ``name``, preserving ``row_id`` in both."""
    cleaned_df = nullify_non_finite(df, name)
    return cleaned_df.filter(f"{quoted(name)} IS NULL"), cleaned_df.filter(
        f"{quoted(name)} IS NOT NULL"
    )


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def restore_after_split(*dfs: DataFrame, position: str = "row_position") -> DataFrame:
    """Recombine split DataFrames in their original order, adding a zero-based row index in column ``position``."""
    return checkpoint_sorted(union_tables(*dfs), position, [ROW_ID])
