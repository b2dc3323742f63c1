"""Skew-resistant joins against lookup tables of any size that have one row per join key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.functions.columns import ROW_ID, quoted
from tablemend.functions.parsing import PRECISE_TIMESTAMP_OPTIONS
from tablemend.sources.storage import checkpoint

BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 250_000
# Only the most frequent keys are salted. Any key beyond this limit has less than 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 20_000

_FIELD_BYTES = 16


class TableSize(NamedTuple):
    """A table's row count and estimated in-memory size."""

    n_rows: int
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= BROADCAST_BYTES


def estimate_row_bytes(df: DataFrame) -> Column:
    """Build an expression that estimates the in-memory size of a row of scalar columns."""
    string_lengths = [
        f"coalesce(octet_length({quoted(name)}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return F.expr(" + ".join([f"{_FIELD_BYTES * len(df.columns)}L", *string_lengths]))


def estimate_table_size(df: DataFrame) -> TableSize:
    """Count a table's rows and estimate its size in bytes in a single scan."""
    [(n_rows, n_bytes)] = df.select(
        F.count("*"), F.sum(estimate_row_bytes(df))
    ).collect()
    return TableSize(n_rows, n_bytes or 0)


def as_sorted_literal(df: DataFrame) -> Column:
    """Collect ``df`` into a sorted array literal of structs. The caller must ensure it is small enough to collect."""
    collected_df = df.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("rows"))
    [rows_json] = collected_df.select(
        F.to_json("rows", PRECISE_TIMESTAMP_OPTIONS)
    ).first()
    return F.from_json(
        F.lit(rows_json),
        collected_df.schema["rows"].dataType,
        PRECISE_TIMESTAMP_OPTIONS,
    )


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from ``left_df``."""
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(join_keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    size: TableSize | None = None,
) -> DataFrame:
    """Enrich ``df`` with the columns of ``lookup_df`` using a null-safe left or inner join.

    The lookup table is broadcast if it is small enough; pass a precomputed ``size`` to skip the estimate.
    Otherwise each hot key is salted across as many tasks as it needs, using a hash of ``row_id`` or, if that is
    unavailable, of the whole row. ``lookup_df`` is read more than once, so it should be materialised.
    """
    if (size or estimate_table_size(lookup_df)).fits_broadcast:
        return join_null_safe(df, F.broadcast(lookup_df), join_keys, how)

    grouped = df.groupBy(_hash_keys(join_keys).alias("_hot_key"))
    salt_counts_df = grouped.agg(F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts"))
    hot_keys_df = F.broadcast(
        checkpoint(
            salt_counts_df.filter("_salts > 1")
            .orderBy(F.desc("_salts"))
            .limit(MAX_SALTED_KEYS)
        )
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(
            hot_keys_df, _hash_keys(join_keys) == F.col("_hot_key"), "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_hot_key", "_salts")

    use_row_id = ROW_ID in df.columns and ROW_ID not in join_keys
    hash_cols = (
        [ROW_ID]
        if use_row_id
        else [name for name, dtype in df.dtypes if "map<" not in dtype]
    )
    salted_df = add_salt(df, F.pmod(_hash_keys(hash_cols), n_salts))
    replicated_lookup_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return join_null_safe(
        salted_df, replicated_lookup_df.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def _hash_keys(keys: Sequence[str]) -> Column:
    """Hash the key columns to 8 bytes, so hot keys are cheap to detect and store even if they are long strings."""
    return F.xxhash64(*map(quoted, keys))
