from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablemend.functions.columns import ROW_ID, quoted
from tablemend.operators import frequencies
from tablemend.plans import lookup, ordering, quantiles, sums
from tablemend.sources import replay


def use_large_table_plans(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the size thresholds so that small inputs use the plans intended for very large tables."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 7)
    monkeypatch.setattr(ordering, "MIN_BUCKET_ROWS", 3)
    monkeypatch.setattr(ordering, "WHOLE_GROUP_ROWS", 3)
    monkeypatch.setattr(quantiles, "MAX_COLLECTED_VALUES", 0)
    monkeypatch.setattr(sums, "MAX_COLLECTED_BYTES", 0)
    monkeypatch.setattr(sums, "MERGE_FAN_IN", 2)
    monkeypatch.setattr(frequencies, "LITERAL_BYTES", -1)
    monkeypatch.setattr(frequencies, "PAGE_ROWS", 4)
    monkeypatch.setattr(replay, "LINES_PER_FILE", 5)


def run_concurrently(func: Callable, items: Iterable) -> dict[object, Future]:
    """Run ``func`` per item and return completed futures. Threads save time as Spark is mostly idle on tiny tables."""
    with ThreadPoolExecutor(6) as pool:
        return {item: pool.submit(func, item) for item in items}


def plan_of(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table's rows, normalizing NaN and infinite values to ``None``."""
    return [
        {
            key: (
                None if isinstance(value, float) and not math.isfinite(value) else value
            )
            for key, value in row.items()
        }
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def non_null_values(rows: Iterable[dict], column: str) -> list:
    return [row[column] for row in rows if row[column] is not None]


def reference_ks_statistic(sample_a: Sequence, sample_b: Sequence) -> float:
    """Compute the two-sample Kolmogorov-Smirnov statistic directly from its definition."""
    return max(
        abs(
            sum(x <= point for x in sample_a) / len(sample_a)
            - sum(x <= point for x in sample_b) / len(sample_b)
        )
        for point in {*sample_a, *sample_b}
    )


def table(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows``, adding a zero-based ``row_id`` column."""
    full_schema = StructType.fromDDL(f"{ROW_ID} bigint, {schema}")
    records = [
        dict(zip(full_schema.names, (row_id, *row))) for row_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(full_schema)), full_schema
    )


def make_single_column_df(
    spark: SparkSession, data_type: str, values: Sequence
) -> DataFrame:
    """Create a DataFrame with ``values`` in column ``x``, plus a ``row_id``."""
    return table(spark, f"x {data_type}", [(value,) for value in values])


def collect_column(df: DataFrame, column: str = "x") -> list:
    """Collect a column's values in ``row_id`` order."""
    return [
        row[1]
        for row in sorted(
            df.select(ROW_ID, quoted(column)).collect(), key=lambda row: row[0]
        )
    ]


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by ``keys``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    exact_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in [
            *exact_cols,
            *(c for c in actual.column_names if c not in exact_cols),
        ]
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        for i, (left, right) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(
                left, right
            ), f"{name}: {left!r} != {right!r} in {actual.slice(i, 1).to_pylist()}"


def _column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_"))
        for field in arrow_table.schema
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
