"""Helpers for applying vectorized NumPy functions to Arrow batches of numeric columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Batch = TypeVar("Batch", bound=Sized)


def to_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack double columns into a matrix with one row per input row. Nulls become NaN."""
    return np.stack([values.to_numpy(zero_copy_only=False) for values in columns]).T


def to_nested_lists(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow array with one list, or nested list, per row along the first axis."""
    nested = pa.array(values.ravel())
    for width in reversed(values.shape[1:]):
        nested = pa.ListArray.from_arrays(
            np.arange(0, len(nested) + 1, width, dtype=np.int32), nested
        )
    return nested


def to_binary_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value, which Spark transfers much faster than a numeric array."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def from_binary_rows(values: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize the output of ``to_binary_rows`` back into a matrix."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, dtype=np.int32)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data[start:end], dtype=dtype).reshape(len(values), -1)


def group_batches(batches: Iterable[Batch], min_rows: int) -> Iterator[list[Batch]]:
    """Yield groups of consecutive batches with at least ``min_rows`` rows each. The last group may be smaller."""
    group = []
    for batch in batches:
        group.append(batch)
        if sum(map(len, group)) >= min_rows:
            yield group
            group = []
    if group:
        yield group


def map_matrix(
    func: Callable[[np.ndarray], np.ndarray],
    input_cols: Sequence[str],
    data_type: str,
    min_rows: int = 0,
) -> Column:
    """Apply ``func`` to the matrix of ``input_cols`` in an Arrow UDF, returning a column of ``data_type``.

    If ``func`` has high per-call overhead, set ``min_rows`` to concatenate batches until they reach that many rows.
    """

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return to_nested_lists(func(to_matrix(columns)))

    def apply_to_batch_groups(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for group in group_batches(
            (to_matrix(batch.flatten()) for batch in batches), min_rows
        ):
            results = np.split(
                func(np.concatenate(group)),
                np.cumsum([len(batch) for batch in group[:-1]], dtype=int),
            )
            yield from map(to_nested_lists, results)

    # The UDF is deterministic. Marking it nondeterministic stops the optimizer re-evaluating it in pushed-down filters.
    if min_rows:
        return F.arrow_udf(apply_to_batch_groups, data_type).asNondeterministic()(
            F.struct(*input_cols)
        )
    return F.arrow_udf(apply_to_batch, data_type).asNondeterministic()(*input_cols)
