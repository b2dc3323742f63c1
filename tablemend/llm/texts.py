"""Helpers for applying vectorised functions to corpus texts in batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOC_ID = "doc_id"
TEXT = "text"

SLICE_BYTES = 1 << 20
# A batch and its results are held in both the JVM and the Python worker, so Spark's default is too large for texts.
BATCH_BYTES = 4 << 20


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(TEXT).cast("string"), F.lit(""))


def map_texts(
    function: Callable[[pa.Array], pa.Array], data_type: str, text: Column | None = None
) -> Column:
    """Apply ``function`` to texts as an Arrow UDF. Each call receives about a megabyte of valid, non-null UTF-8."""

    def process_batch(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_string())
        return pa.concat_arrays(
            [
                function(texts[part])
                for part in iter_slices(to_utf8_buffers(texts)[1], SLICE_BYTES)
            ]
        )

    limit_batch_bytes(SparkSession.active())
    # The UDF is deterministic. Marking it otherwise stops the optimizer from re-evaluating it in a pushed-down filter.
    text_udf = F.arrow_udf(process_batch, data_type).asNondeterministic()
    return text_udf(F.make_valid_utf8(text_or_empty() if text is None else text))


def iter_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Group consecutive values by their offsets into slices that hold at most ``size`` plus their last value."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *starts.tolist(), len(offsets) - 1])
    )


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to ``BATCH_BYTES``, unless the session already sets a limit."""
    set_conf_if_unset(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def set_conf_if_unset(spark: SparkSession, key: str, value: int) -> None:
    """Set a session config value unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for name in (f"_{base_name}_{i}" for i in count()) if name not in existing
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    name = unique_column_name(df, "result")
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def pack_documents(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest each row in a ``document`` struct, so helper ``columns`` can be added without name collisions."""
    return docs.select(F.struct("*").alias("document"), *columns)


def unpack_documents(packed: DataFrame, **extra_cols: Column) -> DataFrame:
    """Expand the ``document`` struct created by ``pack_documents`` and add ``extra_cols``."""
    docs = packed.select("document.*")
    aliases = {name: unique_column_name(docs, name) for name in extra_cols}
    unpacked = packed.select(
        "document.*",
        *(extra_cols[name].alias(alias) for name, alias in aliases.items()),
    )
    return unpacked.withColumns(
        {name: F.col(alias) for name, alias in aliases.items()}
    ).drop(*aliases.values())


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a ``large_string`` array's bytes, and each start offset plus the final end offset."""
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a ``large_string`` array from bytes and offsets; the inverse of ``to_utf8_buffers``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def build_byte_mask(members: bytes) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` between consecutive offsets. Empty segments sum to zero."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def enumerate_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )
