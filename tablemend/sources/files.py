"""Read and write whole tables as CSV, JSON or Parquet."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemend.functions.columns import (
    ROW_ID,
    nullify_non_finite,
    melt_text,
    select_columns,
    quoted,
    require_choice,
    require_columns,
)
from tablemend.functions.parsing import (
    PRECISE_TIMESTAMP_OPTIONS,
    INFERRED_TYPES,
    MISSING_TOKENS,
    infer_type_index,
    parse_columns,
    nullify_tokens,
)
from tablemend.plans.lookup import lookup_join
from tablemend.plans.ordering import with_running_totals
from tablemend.sources import storage, versions

FORMAT_BY_EXTENSION = {
    ".csv": "csv",
    ".json": "json",
    ".jsonl": "json",
    ".parquet": "parquet",
}
FORMATS = ("csv", "json", "parquet")

# Quotes inside a quoted field are escaped by doubling. Backslashes and surrounding whitespace are preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so limit the size of each output file.
_ROWS_PER_CSV_FILE = 1_000_000
# JSON arrays are not splittable either, and a reader must hold the entire array in memory.
_JSON_ARRAY_BYTES = 32 << 20

_READ_OPTIONS = {
    "csv": {**CSV_DIALECT, "header": "true", "multiLine": "true"},
    "json": {},
    "parquet": {},
}
_WRITE_OPTIONS = {
    "csv": {
        **CSV_DIALECT,
        **PRECISE_TIMESTAMP_OPTIONS,
        "header": "true",
        "maxRecordsPerFile": _ROWS_PER_CSV_FILE,
    },
    "json": {**PRECISE_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "parquet": {},
}
_READ_BACK_OPTIONS = {
    # An explicit lineSep keeps a carriage return in a field from being read as a line ending. With a nullValue that
    # never occurs, an unquoted empty field is still null, while a quoted one is an empty string.
    "csv": {
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "lineSep": "\n",
        "nullValue": "\uffff",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}


def resolve_file_format(
    path: str, file_format: str | None = None, fallback: str | None = None
) -> str:
    """Return ``file_format`` if given, otherwise infer it from the extension, defaulting to ``fallback``."""
    resolved_format = file_format or FORMAT_BY_EXTENSION.get(
        PurePosixPath(path).suffix, fallback
    )
    if resolved_format is None:
        raise ValueError(
            f"Cannot tell the format of {path!r} from its extension; name one of {FORMATS}"
        )
    require_choice("file format", resolved_format, FORMATS)
    return resolved_format


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    *,
    fallback: str | None = None,
    schema: StructType | str | None = None,
    types: Mapping[str, str] | None = None,
    missing: Sequence[str] = MISSING_TOKENS,
    row_id: bool | int | str = False,
    **options: object,
) -> DataFrame:
    """Read a file, a folder of files or the current version of a published table.

    Without a ``schema``, CSV values that match a ``missing`` token become null, and each column not listed in ``types``
    is inferred as the narrowest type that fits all its values. CSV files are split across tasks unless a field
    contains a line break.

    ``row_id`` selects the column that identifies and orders the rows, by name or by zero-based position. Positions are
    ignored for JSON. If ``True``, a table without a ``row_id`` column is assigned IDs in file order.
    ``options`` are passed to Spark's reader; use ``multiLine=True`` for JSON files that hold one array of records.
    """
    file_format, folder = resolve_file_format(
        path, file_format, fallback
    ), versions.resolve_current_folder(spark, path)
    read_opts = {
        name.lower(): value
        for name, value in (*_READ_OPTIONS[file_format].items(), *options.items())
    }
    if file_format == "csv" and "multiline" not in map(str.lower, options):
        read_opts["multiline"] = not _can_read_csv_by_line(spark, folder, read_opts)
    reader = spark.read.format(file_format).options(**read_opts)
    df = (reader if schema is None else reader.schema(schema)).load(folder)
    if not df.columns:
        raise ValueError(f"{path!r} holds no columns")

    if not isinstance(row_id, bool) and (
        isinstance(row_id, str) or file_format != "json"
    ):
        df = _resolve_row_id(df, row_id)
    source_columns = df.columns
    needs_row_ids = row_id is True and ROW_ID not in df.columns
    df = _assign_row_ids_in_file_order(df) if needs_row_ids else df
    if file_format != "csv" or schema is not None:
        return df
    text_df = df.withColumns(
        {name: nullify_tokens(name, missing) for name in source_columns}
    )
    column_types = {
        name: data_type
        for name, data_type in (types or {}).items()
        if name in source_columns
    }
    if untyped_columns := [name for name in source_columns if name not in column_types]:
        text_df = text_df if needs_row_ids else storage.stage(text_df, "fields")
        column_types |= _infer_column_types(text_df, untyped_columns)
    return parse_columns(text_df, column_types)


def read_materialized_table(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    *,
    fallback: str | None = None,
    **reading: object,
) -> DataFrame:
    """Call ``read_table`` with row IDs enabled by default, staging CSV and JSON as Parquet in the shared folder."""
    file_format = resolve_file_format(path, file_format, fallback)
    if (
        "row_id" not in reading
        or file_format == "json"
        and isinstance(reading["row_id"], int)
    ):
        reading["row_id"] = True
    df = read_table(spark, path, file_format, **reading)
    return df if file_format == "parquet" else storage.stage(df, "input")


def with_string_target(reading: Mapping[str, object], target: str) -> dict[str, object]:
    """Return ``read_table`` arguments that default ``target`` to string, preserving labels like ``250.0`` or ``042``."""
    return {**reading, "types": {target: "string", **reading.get("types", {})}}


def unclosed_quote_pattern(separator: str = ",", quote: str = '"') -> str:
    """Build a regex that matches a CSV line ending inside a quoted field."""
    sep_re, quote_re = (
        f"\\x{{{ord(character):x}}}" for character in (separator, quote)
    )
    open_field_re = f"{quote_re}(?:[^{quote_re}]++|{quote_re}{quote_re})*+"
    return rf"\A(?:(?:{open_field_re}{quote_re}|(?!{quote_re}))[^{sep_re}]*+{sep_re})*+{open_field_re}\z"


def write_table(
    df: DataFrame,
    path: str,
    file_format: str | None = None,
    *,
    with_row_id: bool = False,
    keep_empty_text: bool = False,
    append: bool = False,
    **options: object,
) -> None:
    """Write UTF-8 files to a folder, which must not exist unless ``append`` is set. Non-finite values become null.

    JSON files have one record per line, including null fields. Each CSV file has a header; empty strings are written
    the same way as nulls, unless ``keep_empty_text`` is set to quote them.
    """
    file_format = resolve_file_format(path, file_format)
    if file_format == "csv":
        options.setdefault("emptyValue", '""' if keep_empty_text else "")
    writer = nullify_non_finite(df if with_row_id else df.drop(ROW_ID)).write.format(
        file_format
    )
    writer.options(**(_WRITE_OPTIONS[file_format] | options)).mode(
        "append" if append else "errorifexists"
    ).save(path)


def publish_table(
    df: DataFrame,
    path: str,
    file_format: str | None = None,
    *,
    with_row_id: bool = True,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Atomically publish ``df`` as the current version of the table at ``path``, and return the stored table."""
    file_format = resolve_file_format(path, file_format)
    with versions.new_version(df.sparkSession, path) as folder:
        write_table(
            df,
            folder,
            file_format,
            with_row_id=with_row_id,
            keep_empty_text=keep_empty_text,
        )
    return read_table_strict(
        df.sparkSession,
        folder,
        file_format,
        (df if with_row_id else df.drop(ROW_ID)).schema,
    )


def publish_indexed_csv(df: DataFrame, path: str) -> None:
    """Publish pandas-style CSV, with ``row_id`` as an unnamed leading index column."""
    columns = require_columns(df, [ROW_ID, *df.columns])
    with versions.new_version(df.sparkSession, path) as folder:
        indexed_df = nullify_non_finite(select_columns(df, columns)).toDF(
            "", *columns[1:]
        )
        indexed_df.write.options(**_WRITE_OPTIONS["csv"], emptyValue="").csv(folder)


def publish_json_arrays(df: DataFrame, path: str) -> None:
    """Publish pandas-style JSON, with one indented array of records per file and no ``row_id``."""
    record = F.to_json(F.struct("*"), _WRITE_OPTIONS["json"] | {"pretty": "true"})
    records = nullify_non_finite(df.drop(ROW_ID)).select(
        F.replace(record, F.lit("\n"), F.lit("\n  "))
    )
    with versions.new_version(df.sparkSession, path) as folder:
        records.mapInArrow(_as_json_arrays, "document string").write.option(
            "maxRecordsPerFile", 1
        ).text(folder)


def read_table_strict(
    spark: SparkSession, folder: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read back ``write_table`` output exactly as written, failing on any row that does not match ``schema``."""
    options = _READ_OPTIONS[file_format] | _READ_BACK_OPTIONS[file_format]
    return spark.read.format(file_format).schema(schema).options(**options).load(folder)


def _as_json_arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_document() -> pa.RecordBatch:
        return pa.record_batch({"document": ["[\n  " + ",\n  ".join(records) + "\n]"]})

    records, buffered_bytes = [], 0
    for batch in batches:
        records, buffered_bytes = (
            records + batch[0].to_pylist(),
            buffered_bytes + batch.nbytes,
        )
        if buffered_bytes >= _JSON_ARRAY_BYTES:
            yield build_document()
            records, buffered_bytes = [], 0
    if records:
        yield build_document()


def _can_read_csv_by_line(
    spark: SparkSession, folder: str, options: Mapping[str, object]
) -> bool:
    """Check, using a distributed scan, whether the CSV files yield the same rows when read line by line."""
    separator = options.get("sep", options.get("delimiter", ","))
    quote = options.get("quote", '"')
    encoding = str(options.get("encoding", options.get("charset", "utf-8"))).lower()
    if (
        len(separator) != 1
        or options["escape"] != quote
        or encoding not in ("utf-8", "us-ascii", "iso-8859-1")
    ):
        return False
    listing_options = {
        name: options[name]
        for name in ("recursivefilelookup", "pathglobfilter")
        if name in options
    }
    line = F.col("value")
    has_unclosed_quote = line.contains(quote) & line.rlike(
        unclosed_quote_pattern(separator, quote)
    )
    # Without multiLine, Spark would also skip whitespace-only lines.
    needs_multiline = has_unclosed_quote | line.rlike(r"\A\s+\z")
    return (
        spark.read.options(**listing_options)
        .text(folder)
        .where(needs_multiline)
        .isEmpty()
    )


def _resolve_row_id(df: DataFrame, id_column: int | str) -> DataFrame:
    if isinstance(id_column, int) and not 0 <= id_column < len(df.columns):
        raise ValueError(
            f"The table has no column at position {id_column}; it has {df.columns}"
        )
    [name] = require_columns(
        df, df.columns[id_column] if isinstance(id_column, int) else id_column
    )
    if name != ROW_ID and ROW_ID in df.columns:
        raise ValueError(f"The table already has a {ROW_ID} column")
    return df.withColumnRenamed(name, ROW_ID)


def _infer_column_types(text_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    type_indices = (
        melt_text(text_df, columns)
        .groupBy("column_no")
        .agg(F.max(infer_type_index("value")))
        .collect()
    )
    return {
        columns[column_no]: INFERRED_TYPES[type_index]
        for column_no, type_index in type_indices
    }


def _assign_row_ids_in_file_order(source_df: DataFrame) -> DataFrame:
    """Assign zero-based row IDs ordered by file name and position in the file, without shuffling the rows.

    Rows get consecutive IDs within each file split. Another scan might split the files differently, so the rows are
    materialized with those IDs before the per-split offsets are computed.
    """
    split_key = {
        "_file": F.col("_metadata.file_path"),
        "_start": F.col("_metadata.file_block_start"),
    }
    df = storage.stage(
        source_df.withColumns(
            {**split_key, "_serial": F.monotonically_increasing_id()}
        ),
        "numbered",
    )
    splits = storage.checkpoint(
        df.groupBy(*split_key).agg(
            F.min("_serial").alias("first"), F.count("*").alias("n")
        )
    )
    offsets = with_running_totals(splits, ["n"], list(split_key)).selectExpr(
        *split_key, "n_through - n - first AS _shift"
    )
    joined_df = lookup_join(df, storage.checkpoint(offsets), list(split_key))
    return joined_df.selectExpr(
        f"_serial + _shift AS {ROW_ID}", *map(quoted, source_df.columns)
    )
