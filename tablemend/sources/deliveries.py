"""Load a folder of line-delimited input files that may contain malformed records.

A *delivery* is a file in the folder, or a subfolder of related files. Its extension determines its format.
Every CSV file starts with a header, and its fields are mapped by position. Empty lines are skipped, malformed lines
are quarantined, and a value that cannot be cast to its column type becomes null without rejecting the record.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.columns import column, quoted, create_local_df
from tablemend.functions.parsing import (
    INFERRED_TYPES,
    infer_type_index,
    parse_columns,
    nullify_tokens,
)
from tablemend.plans.lookup import lookup_join, estimate_table_size
from tablemend.sources import storage, versions
from tablemend.sources.files import CSV_DIALECT, unclosed_quote_pattern

# Not every file name is a valid folder name. A Parquet table in this subfolder maps aliases to the original names.
NAME_MAPPING_FOLDER = "_names"
_NAME_MAPPING_SCHEMA = "file_name string, real_name string"

_LINES_SCHEMA = "file_name string, raw_text string, is_header boolean"


class Field(NamedTuple):
    """An input field: its CSV header or JSON key, and its output column name and type."""

    heading: str
    name: str
    data_type: str


@dataclass(frozen=True)
class LoadResult:
    """The parsed ``lines`` written by a load."""

    lines: DataFrame

    @property
    def records(self) -> DataFrame:
        """The typed records, each with its ``file_name``."""
        return self.lines.filter("route = 'records'").drop(
            "route", "raw_text", "mistyped"
        )

    @property
    def quarantine(self) -> DataFrame:
        """The ``file_name`` and ``raw_text`` of the malformed lines."""
        return self.lines.filter("route = 'quarantine'").select("file_name", "raw_text")


def read_lines(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Read deliveries ending in exactly ``extension`` as rows of ``file_name``, ``raw_text`` and ``is_header``."""
    if not any(storage.list_child_names(spark, folder, f"*{extension}")):
        return create_local_df(spark, [], _LINES_SCHEMA)
    text_df = spark.read.text(
        storage.build_glob(folder, f"*{extension}"), recursiveFileLookup=True
    )
    return _to_line_records(text_df, folder, extension)


def stream_lines(
    spark: SparkSession, folder: str, extension: str, files_per_batch: int
) -> DataFrame:
    """Read the same lines as ``read_lines``, as a stream that picks up files as they arrive."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return _to_line_records(
        reader.text(storage.build_glob(folder, f"*{extension}")), folder, extension
    )


def list_input_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_name`` and ``file_format`` (csv, json or unsupported) of every non-empty delivery."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(storage.build_glob(folder, ""))
    )
    name = F.col("file_name")
    file_format = (
        F.when(name.endswith(".csv"), "csv")
        .when(name.endswith(".json"), "json")
        .otherwise("unsupported")
    )
    file_names = _restore_original_file_names(
        files.select(_file_name_column(spark, folder)).distinct(), folder
    )
    return file_names.withColumn("file_format", file_format)


def parse_csv_lines(lines: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Parse CSV lines into ``file_name`` and typed fields. ``raw_text`` is set only for malformed lines."""
    fields_df = _split_csv(lines.filter("NOT is_header AND raw_text != ''"), layout)
    string_columns = {
        field.name: nullify_tokens(field.name)
        for field in layout
        if field.data_type == "string"
    }
    return _cast_fields(fields_df.withColumns(string_columns), layout)


def parse_json_lines(lines: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Parse JSON lines into ``file_name`` and typed fields.

    ``raw_text`` is set only for lines that are not exactly one complete object. Keys must match exactly but may appear
    in any order. Numeric fields accept numbers and numeric strings. String fields accept only strings, and
    ``mistyped`` lists those that held another type.
    """
    str_fields = [field for field in layout if field.data_type == "string"]
    schema = ", ".join(
        f"{quoted(field.heading)}: {'variant' if field in str_fields else 'string'}"
        for field in layout
    )
    # The parser ignores trailing content after a complete object. Wrapping the line in an array forces it to be parsed.
    wrapped = F.concat(F.lit("["), "raw_text", F.lit(",{}]"))
    objects = F.from_json(
        wrapped, f"array<struct<{schema}>>", {"allowSingleQuotes": "false"}
    )
    is_valid = F.expr(
        r"(size(objects) = 2 AND raw_text RLIKE r'\A\s*\{' AND raw_text RLIKE r'\}\s*\z') IS TRUE"
    )

    def get_value(field: Field) -> Column:
        return F.get("objects", 0)[field.heading]

    def cast_to_string(field: Field) -> Column:
        is_usable = (
            F.schema_of_variant(get_value(field)) == "STRING"
            if field in str_fields
            else F.lit(True)
        )
        return F.when(is_usable, get_value(field).cast("string")).alias(field.name)

    mistyped = [
        F.when(~F.schema_of_variant(get_value(f)).isin("STRING", "VOID"), f.name)
        for f in str_fields
    ]
    fields_df = (
        lines.filter("raw_text != ''")
        .withColumn("objects", objects)
        .withColumns(
            {
                "is_whole": is_valid,
                "mistyped": F.array_compact(F.array(*mistyped).cast("array<string>")),
            }
        )
        .select(
            "file_name",
            "raw_text",
            "is_whole",
            "mistyped",
            *map(cast_to_string, layout),
        )
    )
    return _cast_fields(fields_df, layout, "mistyped")


def publish_parsed_lines(parsed_df: DataFrame, output: str) -> LoadResult:
    """Publish parsed lines to ``output`` in one pass, partitioned into ``route=records`` and ``route=quarantine``."""
    spark = parsed_df.sparkSession
    routed_df = parsed_df.withColumn(
        "route", F.expr("IF(raw_text IS NULL, 'records', 'quarantine')")
    )
    with versions.new_version(spark, output) as folder:
        routed_df.write.partitionBy("route").parquet(folder)
    return LoadResult(spark.read.schema(routed_df.schema).parquet(folder))


def load_csv_files(
    spark: SparkSession, folder: str, layout: Sequence[Field], output: str
) -> LoadResult:
    """Load the '.csv' deliveries in a folder."""
    return publish_parsed_lines(
        parse_csv_lines(read_lines(spark, folder, ".csv"), layout), output
    )


def load_json_files(
    spark: SparkSession, folder: str, layout: Sequence[Field], output: str
) -> LoadResult:
    """Load the '.json' deliveries in a folder."""
    return publish_parsed_lines(
        parse_json_lines(read_lines(spark, folder, ".json"), layout), output
    )


def load_folder(
    spark: SparkSession, folder: str, layout: Sequence[Field], output: str
) -> LoadResult:
    """Load the CSV and JSON deliveries in a folder into one table. Other files are ignored."""
    csv_df = parse_csv_lines(read_lines(spark, folder, ".csv"), layout)
    json_df = parse_json_lines(read_lines(spark, folder, ".json"), layout)
    return publish_parsed_lines(
        csv_df.unionByName(json_df, allowMissingColumns=True), output
    )


def summarize_loaded_files(
    deliveries: DataFrame, result: LoadResult, target: str
) -> DataFrame:
    """Count records, malformed lines and records missing ``target`` per delivery in a ``load_folder`` result."""
    is_record = F.col("route") == "records"
    has_label = column(target).isNotNull() | F.array_contains(
        "mistyped", target
    ).eqNullSafe(True)
    conditions = {
        "n_records": is_record,
        "n_malformed": ~is_record,
        "n_unlabelled": is_record & ~has_label,
    }
    counts = result.lines.groupBy("file_name").agg(
        *[F.count_if(cond).alias(name) for name, cond in conditions.items()]
    )
    count_exprs = [
        f"IF(file_format = 'unsupported', NULL, coalesce({name}, 0)) AS {name}"
        for name in conditions
    ]
    return deliveries.join(counts, "file_name", "left").selectExpr(
        "file_name", "file_format", *count_exprs
    )


def infer_csv_types(lines: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Infer the narrowest type of each field per delivery from all its records, and count missing values."""
    column_list = ", ".join(quoted(field.name) for field in layout)
    fields_df = _split_csv(lines, layout).filter("is_header OR is_whole")
    cells = fields_df.selectExpr(
        "file_name",
        "is_header",
        f"posexplode(array({column_list})) AS (position, text)",
    )
    is_record = ~F.col("is_header")
    report = (
        cells.withColumn("value", nullify_tokens("text"))
        .groupBy(
            "file_name",
            F.expr("position + 1 AS field_no"),
            F.expr("IF(is_header, text, NULL) AS heading"),
        )
        .agg(
            F.max(F.when(is_record, infer_type_index("value"))).alias("needs"),
            F.count_if(is_record & F.col("value").isNotNull()).alias("n_present"),
            F.count_if(is_record & F.col("value").isNull()).alias("n_missing"),
        )
        .groupBy("file_name", "field_no")
        .agg(
            F.min("heading").alias("heading"),
            F.get(F.lit(list(INFERRED_TYPES)), F.max("needs")).alias("inferred_type"),
            F.sum("n_present").alias("n_present"),
            F.sum("n_missing").alias("n_missing"),
        )
    )
    return report.filter("n_present + n_missing > 0")


def _to_line_records(df: DataFrame, folder: str, extension: str) -> DataFrame:
    columns = _file_name_column(df.sparkSession, folder), F.col("value").alias(
        "raw_text"
    )
    if extension != ".csv":
        return _restore_original_file_names(
            df.select(*columns, F.lit(False).alias("is_header")), folder
        )
    split_id = F.expr(
        "IF(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0) AS opening"
    )
    return _restore_original_file_names(
        df.select(*columns, split_id).mapInArrow(_mark_headers, _LINES_SCHEMA), folder
    )


def _restore_original_file_names(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    path = f"{folder}/{NAME_MAPPING_FOLDER}"
    if not storage.exists(spark, path):
        return df
    mapping_df = spark.read.schema(_NAME_MAPPING_SCHEMA).parquet(
        storage.build_glob(path, "*.parquet")
    )
    size = estimate_table_size(mapping_df)
    if df.isStreaming and not size.fits_broadcast:
        joined_df = df.join(mapping_df, "file_name", "left")
    else:
        joined_df = lookup_join(df, mapping_df, ["file_name"], size=size)
    return joined_df.withColumn("file_name", F.coalesce("real_name", "file_name")).drop(
        "real_name"
    )


def _mark_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag the first line of each file as its header, regardless of content.

    Spark's text source has no line numbers, but each task reads its file splits sequentially. ``opening`` is a nonzero
    ID for a file's first split and 0 for all other splits.
    """
    previous_id = np.zeros(1, dtype=np.int64)
    for batch in batches:
        split_ids = np.concatenate([previous_id, batch["opening"].to_numpy()])
        previous_id = split_ids[-1:]
        is_header = (split_ids[1:] != 0) & (split_ids[1:] != split_ids[:-1])
        yield batch.drop_columns("opening").append_column(
            "is_header", pa.array(is_header)
        )


def _file_name_column(spark: SparkSession, folder: str) -> Column:
    depth = len(re.split("/+", storage.qualify_path(spark, folder).rstrip("/")))
    encoded_name = F.regexp_extract(
        "_metadata.file_path", f"^(?:[^/]+/+){{{depth}}}([^/]+)", 1
    )
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def _split_csv(lines: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Add a string column per field, and an ``is_whole`` flag for well-formed lines with exactly these fields."""
    names = [quoted(field.name) for field in layout]
    schema = ", ".join(f"{name} string" for name in [*names, "_rejected"])
    fields = F.from_csv(
        "raw_text", schema, {**CSV_DIALECT, "columnNameOfCorruptRecord": "_rejected"}
    )
    # Use a generator instead of a projection so that downstream filters do not parse each line again.
    df = lines.select("*", F.inline(F.array(fields)))
    # Spark's parser would accept a line that is truncated inside a quoted last field.
    is_truncated = F.col("raw_text").contains('"') & F.col("raw_text").rlike(
        unclosed_quote_pattern()
    )
    return df.withColumn(
        "is_whole", F.expr("_rejected IS NULL AND raw_text != ''") & ~is_truncated
    ).drop("_rejected")


def _cast_fields(
    df: DataFrame, layout: Sequence[Field], *extra_columns: str
) -> DataFrame:
    types = {field.name: field.data_type for field in layout}
    raw_text_expr = "IF(is_whole, NULL, raw_text) AS raw_text"
    return parse_columns(df, types).selectExpr(
        "file_name", *map(quoted, types), raw_text_expr, *extra_columns
    )
