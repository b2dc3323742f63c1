"""DuckDB reference SQL for the file queries."""

from __future__ import annotations

from tablemend.queries.patients import RECORD_LAYOUT, TEXT_COLUMNS
from tablemend.queries.patients_sql import (
    DECIMAL_PATTERN,
    RECORDS,
    VISITS,
    parse_decimal,
    format_each,
)
from tablemend.sources.deliveries import Field

_NULL_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')"
_CSV_FIELD_PATTERN = """(?:"[^"]*"|[^,"])*"""


def _cast_field(field: Field, text_expr: str) -> str:
    double_expr = parse_decimal(text_expr)
    bigint_expr = f"CASE WHEN {double_expr} = floor({double_expr}) THEN try_cast(trim({text_expr}) AS BIGINT) END"
    return {"string": text_expr, "double": double_expr, "bigint": bigint_expr}[
        field.data_type
    ] + f" AS {field.name}"


def _parse_csv_field(position: int, field: Field) -> str:
    return _cast_field(
        field,
        f"(CASE WHEN fields[{position}] NOT IN {_NULL_TOKENS} THEN fields[{position}] END)",
    )


def _parse_json_field(field: Field) -> str:
    path = f"""'$."{field.heading}"'"""
    allowed_types = (
        "('VARCHAR')"
        if field.data_type == "string"
        else "('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')"
    )
    return _cast_field(
        field,
        f"(CASE WHEN json_type(object, {path}) IN {allowed_types} THEN object ->> {path} END)",
    )


_CSV_LINES = f"""(
    SELECT *, regexp_full_match(line_text, '({_CSV_FIELD_PATTERN},){{20}}{_CSV_FIELD_PATTERN}') AS is_whole,
           list_transform(regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1),
                          lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM intake_lines WHERE ends_with(file_name, '.csv'))"""
_CSV_RECORDS = f"(SELECT * FROM {_CSV_LINES} WHERE line_no > 1 AND is_whole)"
_JSON_LINES = """(
    SELECT file_name, CASE WHEN json_valid(line_text) AND ltrim(line_text) LIKE '{%' THEN line_text END AS object
    FROM intake_lines WHERE ends_with(file_name, '.json') AND line_text != '')"""

ROUTED_CSV_LINES = f"""(
    SELECT file_name, CASE WHEN NOT is_whole THEN 'quarantine'
                           WHEN fields[4] IN {_NULL_TOKENS} THEN 'unlabelled' ELSE 'labelled' END AS route
    FROM {_CSV_LINES} WHERE line_no > 1 AND line_text != '')"""

READ_CSV_FILES = f"""
    SELECT file_name, {", ".join(_parse_csv_field(position, field) for position, field in enumerate(RECORD_LAYOUT, 1))}
    FROM {_CSV_RECORDS}"""

READ_JSON_FILES = f"""
    SELECT file_name, {", ".join(map(_parse_json_field, RECORD_LAYOUT))} FROM {_JSON_LINES} WHERE object IS NOT NULL"""

LOAD_FOLDER_BY_EXTENSION = f"""
    WITH routed AS (
        SELECT * FROM {ROUTED_CSV_LINES}
        UNION ALL
        SELECT file_name, CASE WHEN object IS NULL THEN 'quarantine'
                               WHEN (object ->> '$."Medical Condition"') IS NULL THEN 'unlabelled' ELSE 'labelled' END
        FROM {_JSON_LINES}),
    files AS (
        SELECT DISTINCT file_name, CASE WHEN ends_with(file_name, '.csv') THEN 'csv'
                                        WHEN ends_with(file_name, '.json') THEN 'json' END AS known_format
        FROM intake_lines)
    SELECT file_name, coalesce(known_format, 'unsupported') AS file_format,
           if(known_format IS NULL, NULL, count(*) FILTER (route != 'quarantine')) AS n_records,
           if(known_format IS NULL, NULL, count(*) FILTER (route = 'quarantine')) AS n_malformed,
           if(known_format IS NULL, NULL, count(*) FILTER (route = 'unlabelled')) AS n_unlabelled
    FROM files LEFT JOIN routed USING (file_name) GROUP BY file_name, known_format"""

INFER_CSV_TYPES = f"""
    WITH cells AS (
        SELECT file_name, generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS text FROM {_CSV_RECORDS}),
    inferred AS (
        SELECT file_name, field_no,
               CASE WHEN bool_and(regexp_full_match(text, ' *[+-]?[0-9]+ *') AND try_cast(text AS BIGINT) IS NOT NULL)
                        THEN 'bigint'
                    WHEN bool_and(text IN {_NULL_TOKENS} OR regexp_full_match(text, {DECIMAL_PATTERN})
                                  OR trim(text) IN ('inf', '-inf')) THEN 'double'
                    ELSE 'string' END AS inferred_type,
               count(*) FILTER (text NOT IN {_NULL_TOKENS}) AS n_present, count(*) FILTER (text IN {_NULL_TOKENS}) AS n_missing
        FROM cells GROUP BY ALL)
    SELECT file_name, field_no, nullif(fields[field_no], '') AS heading, inferred_type, n_present, n_missing
    FROM inferred LEFT JOIN (SELECT * FROM {_CSV_LINES} WHERE line_no = 1) USING (file_name)"""

NUMBER_FILE_ROWS = """
    SELECT file_name, line_no, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS file_index,
           row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_index
    FROM intake_lines WHERE ends_with(file_name, '.csv') AND line_no > 1 AND line_text != ''"""

WRITE_CSV_ROUNDTRIP = f"""SELECT * REPLACE ({format_each("nullif({0}, '') AS {0}", TEXT_COLUMNS)}) FROM {VISITS}"""

WRITE_JSON_ROUNDTRIP = f"SELECT * EXCLUDE (row_id) FROM {VISITS}"

LOAD_SAVED_FILES = f"""
    SELECT 'csv' AS file_format,
           * REPLACE ({format_each(f"CASE WHEN {{0}} NOT IN {_NULL_TOKENS} THEN {{0}} END AS {{0}}", TEXT_COLUMNS)}) FROM {RECORDS}
    UNION ALL SELECT 'json', * REPLACE (NULL AS row_id) FROM {RECORDS}"""
