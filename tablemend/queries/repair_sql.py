"""DuckDB reference SQL for the repair queries."""

from collections.abc import Iterable

from tablemend.queries.patients import NUMERIC_COLUMNS, NUMERIC_FEATURES, PATIENTS
from tablemend.queries.patients_sql import IS_NEGATIVE, RECORDS, VISITS, format_each


def _replace_columns(template: str, columns: Iterable[str]) -> str:
    return f"WITH records AS {RECORDS} SELECT * REPLACE ({format_each(template + ' AS {0}', columns)}) FROM records"


_NULL_COUNT_TEMPLATE = """
    SELECT '{0}' AS column_name, count(*) - count({0}) AS n_missing, count(*) > count({0}) AS is_dropped,
           count(*) AS n_rows
    FROM records"""

DROP_NULL_COLUMNS = f"WITH records AS {RECORDS} {format_each(_NULL_COUNT_TEMPLATE, PATIENTS.columns, ' UNION ALL ')}"

IMPUTE_MEAN = _replace_columns(
    "coalesce({0}::DOUBLE, avg({0}) OVER ())", NUMERIC_COLUMNS
)

IMPUTE_MEDIAN = _replace_columns(
    "coalesce({0}::DOUBLE, (SELECT median({0}::DOUBLE) FROM records))", NUMERIC_COLUMNS
)

IMPUTE_MEDIAN_BY_CLINIC = f"""
    SELECT row_id, clinic_id, {format_each("coalesce({0}::DOUBLE, median({0}::DOUBLE) OVER clinic) AS {0}", NUMERIC_FEATURES)}
    FROM {VISITS} WINDOW clinic AS (PARTITION BY clinic_id)"""

IMPUTE_MODE = _replace_columns(
    "coalesce({0}, (SELECT {0} FROM records WHERE {0} IS NOT NULL GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1))",
    PATIENTS.columns,
)

IMPUTE_CONSTANT = f"""
    SELECT * REPLACE (coalesce(gender, 'MISSING') AS gender, coalesce(random_notes, '') AS random_notes,
                      coalesce(medical_condition, 'MISSING') AS medical_condition)
    FROM {RECORDS}"""

FILL_FORWARD = _replace_columns(
    "last_value({0} IGNORE NULLS) OVER (ORDER BY row_id)", PATIENTS.columns
)

FILL_BACKWARD = _replace_columns(
    "last_value({0} IGNORE NULLS) OVER (ORDER BY row_id DESC)", PATIENTS.columns
)

NEGATIVES_TO_ABSOLUTE = _replace_columns("abs({0})", PATIENTS.non_negative)

NEGATIVES_TO_ZERO = _replace_columns("if({0} < 0, 0, {0})", PATIENTS.non_negative)

DROP_NEGATIVE_ROWS = f"SELECT * FROM {RECORDS} WHERE NOT {IS_NEGATIVE}"
