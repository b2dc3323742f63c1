"""DuckDB reference SQL for the selection queries."""

from tablemend.queries.patients import NUMERIC_COLUMNS, OFTEN_MISSING_COLUMNS, PATIENTS
from tablemend.queries.patients_sql import (
    RAW_ARRIVALS,
    N_MISSING,
    RECORD_COLUMNS,
    RECORDS,
    VISITS,
    format_each,
)

_ALL_MISSING_PREDICATE = format_each("{0} IS NULL", OFTEN_MISSING_COLUMNS, " AND ")

DROP_NOISE_COLUMNS = f"SELECT * EXCLUDE (random_notes, noise_col) FROM {VISITS}"

SELECT_NUMERIC_COLUMNS = f"SELECT row_id, {', '.join(NUMERIC_COLUMNS)} FROM {VISITS}"

SELECT_FEATURES = (
    f"SELECT row_id, {', '.join(PATIENTS.features)}, medical_condition FROM {VISITS}"
)

HEAD_ROWS = f"SELECT * FROM {VISITS} ORDER BY row_id LIMIT 5"

COMPLETE_ROWS = f"SELECT * FROM {RECORDS} WHERE {N_MISSING} = 0"

ROWS_ANY_NULL = f"SELECT * FROM {RECORDS} WHERE {N_MISSING} > 0"

ROWS_ALL_NULL = f"SELECT * FROM {RECORDS} WHERE {_ALL_MISSING_PREDICATE}"

ROWS_ONLY_NULL = (
    f"SELECT * FROM {RECORDS} WHERE medical_condition IS NULL AND {N_MISSING} = 1"
)

INCOMPLETE_ROWS = f"""
    SELECT row_id, {N_MISSING} AS n_missing,
           concat_ws(',', {format_each("CASE WHEN {0} IS NULL THEN '{0}' END", PATIENTS.columns)}) AS missing_columns,
           CASE WHEN n_missing = 1 THEN missing_columns END AS only_missing, {_ALL_MISSING_PREDICATE} AS all_five_missing
    FROM {RECORDS} WHERE n_missing > 0"""

SPLIT_AND_RESTORE = f"""
    SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_position,
           if(medical_condition IS NULL, 'missing', 'present') AS half, {RECORD_COLUMNS}
    FROM {RECORDS}"""

UNION_TABLES = f"""
    SELECT origin, row_id, arrival_id, patient_id, clinic_id, admitted_at, sent_at, {RECORD_COLUMNS}
    FROM (SELECT 'patients' AS origin, * FROM {VISITS}
          UNION ALL BY NAME SELECT 'arrivals' AS origin, * FROM {RAW_ARRIVALS})"""

DEDUP_KEEP_FIRST = f"SELECT * FROM {VISITS} QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY row_id) = 1"

DEDUP_KEEP_LAST = f"""
    SELECT * FROM {VISITS} QUALIFY row_number() OVER (PARTITION BY clinic_id, patient_id ORDER BY row_id DESC) = 1"""

DUPLICATE_COUNT = f"""
    SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT {RECORD_COLUMNS} FROM {RECORDS})) AS n_distinct,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT {RECORD_COLUMNS} FROM {RECORDS})) AS n_surplus
    FROM patients"""

DUPLICATE_ROWS = f"""
    SELECT row_id, min(row_id) OVER copies AS first_row_id, count(*) OVER copies AS group_size,
           row_id > min(row_id) OVER copies AS is_surplus, {RECORD_COLUMNS}
    FROM {RECORDS} WINDOW copies AS (PARTITION BY {RECORD_COLUMNS}) QUALIFY group_size > 1"""
