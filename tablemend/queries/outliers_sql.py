"""DuckDB reference SQL for the outlier queries."""

from tablemend.queries.patients import NUMERIC_COLUMNS, PATIENTS
from tablemend.queries.patients_sql import (
    IS_NEGATIVE,
    N_MISSING,
    RECORD_COLUMNS,
    RECORDS,
    VISITS,
    format_each,
    column_names_table,
    numbers,
)

_IQR_FENCE_COLUMNS = (
    "q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence"
)
_IS_OUTSIDE_FENCES = "({0} < lower_fence - 1e-9 OR {0} > upper_fence + 1e-9)"
_IQR_FLAG = f"coalesce((SELECT {_IS_OUTSIDE_FENCES} FROM fences WHERE column_name = '{{0}}'), false)"
_Z_SCORE = "CASE WHEN min({0}) OVER () < max({0}) OVER () THEN ({0} - avg({0}) OVER ()) / stddev_pop({0}) OVER () END"

FENCES = f"""(
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3, {_IQR_FENCE_COLUMNS}
    FROM {column_names_table(NUMERIC_COLUMNS)} LEFT JOIN {numbers(VISITS, NUMERIC_COLUMNS)} USING (column_name)
    GROUP BY column_name)"""


def _outlier_rows_query(column: str) -> str:
    return f"""
        SELECT visit.*, lower_fence, upper_fence
        FROM {VISITS} AS visit JOIN {FENCES} ON column_name = '{column}' WHERE {_IS_OUTSIDE_FENCES.format(column)}"""


IQR_BOUNDS = f"SELECT * FROM {FENCES} JOIN {column_names_table(PATIENTS.watched)} USING (column_name)"

FLAG_IQR = f"""
    WITH fences AS {FENCES}
    SELECT *, {format_each("{0}_outlier::INT", PATIENTS.watched, " + ")} AS n_flags
    FROM (SELECT row_id, {format_each(_IQR_FLAG + " AS {0}_outlier", PATIENTS.watched)} FROM {VISITS})"""

FLAG_ZSCORE = f"""
    SELECT row_id, {format_each(_Z_SCORE + " AS {0}_z, coalesce(abs({0}_z) > 3, false) AS {0}_outlier", PATIENTS.watched)}
    FROM {VISITS}"""

REMOVE_OUTLIERS = f"""
    SELECT * FROM {RECORDS}
    WHERE row_id NOT IN (SELECT row_id FROM ({FLAG_IQR}) WHERE glucose_outlier)
      AND row_id NOT IN (SELECT row_id FROM ({FLAG_ZSCORE}) WHERE cholesterol_outlier)"""

TRIM_OUTLIERS_UNTIL_STABLE = f"""
    WITH RECURSIVE trimming AS (
        SELECT row_id, triglycerides, 0 AS step, false AS is_removed, true AS goes_on
        FROM {VISITS} WHERE triglycerides IS NOT NULL
        UNION ALL
        SELECT *, bool_or(is_removed) OVER ()
        FROM (SELECT row_id, triglycerides, step + 1,
                     coalesce(abs({_Z_SCORE.format("triglycerides")}) > 3, false) AS is_removed
              FROM (SELECT * EXCLUDE (is_removed) FROM trimming WHERE goes_on AND NOT is_removed)))
    SELECT row_id, triglycerides, step AS removed_in_round
    FROM {VISITS} LEFT JOIN (SELECT row_id, step FROM trimming WHERE is_removed) USING (row_id)"""

GLUCOSE_OUTLIER_ROWS = _outlier_rows_query("glucose")

OUTLIER_DRILLDOWN = (
    f"{_outlier_rows_query('cholesterol')} AND medical_condition = 'Healthy'"
)

OUTLIER_IMPACT = f"""
    SELECT column_name, medical_condition, count(*) AS n_outliers,
           (sum(count(*)) OVER whole_column)::BIGINT AS column_outliers,
           min(min(value)) OVER whole_column AS column_min, max(max(value)) OVER whole_column AS column_max
    FROM {numbers(VISITS, PATIENTS.watched, "medical_condition")} JOIN {FENCES} USING (column_name)
    WHERE {_IS_OUTSIDE_FENCES.format("value")}
    GROUP BY column_name, medical_condition WINDOW whole_column AS (PARTITION BY column_name)"""

BOX_STATS = f"""
    SELECT column_name, count(value) AS n, q1, median, q3, lower_fence, upper_fence,
           least(q1, min(value) FILTER (NOT {_IS_OUTSIDE_FENCES.format("value")})) AS whisker_low,
           greatest(q3, max(value) FILTER (NOT {_IS_OUTSIDE_FENCES.format("value")})) AS whisker_high,
           count(*) FILTER (value < lower_fence - 1e-9) AS n_below,
           count(*) FILTER (value > upper_fence + 1e-9) AS n_above
    FROM {FENCES} LEFT JOIN {numbers(VISITS, NUMERIC_COLUMNS)} USING (column_name)
    GROUP BY column_name, q1, median, q3, lower_fence, upper_fence"""

EXTREME_VALUES = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value) AS place,
               greatest(count(*) OVER (PARTITION BY column_name) - 50, 0) AS n_lower
        FROM {numbers(VISITS, PATIENTS.watched)})
    SELECT column_name, 'low' AS side, place::INT AS place, value FROM ranked WHERE place <= 50
    UNION ALL
    SELECT column_name, 'high', (place - n_lower)::INT, value FROM ranked WHERE place > n_lower"""

CLINIC_QUALITY_REPORT = f"""
    SELECT clinic_id, count(*) AS n_rows, count(*) - count(DISTINCT ({RECORD_COLUMNS})) AS n_surplus,
           count(*) FILTER ({N_MISSING} > 0) AS n_incomplete,
           count(*) FILTER (medical_condition IS NULL) AS n_unlabelled, count(*) FILTER ({IS_NEGATIVE}) AS n_negative,
           count(*) FILTER ({_IS_OUTSIDE_FENCES.format("glucose")}) AS n_glucose_outliers
    FROM (SELECT *, quantile_cont(glucose, 0.25) OVER clinic AS q1, quantile_cont(glucose, 0.75) OVER clinic AS q3,
                 {_IQR_FENCE_COLUMNS}
          FROM {VISITS} WINDOW clinic AS (PARTITION BY clinic_id))
    GROUP BY clinic_id"""
