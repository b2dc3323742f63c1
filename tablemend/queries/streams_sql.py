"""DuckDB reference SQL for the output of the streaming jobs after all available input is processed."""

from tablemend.queries.drift_sql import chi_square_tests
from tablemend.queries.files_sql import ROUTED_CSV_LINES
from tablemend.queries.outliers_sql import FENCES
from tablemend.queries.patients import PATIENTS
from tablemend.queries.patients_sql import (
    ARRIVALS,
    IS_NEGATIVE,
    REPAIRED_ARRIVALS,
    format_each,
    numbers,
    texts,
    tree_scores,
)

STREAM_INGEST_CSV = (
    f"SELECT file_name, route, count(*) AS n_lines FROM {ROUTED_CSV_LINES} GROUP BY ALL"
)

STREAM_SCORE_ARRIVALS = f"""
    WITH repaired AS MATERIALIZED {REPAIRED_ARRIVALS}
    SELECT arrival_id, age, glucose, blood_pressure, class_name AS predicted, probability
    FROM repaired JOIN {tree_scores("repaired", "arrival_id")} USING (arrival_id) WHERE is_predicted"""

STREAM_OUTLIER_ALERTS = f"""
    SELECT arrival_id, column_name AS feature, clinic_id, value, lower_fence, upper_fence,
           CASE WHEN value < lower_fence - 1e-9 THEN 'low' WHEN value > upper_fence + 1e-9 THEN 'high' END AS side
    FROM {numbers(ARRIVALS, PATIENTS.watched, "arrival_id, clinic_id")} JOIN {FENCES} USING (column_name)
    WHERE side IS NOT NULL"""

STREAM_LATEST_PER_PATIENT = f"""
    SELECT * FROM {ARRIVALS} QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY arrival_id DESC) = 1"""

STREAM_DAILY_QUALITY = f"""
    SELECT clinic_id, admitted_at::DATE AS admitted_date, count(*) AS n_arrivals,
           {format_each("count(*) - count({0}) AS missing_{0}", PATIENTS.fills)}, count(*) FILTER ({IS_NEGATIVE}) AS n_negative
    FROM {ARRIVALS} GROUP BY ALL"""

STREAM_MONTHLY_DRIFT = f"""
    WITH dated AS (
        SELECT *, date_trunc('month', admitted_at)::DATE AS month_start FROM {ARRIVALS} WHERE admitted_at IS NOT NULL),
    arrived AS {texts("dated", PATIENTS.categorical, "month_start")},
    tests AS (SELECT DISTINCT month_start, column_name FROM arrived),
    counts AS (
        SELECT month_start, column_name, value, count(*) FILTER (side = 1) AS n1, count(*) FILTER (side = 2) AS n2
        FROM (SELECT *, 1 AS side FROM tests JOIN {texts("patients", PATIENTS.categorical)} USING (column_name)
              UNION ALL SELECT *, 2 FROM arrived)
        WHERE value IS NOT NULL GROUP BY ALL)
    SELECT * EXCLUDE (dof) FROM ({chi_square_tests("counts", "tests", "month_start, column_name")})"""
