"""DuckDB reference SQL for the profiling queries."""

from __future__ import annotations

from tablemend.queries.patients import (
    NUMERIC_COLUMNS,
    NUMERIC_FEATURES,
    PATIENTS,
    SCHEMAS,
    TEXT_COLUMNS,
    BINARY_COLUMNS,
)
from tablemend.queries.patients_sql import (
    N_MISSING,
    RECORDS,
    VISITS,
    format_each,
    column_names_table,
    numbers,
    texts,
)

_VISIT_TYPES = dict(field.split() for field in SCHEMAS["patients"].split(", "))
_NOTE_TYPES = dict(field.split() for field in SCHEMAS["visit_notes"].split(", "))

_COMPLETE_RECORDS = f"(SELECT * FROM {RECORDS} WHERE {N_MISSING} = 0)"
_COHORTS = f"""(
    SELECT *, CASE {format_each("WHEN {0} IS NULL THEN '{0}'", PATIENTS.columns, " ")} ELSE '' END AS missing_column
    FROM {RECORDS} WHERE {N_MISSING} <= 1)"""
_NOISE_VALUES = numbers(
    f"(SELECT * FROM {RECORDS} WHERE {N_MISSING} > 0)", ["noise_col"]
)
_PEARSON = (
    "CASE WHEN min({0}) < max({0}) AND min({1}) < max({1}) THEN corr({0}, {1}) END"
)


def _points(values: str, keys: str, n_points: int) -> str:
    return f"""(
        SELECT *, unnest(range({n_points}))::INT AS point_no
        FROM (SELECT {keys}, count(*) AS n, min(value) AS lo, max(value) AS hi, avg(value) AS mean,
                     stddev_samp(value) AS sd, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
              FROM {values} GROUP BY ALL HAVING lo < hi))"""


def _histogram(values: str) -> str:
    return f"""
        WITH bins AS (SELECT *, (hi - lo) / 30 AS width, lo + point_no * width AS x
                      FROM {_points(values, "column_name", 30)})
        SELECT bins.column_name, point_no, x, count(value) AS n_rows, count(value) / (n * width) AS density
        FROM bins LEFT JOIN {values} AS cell ON cell.column_name = bins.column_name AND value >= x
                                             AND (point_no = 29 OR value < lo + (point_no + 1) * width)
        GROUP BY bins.column_name, point_no, x, n, width"""


def _normal_curve(values: str) -> str:
    return f"""
        SELECT column_name, point_no, lo + point_no * ((hi - lo) / 99) AS x,
               exp(-pow((x - mean) / sd, 2) / 2) / (sd * sqrt(2 * pi())) AS density
        FROM {_points(values, "column_name", 100)}"""


def kernel_density(values: str, keys: str, n_points: int, margin: str) -> str:
    """Build SQL for an exact Gaussian kernel density estimate, summing over all values at each grid point."""
    return f"""
        SELECT {keys}, point_no, x, bandwidth,
               avg(exp(-pow((x - value) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
        FROM (SELECT *, lo - {margin} + point_no * ((hi - lo + 2 * {margin}) / {n_points - 1}) AS x
              FROM {_points(values, keys, n_points)}) JOIN {values} USING ({keys})
        GROUP BY {keys}, point_no, x, bandwidth"""


def _column_type_query(table: str, column: str, data_type: str) -> str:
    n_distinct = (
        f"count(DISTINCT {column})" if data_type == "string" else "NULL::BIGINT"
    )
    kind_by_cardinality = f"if(2 * {n_distinct} < count(*), 'categorical', 'text')"
    kind = {"string": kind_by_cardinality, "timestamp_ntz": "'datetime'"}.get(
        data_type, "'numeric'"
    )
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {kind} AS kind, count(*) AS n_rows,
                      {n_distinct} AS n_distinct FROM {table}"""


TABLE_SHAPE = "SELECT count(*) AS n_rows, (SELECT count(*)::INT FROM (DESCRIBE patients)) AS n_columns FROM patients"

TABLE_INFO = f"WITH visits AS {VISITS} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows, count({name}) AS n_present,
               count(*) - count({name}) AS n_missing FROM visits"""
    for name, data_type in _VISIT_TYPES.items()
)

MISSING_COUNTS = f"""
    SELECT column_name, n_missing FROM ({TABLE_INFO}) JOIN {column_names_table(PATIENTS.columns)} USING (column_name)"""

DESCRIBE_NUMERIC = f"""
    SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min_value,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
           max(value) AS max_value
    FROM {column_names_table(NUMERIC_COLUMNS)} LEFT JOIN {numbers(VISITS, NUMERIC_COLUMNS)} USING (column_name) GROUP BY ALL"""

PROFILE_SESSION = f"""
    SELECT info.*,
           n_rows - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM {RECORDS})) AS n_surplus_rows,
           mean, sd, min_value, q1, median, q3, max_value
    FROM ({TABLE_INFO}) AS info JOIN {column_names_table(PATIENTS.columns)} USING (column_name)
    LEFT JOIN ({DESCRIBE_NUMERIC}) USING (column_name)"""

DETECT_TYPES = " UNION ALL ".join(
    _column_type_query(table, name, data_type)
    for table, types in (("patients", _VISIT_TYPES), ("visit_notes", _NOTE_TYPES))
    for name, data_type in types.items()
)

CATEGORY_COUNTS = f"""
    SELECT column_name, value, count(*) AS n_rows FROM {texts(VISITS, TEXT_COLUMNS)}
    WHERE value IS NOT NULL GROUP BY ALL"""

CATEGORY_SHARES = f"""
    SELECT column_name, value, count(*) AS n_rows, count(*) / sum(count(*)) OVER whole_column AS share_of_all,
           CASE WHEN value IS NOT NULL THEN count(*) / sum(count(value)) OVER whole_column END AS share_of_present
    FROM {texts(VISITS, (*TEXT_COLUMNS, *BINARY_COLUMNS))}
    GROUP BY column_name, value WINDOW whole_column AS (PARTITION BY column_name)"""

BINARY_COUNTS = f"""
    SELECT column_name, count(*) FILTER (value = 0) AS n_no, count(*) FILTER (value = 1) AS n_yes
    FROM {column_names_table(BINARY_COLUMNS)} LEFT JOIN {numbers(VISITS, BINARY_COLUMNS)} USING (column_name) GROUP BY ALL"""

NEGATIVE_REPORT = f"""
    SELECT column_name, value, count(*) AS n_rows,
           (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS column_negatives
    FROM {numbers(VISITS, PATIENTS.non_negative)} WHERE value < 0 GROUP BY column_name, value"""

HISTOGRAM = _histogram(numbers(VISITS, PATIENTS.measures))

NORMAL_FIT_CURVES = _normal_curve(numbers(VISITS, PATIENTS.measures))

DENSITY_CURVES = kernel_density(
    numbers(VISITS, NUMERIC_COLUMNS), "column_name", 1000, "((hi - lo) / 2)"
)

NOISE_PROFILE = f"""
    SELECT 'histogram' AS series, point_no, x, n_rows, density FROM ({_histogram(_NOISE_VALUES)})
    UNION ALL
    SELECT 'normal', point_no, x, NULL, density FROM ({_normal_curve(_NOISE_VALUES)})
    UNION ALL
    SELECT 'kde', point_no, x, NULL, density FROM ({kernel_density(_NOISE_VALUES, "column_name", 200, "(3 * bandwidth)")})"""

NULL_IMPACT_NUMERIC = f"""
    WITH cohorts AS {_COHORTS},
    described AS (
        SELECT missing_column, column_name, avg(value) AS mean, median(value) AS median,
               if(count(*) > 1 AND min(value) = max(value), 0, var_samp(value)) AS variance
        FROM {numbers("cohorts", NUMERIC_FEATURES, "missing_column")} GROUP BY ALL),
    pairs AS (
        SELECT missing_column, count(*) AS n_cohort, unnest({list(NUMERIC_FEATURES)}) AS column_name
        FROM cohorts WHERE missing_column != '' GROUP BY missing_column)
    SELECT missing_column, column_name AS feature, n_cohort,
           (SELECT count(*) FROM cohorts WHERE missing_column = '') AS n_complete,
           {format_each("(own.{0} - usual.{0}) / nullif(usual.{0}, 0) AS {0}_change", ("mean", "median", "variance"))}
    FROM pairs LEFT JOIN described AS own USING (missing_column, column_name)
    LEFT JOIN (SELECT * EXCLUDE (missing_column) FROM described WHERE missing_column = '') AS usual
        USING (column_name)"""

NULL_IMPACT_CATEGORICAL = f"""
    WITH cohorts AS {_COHORTS},
    sizes AS (SELECT missing_column, count(*) AS size FROM cohorts GROUP BY ALL)
    SELECT sizes.missing_column, column_name AS feature, value,
           count(*) FILTER (cell.missing_column != '') AS n_cohort,
           count(*) FILTER (cell.missing_column = '') AS n_complete, n_cohort / size AS cohort_share,
           n_complete / (SELECT size FROM sizes WHERE missing_column = '') AS complete_share
    FROM sizes JOIN {texts("cohorts", ("gender", "medical_condition"), "missing_column")} AS cell
         ON cell.missing_column IN ('', sizes.missing_column)
    WHERE sizes.missing_column NOT IN ('', column_name) GROUP BY sizes.missing_column, column_name, value, size"""

CORRELATION_MATRIX = f"""
    WITH complete AS {_COMPLETE_RECORDS}, cells AS {numbers("complete", NUMERIC_COLUMNS, "row_id")},
    found AS (
        SELECT a.column_name AS column_a, b.column_name AS column_b,
               {_PEARSON.format("a.value", "b.value")} AS correlation
        FROM cells AS a JOIN cells AS b USING (row_id) GROUP BY ALL)
    SELECT column_a, column_b, (SELECT count(*) FROM complete) AS n_rows, correlation
    FROM (SELECT column_name AS column_a, unnest({list(NUMERIC_COLUMNS)}) AS column_b FROM {column_names_table(NUMERIC_COLUMNS)})
    LEFT JOIN found USING (column_a, column_b)"""

TARGET_CORRELATION = f"""
    WITH filled AS (
        SELECT * REPLACE ('any' AS gender,
                          {format_each("coalesce({0}, median({0}) OVER ()) AS {0}", PATIENTS.filled_by("median"))})
        FROM {RECORDS}),
    coded AS (SELECT *, dense_rank() OVER (ORDER BY medical_condition) - 1 AS code FROM filled WHERE {N_MISSING} = 0)
    SELECT *, (row_number() OVER (ORDER BY correlation DESC NULLS LAST, feature))::INT AS feature_rank
    FROM (SELECT column_name AS feature, count(value) AS n_rows, {_PEARSON.format("value", "code")} AS correlation
          FROM {column_names_table(NUMERIC_COLUMNS)} LEFT JOIN {numbers("coded", NUMERIC_COLUMNS, "code")} USING (column_name)
          GROUP BY ALL)"""
