"""DuckDB SQL equivalents of the drift queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from tablemend.queries.drift import CATEGORICAL_DRIFT_COLUMNS, NUMERIC_DRIFT_COLUMNS
from tablemend.queries.patients import PATIENTS
from tablemend.queries.patients_sql import (
    ARRIVALS,
    CLEANED_WITHOUT_RANDOM_FILL,
    VISITS,
    format_each,
    column_names_table,
    numbers,
    texts,
)
from tablemend.queries.profile_sql import kernel_density

_VERDICT = "round(p, 4) AS p_value, CASE WHEN p > 0.05 THEN 'same' WHEN p <= 0.05 THEN 'different' END AS verdict"
_KOLMOGOROV_TAIL = (
    "2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * t * t) FOR k IN range(1, 500)])"
)
_CHI_SQUARE_LOWER_TAIL = """list_sum([
    exp((dof / 2 + j) * ln(greatest(statistic, 1e-300) / 2) - statistic / 2 - lgamma(dof / 2 + j + 1))
    FOR j IN range(statistic::BIGINT + 200)])"""


def _two_sample_counts(
    first_source: str,
    second_source: str,
    features: Sequence[str],
    melt: Callable[..., str],
) -> str:
    return f"""(
        SELECT column_name, value, count(*) FILTER (side = 1) AS n1, count(*) FILTER (side = 2) AS n2
        FROM (SELECT *, 1 AS side FROM {melt(first_source, features)} UNION ALL SELECT *, 2 FROM {melt(second_source, features)})
        WHERE value IS NOT NULL GROUP BY ALL)"""


def _ks_tests(counts_sql: str, groups_sql: str, group_keys: str = "column_name") -> str:
    return f"""
        WITH gaps AS (
            SELECT *, abs(sum(n1) OVER so_far / nullif(sum(n1) OVER test, 0)
                          - sum(n2) OVER so_far / nullif(sum(n2) OVER test, 0)) AS gap
            FROM {counts_sql} WINDOW test AS (PARTITION BY {group_keys}), so_far AS (PARTITION BY {group_keys} ORDER BY value)),
        largest AS (
            SELECT {group_keys}, coalesce(sum(n1), 0)::BIGINT AS n1, coalesce(sum(n2), 0)::BIGINT AS n2, max(gap) AS statistic
            FROM {groups_sql} LEFT JOIN gaps USING ({group_keys}) GROUP BY ALL),
        scaled AS (
            SELECT *, nullif(floor(n1::DOUBLE * n2 / nullif(n1 + n2, 0) + 0.5), 0) AS size,
                   statistic * sqrt(size) AS x, x + 1 / (6 * sqrt(size)) + (x - 1) / (4 * size) AS t
            FROM largest)
        SELECT {group_keys.replace("column_name", "column_name AS feature")}, n1, n2, statistic, {_VERDICT}
        FROM (SELECT *, if(t < 0.05, 1, {_KOLMOGOROV_TAIL}) AS p FROM scaled)"""


def chi_square_tests(
    counts_sql: str, groups_sql: str, group_keys: str = "column_name"
) -> str:
    """Build SQL for a chi-square test of each group in ``groups_sql``, using its contingency table in ``counts_sql``."""
    term_template = "pow(greatest(abs(n{0} - expected{0}) - if(n_values = 2, 0.5, 0), 0), 2) / expected{0}"
    return f"""
        WITH cells AS (
            SELECT *, count(*) OVER test AS n_values,
                   (n1 + n2) * sum(n1) OVER test / sum(n1 + n2) OVER test AS expected1,
                   (n1 + n2) * sum(n2) OVER test / sum(n1 + n2) OVER test AS expected2
            FROM {counts_sql} WINDOW test AS (PARTITION BY {group_keys})),
        summed AS (
            SELECT {group_keys}, coalesce(sum(n1), 0)::BIGINT AS n1, coalesce(sum(n2), 0)::BIGINT AS n2,
                   if(sum(n1) > 0 AND sum(n2) > 0, count(*) - 1, NULL) AS dof,
                   if(sum(n1) > 0 AND sum(n2) > 0, sum({format_each(term_template, "12", " + ")}), NULL) AS statistic
            FROM {groups_sql} LEFT JOIN cells USING ({group_keys}) GROUP BY {group_keys})
        SELECT {group_keys.replace("column_name", "column_name AS feature")}, n1, n2, dof, statistic, {_VERDICT}
        FROM (SELECT *, if(statistic = 0, 1, abs(1 - {_CHI_SQUARE_LOWER_TAIL})) AS p FROM summed)"""


def _drift_report(first_source: str, second_source: str) -> str:
    ks_sql = _ks_tests(
        _two_sample_counts(first_source, second_source, PATIENTS.measures, numbers),
        column_names_table(PATIENTS.measures),
    )
    chi_square_sql = chi_square_tests(
        _two_sample_counts(first_source, second_source, PATIENTS.categorical, texts),
        column_names_table(PATIENTS.categorical),
    )
    return f"""
        SELECT feature, 'ks' AS test_name, n1, n2, statistic, p_value, verdict FROM ({ks_sql})
        UNION ALL
        SELECT feature, 'chi_square', n1, n2, statistic, p_value, verdict FROM ({chi_square_sql})"""


def _split_by_label(source: str) -> tuple[str, str]:
    query_prefix = f"(SELECT * FROM {source} WHERE medical_condition IS"
    return f"{query_prefix} NOT NULL)", f"{query_prefix} NULL)"


_ARRIVAL_CATEGORY_COUNTS = _two_sample_counts(
    VISITS, ARRIVALS, CATEGORICAL_DRIFT_COLUMNS, texts
)
_VISITS_WITH_LABEL_STATUS = f"(SELECT *, if(medical_condition IS NULL, 'unlabelled', 'labelled') AS side FROM {VISITS})"
_MEASURES_WITH_LABEL_STATUS = numbers(
    _VISITS_WITH_LABEL_STATUS, PATIENTS.measures, "side"
)
_CLINIC_TESTS = f"""(
    SELECT clinic_id, unnest({list(PATIENTS.watched)}) AS column_name
    FROM (SELECT DISTINCT clinic_id FROM patients WHERE clinic_id IS NOT NULL))"""
_CLINIC_COUNTS = f"""(
    SELECT clinic_id, column_name, value, count(*) FILTER (sender = clinic_id) AS n1,
           count(*) FILTER (sender != clinic_id) AS n2
    FROM {_CLINIC_TESTS} JOIN {numbers(VISITS, PATIENTS.watched, "clinic_id AS sender")} USING (column_name)
    GROUP BY ALL)"""

LABEL_DRIFT_REPORT = f"WITH cleaned AS MATERIALIZED {CLEANED_WITHOUT_RANDOM_FILL} {_drift_report(*_split_by_label('cleaned'))}"

ARRIVAL_DRIFT_REPORT = _drift_report(VISITS, ARRIVALS)

KS_TWO_SAMPLE = _ks_tests(
    _two_sample_counts(VISITS, ARRIVALS, NUMERIC_DRIFT_COLUMNS, numbers),
    column_names_table(NUMERIC_DRIFT_COLUMNS),
)

CHI_SQUARE_TWO_SAMPLE = chi_square_tests(
    _ARRIVAL_CATEGORY_COUNTS, column_names_table(CATEGORICAL_DRIFT_COLUMNS)
)

SHARE_COMPARISON = f"""
    SELECT column_name AS feature, value, n1, n2, n1 / nullif(sum(n1) OVER whole_column, 0) AS share1,
           n2 / nullif(sum(n2) OVER whole_column, 0) AS share2
    FROM {_ARRIVAL_CATEGORY_COUNTS} WINDOW whole_column AS (PARTITION BY column_name)"""

CONTINGENCY_TABLE = f"""
    SELECT column_name AS feature, value, n1, n2 FROM {_two_sample_counts(*_split_by_label(VISITS), PATIENTS.categorical, texts)}"""

DENSITY_COMPARISON = f"""
    SELECT * RENAME (column_name AS feature)
    FROM ({kernel_density(_MEASURES_WITH_LABEL_STATUS, "column_name, side", 200, "(3 * bandwidth)")})"""

DRIFT_BY_CLINIC = _ks_tests(_CLINIC_COUNTS, _CLINIC_TESTS, "clinic_id, column_name")
