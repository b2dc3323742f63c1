"""DuckDB reference SQL for the feature engineering queries."""

from __future__ import annotations

from collections.abc import Mapping

from tablemend.queries.patients import NUMERIC_COLUMNS, NUMERIC_FEATURES, PATIENTS
from tablemend.queries.patients_sql import (
    CLEANED_WITHOUT_RANDOM_FILL,
    RECORDS,
    REPAIRED_ARRIVALS,
    parse_decimal,
    format_each,
    texts,
)

_SCALING_TEMPLATES = {
    "standard": """({0} - (SELECT if(min({0}) = max({0}), min({0}), avg({0})) FROM fitted))
                   / (SELECT if(min({0}) = max({0}), 1, stddev_pop({0})) FROM fitted) AS {0}""",
    "minmax": """({0} - (SELECT min({0}) FROM fitted))
                 / (SELECT if(min({0}) = max({0}), 1, max({0}) - min({0})) FROM fitted) AS {0}""",
}
_ONEHOT_COLUMNS = ("gender", "medical_condition", "clinic_id")
_LABEL_ENCODING_TEMPLATE = """dense_rank() OVER (ORDER BY coalesce({0}::VARCHAR, 'MISSING')) - 1 AS {0}_code,
            nullif({0}::VARCHAR, 'MISSING') AS {0}_original"""
_HAS_LABEL = "coalesce(row_id IN (SELECT row_id FROM patients WHERE medical_condition IS NOT NULL), false)"


def _scaling_query(source: str, fit_source: str, methods: Mapping[str, str]) -> str:
    scaled_columns = ", ".join(
        _SCALING_TEMPLATES[method].format(name) for name, method in methods.items()
    )
    return f"WITH fitted AS MATERIALIZED {fit_source} SELECT * REPLACE ({scaled_columns}) FROM {source}"


def _tfidf_query(fit_filter: str, transform_filter: str) -> str:
    return rf"""
        WITH counts AS (
            SELECT note_id, row_id, term, count(*) AS term_count
            FROM (SELECT *, unnest(regexp_extract_all(lower(note_text), '[\pL\pN_]{{2,}}')) AS term FROM visit_notes)
            GROUP BY ALL),
        vocabulary AS (
            SELECT term, count(*) AS doc_count,
                   ln((1 + (SELECT count(*) FROM visit_notes WHERE {fit_filter})) / (1 + count(*))) + 1 AS idf
            FROM counts WHERE {fit_filter} GROUP BY term)
        SELECT note_id, term, term_count, doc_count,
               term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY note_id)) AS weight
        FROM counts JOIN vocabulary USING (term) WHERE {transform_filter}"""


SCALE_STANDARD = _scaling_query(
    RECORDS, RECORDS, dict.fromkeys(NUMERIC_COLUMNS, "standard")
)

SCALE_MINMAX = _scaling_query(
    RECORDS, RECORDS, dict.fromkeys(NUMERIC_COLUMNS, "minmax")
)

# The preprocessed table, without random gender imputation or categorical encoding.
SCALED_WITHOUT_RANDOM_FILL = _scaling_query(
    "fitted", CLEANED_WITHOUT_RANDOM_FILL, PATIENTS.scaling
)

APPLY_FITTED = f"""
    SELECT arrival_id, gender_code, {", ".join(NUMERIC_FEATURES)}
    FROM ({_scaling_query(REPAIRED_ARRIVALS, CLEANED_WITHOUT_RANDOM_FILL, PATIENTS.scaling)})
    LEFT JOIN (SELECT gender, (row_number() OVER (ORDER BY gender) - 1)::INT AS gender_code
               FROM patients WHERE gender IS NOT NULL GROUP BY gender) USING (gender)"""

ONEHOT_ENCODE = f"""
    SELECT *, max(indicator_index) OVER () + 1 AS n_indicators
    FROM (SELECT row_id, column_name AS source_column,
                 column_name || '_' || coalesce(value, 'MISSING') AS indicator_name,
                 dense_rank() OVER (ORDER BY list_position({list(_ONEHOT_COLUMNS)}, column_name),
                                             coalesce(value, 'MISSING')) - 1 AS indicator_index
          FROM {texts("patients", _ONEHOT_COLUMNS, "row_id")})"""

LABEL_ENCODE_DECODE = f"SELECT row_id, {format_each(_LABEL_ENCODING_TEMPLATE, ('medical_condition', 'clinic_id', 'random_notes'))} FROM patients"

LABEL_MAPPING = """
    SELECT row_number() OVER (ORDER BY medical_condition) - 1 AS code, medical_condition AS label
    FROM patients WHERE medical_condition IS NOT NULL GROUP BY medical_condition"""

TFIDF_NOTES = _tfidf_query("true", "true")

TFIDF_APPLY_FITTED = _tfidf_query(_HAS_LABEL, f"NOT {_HAS_LABEL}")

TEXT_LENGTH = (
    "SELECT note_id, length(coalesce(note_text, '')) AS n_chars FROM visit_notes"
)

DATETIME_FEATURES = """
    SELECT note_id, written_time, year(written_time)::INT AS written_year, month(written_time)::INT AS written_month,
           day(written_time)::INT AS written_day, (isodow(written_time) - 1)::INT AS written_weekday,
           hour(written_time)::INT AS written_hour
    FROM (SELECT note_id, try_strptime(written_at, '%Y-%m-%d %H:%M:%S') AS parsed,
                 CASE WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S') = written_at AND year(parsed) > 0
                      THEN parsed END AS written_time
          FROM visit_notes)"""

BMI_BANDS = f"""
    SELECT note_id, bmi,
           ['Underweight', 'Normal weight', 'Overweight', 'Obesity class I', 'Obesity class II',
            'Obesity class III'][band_rank + 1] AS detailed_band,
           band_rank, if(band_rank >= 3, 'Obesity', detailed_band) AS coarse_band
    FROM (SELECT note_id, {parse_decimal("bmi_text")} AS bmi,
                 CASE WHEN bmi < 18.5 THEN 0 WHEN bmi < 25 THEN 1 WHEN bmi < 30 THEN 2 WHEN bmi < 35 THEN 3
                      WHEN bmi < 40 THEN 4 WHEN bmi >= 40 THEN 5 END AS band_rank
          FROM visit_notes)"""
