"""DuckDB reference SQL for the training queries that do not depend on randomness or a fitted model."""

STRATIFIED_FOLDS = """
    WITH labelled AS (
        SELECT row_id, medical_condition, min(row_id) OVER (PARTITION BY medical_condition) AS first_row_id,
               row_number() OVER (PARTITION BY medical_condition ORDER BY row_id) AS turn
        FROM patients WHERE medical_condition IS NOT NULL),
    places AS (
        SELECT medical_condition, ((row_number() OVER (ORDER BY first_row_id) - 1) % 3)::INT AS fold FROM labelled),
    quotas AS (SELECT *, row_number() OVER (PARTITION BY medical_condition ORDER BY fold) AS turn FROM places)
    SELECT row_id, medical_condition, fold FROM labelled JOIN quotas USING (medical_condition, turn)"""
