"""DuckDB reference SQL for the experiment tracking queries."""

_PREDICTIONS = """(
    SELECT DISTINCT study_id, model, tuning, trained_at, row_id, medical_condition AS actual, predicted
    FROM holdout_predictions JOIN patients USING (row_id) WHERE medical_condition IS NOT NULL)"""

LEADERBOARD = f"""
    WITH predictions AS {_PREDICTIONS},
    actual_classes AS (
        SELECT study_id, model, tuning, actual AS class_name, count(*) AS n_actual,
               count(*) FILTER (predicted = actual) AS n_right, min(trained_at) AS trained_at
        FROM predictions GROUP BY ALL),
    predicted_classes AS (
        SELECT study_id, model, tuning, predicted AS class_name, count(*) AS n_predicted FROM predictions GROUP BY ALL),
    scores AS (
        SELECT study_id, model, tuning, sum(n_actual)::BIGINT AS n_rows, sum(n_right)::BIGINT AS n_correct,
               n_correct / n_rows AS accuracy,
               sum(n_actual * 2 * n_right / (n_actual + coalesce(n_predicted, 0))) / n_rows AS f1_score,
               min(trained_at) AS trained_at
        FROM actual_classes LEFT JOIN predicted_classes USING (study_id, model, tuning, class_name)
        GROUP BY study_id, model, tuning)
    SELECT * EXCLUDE (trained_at),
           (row_number() OVER (PARTITION BY study_id ORDER BY accuracy DESC, trained_at, model, tuning))::INT
               AS model_rank,
           model_rank = 1 AS is_best
    FROM scores"""

BEST_MODEL = f"SELECT study_id, model, tuning, accuracy, f1_score FROM ({LEADERBOARD}) WHERE is_best"

CONFUSION_MATRIX = f"""
    WITH predictions AS {_PREDICTIONS},
    classes AS (SELECT DISTINCT study_id, model, tuning, unnest([actual, predicted]) AS class_name FROM predictions),
    cells AS (
        SELECT study_id, model, tuning, a.class_name AS actual, p.class_name AS predicted
        FROM classes AS a JOIN classes AS p USING (study_id, model, tuning))
    SELECT study_id, model, tuning, actual, predicted, count(row_id) AS n_rows
    FROM cells LEFT JOIN predictions USING (study_id, model, tuning, actual, predicted) GROUP BY ALL"""

_NEW_SCORES = f"""(
    SELECT study_id, TIMESTAMP '2025-07-01 00:00:00' AS recorded_at, tuning, model, accuracy, f1_score
    FROM ({LEADERBOARD}))"""

HISTORY_UPSERT = f"""
    WITH fresh AS {_NEW_SCORES}
    SELECT * FROM result_history ANTI JOIN fresh USING (study_id, model, tuning) UNION ALL SELECT * FROM fresh"""

HISTORY_APPEND = f"SELECT * FROM result_history UNION ALL SELECT * FROM {_NEW_SCORES}"

BEST_PARAMS_EXPORT = """
    SELECT study_id, model, trial_no, params, coalesce(score, 0) AS best_score, count(*) OVER search AS n_trials,
           count(*) OVER search - count(score) OVER search AS n_failed
    FROM (SELECT DISTINCT *, CASE WHEN isfinite(cv_accuracy) THEN cv_accuracy END AS score FROM search_trials)
    WINDOW search AS (PARTITION BY study_id, model)
    QUALIFY row_number() OVER (PARTITION BY study_id, model ORDER BY best_score DESC, trial_no) = 1"""
