"""DuckDB reference SQL for the queries that use the stored model."""

from tablemend.queries.patients_sql import (
    ARRIVALS,
    CLEANED_WITHOUT_RANDOM_FILL,
    tree_scores,
)

BATCH_PREDICT = f"SELECT * FROM {tree_scores(ARRIVALS, 'arrival_id')}"

EVALUATE_STORED_MODEL = f"""
    WITH known AS MATERIALIZED (SELECT * FROM {CLEANED_WITHOUT_RANDOM_FILL} WHERE medical_condition IS NOT NULL),
    pairs AS MATERIALIZED (
        SELECT medical_condition AS actual, class_name AS predicted
        FROM {tree_scores("known", "row_id")} JOIN known USING (row_id) WHERE is_predicted),
    classes AS (
        SELECT class_name, count(*) FILTER (actual = class_name) AS n_actual,
               count(*) FILTER (predicted = class_name) AS n_predicted,
               count(*) FILTER (actual = predicted) AS n_correct,
               2 * n_correct / (n_actual + n_predicted) AS class_f1
        FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS class_name FROM pairs) GROUP BY class_name)
    SELECT *, (sum(n_actual) OVER ())::BIGINT AS n_rows, sum(n_correct) OVER () / n_rows AS accuracy,
           sum(class_f1 * n_actual) OVER () / n_rows AS f1_score
    FROM classes"""

FEATURE_IMPORTANCE = """
    SELECT node.feature, count(*) AS n_splits, avg(node.gain) AS mean_gain,
           avg(node.gain) / sum(avg(node.gain)) OVER () AS importance,
           (row_number() OVER (ORDER BY avg(node.gain) DESC, node.feature))::INT AS feature_rank
    FROM (SELECT unnest(nodes) AS node FROM model_trees) WHERE node.feature IS NOT NULL
    GROUP BY node.feature QUALIFY feature_rank <= 10"""

# The cleaned table with missing labels predicted. Random imputation is skipped, so missing genders remain null.
COMPLETED_WITHOUT_RANDOM_FILL = f"""
    WITH cleaned AS MATERIALIZED {CLEANED_WITHOUT_RANDOM_FILL},
    guesses AS (
        SELECT row_id, class_name
        FROM {tree_scores("(SELECT * FROM cleaned WHERE medical_condition IS NULL)", "row_id")} WHERE is_predicted)
    SELECT row_id, row_number() OVER (ORDER BY class_name IS NOT NULL, row_id) - 1 AS row_position,
           cleaned.* EXCLUDE (row_id) REPLACE (coalesce(medical_condition, class_name) AS medical_condition),
           class_name IS NOT NULL AS is_predicted
    FROM cleaned LEFT JOIN guesses USING (row_id)"""
