"""Classification metrics and model selection.

Predictions are rows with ``actual`` and ``predicted`` labels, plus ``keys`` that identify the model. Every metric
is derived from counts grouped by model, actual class and predicted class, so the predictions are scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemend.functions.columns import nullify_non_finite

_CLASS_F1 = "2D * n_right / (n_actual + n_predicted)"
_MODEL_SCORES = {
    "n_rows": "sum(n_actual){over}",
    "n_correct": "sum(n_right){over}",
    "accuracy": "sum(n_right){over} / sum(n_actual){over}",
    "f1_score": f"sum({_CLASS_F1} * n_actual){{over}} / sum(n_actual){{over}}",
}


def score_models(
    predictions: DataFrame, keys: Sequence[str], earliest: Sequence[str] = ()
) -> DataFrame:
    """Compute per-model ``n_rows``, ``n_correct``, ``accuracy``, ``f1_score`` and each ``earliest`` column's minimum.

    ``f1_score`` is the support-weighted mean of per-class F1; a class that is never predicted scores 0.
    """
    class_counts = _count_by_class(predictions, keys, earliest)
    metrics = [
        F.expr(f"{sql.format(over='')} AS {name}")
        for name, sql in _MODEL_SCORES.items()
    ]
    return class_counts.groupBy(*keys).agg(
        *metrics, *(F.min(name).alias(name) for name in earliest)
    )


def score_classes(predictions: DataFrame) -> DataFrame:
    """Score one model overall and per class (``n_actual``, ``n_predicted``, ``n_correct`` and ``class_f1``)."""
    metric_names = ("n_rows", "accuracy", "f1_score")
    overall_metrics = [
        f"{_MODEL_SCORES[name].format(over=' OVER ()')} AS {name}"
        for name in metric_names
    ]
    class_metrics = (
        "class_name",
        "n_actual",
        "n_predicted",
        "n_right AS n_correct",
        f"{_CLASS_F1} AS class_f1",
    )
    return _count_by_class(predictions, []).selectExpr(*class_metrics, *overall_metrics)


def rank_models(
    scores: DataFrame, partition_cols: Sequence[str], tiebreakers: Sequence[str]
) -> DataFrame:
    """Add ``is_best`` and a one-based ``model_rank``, ordered by descending accuracy and then by ``tiebreakers``."""
    rank = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc("accuracy"), *tiebreakers)
    )
    return scores.withColumn("model_rank", rank).withColumn(
        "is_best", F.col("model_rank") == 1
    )


def confusion_matrix(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` for every cell of each model's square confusion matrix, including zero counts.

    A model's classes are those that appear in its predictions as either an actual or a predicted label.
    """
    pair_counts = predictions.groupBy(*keys, "actual", "predicted").agg(
        F.count("*").alias("n_rows")
    )
    classes = F.array_union(F.collect_set("actual"), F.collect_set("predicted"))
    zeros = (
        pair_counts.filter("n_rows > 0")
        .groupBy(*keys)
        .agg(classes.alias("classes"))
        .withColumn("actual", F.explode("classes"))
        .select(
            *keys,
            "actual",
            F.explode("classes").alias("predicted"),
            F.lit(0).alias("n_rows"),
        )
    )
    return (
        pair_counts.unionByName(zeros)
        .groupBy(*keys, "actual", "predicted")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def select_best_trials(trials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the best trial of each search from a log of ``trial_no``, ``params`` and ``cv_accuracy``.

    Duplicate log entries count once, failed trials score 0, and ties go to the earlier trial.
    """
    distinct_trials = nullify_non_finite(
        trials.select(*keys, "trial_no", "params", "cv_accuracy")
    ).distinct()
    searches = distinct_trials.groupBy(*keys).agg(
        F.expr(
            "min(struct(0D - coalesce(cv_accuracy, 0D) AS loss, trial_no, params)) AS best"
        ),
        F.expr("count(*) AS n_trials"),
        F.expr("count_if(cv_accuracy IS NULL) AS n_failed"),
    )
    return searches.selectExpr(
        *keys,
        "best.trial_no",
        "best.params",
        "0D - best.loss AS best_score",
        "n_trials",
        "n_failed",
    )


def _count_by_class(
    predictions: DataFrame, keys: Sequence[str], earliest: Sequence[str] = ()
) -> DataFrame:
    min_exprs = [F.min(name).alias(name) for name in earliest]
    pair_counts = predictions.groupBy(*keys, "actual", "predicted").agg(
        F.count("*").alias("n"), *min_exprs
    )
    unpivot_expr = (
        "stack(2, actual, n, 0L, IF(actual = predicted, n, 0L), predicted, 0L, n, 0L)"
    )
    return (
        pair_counts.selectExpr(
            *keys,
            *earliest,
            f"{unpivot_expr} AS (class_name, n_actual, n_predicted, n_right)",
        )
        .groupBy(*keys, "class_name")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_actual", "n_predicted", "n_right")
            ],
            *min_exprs,
        )
    )
