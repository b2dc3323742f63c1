"""Reports on the holdout predictions, score history and hyperparameter search logs of previous studies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablemend.functions.columns import ROW_ID
from tablemend.operators import evaluation
from tablemend.plans.lookup import lookup_join
from tablemend.queries.patients import (
    PATIENTS,
    filter_labelled,
    load,
    resolve_output_dir,
    load_patients,
)
from tablemend.sources import history
from tablemend.sources.storage import checkpoint
from tablemend.sources.versions import has_content

MODEL_KEYS = ("study_id", "model", "tuning")
RECORDED_AT = datetime(2025, 7, 1)


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each study's models by descending test accuracy, breaking ties by earliest training time."""
    scores_df = evaluation.score_models(
        _load_labelled_predictions(spark, data_dir), MODEL_KEYS, earliest=["trained_at"]
    )
    return evaluation.rank_models(
        scores_df, ["study_id"], ["trained_at", "model", "tuning"]
    ).drop("trained_at")


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked model for each study."""
    return (
        leaderboard(spark, data_dir)
        .filter("model_rank = 1")
        .select(*MODEL_KEYS, "accuracy", "f1_score")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual vs. predicted conditions for each evaluated model."""
    return evaluation.confusion_matrix(
        _load_labelled_predictions(spark, data_dir), MODEL_KEYS
    )


def history_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    recorded_at: datetime = RECORDED_AT,
) -> DataFrame:
    """Upsert new test scores, keyed by study, model and tuning, and return the updated score history."""
    history_path = _init_history(spark, data_dir, output)
    return history.upsert_history(
        _compute_new_scores(spark, data_dir, recorded_at), history_path, MODEL_KEYS
    )


def history_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    recorded_at: datetime = RECORDED_AT,
) -> DataFrame:
    """Append new test scores, keeping all existing rows, and return the updated score history."""
    return history.append_history(
        _compute_new_scores(spark, data_dir, recorded_at),
        _init_history(spark, data_dir, output),
    )


def best_params_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the best trial of each logged search and export each study's best parameters as JSON."""
    best_trials_df = checkpoint(
        evaluation.select_best_trials(
            load(spark, data_dir, "search_trials"), ["study_id", "model"]
        )
    )
    history.export_best_params(
        best_trials_df,
        f"{resolve_output_dir(spark, output)}/best_params.json",
        ["study_id"],
    )
    return best_trials_df


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the holdout predictions, inner join them to their labels and deduplicate the result."""
    labels_df = filter_labelled(load_patients(spark, data_dir)).selectExpr(
        ROW_ID, f"{PATIENTS.target} AS actual"
    )
    return lookup_join(
        load(spark, data_dir, "holdout_predictions"), labels_df, [ROW_ID], "inner"
    ).distinct()


def _compute_new_scores(
    spark: SparkSession, data_dir: str, recorded_at: datetime
) -> DataFrame:
    scores_df = evaluation.score_models(
        _load_labelled_predictions(spark, data_dir), MODEL_KEYS
    )
    return history.history_rows(scores_df, recorded_at, ["study_id"])


def _init_history(spark: SparkSession, data_dir: str, output: str | None) -> str:
    """Seed the score history from previous runs if it is missing or empty, and return its path."""
    history_path = f"{resolve_output_dir(spark, output)}/history.csv"
    if not has_content(spark, history_path):
        history.upsert_history(
            load(spark, data_dir, "result_history"), history_path, MODEL_KEYS
        )
    return history_path
