"""Queries that split the labelled visits, train and tune classifiers, and predict missing labels with the best model."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.columns import ROW_ID, nested_literal
from tablemend.jobs import completion, training
from tablemend.jobs.cleaning import Preparation
from tablemend.models.classifier import Classifier
from tablemend.models.dataset import Params, TrainingSet
from tablemend.models.families import (
    BOOSTED_TREES,
    FAMILIES,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
)
from tablemend.models.search import DEFAULT_TRIALS
from tablemend.models.trainer import Trainer
from tablemend.operators import evaluation, splitting
from tablemend.operators.rows import union_tables
from tablemend.plans.concurrency import map_concurrently
from tablemend.plans.spreading import spread_if_narrow
from tablemend.queries.patients import (
    CLEANED_COLUMNS,
    NUMERIC_FEATURES,
    PATIENTS,
    load_arrivals,
    build_cleaning_pipeline,
    load,
    resolve_output_dir,
    load_patients,
    table_path,
    filter_unlabelled,
)
from tablemend.sources.files import publish_table

_CONVERGENCE_PARAMS = {"tolerance": 1e-6}
_TRIAL_METRIC_COLUMNS = ("n_test", "cv_accuracy", "is_best", "test_accuracy")


def stratified_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish an 80/20 train/test split of the visits, stratified by condition."""
    output = resolve_output_dir(spark, output)
    split_df = splitting.stratified_split(
        load_patients(spark, data_dir), PATIENTS.target
    )

    def publish_split(split: str) -> None:
        # Drop class_size to avoid target leakage.
        publish_table(
            split_df.filter(F.col("split") == split).drop("class_size", "split"),
            f"{output}/{split}.parquet",
        )

    map_concurrently(spark, publish_split, ("train", "test"))
    return split_df.select(ROW_ID, PATIENTS.target, "class_size", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled visits to three unshuffled cross-validation folds, stratified by condition."""
    return splitting.stratified_folds(
        load_patients(spark, data_dir).select(ROW_ID, PATIENTS.target), PATIENTS.target
    )


def train_random_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a random forest of 100 deep trees, save it with its feature importances and score every visit."""
    return _train_and_predict(spark, data_dir, output, "random_forest", {})


def train_boosted_trees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a gradient-boosted tree model, save it with its feature importances and score every visit."""
    return _train_and_predict(spark, data_dir, output, "boosted_trees", {})


def train_svm_linear(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a linear SVM, save it and score every visit."""
    return _train_and_predict(
        spark, data_dir, output, "svm", {"kernel": "linear"}
    ).drop("probability")


def train_svm_rbf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train an SVM with an RBF kernel, save it and score every visit."""
    return _train_and_predict(spark, data_dir, output, "svm", {"kernel": "rbf"}).drop(
        "probability"
    )


def train_logistic_multinomial(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return softmax regression coefficients fitted on the standardised numeric features of all labelled visits."""
    return _logistic_coefficients(spark, data_dir, output, "multinomial")


def train_logistic_ovr(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one-vs-rest logistic regression coefficients fitted on the same inputs as the multinomial model."""
    return _logistic_coefficients(spark, data_dir, output, "ovr")


def model_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the raw arrivals with a newly trained model, before and after saving and reloading it."""
    model_path = f"{resolve_output_dir(spark, output)}/model"
    with TrainingSet(
        load_patients(spark, data_dir), PATIENTS.target, PATIENTS.features
    ) as training_set:
        model = LOGISTIC_REGRESSION.fit(training_set)
    model.save(spark, model_path)
    before_df = model.transform(load_arrivals(spark, data_dir)).withColumnRenamed(
        "predicted", "predicted_before"
    )
    after_df = Classifier.load(spark, model_path).transform(before_df)
    return after_df.selectExpr(
        "arrival_id", "predicted_before", "predicted AS predicted_after"
    )


def grid_search_logistic_svm(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Grid-search logistic regression and SVM, returning cross-validated accuracy for each penalty and variant."""
    with _build_trainer(spark, data_dir) as trainer:
        trials_df = training.tune_families(
            trainer, resolve_output_dir(spark, output), ["logistic_regression", "svm"]
        )
    return trials_df.withColumn(
        "chosen", F.from_json("params", "c double, form string, kernel string")
    ).selectExpr(
        "model",
        "trial_no AS candidate_no",
        "chosen.c",
        "coalesce(chosen.form, chosen.kernel) AS variant",
        *_TRIAL_METRIC_COLUMNS,
    )


def grid_search_trees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trees: Sequence[int] = RANDOM_FOREST.grid["trees"],
    rounds: Sequence[int] = BOOSTED_TREES.grid["rounds"],
) -> DataFrame:
    """Grid-search random forest and boosted trees, returning cross-validated accuracy for each candidate."""
    grids = {
        RANDOM_FOREST.name: {**RANDOM_FOREST.grid, "trees": trees},
        BOOSTED_TREES.name: {**BOOSTED_TREES.grid, "rounds": rounds},
    }
    with _build_trainer(spark, data_dir) as trainer:
        trials_df = training.tune_families(
            trainer, resolve_output_dir(spark, output), list(grids), grids=grids
        )
    return trials_df.selectExpr(
        "model", "trial_no AS candidate_no", "params", *_TRIAL_METRIC_COLUMNS
    )


def adaptive_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_trials: int = DEFAULT_TRIALS,
) -> DataFrame:
    """Run a hyperparameter search per model family, guided by earlier trial scores, and return the trials."""
    with _build_trainer(spark, data_dir) as trainer:
        trials_df = training.tune_families(
            trainer,
            resolve_output_dir(spark, output),
            tuning="adaptive",
            n_trials=n_trials,
        )
    return trials_df.select("model", "trial_no", "params", *_TRIAL_METRIC_COLUMNS)


def refit_logged_winners(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit and evaluate each model family on the current visits, using its best parameters across logged searches."""
    trials_df = load(spark, data_dir, "search_trials").filter(
        F.col("model").isin(*FAMILIES)
    )
    best_params = {
        row.model: json.loads(row.params)
        for row in evaluation.select_best_trials(trials_df, ["model"]).collect()
    }
    with _build_trainer(spark, data_dir) as trainer:
        leaderboard_df = training.refit_families(
            trainer, best_params, resolve_output_dir(spark, output)
        )
    return leaderboard_df.select(
        "model",
        "params",
        "n_train",
        "n_test",
        "accuracy",
        "f1_score",
        "is_best",
        "error",
    )


def compare_default_and_tuned(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_trials: int = DEFAULT_TRIALS,
) -> DataFrame:
    """Compare each model family's test metrics on the preprocessed visits with default and tuned parameters."""
    pipeline = build_cleaning_pipeline(spark, data_dir)
    with Trainer(
        Preparation.fit(pipeline).model_inputs(pipeline.rows), PATIENTS.target
    ) as trainer:
        leaderboard_df = training.compare_default_and_tuned(
            trainer, resolve_output_dir(spark, output), n_trials=n_trials
        )
    return leaderboard_df.select(
        "model",
        "tuning",
        "params",
        "n_test",
        "cv_accuracy",
        "accuracy",
        "f1_score",
        "is_best",
    )


def train_from_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the labelled visits as CSV, and run the trainer on that file with default parameters."""
    output = resolve_output_dir(spark, output)
    labelled_df = (
        load_patients(spark, data_dir)
        .filter(F.col(PATIENTS.target) != "")
        .select(*CLEANED_COLUMNS)
    )
    publish_table(labelled_df, f"{output}/labelled.csv")
    leaderboard_df = training.train_from_file(
        spark,
        f"{output}/labelled.csv",
        PATIENTS.target,
        tuning="default",
        model_path=f"{output}/best_model",
        params_path=f"{output}/best_params",
        results_path=f"{output}/results.csv",
        missing=[""],
    )
    return leaderboard_df.select(
        "model",
        "tuning",
        "n_train",
        "n_test",
        "n_correct",
        "accuracy",
        "f1_score",
        "is_best",
    )


def complete_missing_labels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_trials: int = DEFAULT_TRIALS,
) -> DataFrame:
    """Return the cleaned patient table with missing conditions predicted by the best of four tuned model families."""
    path = table_path(data_dir, "patients")
    output = resolve_output_dir(spark, output)
    return completion.complete_missing_labels(
        spark, path, PATIENTS, output, n_trials=n_trials
    ).drop("row_position")


def _build_trainer(spark: SparkSession, data_dir: str) -> Trainer:
    return Trainer(load_patients(spark, data_dir), PATIENTS.target, PATIENTS.features)


def _train_and_predict(
    spark: SparkSession, data_dir: str, output: str | None, family: str, params: Params
) -> DataFrame:
    output = resolve_output_dir(spark, output)
    with _build_trainer(spark, data_dir) as trainer:
        model = FAMILIES[family].fit(trainer.training_set, params)
    model.save(spark, f"{output}/model")
    if model.has_trees:
        publish_table(model.feature_importances(spark), f"{output}/importances.csv")
    unlabelled_df = filter_unlabelled(load_patients(spark, data_dir)).withColumn(
        "split", F.lit("unlabelled")
    )
    visits_df = union_tables(
        *[df.select(*CLEANED_COLUMNS, "split") for df in (trainer.rows, unlabelled_df)]
    )
    predictions_df = model.transform(spread_if_narrow(visits_df))
    return predictions_df.selectExpr(
        ROW_ID, "split", f"{PATIENTS.target} AS actual", "predicted", "probability"
    )


def _logistic_coefficients(
    spark: SparkSession, data_dir: str, output: str | None, form: str
) -> DataFrame:
    with TrainingSet(
        load_patients(spark, data_dir), PATIENTS.target, NUMERIC_FEATURES
    ) as training_set:
        model = LOGISTIC_REGRESSION.fit(
            training_set, {"form": form, **_CONVERGENCE_PARAMS}
        )
    model.save(spark, f"{resolve_output_dir(spark, output)}/model")
    class_size = nested_literal(training_set.class_sizes, "map<string, bigint>")[
        F.col("class_name")
    ]
    return model.coefficients(spark).select(
        "class_name", "term", class_size.alias("class_size"), "coefficient"
    )
