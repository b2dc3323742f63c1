"""Train, tune and evaluate model families on a shared stratified train/test split."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.functions.columns import (
    ROW_ID,
    Columns,
    as_list,
    column,
    require_choice,
    require_distinct_names,
    create_local_df,
)
from tablemend.models import search
from tablemend.models.classifier import Classifier
from tablemend.models.dataset import Params, TrainingSet
from tablemend.models.families import FAMILIES
from tablemend.operators.evaluation import score_models
from tablemend.operators.rows import get_feature_names, select_features
from tablemend.operators.splitting import stratified_split
from tablemend.plans.concurrency import map_concurrently
from tablemend.sources.storage import stage

log = logging.getLogger(__name__)

TUNING_METHODS = ("default", "grid", "adaptive")


@dataclass(frozen=True)
class TrainingResult:
    """The result for one family and tuning method: the model, its ``params`` and test metrics, or an ``error``."""

    family: str
    tuning: str
    model: Classifier | None = None
    params: Params = field(default_factory=dict)
    trials: Sequence[search.Trial] = ()
    n_correct: int | None = None
    accuracy: float | None = None
    f1_score: float | None = None
    error: str | None = None

    @property
    def best_trial(self) -> search.Trial | None:
        return search.ranked(self.trials)[0] if self.trials else None


def select_best_result(
    results: Sequence[TrainingResult], by_cross_validation: bool = False
) -> TrainingResult:
    """Return the result with the highest test or cross-validation accuracy. Ties go to the first one listed."""
    successful = [result for result in results if result.model]
    if by_cross_validation:
        return max(
            (result for result in successful if result.trials),
            key=lambda result: result.best_trial.cv_accuracy,
        )
    return max(successful, key=lambda result: result.accuracy)


def validate_training_plan(families: Columns, tuning: str) -> list[str]:
    """The families to train, by default all, after checking that they and the tuning method exist."""
    require_choice("tuning method", tuning, TUNING_METHODS)
    names = as_list(FAMILIES if families is None else families)
    for name in names:
        require_choice("model family", name, FAMILIES)
    return names


class Trainer:
    """Trains models on one split of the labelled rows. Models and preprocessing are fitted on the training set only.

    Use it as a context manager to release the cached training set on exit.
    """

    def __init__(
        self,
        df: DataFrame,
        target: str,
        features: Columns = None,
        test_fraction: float = 0.2,
        seed: int = 42,
        n_folds: int = 3,
    ) -> None:
        self.spark, self.target = df.sparkSession, target
        features = get_feature_names(df, target, features)
        selected_df = select_features(df, target, features)
        require_distinct_names([*selected_df.columns, "class_size", "split", "fold"])
        self.rows = stage(
            stratified_split(selected_df, target, test_fraction, seed, n_folds), "split"
        )
        self.training_set = TrainingSet(
            self.rows.filter("split = 'train'"), target, features, seed, fold="fold"
        )
        self.n_train = self.training_set.n_rows
        self.n_test = self.rows.count() - self.n_train

    def __enter__(self) -> Trainer:
        return self

    def __exit__(self, *_: object) -> None:
        self.training_set.release()

    def train(
        self,
        families: Columns = None,
        tuning: str = "default",
        n_trials: int = search.DEFAULT_TRIALS,
        grids: Mapping[str, Mapping[str, Sequence]] | None = None,
    ) -> list[TrainingResult]:
        """Train families concurrently, using default parameters or the best from a 'grid' or 'adaptive' search.

        A failure is recorded in that family's result and does not stop the others. Raises if every family fails.
        """

        def tune_and_fit(name: str) -> TrainingResult:
            trials = self._search(name, tuning, n_trials, (grids or {}).get(name))
            if trials and all(trial.error for trial in trials):
                return TrainingResult(
                    name,
                    tuning,
                    trials=trials,
                    error=f"Every trial failed: {trials[0].error}",
                )
            return self._fit(
                name, search.ranked(trials)[0].params if trials else {}, tuning, trials
            )

        return self._side_by_side(
            tune_and_fit, validate_training_plan(families, tuning), tuning
        )

    def refit(self, params: Mapping[str, Params]) -> list[TrainingResult]:
        """Train each family in ``params`` with its given parameters, such as the best ones from an earlier search."""
        names = sorted(
            validate_training_plan(params, "default"), key=list(FAMILIES).index
        )
        return self._side_by_side(
            lambda name: self._fit(name, params[name], "given"), names, "given"
        )

    def test_predictions(self, model: Classifier) -> DataFrame:
        """Return ``row_id``, ``actual`` and ``predicted`` for the test set."""
        predictions = model.transform(self.rows.filter("split = 'test'"))
        return predictions.select(
            ROW_ID, column(self.target).alias("actual"), "predicted"
        )

    def leaderboard(
        self,
        results: Sequence[TrainingResult],
        best_result: TrainingResult | None = None,
    ) -> DataFrame:
        """List the results by descending accuracy. ``is_best`` flags ``best_result``, by default the most accurate."""
        best_result = best_result or select_best_result(results)
        rows = (
            {
                "model": result.family,
                "tuning": result.tuning,
                "params": json.dumps(result.params),
                "n_train": self.n_train,
                "n_test": self.n_test,
                "n_correct": result.n_correct,
                "cv_accuracy": result.best_trial and result.best_trial.cv_accuracy,
                "accuracy": result.accuracy,
                "f1_score": result.f1_score,
                "is_best": result is best_result,
                "error": result.error,
            }
            for result in results
        )
        schema = """model string, tuning string, params string, n_train bigint, n_test bigint, n_correct bigint,
                    cv_accuracy double, accuracy double, f1_score double, is_best boolean, error string"""
        return create_local_df(self.spark, rows, schema).orderBy(
            F.desc_nulls_last("accuracy")
        )

    def trial_log(self, results: Sequence[TrainingResult]) -> DataFrame:
        """Return one row per trial. Only each family's best trial has a ``test_accuracy``, from its refitted model.

        If the refit failed, the best trial reports that ``error`` instead.
        """
        rows = (
            {
                "model": result.family,
                "trial_no": trial.number,
                "params": json.dumps(trial.params),
                "n_test": self.n_test,
                "fold_scores": list(trial.fold_scores),
                "cv_accuracy": trial.cv_accuracy,
                "is_best": trial is result.best_trial,
                "test_accuracy": (
                    result.accuracy if trial is result.best_trial else None
                ),
                "error": trial.error
                or (result.error if trial is result.best_trial else None),
            }
            for result in results
            for trial in result.trials
        )
        schema = """model string, trial_no int, params string, n_test bigint, fold_scores array<double>,
                    cv_accuracy double, is_best boolean, test_accuracy double, error string"""
        return create_local_df(self.spark, rows, schema)

    def _side_by_side(
        self,
        train: Callable[[str], TrainingResult],
        families: Sequence[str],
        tuning: str,
    ) -> list[TrainingResult]:
        def try_train(name: str) -> TrainingResult:
            try:
                return train(name)
            except Exception as error:
                log.exception("Training %s with %s parameters failed", name, tuning)
                return TrainingResult(name, tuning, error=repr(error))

        results = map_concurrently(self.spark, try_train, families)
        if not any(result.model for result in results):
            raise RuntimeError(
                f"No family could be trained: {[(result.family, result.error) for result in results]}"
            )
        return results

    def _fit(
        self,
        family: str,
        params: Params,
        tuning: str,
        trials: Sequence[search.Trial] = (),
    ) -> TrainingResult:
        """Fit and evaluate one family. On failure, the result still includes the parameters and search trials."""
        try:
            model = FAMILIES[family].fit(self.training_set, params)
            score = score_models(self.test_predictions(model), []).first()
        except Exception as error:
            log.exception("Fitting %s with %s failed", family, params)
            return TrainingResult(
                family, tuning, params=params, trials=trials, error=repr(error)
            )
        log.info(
            "%s (%s): accuracy %.4f, weighted F1 %.4f",
            family,
            tuning,
            score.accuracy,
            score.f1_score,
        )
        return TrainingResult(
            family,
            tuning,
            model,
            params,
            trials,
            score.n_correct,
            score.accuracy,
            score.f1_score,
        )

    def _search(
        self, name: str, tuning: str, n_trials: int, grid: Mapping[str, Sequence] | None
    ) -> list[search.Trial]:
        if tuning == "grid":
            return search.grid_search(self.training_set, FAMILIES[name], grid)
        if tuning == "adaptive":
            return search.adaptive_search(self.training_set, FAMILIES[name], n_trials)
        return []
