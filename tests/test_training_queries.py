"""The training runs, on patients whose conditions can be learned: held-out accuracy, and what each run leaves."""

from __future__ import annotations

import inspect
import itertools
import json
import math
from collections.abc import Callable

import numpy as np
import pytest

from tablemend.models.classifier import Classifier
from tablemend.models.families import FAMILIES
from tablemend.queries import repair, training
from tablemend.queries.patients import NUMERIC_FEATURES, PATIENTS
from tablemend.sources.files import read_table
from tablemend.sources.versions import read_published_document
from tests.awkward_tables import true_condition
from tests.helpers import run_concurrently, read_stored_rows


def parametrize_queries(*queries: Callable):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(scope="module")
def finished(request, spark, learnable_dir, tmp_path_factory) -> dict:
    root = tmp_path_factory.mktemp("runs")

    def run(query: Callable) -> tuple[list, str]:
        output = f"{root}/{query.__name__}"
        budget = (
            {"n_trials": 3} if "n_trials" in inspect.signature(query).parameters else {}
        )
        return query(spark, learnable_dir, output, **budget).collect(), output

    selected = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    return run_concurrently(run, dict.fromkeys(reversed(selected)))


@pytest.fixture
def rows(finished, query) -> list:
    return finished[query].result()[0]


@pytest.fixture
def output(finished, query) -> str:
    return finished[query].result()[1]


@pytest.fixture(scope="module")
def labelled(learnable_dir) -> list[dict]:
    return [
        visit
        for visit in read_stored_rows(learnable_dir, "patients")
        if visit[PATIENTS.target] is not None
    ]


@parametrize_queries(
    training.train_random_forest,
    training.train_boosted_trees,
    training.train_svm_linear,
    training.train_svm_rbf,
)
def test_every_visit_gets_a_prediction(spark, learnable_dir, labelled, rows, output):
    labels = {
        visit["row_id"]: visit[PATIENTS.target]
        for visit in read_stored_rows(learnable_dir, "patients")
    }
    assert sorted((row.row_id, row.actual) for row in rows) == sorted(labels.items())
    assert all((row.split == "unlabelled") == (row.actual is None) for row in rows)
    assert {row.predicted for row in rows} <= {
        row.actual for row in rows if row.split == "train"
    }
    hits = [row.predicted == row.actual for row in rows if row.split == "test"]
    assert len(hits) == math.ceil(len(labelled) / 5)
    assert np.mean(hits) > 0.93
    if Classifier.load(spark, f"{output}/model").has_trees:
        leaders = (
            read_table(spark, f"{output}/importances.csv")
            .filter("feature_rank <= 2")
            .collect()
        )
        assert {row.feature for row in leaders} == {"glucose", "blood_pressure"}
        assert all(1 / 4 <= row.probability <= 1 for row in rows)


@parametrize_queries(training.train_logistic_multinomial, training.train_logistic_ovr)
def test_logistic_coefficients_minimise_their_objective(labelled, query, rows):
    raw = np.array(
        [[visit[name] for name in NUMERIC_FEATURES] for visit in labelled], dtype=float
    )
    spread = np.where(
        np.nanmax(raw, axis=0) > np.nanmin(raw, axis=0), np.nanstd(raw, axis=0), np.inf
    )
    x = np.column_stack(
        [np.nan_to_num((raw - np.nanmean(raw, axis=0)) / spread), np.ones(len(raw))]
    )
    classes = sorted({visit[PATIENTS.target] for visit in labelled})
    is_own = np.array(
        [[visit[PATIENTS.target] == label for label in classes] for visit in labelled]
    )
    found = {(row.class_name, row.term): row for row in rows}
    weights = np.array(
        [
            [found[own, term].coefficient for own in classes]
            for term in (*NUMERIC_FEATURES, "intercept")
        ]
    )
    assert [found[label, "intercept"].class_size for label in classes] == list(
        is_own.sum(axis=0)
    )

    def objective_and_slope(at: np.ndarray) -> tuple[float, np.ndarray]:
        scores = x @ at
        penalised = np.vstack([at[:-1], 0 * at[-1]])
        is_softmax = query is training.train_logistic_multinomial
        log_total = (
            np.logaddexp.reduce(scores, axis=1, keepdims=True)
            if is_softmax
            else np.logaddexp(0, scores)
        )
        objective = log_total.sum() - scores[is_own].sum() + (penalised**2).sum() / 2
        return objective, x.T @ (np.exp(scores - log_total) - is_own) + penalised

    best, momentum = np.zeros_like(weights), 0
    for _ in range(3_000):
        momentum = 0.98 * momentum - objective_and_slope(best)[1] / len(x)
        best = best + momentum
    assert objective_and_slope(weights)[0] == pytest.approx(
        objective_and_slope(best)[0], rel=1e-4
    )


@parametrize_queries(training.model_roundtrip)
def test_a_loaded_model_labels_new_arrivals(learnable_dir, rows):
    truth = {
        arrival["arrival_id"]: true_condition(arrival)
        for arrival in read_stored_rows(learnable_dir, "arrivals")
    }
    assert sorted(rows) == [
        (arrival_id, label, label) for arrival_id, label in sorted(truth.items())
    ]


@parametrize_queries(training.refit_logged_winners)
def test_the_best_logged_parameters_are_refitted(spark, rows, output):
    accuracy = {row.model: row.accuracy for row in rows}
    assert accuracy.pop("logistic_regression") is None
    failed = {row.model: {"given": row.error} for row in rows if row.error}
    assert read_published_document(spark, f"{output}/failures") == failed
    assert list(failed) == ["logistic_regression"]
    assert accuracy.keys() == {"svm", "boosted_trees"}
    assert min(accuracy.values()) > 0.93
    assert Classifier.load(spark, f"{output}/models/svm").params["c"] == 2


@parametrize_queries(training.train_from_file)
def test_training_from_a_file(spark, labelled, rows, output):
    assert {row.model for row in rows} == set(FAMILIES)
    assert all(row.n_train + row.n_test == len(labelled) for row in rows)
    assert all(row.accuracy == row.n_correct / row.n_test > 0.93 for row in rows)
    [best] = [row for row in rows if row.is_best]
    assert best == min(
        rows, key=lambda row: (-row.accuracy, list(FAMILIES).index(row.model))
    )
    assert Classifier.load(spark, f"{output}/best_model").family == best.model
    assert read_published_document(spark, f"{output}/best_params") == dict.fromkeys(
        FAMILIES, {}
    )
    assert read_table(spark, f"{output}/results.csv").count() == 4


@parametrize_queries(
    training.grid_search_logistic_svm,
    training.grid_search_trees,
    training.adaptive_search,
)
def test_a_search_refits_its_best_trial(spark, query, rows, output):
    logged = read_table(spark, f"{output}/trials.json").collect()
    assert len(logged) == len(rows)
    winners = read_published_document(spark, f"{output}/best_params")
    for family, own in itertools.groupby(sorted(rows), key=lambda row: row.model):
        own, trials = list(own), sorted(
            (row for row in logged if row.model == family), key=lambda row: row.trial_no
        )
        best = max(own, key=lambda row: row.cv_accuracy)
        assert [row[1] for row in own] == list(range(len(own)))
        assert (
            [row for row in own if row.is_best]
            == [row for row in own if row.test_accuracy is not None]
            == [best]
        )
        assert best.test_accuracy > 0.93
        assert [row.cv_accuracy for row in own] == pytest.approx(
            [sum(trial.fold_scores) / 3 for trial in trials]
        )
        candidates = [json.loads(trial.params) for trial in trials]
        assert winners[family] == candidates[best[1]]
        assert (
            winners[family].items()
            <= Classifier.load(spark, f"{output}/models/{family}").params.items()
        )
        if query is not training.adaptive_search:
            grid = FAMILIES[family].grid
            assert candidates == [
                dict(zip(grid, values)) for values in itertools.product(*grid.values())
            ]


@parametrize_queries(
    training.adaptive_search,
    training.compare_default_and_tuned,
    training.complete_missing_labels,
)
def test_a_search_has_thirty_trials_unless_told_otherwise(query):
    assert inspect.signature(query).parameters["n_trials"].default == 30


@parametrize_queries(training.compare_default_and_tuned)
def test_default_and_tuned_scores_both_reach_the_history(spark, rows, output):
    history = (
        read_table(spark, f"{output}/history.csv")
        .select("model", "tuning", "accuracy")
        .collect()
    )
    assert sorted(history) == sorted(
        (row.model, row.tuning, row.accuracy) for row in rows
    )
    assert {row[:2] for row in rows} == set(
        itertools.product(FAMILIES, ["default", "adaptive"])
    )
    assert all(
        (row.params == "{}") == (row.cv_accuracy is None) == (row.tuning == "default")
        for row in rows
    )
    [best] = [row for row in rows if row.is_best]
    assert (best.tuning, best.accuracy) == max(
        (row.tuning, row.accuracy) for row in rows if row.tuning == "adaptive"
    )


@parametrize_queries(training.complete_missing_labels)
def test_the_whole_run_labels_every_visit(spark, learnable_dir, rows, output):
    cleaned = sorted(repair.clean_patients(spark, learnable_dir).collect())
    hits = []
    family = Classifier.load(spark, f"{output}/best_model").family
    for found, given in zip(sorted(rows), cleaned, strict=True):
        is_predicted = given.medical_condition is None
        label = found.medical_condition if is_predicted else given.medical_condition
        added = {
            PATIENTS.target: label,
            "is_predicted": is_predicted,
            "model": family if is_predicted else None,
        }
        assert found.asDict() == given.asDict() | added
        if is_predicted:
            hits.append(label == true_condition(given))
    assert np.mean(hits) > 0.93

    sizes = {
        "completed.csv": len(rows),
        "predicted.csv": len(hits),
        "unlabelled.csv": len(hits),
    }
    for name, size in (
        sizes | {"drift_report.csv": len(PATIENTS.features), "history.csv": 8}
    ).items():
        assert read_table(spark, f"{output}/{name}").count() == size
    for name in ("confusion_matrix", "attributions", "attribution_summary"):
        assert not read_table(spark, f"{output}/{name}.parquet").isEmpty()
