"""Tests that each model family trains correctly and that sharing computation across fits does not change results."""

from __future__ import annotations

import itertools
import math
import pickle
import random
from dataclasses import replace

import numpy as np
import pytest

from tablemend.functions.batches import to_matrix
from tablemend.models import encoder, logistic
from tablemend.models.classifier import Classifier
from tablemend.models.dataset import FitSpec, TrainingSet
from tablemend.models.families import (
    BOOSTED_TREES,
    FAMILIES,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    SVM,
)
from tablemend.models.trainer import Trainer, select_best_result
from tablemend.operators.evaluation import score_models
from tests.helpers import plan_of, table, collect_column

FEATURES = ["x", "y.z", "colour", "constant"]
FAST_PARAMS = {
    "random_forest": {"trees": 10},
    "logistic_regression": {"form": "ovr"},
    "svm": {},
    "boosted_trees": {"rounds": 12, "max_depth": 4},
}


def _make_rings_dataset(spark, seed: int):
    """Build a dataset of three concentric rings (not linearly separable) plus a few edge-case rows."""
    rng, rows = random.Random(seed), []
    for i in range(600):
        ring, angle = i % 3, rng.uniform(0, 2 * math.pi)
        radius = rng.gauss(2 * ring, 0.15)
        rows.append(
            (
                radius * math.cos(angle),
                radius * math.sin(angle),
                rng.choice(["red", "", None]),
                1,
                10 * ring,
            )
        )
    rows += [
        (math.nan, math.inf, f"seen only with seed {seed}", None, 0),
        (None, None, None, None, None),
    ]
    return table(
        spark, "x double, `y.z` double, colour string, constant int, ring int", rows
    )


def _accuracy(model: Classifier, df) -> float:
    return (
        score_models(
            model.transform(df).selectExpr("ring AS actual", "predicted").dropna(), []
        )
        .first()
        .accuracy
    )


@pytest.fixture(scope="module")
def data(spark):
    with TrainingSet(
        _make_rings_dataset(spark, 1).selectExpr("*", "row_id % 2 AS half"),
        "ring",
        FEATURES,
        fold="half",
    ) as training_set:
        yield training_set


@pytest.fixture(scope="module")
def arrays(data):
    arrow_table = data.rows.toArrow()
    return (
        to_matrix(arrow_table.select(data.inputs).columns),
        arrow_table["label"].to_numpy(),
    )


@pytest.mark.parametrize("name", FAMILIES)
def test_predictions_on_unseen_data_match_after_save_and_load(
    spark, data, tmp_path, name
):
    model = FAMILIES[name].fit(data, FAST_PARAMS[name])
    test_df = _make_rings_dataset(spark, 2)
    assert (
        _accuracy(model, test_df) < 0.6
        if name == "logistic_regression"
        else _accuracy(model, test_df) > 0.93
    )
    model.save(spark, str(tmp_path))
    expected_df = model.transform(test_df)
    actual_df = Classifier.load(spark, str(tmp_path)).transform(test_df)
    assert collect_column(actual_df, "probabilities") == collect_column(
        expected_df, "probabilities"
    )
    assert np.sum(collect_column(actual_df, "probabilities"), axis=1) == pytest.approx(
        1
    )
    assert set(collect_column(actual_df, "predicted")) <= {0, 10, 20}
    assert "Exchange" not in plan_of(actual_df)
    with pytest.raises(ValueError, match="no column 'x'"):
        model.transform(test_df.drop("x"))


@pytest.mark.parametrize("name", FAMILIES)
def test_single_class_model_always_predicts_that_class(spark, name):
    df = table(
        spark, "x double, label string", [(1.0, "only"), (2.0, "only"), (None, "only")]
    )
    with TrainingSet(df, "label", ["x"]) as training_set:
        params = (
            {"rounds": 1, "max_depth": 1}
            if name == "boosted_trees"
            else FAST_PARAMS[name]
        )
        assert (
            collect_column(
                FAMILIES[name].fit(training_set, params).transform(df), "predicted"
            )
            == ["only"] * 3
        )


def _fit_forests(
    data: TrainingSet, *param_sets: dict, held_out: int | None = None
) -> list:
    return RANDOM_FOREST.fit_many(
        data,
        [
            FitSpec(RANDOM_FOREST.with_defaults(params), held_out)
            for params in param_sets
        ],
    )


def test_min_leaf_and_min_split_apply_on_large_table(spark):
    noise_exprs = (f"pmod(xxhash64(id, {i}), 1000) AS x{i}" for i in range(4))
    df = (
        spark.range(60_000)
        .selectExpr("id AS row_id", *noise_exprs)
        .selectExpr("*", "int(x0 + x1 > x3 * 2) AS label")
    )
    with TrainingSet(df, "label", ["x0", "x1", "x2"]) as training_set:
        baseline, with_min_leaf, with_min_split = (
            RANDOM_FOREST.fit(
                training_set, {"trees": 2, "max_depth": None, **params}
            ).scorer
            for params in ({}, {"min_leaf": 6}, {"min_split": 5})
        )
    assert (baseline.cover.min(), with_min_leaf.cover.min()) == (1, 6)
    assert (
        baseline.cover[baseline.feature >= 0].min(),
        with_min_split.cover[with_min_split.feature >= 0].min(),
    ) == (2, 5)


def test_pruned_forests_respect_hyperparameters(data):
    param_sets = [{"trees": 4}, {"trees": 2, "max_depth": 3, "min_split": 150}]
    full, pruned = RANDOM_FOREST.fit_many(
        data, [FitSpec(RANDOM_FOREST.with_defaults(params)) for params in param_sets]
    )
    full = full.compacted()
    pruned = pruned.compacted()
    assert (len(full.roots), len(pruned.roots)) == (4, 2)
    assert len(pruned.levels()) <= 4 < len(full.levels())
    assert pruned.cover[pruned.feature >= 0].min() >= 150


def test_batched_forest_matches_standalone_fit(data, arrays):
    params = {"trees": 3, "max_depth": 4, "min_split": 30, "min_leaf": 10}
    [standalone] = _fit_forests(data, params, held_out=0)
    batched, *_ = _fit_forests(
        data,
        params,
        {"trees": 4, "min_leaf": 1},
        {"trees": 6, "min_leaf": 10},
        held_out=0,
    )
    assert (batched.scores(arrays[0]) == standalone.scores(arrays[0])).all()


def test_candidates_in_same_fold_share_serialized_node_table(data):
    candidates = _fit_forests(
        data, *({"trees": 20, "max_depth": depth} for depth in range(1, 19)), held_out=0
    )
    assert len(pickle.dumps(candidates)) < 1.05 * len(pickle.dumps(candidates[0]))


@pytest.mark.usefixtures("either_plan")
def test_batched_logistic_regression_matches_mllib(data):
    fit_specs = [
        FitSpec(
            LOGISTIC_REGRESSION.with_defaults(
                {"c": c, "form": form, "tolerance": 1e-10}
            ),
            held_out,
        )
        for c, form, held_out in ((0.01, "multinomial", 0), (10.0, "ovr", None))
    ]
    for fit_spec, batched in zip(
        fit_specs, LOGISTIC_REGRESSION.fit_many(data, fit_specs)
    ):
        mllib_weights = logistic._fit_with_mllib(data, fit_spec)
        assert batched.coefficients == pytest.approx(mllib_weights[:, :-1], abs=1e-4)
        assert batched.intercepts == pytest.approx(mllib_weights[:, -1], abs=1e-4)


def test_strong_regularization_does_not_shrink_intercepts(spark):
    df = table(
        spark,
        "x double, label int",
        [(float(n % 4 == 0), int(n % 4 == 0)) for n in range(100)],
    )
    with TrainingSet(df, "label", ["x"]) as training_set:
        fit_specs = [
            FitSpec(LOGISTIC_REGRESSION.with_defaults({"c": 1e-6, "form": form}))
            for form in ("ovr", "multinomial")
        ]
        one_vs_rest, softmax = LOGISTIC_REGRESSION.fit_many(training_set, fit_specs)
    assert one_vs_rest.intercepts == pytest.approx(
        [math.log(3), -math.log(3)], abs=0.03
    )
    assert softmax.intercepts == pytest.approx(one_vs_rest.intercepts / 2, abs=0.03)


def test_smoothed_hinge_loss_approximates_exact_optimum(spark):
    rng = random.Random(4)
    points = [(rng.gauss(n % 2 * 2, 1), rng.gauss(n % 2, 1), n % 2) for n in range(500)]
    with TrainingSet(
        table(spark, "x double, y double, label int", points), "label", ["x", "y"]
    ) as training_set:
        scorer = SVM.fit(training_set, {"kernel": "linear"}).scorer
        encoded = training_set.rows.toArrow()
    x = to_matrix(encoded.select(training_set.inputs).columns)
    signs = 2 * encoded["label"].to_numpy() - 1

    def objective(weights: np.ndarray) -> float:
        return (
            np.maximum(1 - signs * (x @ weights[:2] + weights[2]), 0).sum()
            + weights[:2] @ weights[:2] / 2
        )

    best_weights = np.zeros(3)
    offsets = np.array(list(itertools.product(range(-3, 4), repeat=3)))
    for step in 0.6 ** np.arange(25):
        best_weights = min(best_weights + step * offsets, key=objective)
    assert objective(
        np.append(scorer.coefficients[1], scorer.intercepts[1])
    ) == pytest.approx(objective(best_weights), rel=0.005)


def test_boosted_leaf_values_are_newton_steps_from_previous_trees(data, arrays):
    (x, labels), trees = (
        arrays,
        BOOSTED_TREES.fit(data, {"rounds": 4, "max_depth": 2, "rate": 0.5}).scorer,
    )
    margins = np.zeros((len(x), 3))
    for *_, leaves in trees.paths(x):
        probabilities = np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)
        gradients = probabilities - np.eye(3)[labels]
        hessians = 2 * probabilities * (1 - probabilities)
        for leaf in set(leaves):
            leaf_mask = leaves == leaf
            step = -gradients[leaf_mask].sum(axis=0) / (
                hessians[leaf_mask].sum(axis=0) + 1
            )
            assert trees.values[leaf] == pytest.approx(0.5 * step, abs=1e-4)
            assert trees.cover[leaf] == leaf_mask.sum()
        margins += trees.values[leaves]


def test_family_failure_is_reported_without_stopping_others(spark, monkeypatch):
    def fail(*_):
        raise RuntimeError("made-up failure")

    monkeypatch.setitem(
        FAMILIES, "random_forest", replace(RANDOM_FOREST, fit_many=fail)
    )
    with Trainer(_make_rings_dataset(spark, 1), "ring") as trainer:
        failed, trained = trainer.train(["random_forest", "svm"])
        with pytest.raises(RuntimeError, match="No family"):
            trainer.train("random_forest")
        with pytest.raises(ValueError, match="tuning method"):
            trainer.train(tuning="by hand")
    assert "made-up failure" in failed.error
    assert select_best_result([failed, trained]) is trained
    assert [
        row.is_best for row in trainer.leaderboard([failed, trained]).collect()
    ] == [True, False]


def test_rejects_high_cardinality_string_feature(spark, monkeypatch):
    monkeypatch.setattr(encoder, "MAX_LABELS", 20)
    with pytest.raises(ValueError, match="too many distinct values"):
        TrainingSet(
            _make_rings_dataset(spark, 1).selectExpr("*", "string(row_id) AS name"),
            "ring",
            ["name"],
        )


def test_weighted_f1(spark):
    predictions_df = table(
        spark, "actual int, predicted int", [(0, 0), (0, 1), (1, 1), (2, 1)]
    )
    metrics = score_models(predictions_df, []).first()
    assert (metrics.accuracy, metrics.f1_score) == pytest.approx(
        (0.5, 0.458333), abs=1e-6
    )
