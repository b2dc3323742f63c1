"""Tests that training optimizations for large tables bound resource usage without changing results."""

from __future__ import annotations

import itertools
import pickle
from dataclasses import replace

import numpy as np
import pytest
from tablemend.models import packed_forest, scorers
from tablemend.models.dataset import FitSpec, TrainingSet
from tablemend.models.families import LOGISTIC_REGRESSION, RANDOM_FOREST, SVM
from tablemend.plans.sums import sum_arrays

FEATURES = ["x0", "x1", "x2"]


def _make_noisy_dataset(spark, n_rows: int):
    """Build a three-class dataset with noisy labels so that trees grow large."""
    noise_exprs = (f"pmod(xxhash64(id, {i}), 1000) AS x{i}" for i in range(4))
    df = spark.range(0, n_rows, 1, 2).selectExpr(
        "id AS row_id", "id % 2 AS half", *noise_exprs
    )
    return df.selectExpr("*", "(x0 + x1 + x3) DIV 1000 AS label")


@pytest.fixture(scope="module")
def data(spark):
    with TrainingSet(
        _make_noisy_dataset(spark, 6_000), "label", FEATURES, fold="half"
    ) as training_set:
        yield training_set


def test_forest_is_fully_refitted_when_unpacked_size_exceeds_limit(data, monkeypatch):
    params = {"trees": 4, "max_depth": 25, "min_split": 15}
    x = np.random.default_rng(0).normal(size=(500, 3))
    unpruned_params = RANDOM_FOREST.with_defaults({**params, "min_split": 2})
    expected, _ = RANDOM_FOREST.fit_many(
        data, [FitSpec(unpruned_params | params), FitSpec(unpruned_params)]
    )
    monkeypatch.setattr(
        scorers, "MAX_MODEL_BYTES", len(pickle.dumps(expected.compacted())) // 5
    )
    monkeypatch.setattr(packed_forest, "MAX_UNPACKED_NODES", 0)
    assert (
        RANDOM_FOREST.fit(data, params).scorer.scores(x) == expected.scores(x)
    ).all()


@pytest.fixture
def fetched(data, monkeypatch) -> list[int]:
    """Record the size in bytes of each aggregated Arrow table collected to the driver."""
    data.bin_edges()
    sizes = []
    original_to_arrow = type(data.rows).toArrow

    def to_arrow_spy(df):
        sizes.append((table := original_to_arrow(df)).nbytes)
        return table

    monkeypatch.setattr(type(data.rows), "toArrow", to_arrow_spy)
    return sizes


def test_collected_bytes_do_not_grow_with_task_count(spark, fetched):
    def compute_partials(batch):
        yield 0, np.full(70_000, float(len(batch)))

    for n_tasks in (6, 24):
        total = sum_arrays(
            spark.range(0, 48, 1, n_tasks),
            compute_partials,
            n_tasks,
            70_000,
            lambda _, sums: sums[:1],
        )
        assert total[0].tolist() == [48]
    assert fetched[0] == fetched[1] < 100


@pytest.mark.parametrize(
    "family", [LOGISTIC_REGRESSION, SVM], ids=lambda family: family.name
)
def test_linear_model_from_grid_search_matches_standalone_fit(data, family):
    candidates = [
        dict(zip(family.grid, values))
        for values in itertools.product(*family.grid.values())
    ]
    fit_specs = [
        FitSpec(family.with_defaults(params), fold)
        for params in candidates
        for fold in (None, 0, 1)
    ]
    batched = family.fit_many(data, fit_specs)
    x = np.random.default_rng(0).normal(size=(50, 3))
    for index in (1, 11):
        [standalone] = family.fit_many(data, [fit_specs[index]])
        assert batched[index].scores(x) == pytest.approx(standalone.scores(x), abs=1e-5)


@pytest.mark.usefixtures("large_table_plans")
def test_newton_iteration_collects_steps_without_hessians(data, fetched):
    model = SVM.fit(data, {"max_iterations": 2})
    assert max(fetched) < 2 * model.scorer.coefficients.nbytes
