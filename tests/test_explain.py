"""Check feature attributions against exact Shapley values computed by enumerating all coalitions."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cache

import numpy as np
import pytest

from tablemend.explain import kernel
from tablemend.queries import repair
from tablemend.queries.patients import NUMERIC_FEATURES, PATIENTS, load, load_patients
from tablemend.sources.files import read_table
from tests.helpers import read_stored_rows


def _reference_shapley_values(
    players: Sequence[str], value_fn: Callable[[frozenset], float]
) -> dict[str, float]:
    value_fn = cache(value_fn)
    shapley_values = dict.fromkeys(NUMERIC_FEATURES, 0 * value_fn(frozenset()))
    for player in players:
        other_players = [name for name in players if name != player]
        for size in range(len(players)):
            weight = 1 / (len(players) * math.comb(len(other_players), size))
            for coalition in map(
                frozenset, itertools.combinations(other_players, size)
            ):
                shapley_values[player] = shapley_values[player] + weight * (
                    value_fn(coalition | {player}) - value_fn(coalition)
                )
    return shapley_values


class _ReferenceTreeModel:
    """Reference model that evaluates the stored trees by recursive traversal."""

    def __init__(self, data_dir: str) -> None:
        self.trees = read_stored_rows(data_dir, "model_trees")
        self.classes = sorted({tree["class_name"] for tree in self.trees})
        self.used = sorted(
            {node["feature"] for tree in self.trees for node in tree["nodes"]} - {None}
        )

    def score(
        self, row: dict, label: str, coalition: Sequence[str] = NUMERIC_FEATURES
    ) -> float:
        def evaluate_node(nodes: list[dict], node: dict) -> float:
            if node["feature"] is None:
                return node["leaf_value"]
            if node["feature"] not in coalition:
                children = nodes[node["if_below"]], nodes[node["if_not_below"]]
                return (
                    sum(
                        child["cover"] * evaluate_node(nodes, child)
                        for child in children
                    )
                    / node["cover"]
                )
            x = row[node["feature"]]
            branch = (
                "if_missing"
                if x is None
                else "if_below" if x < node["threshold"] else "if_not_below"
            )
            return evaluate_node(nodes, nodes[node[branch]])

        return sum(
            evaluate_node(tree["nodes"], tree["nodes"][0])
            for tree in self.trees
            if tree["class_name"] == label
        )

    def predict(self, row: dict) -> str:
        return max(self.classes, key=lambda label: self.score(row, label))

    def attributions(self, row: dict, label: str) -> dict[str, float]:
        return _reference_shapley_values(
            self.used, lambda coalition: self.score(row, label, coalition)
        )


@pytest.fixture(scope="module")
def plain(awkward_dir) -> _ReferenceTreeModel:
    return _ReferenceTreeModel(awkward_dir)


@pytest.fixture(scope="module")
def visits(awkward_dir) -> list[dict]:
    return sorted(
        read_stored_rows(awkward_dir, "patients"), key=lambda visit: visit["row_id"]
    )


@pytest.fixture(scope="module")
def cleaned(spark, awkward_dir) -> list[dict]:
    return (
        repair.clean_patients(spark, awkward_dir)
        .toArrow()
        .sort_by("row_id")
        .to_pylist()
    )


def _filter_by_label_presence(rows: list[dict], has_label: bool = True) -> list[dict]:
    return [row for row in rows if (row[PATIENTS.target] is not None) == has_label]


def _to_feature_matrix(rows: list[dict]) -> np.ndarray:
    return np.array(
        [[row[name] for name in NUMERIC_FEATURES] for row in rows], dtype=float
    )


@pytest.mark.parametrize("n_players", [1, 2, 5, 6])
def test_kernel_shap_is_exact_when_budget_covers_all_coalitions(n_players):
    players = NUMERIC_FEATURES[:n_players]
    coalition_values = np.random.default_rng(0).random(2**n_players)
    masks, coefficients = kernel.build_coalition_design(n_players, 64, seed=0)
    expected = _reference_shapley_values(
        players,
        lambda coalition: coalition_values[
            sum(1 << players.index(name) for name in coalition)
        ],
    )
    actual = coalition_values[masks @ (1 << np.arange(n_players))] @ coefficients
    assert actual == pytest.approx([expected[name] for name in players])
