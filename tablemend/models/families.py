"""Training functions, default hyperparameters and search spaces for the four classifier families."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass

from tablemend.functions.columns import require_choice
from tablemend.models.boosting import fit_boosted_trees, validate_boosted_trees
from tablemend.models.classifier import Classifier
from tablemend.models.dataset import FitSpec, Params, TrainingSet
from tablemend.models.forest import fit_forest, shared_forest, validate_forests
from tablemend.models.logistic import FORMS, fit_logistic
from tablemend.models.packed_forest import PackedForest, PrunedForest
from tablemend.models.scorers import Scorer, TreeEnsemble
from tablemend.models.svm import GAMMAS, KERNELS, fit_svm


@dataclass(frozen=True)
class Interval:
    """A continuous search range from ``low`` to ``high``, optionally on a log scale."""

    low: float
    high: float
    log: bool = False

    def at(self, quantile: float) -> float:
        """Return the value at ``quantile`` (0 to 1), rounded to five significant digits."""
        low, high = self.low, self.high
        value = (
            low * (high / low) ** quantile
            if self.log
            else low + (high - low) * quantile
        )
        return float(f"{value:.5g}")


@dataclass(frozen=True)
class Options:
    """A discrete set of candidate ``values``, such as names or an integer range."""

    values: Sequence

    def at(self, quantile: float) -> object:
        """Return the value at ``quantile`` (0 to 1)."""
        return self.values[
            min(math.floor(quantile * len(self.values)), len(self.values) - 1)
        ]


@dataclass(frozen=True)
class Family:
    """A classifier family with its training functions, defaults and search spaces.

    ``fit_many`` receives all fits of a search with the same ``shared_work`` key as one batch (by default, every fit).
    Families with large models provide ``validate_many``, which returns only each fit's accuracy on its held-out fold.
    """

    name: str
    fit_many: Callable[[TrainingSet, Sequence[FitSpec]], list[Scorer]]
    defaults: Params
    grid: Mapping[str, Sequence]
    ranges: Mapping[str, Interval | Options]
    shared_work: Callable[[FitSpec], Hashable] = lambda fit: None
    validate_many: Callable[[TrainingSet, Sequence[FitSpec]], list[float]] | None = None

    def with_defaults(self, params: Params) -> Params:
        """Validate the parameter names and fill in defaults for any that are missing."""
        for name in params:
            require_choice(f"{self.name} parameter", name, self.defaults)
        return {**self.defaults, **params}

    def fit(self, data: TrainingSet, params: Params | None = None) -> Classifier:
        """Train one model on the full training set."""
        params = self.with_defaults(params or {})
        [scorer] = self.fit_many(data, [FitSpec(params)])
        scorer = (
            scorer.compacted()
            if isinstance(scorer, TreeEnsemble | PackedForest | PrunedForest)
            else scorer
        )
        return Classifier(
            self.name, data.classes, data.encoder, scorer, params, data.label_type
        )


RANDOM_FOREST = Family(
    "random_forest",
    fit_forest,
    # At this depth, 100 trees with up to 15 classes are small enough to send to every executor, at any table size.
    defaults={"trees": 100, "max_depth": 15, "min_split": 2, "min_leaf": 1},
    grid={"trees": (50, 100, 200), "max_depth": (None, 10, 20), "min_split": (2, 5)},
    ranges={
        "trees": Options(range(50, 301)),
        "max_depth": Options(range(5, 51)),
        "min_split": Options(range(2, 16)),
        "min_leaf": Options(range(1, 11)),
    },
    shared_work=shared_forest,
    validate_many=validate_forests,
)
LOGISTIC_REGRESSION = Family(
    "logistic_regression",
    fit_logistic,
    defaults={
        "c": 1.0,
        "form": "multinomial",
        "max_iterations": 1000,
        "tolerance": 1e-4,
    },
    grid={"c": (0.1, 1.0, 10.0), "form": FORMS},
    ranges={"c": Interval(0.0001, 10, log=True), "form": Options(FORMS)},
)
SVM = Family(
    "svm",
    fit_svm,
    defaults={
        "c": 1.0,
        "kernel": "rbf",
        "gamma": "scale",
        "landmarks": 128,
        "max_iterations": 100,
        "tolerance": 1e-4,
    },
    grid={"c": (0.1, 1.0, 10.0), "kernel": KERNELS},
    ranges={
        "c": Interval(0.001, 10, log=True),
        "kernel": Options(KERNELS),
        "gamma": Options(GAMMAS),
    },
)
BOOSTED_TREES = Family(
    "boosted_trees",
    fit_boosted_trees,
    defaults={
        "rounds": 100,
        "rate": 0.3,
        "max_depth": 6,
        "row_share": 1.0,
        "feature_share": 1.0,
    },
    grid={"rounds": (50, 100), "rate": (0.01, 0.1, 0.2), "max_depth": (3, 5, 7)},
    ranges={
        "rounds": Options(range(50, 301)),
        "rate": Interval(0.01, 0.3, log=True),
        "max_depth": Options(range(3, 11)),
        "row_share": Interval(0.5, 1),
        "feature_share": Interval(0.5, 1),
    },
    validate_many=validate_boosted_trees,
)

# This order breaks ties between equally accurate models.
FAMILIES = {
    family.name: family
    for family in (RANDOM_FOREST, LOGISTIC_REGRESSION, SVM, BOOSTED_TREES)
}
