"""A trained classifier with its preprocessing: scoring, saving, loading and feature importances."""

from __future__ import annotations

import io
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemend.functions.arrays import array_argmax
from tablemend.functions.columns import nested_literal, create_local_df
from tablemend.models.dataset import Params
from tablemend.models.encoder import FeatureEncoder
from tablemend.models.packed_forest import PackedForest
from tablemend.models.scorers import (
    LEAF,
    LinearScorer,
    RadialScorer,
    Scorer,
    TreeEnsemble,
    score_column,
)
from tablemend.sources import storage, versions

_SCORERS = {
    scorer.__name__: scorer
    for scorer in (LinearScorer, RadialScorer, TreeEnsemble, PackedForest)
}
# A packed forest is unpacked for every batch, so use large batches to amortise the cost.
_PACKED_BATCH_ROWS = 200_000


@dataclass(frozen=True)
class Classifier:
    """Scores raw batch or streaming rows without a shuffle. ``classes`` are strings sorted by code point."""

    family: str
    classes: Sequence[str]
    encoder: FeatureEncoder
    scorer: Scorer
    params: Params = field(default_factory=dict)
    label_type: str = "string"

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load the latest model version saved at ``path``."""
        folder = versions.resolve_current_folder(spark, path)
        metadata = storage.read_document(spark, f"{folder}/model.json")
        arrays = np.load(
            io.BytesIO(storage.read_bytes(spark, f"{folder}/arrays.npz")),
            allow_pickle=False,
        )
        scorer = _SCORERS[metadata.pop("scorer")](
            **{name: values[()] for name, values in arrays.items()}
        )
        return cls(
            encoder=FeatureEncoder(**metadata.pop("encoder")), scorer=scorer, **metadata
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model with its imputation, scaling, category codes and feature order. Stores only data, no code."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **vars(self.scorer))
        metadata = {
            **vars(self),
            "encoder": asdict(self.encoder),
            "scorer": type(self.scorer).__name__,
        }
        with versions.new_version(spark, path) as folder:
            storage.write_bytes(spark, f"{folder}/arrays.npz", buffer.getvalue())
            storage.write_document(spark, f"{folder}/model.json", metadata)

    @property
    def features(self) -> Sequence[str]:
        return self.encoder.features

    @property
    def has_trees(self) -> bool:
        return isinstance(self.scorer, TreeEnsemble | PackedForest)

    def class_name(self, index: Column) -> Column:
        """Return the label at ``index`` in ``classes``."""
        return nested_literal(list(self.classes), "array<string>")[index].cast(
            self.label_type
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the arrays ``scores`` and ``probabilities``, the ``predicted`` class and its ``probability``.

        Ties go to the first class. A support vector classifier's probabilities are the softmax of its margins: they
        are suitable for ranking rows, but are not calibrated.
        """
        inputs = self.encoder.outputs
        class_indices = range(len(self.classes))
        scores = score_column(
            self.scorer,
            inputs,
            _PACKED_BATCH_ROWS if isinstance(self.scorer, PackedForest) else 0,
        )
        scored = self.encoder.transform(df).withColumn("scores", scores).drop(*inputs)
        unnormalised_sql = ", ".join(
            self._odds(f"scores[{index}]") for index in class_indices
        )
        total_sql = " + ".join(f"_odds[{index}]" for index in class_indices)
        probabilities_sql = ", ".join(
            f"_odds[{index}] / _total" for index in class_indices
        )
        return (
            scored.withColumn("_top", F.array_max("scores"))
            .withColumn("_odds", F.expr(f"array({unnormalised_sql})"))
            .withColumn("_total", F.expr(total_sql))
            .withColumn("probabilities", F.expr(f"array({probabilities_sql})"))
            .withColumn("predicted", self.class_name(array_argmax(F.col("scores"))))
            .withColumn("probability", F.array_max("probabilities"))
            .drop("_top", "_odds", "_total")
        )

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Compute the same ``probabilities`` as ``transform`` for a matrix of encoded rows."""
        return self.to_probabilities(self.scorer.scores(x))

    def to_probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Convert a score matrix of shape (rows, classes) to probabilities."""
        scores = np.ascontiguousarray(scores.T)
        if self.family == "random_forest":
            unnormalised = scores
        elif self.params.get("form") == "ovr":
            unnormalised = 1 / (1 + np.exp(np.minimum(-scores, 700)))
        else:
            unnormalised = np.exp(scores - scores.max(axis=0))
        return (unnormalised / unnormalised.sum(axis=0)).T

    def score_classes(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return one row per input row and class, with ``score``, ``probability`` and an ``is_predicted`` flag."""
        exploded = self.transform(df).select(
            "*", F.posexplode("scores").alias("_number", "score")
        )
        class_name = self.class_name(F.col("_number"))
        return exploded.select(
            *keep_cols,
            class_name.alias("class_name"),
            "score",
            F.expr("probabilities[_number] AS probability"),
            (class_name == F.col("predicted")).alias("is_predicted"),
        )

    def class_codes(self, spark: SparkSession) -> DataFrame:
        """Return the ``code`` and ``label`` of each class."""
        rows = (
            {"code": code, "label": label} for code, label in enumerate(self.classes)
        )
        return create_local_df(spark, rows, "code int, label string")

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return a linear model's ``coefficient`` per ``class_name`` and ``term`` (a scaled feature or 'intercept')."""
        if not isinstance(self.scorer, LinearScorer):
            raise ValueError(
                f"This {self.family} model has no coefficients for its features"
            )
        rows = (
            {"class_name": label, "term": term, "coefficient": float(coefficient)}
            for label, weights, intercept in zip(
                self.classes, self.scorer.coefficients, self.scorer.intercepts
            )
            for term, coefficient in zip(
                [*self.features, "intercept"], [*weights, intercept]
            )
        )
        return create_local_df(
            spark, rows, "class_name string, term string, coefficient double"
        )

    def feature_importances(self, spark: SparkSession, top_n: int = 10) -> DataFrame:
        """Return a tree model's ``top_n`` features, by total impurity decrease (forests) or mean gain per split."""
        if not self.has_trees:
            raise ValueError(f"A {self.family} model has no feature importances")
        split_counts, gains = np.zeros((2, len(self.features)))
        for trees in self.scorer.parts():
            is_split = trees.feature != LEAF
            split_counts += np.bincount(
                trees.feature[is_split], minlength=len(self.features)
            )
            gains += np.bincount(
                trees.feature[is_split], trees.gain[is_split], len(self.features)
            )
        weights = (
            gains
            if self.family == "random_forest"
            else gains / np.maximum(split_counts, 1)
        )
        rows = (
            {"feature": name, "weight": float(weight)}
            for name, weight in zip(self.features, weights)
        )
        return rank_features(
            create_local_df(spark, rows, "feature string, weight double"),
            "weight",
            top_n,
        ).drop("weight")

    def _odds(self, score_sql: str) -> str:
        """Build the SQL expression that converts a class score to an unnormalised probability."""
        if self.family == "random_forest":
            return score_sql
        if self.params.get("form") == "ovr":
            return f"1 / (1 + exp(least(-{score_sql}, 700D)))"
        return f"exp({score_sql} - _top)"


def rank_features(features: DataFrame, weight_col: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` features with their normalised weight and rank. Expects one row per ``feature``."""
    importances = features.withColumn(
        "importance",
        F.try_divide(weight_col, F.sum(weight_col).over(Window.partitionBy())),
    )
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
    return importances.withColumn("feature_rank", rank).filter(
        F.col("feature_rank") <= top_n
    )
