"""Load externally trained boosted trees that are stored as a table.

The table has one row per tree: ``tree_id``, the ``class_name`` it scores, and its ``nodes`` with the root first. A
split node has ``feature``, ``threshold``, ``gain`` and the child positions ``if_below``, ``if_not_below`` and
``if_missing``; a leaf has ``leaf_value``; both have ``cover``.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.models.classifier import Classifier, rank_features
from tablemend.models.encoder import FeatureEncoder
from tablemend.models.scorers import LEAF, TreeEnsemble, collect_nodes


def load_tree_table(
    trees: DataFrame, features: Sequence[str] | None = None
) -> Classifier:
    """Load the trees as a classifier over raw feature values. ``features`` may include columns that no split uses."""
    nodes = trees.selectExpr(
        "tree_id", "class_name", "posexplode(nodes) AS (position, node)"
    ).selectExpr(
        "tree_id AS tree",
        "position",
        "class_name",
        "node.feature AS feature_name",
        "coalesce(node.threshold, 0D) AS threshold",
        "coalesce(node.if_below, 0) AS below",
        "coalesce(node.if_not_below, 0) AS not_below",
        "int(node.if_missing <=> node.if_not_below) AS gap_side",
        "double(node.cover) AS cover",
        "coalesce(node.gain, 0D) AS gain",
        "array(coalesce(node.leaf_value, 0D)) AS values",
    )
    table = collect_nodes(nodes)
    classes = sorted(table["class_name"].unique().to_pylist())
    required_features = sorted(table["feature_name"].unique().drop_null().to_pylist())
    features = required_features if features is None else list(features)
    if missing_features := [name for name in required_features if name not in features]:
        raise ValueError(
            f"The model needs features that the input lacks: {missing_features}"
        )

    def encode_as_indices(name: str, categories: Sequence[str]) -> pa.ChunkedArray:
        return pc.index_in(table[name], pa.array(categories, table[name].type))

    encoded = table.append_column(
        "first_class", encode_as_indices("class_name", classes)
    )
    encoded = encoded.append_column(
        "feature", encode_as_indices("feature_name", features).fill_null(LEAF)
    )
    ensemble = TreeEnsemble.from_nodes(
        encoded.drop_columns(["class_name", "feature_name"]), len(classes)
    )
    return Classifier("boosted_trees", classes, FeatureEncoder(features), ensemble)


def tree_table_importances(trees: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` features by mean split gain, without loading the model."""
    splits = trees.select(F.inline("nodes")).filter("feature IS NOT NULL")
    gains = splits.groupBy("feature").agg(
        F.count("*").alias("n_splits"), F.avg("gain").alias("mean_gain")
    )
    return rank_features(gains, "mean_gain", top_n)
