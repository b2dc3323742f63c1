"""Multivariate outlier detection using an isolation forest (Liu, Ting and Zhou 2008).

Random splits isolate anomalous rows at a shallower depth than normal ones. By design, each tree is trained on a random
sample of a few hundred rows regardless of table size; every row is then scored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.functions.columns import (
    ROW_ID,
    Columns,
    double_sql,
    require_columns,
    resolve_columns,
)
from tablemend.models.encoder import FeatureEncoder
from tablemend.models.scorers import LEAF, TreeEnsemble, collect_nodes, score_column
from tablemend.operators.rows import null_count
from tablemend.plans.quantiles import column_quantiles
from tablemend.plans.spreading import spread_if_narrow
from tablemend.session import get_core_count
from tablemend.sources.storage import stage

_NODE_SCHEMA = """tree int, position int, first_class int, feature int, threshold double, below int, not_below int,
            gap_side int, cover double, gain double, values array<double>"""
_HASH_RANGE = 1 << 53


def flag_isolation_forest(
    df: DataFrame,
    columns: Columns = None,
    contamination: float = 0.01,
    seed: int = 42,
    n_trees: int = 100,
    rows_per_tree: int = 256,
) -> DataFrame:
    """Add an anomaly ``score`` from 0 to 1, and ``is_outlier`` for the highest-scoring ``contamination`` fraction.

    Rows with a missing value in any of the numeric ``columns`` get ``is_scored`` false and a null score, and are not
    flagged.
    """
    require_columns(df, ROW_ID)
    encoder = FeatureEncoder(resolve_columns(df, columns, "numeric"))
    if not encoder.features or not 0 < contamination <= 0.5:
        raise ValueError(
            "An isolation forest needs a numeric column and a contamination above 0 and at most 0.5"
        )
    feature_cols = encoder.outputs
    encoded_df = encoder.transform(df).withColumn(
        "is_scored", null_count(feature_cols) == 0
    )
    complete_df = encoded_df.where("is_scored").select(ROW_ID, *feature_cols)
    n_rows = complete_df.count()
    if n_rows == 0:
        return encoded_df.drop(*feature_cols).withColumns(
            {"score": F.lit(None).cast("double"), "is_outlier": F.lit(False)}
        )

    rows_per_tree = min(rows_per_tree, n_rows)
    forest = _build_forest(
        complete_df, feature_cols, n_rows, n_trees, rows_per_tree, seed
    )
    normalized_depth = F.try_divide(
        score_column(forest, feature_cols)[0] / n_trees,
        F.lit(_average_path_length(rows_per_tree)),
    )
    score = F.when(
        F.col("is_scored"), F.pow(2.0, -F.coalesce(normalized_depth, F.lit(1.0)))
    )
    scored_df = stage(
        spread_if_narrow(encoded_df).withColumn("score", score).drop(*feature_cols),
        "isolation",
    )
    [cutoff] = column_quantiles(scored_df, ["score"], [1 - contamination])["score"]
    return scored_df.withColumn(
        "is_outlier", F.expr(f"(score > {double_sql(cutoff)}) IS TRUE")
    )


def _build_forest(
    df: DataFrame,
    feature_cols: Sequence[str],
    n_rows: int,
    n_trees: int,
    rows_per_tree: int,
    seed: int,
) -> TreeEnsemble:
    """Hash-sample a pool of rows, oversample candidates per tree, and fit each tree on its lowest-hash candidates."""
    oversample_size = 2 * rows_per_tree + 100
    pool_size = min(n_rows, n_trees * oversample_size)
    candidates_df = (
        df.where(_hash_uniform(f"{seed}:pool", ROW_ID) < pool_size / n_rows)
        .withColumn("tree", F.expr(f"explode(sequence(0, {n_trees - 1}))"))
        .withColumn("draw", _hash_uniform(f"{seed}:tree", "tree", ROW_ID))
        .where(F.col("draw") < oversample_size / pool_size)
    )

    def fit_tree(candidates_pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(candidates_pdf["tree"].iloc[0])
        sample = candidates_pdf.nsmallest(rows_per_tree, "draw")[
            list(feature_cols)
        ].to_numpy()
        return _build_tree(sample, np.random.default_rng([seed, tree_id])).assign(
            tree=tree_id
        )

    by_tree = candidates_df.repartition(
        min(n_trees, get_core_count(df.sparkSession)), "tree"
    ).groupBy("tree")
    return TreeEnsemble.from_nodes(
        collect_nodes(by_tree.applyInPandas(fit_tree, _NODE_SCHEMA)), n_classes=1
    )


def _build_tree(sample: np.ndarray, rng: np.random.Generator) -> pd.DataFrame:
    """Build an isolation tree. Each node's value is its depth plus the expected path length for its remaining rows."""
    max_depth = math.ceil(math.log2(max(len(sample), 2)))
    queue, nodes = [(sample, 0)], []
    for position, (rows, depth) in enumerate(queue):
        node = {
            "position": position,
            "feature": LEAF,
            "threshold": 0.0,
            "below": 0,
            "not_below": 0,
            "cover": len(rows),
        }
        min_values = rows.min(axis=0)
        max_values = rows.max(axis=0)
        splittable_features = np.flatnonzero(max_values > min_values)
        if len(splittable_features) and depth < max_depth:
            feature = splittable_features[rng.integers(len(splittable_features))]
            threshold = max(
                rng.uniform(min_values[feature], max_values[feature]),
                np.nextafter(min_values[feature], np.inf),
            )
            node |= {
                "feature": feature,
                "threshold": threshold,
                "below": len(queue),
                "not_below": len(queue) + 1,
            }
            is_below = rows[:, feature] < threshold
            queue += [(rows[is_below], depth + 1), (rows[~is_below], depth + 1)]
        nodes.append(node | {"values": [depth + _average_path_length(len(rows))]})
    return pd.DataFrame(nodes).assign(first_class=0, gap_side=0, gain=0.0)


def _average_path_length(n_rows: int) -> float:
    """Return the average path length of an unsuccessful search in a binary search tree of ``n_rows`` rows."""
    if n_rows <= 2:
        return float(n_rows - 1)
    return 2 * (math.log(n_rows - 1) + np.euler_gamma) - 2 * (n_rows - 1) / n_rows


def _hash_uniform(salt: str, *keys: str) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on ``salt`` and the key columns."""
    return F.pmod(F.xxhash64(F.lit(salt), *keys), F.lit(_HASH_RANGE)) / _HASH_RANGE
