"""Quality filtering with two fixed base rules and an isolation forest on rule statistics (Liu, Ting and Zhou 2008).

Anomalous documents take fewer random splits to isolate than normal ones. The forest is unsupervised; labels are used
only to tune the anomaly score threshold for rejecting a document.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.functions.batches import map_matrix, to_matrix
from tablemend.llm.learning import extract_binary_labels, uniform
from tablemend.llm.rule_statistics import (
    STATISTICS,
    measure_texts,
    with_rule_statistics,
)
from tablemend.llm.texts import DOC_ID, TEXT, map_texts
from tablemend.sources.storage import stage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Thresholds are multiples of 1 / _THRESHOLD_STEPS, so a fixed-size histogram can tune them on any number of labelled rows.
_THRESHOLD_STEPS = 1000
# Smooth ratios with a pseudocount of normal words, so one unusual word does not make a short text an outlier.
_PRIOR_WORDS = 20
_PRIOR_WORD_CHARS = 5


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored as (tree, node) arrays, with the children of node ``n`` at ``2n`` and ``2n + 1``.

    Unsplit nodes route all samples to their left child, and ``path_length`` is looked up at the deepest level.
    """

    feature: np.ndarray
    threshold: np.ndarray
    path_length: np.ndarray
    usual_path_length: float

    @classmethod
    def grow(
        cls, samples: np.ndarray, trees: int, rows_per_tree: int, seed: int
    ) -> IsolationForest:
        rng = np.random.default_rng(seed)
        n_rows = min(rows_per_tree, len(samples))
        max_depth = math.ceil(math.log2(max(n_rows, 2)))
        shape = (trees, 1 << max_depth)
        forest = cls(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            _average_path_length(n_rows),
        )
        for tree in range(trees):
            queue = [(1, 0, samples[rng.choice(len(samples), n_rows, replace=False)])]
            for node, depth, rows in queue:
                candidate_features = (
                    np.flatnonzero((rows != rows[:1]).any(axis=0))
                    if depth < max_depth
                    else []
                )
                if len(candidate_features) == 0:
                    forest.path_length[tree, (node << max_depth - depth) - shape[1]] = (
                        depth + _average_path_length(len(rows))
                    )
                    continue
                feature = forest.feature[tree, node] = candidate_features[
                    rng.integers(len(candidate_features))
                ]
                values = rows[:, feature]
                split = forest.threshold[tree, node] = rng.uniform(
                    values.min(), values.max()
                )
                queue += [
                    (2 * node, depth + 1, rows[values <= split]),
                    (2 * node + 1, depth + 1, rows[values > split]),
                ]
        return forest

    def anomaly(self, samples: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1, higher for shorter paths, or 0.5 if fitted on fewer than two rows."""
        if not self.usual_path_length:
            return np.full(len(samples), 0.5)
        n_leaves = self.feature.shape[1]
        values = samples.ravel()
        row_offsets = np.arange(len(samples)) * samples.shape[1]
        total_path_length = np.zeros(len(samples))
        for feature, threshold, path_length in zip(
            self.feature, self.threshold, self.path_length
        ):
            node = np.ones(len(samples), np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (
                    values[row_offsets + feature[node]] > threshold[node]
                )
            total_path_length += path_length[node - n_leaves]
        return 2 ** (-total_path_length / len(self.feature) / self.usual_path_length)


@dataclass(frozen=True)
class QualityRules:
    """A fitted isolation forest and the anomaly score threshold above which documents are rejected."""

    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        stats_df: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        trees: int = 200,
        rows_per_tree: int = 64,
        seed: int = 42,
    ) -> QualityRules:
        """Fit on the output of ``materialize_rule_statistics``, using only documents that pass the base rules.

        As in the original algorithm, each tree is built on ``rows_per_tree`` rows sampled from the whole corpus. The
        threshold minimises misclassifications over all documents labelled good (1) or bad (0) in ``labels``, taking
        the median candidate on ties. Null and conflicting labels are ignored. If no document is labelled bad, the
        forest rejects nothing.
        """
        valid_df = stats_df.filter(~_fails_base_rules(stats_df)).select(
            DOC_ID, *STATISTICS
        )
        features = _build_features(
            _sample_statistics(valid_df, trees * rows_per_tree, seed)
        )
        forest = IsolationForest.grow(features, trees, rows_per_tree, seed)
        labelled_df = valid_df.join(
            stage(extract_binary_labels(labels, label_col), "labels"), DOC_ID
        )
        binned_df = labelled_df.select(
            "label", F.ceil(_anomaly_score(forest) * _THRESHOLD_STEPS).alias("step")
        )
        histogram = np.zeros((2, _THRESHOLD_STEPS + 1), np.int64)
        for label, bin_index, n_rows in (
            binned_df.groupBy("label", "step").count().collect()
        ):
            histogram[label, bin_index] = n_rows
        return cls(forest, _find_best_threshold(*histogram))

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add ``base_failed``, ``anomaly`` and ``kept`` columns to the rule statistics, without a shuffle.

        A text fails the base rules if it has fewer than 10 words (including null and empty text) or more than 20% of
        its words are in repeated windows. Other texts are kept unless their anomaly score exceeds the threshold.
        Identical texts get the same result regardless of id, and length alone does not make a text an outlier. Empty
        input returns an empty DataFrame, and existing columns with these names are overwritten.
        """
        scored_df = stats_df.withColumns(
            {
                "base_failed": _fails_base_rules(stats_df),
                "anomaly": _anomaly_score(self.forest),
            }
        )
        return scored_df.withColumn(
            "kept", ~F.col("base_failed") & (F.col("anomaly") <= self.threshold)
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return passing documents with their columns unchanged. Statistics are computed inline, without a shuffle."""

        def passes_rules(texts: pa.Array) -> pa.Array:
            counts = to_matrix(measure_texts(texts).flatten())
            is_inlier = self.forest.anomaly(_build_features(counts)) <= self.threshold
            return pa.array(
                is_inlier & ~_fails_base_rules(dict(zip(STATISTICS, counts.T)))
            )

        return docs.filter(map_texts(passes_rules, "boolean"))


def materialize_rule_statistics(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and the rule statistics for every document so they are computed only once."""
    return stage(
        with_rule_statistics(docs.select(DOC_ID, TEXT)).drop(TEXT), "rule-statistics"
    )


def _fails_base_rules(
    stats: DataFrame | Mapping[str, np.ndarray],
) -> Column | np.ndarray:
    return (stats["n_words"] < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"]
    )


def _anomaly_score(forest: IsolationForest) -> Column:
    return map_matrix(
        lambda counts: forest.anomaly(_build_features(counts)),
        list(STATISTICS),
        "double",
    )


def _build_features(counts: np.ndarray) -> np.ndarray:
    """Convert counts to smoothed ratios, because length alone does not indicate quality."""
    stats = dict(zip(STATISTICS, counts.T))
    n_words = stats["n_words"] + _PRIOR_WORDS
    n_chars = stats["word_chars"] + _PRIOR_WORDS * _PRIOR_WORD_CHARS
    noise_cols = ("n_symbols", "n_letterless_words", "n_capital_words", "n_echo_words")
    noise_ratios = [stats[name] / n_words for name in noise_cols]
    total_noise = np.minimum(noise_ratios, 1).sum(axis=0)
    repetition_ratio = (
        np.maximum(stats["n_repeat_words"], stats["n_echo_words"]) / n_words
    )
    return np.column_stack(
        [
            *noise_ratios,
            total_noise,
            repetition_ratio,
            stats["n_marked_words"] / n_words,
            stats["n_marks"] / n_chars,
        ]
    )


def _sample_statistics(stats_df: DataFrame, n_rows: int, seed: int) -> np.ndarray:
    """Sample the statistics of up to ``n_rows`` documents, prefiltering to keep the sort small.

    Rows are deduplicated so that a text cannot appear normal just by being repeated.
    """
    randomised_df = stats_df.select(
        *STATISTICS, uniform(f"{seed}:forest", *STATISTICS).alias("draw")
    )
    candidates_df = randomised_df.filter(
        F.col("draw") * stats_df.count() < 2 * n_rows
    ).distinct()
    return to_matrix(
        candidates_df.orderBy("draw").limit(n_rows).drop("draw").toArrow().columns
    )


def _find_best_threshold(bad_counts: np.ndarray, good_counts: np.ndarray) -> float:
    if not bad_counts.any():
        return 1.0
    errors = np.cumsum(bad_counts) + good_counts.sum() - np.cumsum(good_counts)
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _THRESHOLD_STEPS)


def _average_path_length(n_rows: int) -> float:
    """Return the expected depth at which random splits isolate one of ``n_rows`` rows."""
    return 2 * sum(1 / size for size in range(2, n_rows + 1))
