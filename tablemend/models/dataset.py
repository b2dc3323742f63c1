"""Encoded training data shared by all fits in an experiment."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import cached_property
from threading import RLock
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.functions.batches import to_binary_rows, to_matrix
from tablemend.functions.columns import (
    ROW_ID,
    column,
    nested_literal,
    melt_numeric,
    resolve_columns,
)
from tablemend.models.encoder import FeatureEncoder, count_labels, rounded
from tablemend.operators.rows import split_by_null
from tablemend.operators.scaling import Scaler
from tablemend.plans.concurrency import run_concurrently
from tablemend.plans.quantiles import column_quantiles
from tablemend.session import get_core_count
from tablemend.sources.storage import checkpoint

Params = Mapping[str, Any]

# Training takes hundreds of passes, so each task needs enough rows to outweigh its startup overhead.
MIN_TASK_ROWS = 12_000
MAX_TASK_ROWS = 1_000_000
# Maximum number of bins per feature. Trees split at the bin edges.
BINS = 32


class FitSpec(NamedTuple):
    """The hyperparameters and optional held-out fold of one model to train."""

    params: Params
    held_out: int | None = None


class TrainingSet:
    """Encoded ``rows`` with ``key`` (a hash of ``row_id``), ``label`` (class index), ``fold`` and the encoder outputs.

    The rows are checkpointed, so losing an executor causes a re-read instead of a recomputation, and stay cached until
    ``release``. Fits do not depend on partitioning, since all randomness comes from hashing ``key``; the rows are
    repartitioned only to increase parallelism.
    """

    def __init__(
        self,
        df: DataFrame,
        target: str,
        features: Sequence[str],
        seed: int = 42,
        fold: str | None = None,
    ) -> None:
        if not features:
            raise ValueError("Training needs at least one feature")
        self.spark, self.seed = df.sparkSession, seed
        _, labelled = split_by_null(
            df.withColumn("_fold", (column(fold) if fold else F.lit(None)).cast("int")),
            target,
        )
        numeric_cols = resolve_columns(df, features, "numeric")
        # The two aggregations read different columns, so together they amount to a single table scan.
        counts, scaler = run_concurrently(
            self.spark,
            lambda: count_labels(
                labelled,
                [
                    target,
                    "_fold",
                    *(name for name in features if name not in numeric_cols),
                ],
            ),
            lambda: Scaler.fit(labelled, dict.fromkeys(numeric_cols, "standard")),
        )
        self.class_sizes = counts.pop(target)
        self.fold_sizes = {
            int(fold_id): size for fold_id, size in counts.pop("_fold").items()
        }
        self.classes = list(self.class_sizes)
        self.label_type = dict(df.dtypes)[target]
        self.n_rows = sum(self.class_sizes.values())
        if not self.n_rows:
            raise ValueError(f"No training row has a value in {target!r}")
        self.encoder = FeatureEncoder.standardising(features, scaler, counts)

        label = (
            F.array_position(
                nested_literal(self.classes, "array<string>"),
                column(target).cast("string"),
            )
            - 1
        )
        rows = self.encoder.transform(labelled).select(
            F.xxhash64(ROW_ID).alias("key"),
            label.cast("int").alias("label"),
            F.expr("_fold AS fold"),
            *self.inputs,
        )
        parallelism = min(get_core_count(self.spark), self.n_rows // MIN_TASK_ROWS)
        self.n_partitions = max(2, parallelism, math.ceil(self.n_rows / MAX_TASK_ROWS))
        can_coalesce = rows.rdd.getNumPartitions() >= self.n_partitions
        rows = (
            rows.coalesce(self.n_partitions)
            if can_coalesce
            else rows.repartition(self.n_partitions, "key")
        )
        self.rows = checkpoint(rows).persist()
        self._edges: list[np.ndarray] | None = None
        self._binned: DataFrame | None = None
        self._lock = RLock()

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()

    def release(self) -> None:
        """Unpersist the cached DataFrames."""
        if self._binned is not None:
            self._binned.unpersist()
        self.rows.unpersist()

    @property
    def inputs(self) -> list[str]:
        return self.encoder.outputs

    @property
    def folds(self) -> list[int]:
        return sorted(self.fold_sizes)

    def size_without(self, held_out: int | None) -> int:
        """Return the number of training rows, excluding the held-out fold."""
        return self.n_rows - self.fold_sizes.get(held_out, 0)

    @cached_property
    def variance(self) -> float:
        """The population variance over all values of the encoded feature matrix."""
        return rounded(
            melt_numeric(self.rows, self.inputs).agg(F.var_pop("value")).first()[0]
        )

    def bin_edges(self) -> list[np.ndarray]:
        """Return the upper edges of up to ``BINS`` quantile bins per input, excluding the last bin's edge.

        The minimum is also an edge, so that a rare minimum value does not share a bin with a frequent adjacent value.
        """
        with self._lock:
            if self._edges is None:
                quantiles = column_quantiles(
                    self.rows,
                    self.inputs,
                    [step / (BINS - 1) for step in range(BINS - 1)],
                )
                self._edges = [np.unique(edges) for edges in quantiles.values()]
            return self._edges

    def binned_rows(self) -> DataFrame:
        """Return ``key``, ``label``, ``fold`` and ``bins`` (one byte per input), cached for use by all tree models."""
        edges = self.bin_edges()

        def to_bins(*columns: pa.Array) -> pa.Array:
            bins = [
                np.searchsorted(col_edges, values)
                for col_edges, values in zip(edges, to_matrix(columns).T)
            ]
            return to_binary_rows(np.column_stack(bins).astype(np.uint8))

        with self._lock:
            if self._binned is None:
                bins = F.arrow_udf(to_bins, "binary")(*self.inputs)
                self._binned = self.rows.select(
                    "key", "label", "fold", bins.alias("bins")
                ).persist()
            return self._binned

    def labelled_vectors(
        self, held_out: int | None, against_rest: int | None = None
    ) -> DataFrame:
        """Return MLlib ``features`` and ``label``, excluding the held-out fold, optionally with one-vs-rest labels."""
        rows = (
            self.rows if held_out is None else self.rows.filter(f"fold != {held_out}")
        )
        label_sql, n_labels = (
            ("label", len(self.classes))
            if against_rest is None
            else (f"label = {against_rest}", 2)
        )
        # Give MLlib the number of classes explicitly, since some may have no rows in this subset.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": max(n_labels, 2)}}
        features = array_to_vector(F.expr(f"array({', '.join(self.inputs)})"))
        return rows.select(
            features.alias(
                "features", metadata={"ml_attr": {"num_attrs": len(self.inputs)}}
            ),
            F.expr(f"double({label_sql})").alias("label", metadata=metadata),
        )
