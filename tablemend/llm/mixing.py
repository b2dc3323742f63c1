"""Corpus mixing to target proportions using iterative proportional fitting, or raking (Deming and Stephan 1940).

Targets are specified per dimension, such as source, language and topic. Raking computes one sampling rate per *cell*
(a combination of dimension values) so that all target marginals are met together. Only built-in Spark functions are
used: documents are aggregated by cell before any shuffle, and the cells stay in a DataFrame, so this scales to millions
of sources.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.functions.columns import column, require_columns, create_local_df
from tablemend.llm.learning import uniform
from tablemend.llm.texts import DOC_ID, pack_documents, unpack_documents, text_or_empty
from tablemend.plans.lookup import (
    TableSize,
    join_null_safe,
    lookup_join,
    estimate_table_size,
)
from tablemend.sources.storage import checkpoint, stage

CELLS_PER_TASK = 500_000

# Stop early when an iteration leaves more than this fraction of the previous error, as happens with infeasible targets.
_STALL_RATIO = 0.99

# Either a weight per value, or an exponent on the observed proportions: 1 preserves them, 0 makes them uniform.
Target = Mapping[str | None, float] | float


@dataclass(frozen=True)
class Mixture:
    """Materialized per-cell sampling rates. ``error`` is the largest marginal error relative to the token budget."""

    dimensions: tuple[str, ...]
    cells: DataFrame
    size: TableSize
    error: float

    @classmethod
    def rake(
        cls,
        docs: DataFrame,
        targets: Mapping[str, Target],
        fraction: float,
        token_count_col: str = "n_tokens",
        max_rate: float = 1.0,
        tolerance: float = 1e-4,
        max_iterations: int = 100,
    ) -> Mixture:
        """Fit sampling rates that yield ``fraction`` of all tokens with the per-column proportions in ``targets``.

        Null is treated as a regular value. Values without a weight are not sampled, and weights are normalised to sum
        to one over the values that have tokens. Null and negative token counts are treated as 0. Rates are capped at
        ``max_rate``; a cap above 1 allows oversampling. Other cells compensate for capped ones, and any remaining
        shortfall is reported in ``error``.
        """
        if not targets or fraction <= 0 or max_rate <= 0:
            raise ValueError(
                "Raking needs a target, and a positive fraction and largest rate"
            )
        dimensions = tuple(require_columns(docs, targets))
        keys = _keys(dimensions)
        token_sum = F.sum(
            F.greatest(column(token_count_col).try_cast("long"), F.lit(0))
        ).alias("tokens")
        cells = checkpoint(docs.groupBy(*_values(dimensions)).agg(token_sum))
        size = estimate_table_size(cells)
        n_partitions = math.ceil(max(size.n_rows, 1) / CELLS_PER_TASK)
        cells = checkpoint(cells.coalesce(n_partitions))

        target_dfs = [
            _compute_target_tokens(cells, key, target, fraction)
            for key, target in zip(keys, targets.values())
        ]
        for key, target_df in zip(keys, target_dfs):
            cells = lookup_join(cells, target_df, [key], size=size)
        cells = checkpoint(cells.withColumn("weight", F.lit(float(fraction))))

        rate = F.least("weight", F.lit(float(max_rate)))
        error = math.inf
        for _ in range(max_iterations):
            cells = cells.withColumn("error", F.lit(0.0))
            for key in keys:
                cells = _fit_marginal(cells, key, rate, size)
            # A checkpoint would retain the optimizer's size estimate, whose digit count multiplies with each iteration's joins.
            cells = stage(cells, "cells").coalesce(n_partitions)
            previous_error = error
            error = (
                cells.agg(
                    F.try_divide(F.max("error"), F.sum("tokens") * fraction)
                ).first()[0]
                or 0.0
            )
            if error <= tolerance or error > _STALL_RATIO * previous_error:
                break
        return cls(dimensions, cells.withColumn("rate", rate), size, error)

    def sample(
        self, docs: DataFrame, key: Column | None = None, seed: int = 42
    ) -> DataFrame:
        """Sample each document at its cell's rate, adding ``rate`` and a zero-based ``copy`` index.

        A rate above 1 produces that many copies on average. Sampling hashes ``key`` (``document_sampling_key()`` by
        default), so the random draw is the same across runs and for rows with equal keys. Documents in cells not seen
        during raking are dropped, so a mixture fitted on an empty DataFrame returns no rows. Existing ``rate`` and
        ``copy`` columns are overwritten.
        """
        join_keys = _keys(self.dimensions)
        draw = uniform(
            f"{seed}:mixing", document_sampling_key() if key is None else key
        )
        packed_df = pack_documents(docs, draw.alias("draw"), *_values(self.dimensions))
        n_copies = F.ceil(F.col("rate") - F.col("draw")).cast("int")
        sampled_df = lookup_join(
            packed_df,
            self.cells.select(*join_keys, "rate"),
            join_keys,
            "inner",
            self.size,
        ).filter(n_copies > 0)
        return unpack_documents(
            sampled_df,
            rate=F.col("rate"),
            copy=F.explode(F.sequence(F.lit(0), n_copies - 1)),
        )

    def margins(self) -> DataFrame:
        """Return the ``available``, target (``wanted``) and ``expected`` sample tokens per ``dimension`` and ``value``."""
        dimension_structs = [
            F.struct(
                F.lit(name).alias("dimension"),
                F.col(key).alias("value"),
                F.col(f"wanted_{key}").alias("wanted"),
            )
            for name, key in zip(self.dimensions, _keys(self.dimensions))
        ]
        unpivoted_df = self.cells.select(
            F.inline(F.array(*dimension_structs)), "tokens", "rate"
        )
        agg_exprs = [
            "sum(tokens) AS available",
            "max(wanted) AS wanted",
            "sum(tokens * rate) AS expected",
        ]
        return unpivoted_df.groupBy("dimension", "value").agg(*map(F.expr, agg_exprs))


def document_sampling_key() -> Column:
    """Hash a document's id and text into a sampling key. The text distinguishes duplicate and null ids."""
    return F.xxhash64(DOC_ID, text_or_empty())


def _keys(dimensions: Sequence[str]) -> list[str]:
    return [f"value_{index}" for index in range(len(dimensions))]


def _values(dimensions: Sequence[str]) -> list[Column]:
    return [
        column(name).cast("string").alias(key)
        for name, key in zip(dimensions, _keys(dimensions))
    ]


def _compute_target_tokens(
    cells: DataFrame, key: str, target: Target, fraction: float
) -> DataFrame:
    marginal_df = cells.groupBy(key).agg(F.sum("tokens").alias("tokens"))
    if isinstance(target, Mapping):
        if any(not 0 <= weight < math.inf for weight in target.values()):
            raise ValueError("Target weights must be finite and not negative")
        rows = [
            {key: value, "share": float(weight)} for value, weight in target.items()
        ]
        weights_df = create_local_df(
            cells.sparkSession, rows, f"{key} string, share double"
        )
        marginal_df = join_null_safe(
            marginal_df, F.broadcast(weights_df), [key], "left"
        )
    else:
        marginal_df = marginal_df.withColumn(
            "share", F.pow("tokens", F.lit(float(target)))
        )
    marginal_df = marginal_df.withColumn(
        "share", F.expr("IF(tokens > 0, coalesce(share, 0), 0)")
    )
    n_tokens, total_share = marginal_df.agg(F.sum("tokens"), F.sum("share")).first()
    scale = fraction * n_tokens / total_share if total_share else 0.0
    return marginal_df.select(key, (F.col("share") * scale).alias(f"wanted_{key}"))


def _fit_marginal(
    cells: DataFrame, key: str, rate: Column, size: TableSize
) -> DataFrame:
    """Rescale cell weights by the ratio of target to expected tokens for each value of one dimension."""
    marginal_df = cells.groupBy(key).agg(
        F.sum(F.col("tokens") * rate).alias("expected")
    )
    target = F.col(f"wanted_{key}")
    expected = F.col("expected")
    updates = {
        "weight": F.col("weight")
        * F.coalesce(F.try_divide(target, expected), F.lit(0.0)),
        "error": F.greatest("error", F.abs(target - expected)),
    }
    return (
        lookup_join(cells, marginal_df, [key], size=size)
        .withColumns(updates)
        .drop("expected")
    )
