"""Tests that the execution strategies return exact results and keep partitions balanced under key skew."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablemend.plans import lookup, ordering
from tablemend.plans.quantiles import column_quantiles, grouped_quantiles
from tablemend.plans.sums import sum_arrays
from tests.helpers import make_single_column_df, plan_of, table, collect_column

PROBABILITIES = [0.0, 0.25, 0.5, 0.99, 1.0]


def _make_edge_case_samples() -> dict[str, list[float]]:
    rng = random.Random(3)
    return {
        "neighbouring doubles": list(
            accumulate(
                range(200), lambda x, _: math.nextafter(x, math.inf), initial=1e6
            )
        ),
        "all magnitudes": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(200)
        ],
        "hot value": [7.0] * 150 + [rng.gauss(7, 0.01) for _ in range(50)],
        "around zero": [0.0, -0.0, 5e-324, -5e-324, 1.0, -1.0],
        "pair": [100.0, 100.001],
        "single": [3.5],
    }


@pytest.mark.usefixtures("either_plan")
def test_column_quantiles_are_exact(spark):
    samples = _make_edge_case_samples() | {"only gaps": []}
    padded = [
        sample + [math.nan, math.inf, None] + [None] * (210 - len(sample))
        for sample in samples.values()
    ]
    df = table(
        spark, ", ".join(f"`{name}` double" for name in samples), list(zip(*padded))
    ).repartition(3)
    actual = column_quantiles(df, list(samples), PROBABILITIES)
    assert actual.pop("only gaps") == [None] * len(PROBABILITIES)
    for name, quantiles in actual.items():
        assert quantiles == pytest.approx(
            np.quantile(samples[name], PROBABILITIES), rel=1e-15, abs=1e-320
        ), name


@pytest.mark.usefixtures("either_plan")
def test_grouped_quantiles_are_exact(spark):
    samples = _make_edge_case_samples() | {None: [1.0, 2.0, 4.0]}
    df = table(
        spark,
        "n string, value double",
        [(name, value) for name, sample in samples.items() for value in sample],
    )
    actual = dict(grouped_quantiles(df.repartition(3), ["n"], PROBABILITIES).collect())
    for name, sample in samples.items():
        assert actual[name] == pytest.approx(
            np.quantile(sample, PROBABILITIES), rel=1e-15, abs=1e-320
        ), name


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(-1e12, 1e12) | st.integers(99, 101).map(float),
        min_size=1,
        max_size=40,
    ),
    st.floats(0, 1),
)
def test_quantiles_match_numpy_for_arbitrary_inputs(spark, values, probability):
    [actual] = column_quantiles(
        make_single_column_df(spark, "double", values), ["x"], [probability]
    )["x"]
    assert actual == pytest.approx(
        np.quantile(values, probability), abs=1e-14 * max(map(abs, values))
    )


@pytest.mark.usefixtures("either_plan")
def test_running_totals_restart_in_each_group(spark):
    rng, long_prefix = random.Random(5), "x" * 500
    groups = [None, "", "hot", "hot", "hot", long_prefix + "a", long_prefix + "b"]
    rows = [(rng.choice(groups), rng.randrange(3)) for _ in range(150)]
    totals_df = ordering.with_running_totals(
        table(spark, "g string, n bigint", rows).repartition(4),
        ["n"],
        ["row_id"],
        ["g"],
    )

    group_totals, expected = Counter(), []
    for group, amount in rows:
        group_totals[group] += amount
        expected.append(group_totals[group])
    assert collect_column(totals_df, "n_through") == expected
    assert collect_column(totals_df, "n_total") == [
        group_totals[group] for group, _ in rows
    ]


def test_buckets_are_balanced_for_skewed_groups_and_clustered_ids(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id % 2 = 0, NULL, id % 7) AS g", "IF(id < 59000, id, id * id * id) AS x"
    )
    buckets = (
        ordering.with_bucket(df, ["g", "x"], 60_000)
        .orderBy("g", "x")
        .toArrow()["_bucket"]
        .to_pylist()
    )
    assert buckets == sorted(buckets)
    assert max(Counter(buckets).values()) < 4_000


def test_checkpoint_sorted_numbers_rows_across_partitions(spark):
    df = spark.range(0, 400_000, 1, 5).selectExpr(
        "xxhash64(id) AS x", "xxhash64(id, 1) AS padding"
    )
    sorted_df = ordering.checkpoint_sorted(df, "place", ["x"])
    assert sorted_df.rdd.getNumPartitions() > 1
    arrow_table = sorted_df.toArrow()
    assert arrow_table["place"].to_pylist() == list(range(400_000))
    assert (np.diff(arrow_table["x"].to_numpy()) > 0).all()


@pytest.mark.usefixtures("either_plan")
def test_lookup_matches_null_keys_and_keeps_unmatched_rows(spark):
    keys = ["hot"] * 30 + [None] * 20 + ["rare", "unknown"]
    lookup_df = table(
        spark,
        "x string, found int",
        [("hot", 1), (None, 2), ("rare", 3), ("unused", 4)],
    ).drop("row_id")
    joined_df = lookup.lookup_join(
        make_single_column_df(spark, "string", keys), lookup_df, ["x"]
    )
    assert collect_column(joined_df, "found") == [1] * 30 + [2] * 20 + [3, None]


def test_large_lookup_salts_skewed_key_instead_of_broadcasting(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1_000)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 5_000)
    skewed_df = spark.range(900_000).selectExpr(
        "xxhash64(id) AS row_id", "IF(id % 3 = 0, 0, id % 1000) AS x"
    )
    joined_df = lookup.lookup_join(
        skewed_df, spark.range(1_000).selectExpr("id AS x", "id AS found"), ["x"]
    )
    assert "SortMergeJoin" in plan_of(joined_df)
    joined_pdf = (
        joined_df.select("*", F.spark_partition_id().alias("task"))
        .toArrow()
        .to_pandas()
    )
    assert (joined_pdf["found"] == joined_pdf["x"]).all()
    assert (
        joined_pdf[joined_pdf["x"] == 0]["task"].value_counts(normalize=True).max()
        < 0.5
    )


@pytest.mark.usefixtures("either_plan")
def test_arrays_are_summed_by_key(spark):
    def compute_partials(batch):
        for value in batch["id"].to_pylist():
            yield value % 2, np.array([1.0, value][: 1 + value % 2])

    sums = sum_arrays(
        spark.range(0, 10, 1, 5), compute_partials, n_partials=5, n_values=3
    )
    assert {key: total.tolist() for key, total in sums.items()} == {0: [5], 1: [5, 25]}
