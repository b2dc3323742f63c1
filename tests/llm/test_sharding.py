"""Check that sharding produces exact shard sizes, preserves all rows and shuffles uniformly."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tablemend.llm import sharding
from tablemend.llm.sharding import draw_matrix, shuffle_into_shards, write_shards
from tests.helpers import plan_of


@pytest.mark.parametrize(("n_rows", "n_shards"), [(1003, 7), (1003, 1), (5, 40)])
def test_assigns_unique_slots_in_balanced_shards(spark, n_rows, n_shards):
    skewed_df = spark.range(0, n_rows - 3, 1, 1).union(
        spark.range(n_rows - 3, n_rows, 1, 5)
    )
    rows = shuffle_into_shards(skewed_df, n_shards).collect()
    assert sorted(row.id for row in rows) == list(range(n_rows))
    assert sorted(row.slot * n_shards + row.shard for row in rows) == list(
        range(n_rows)
    )


def test_allocation_matrix_has_exact_margins_for_large_row_counts():
    partition_sizes = {0: 30 * 10**9, 4: 1, 9: 7 * 10**9 + 2}
    matrix = np.array(
        [allocation for _, allocation in draw_matrix(partition_sizes, 4, seed=0)]
    )
    assert list(matrix.sum(axis=1)) == list(partition_sizes.values())
    assert list(matrix.sum(axis=0) - 9_250_000_000) == [1, 1, 1, 0]


def test_allocation_matrix_follows_hypergeometric_distribution():
    draws = Counter(
        tuple(dict(draw_matrix({0: 2, 1: 3, 2: 4}, 3, seed))[1].tolist())
        for seed in range(4000)
    )
    expected = {
        allocation: math.prod(math.comb(3, n) for n in allocation) / math.comb(9, 3)
        for allocation in draws
    }
    assert sum(expected.values()) == pytest.approx(1)
    assert {
        allocation: count / 4000 for allocation, count in draws.items()
    } == pytest.approx(expected, abs=0.02)


def test_shuffle_is_uniform_and_deterministic_per_seed(spark, tmp_path):
    spark.range(0, 20_000, 1, 4).write.parquet(f"{tmp_path}/rows")
    input_df = spark.read.parquet(f"{tmp_path}/rows")
    shuffles = (
        shuffle_into_shards(input_df, 5, seed, from_files=True) for seed in (1, 1, 2)
    )
    baseline, same_seed, different_seed = (
        shuffled.toArrow().sort_by("id") for shuffled in shuffles
    )
    assert baseline == same_seed != different_seed
    ids, shards, slots = (column.to_numpy() for column in baseline.columns)
    cell_counts = np.bincount(ids // 2500 * 20 + shards * 4 + slots // 1000)
    assert ((cell_counts - 125) ** 2 / 125).sum() < 200
    assert np.mean(shards[1:] == shards[:-1]) == pytest.approx(0.2, abs=0.02)


def test_plan_has_one_exchange_and_no_python_udfs(spark):
    plan = plan_of(shuffle_into_shards(spark.range(50), 3))
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert not re.search("Python|Arrow", plan)


def test_fails_when_partitions_change_between_reads(spark, monkeypatch):
    monkeypatch.setattr(
        sharding,
        "draw_matrix",
        lambda _, n_shards, seed: draw_matrix({0: 4, 1: 6}, n_shards, seed),
    )
    with pytest.raises(Exception, match="changed between two reads"):
        shuffle_into_shards(spark.range(0, 10, 1, 2), 2, from_files=True).collect()


@pytest.mark.usefixtures("either_plan")
def test_written_shards_are_sorted_by_slot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "MATRIX_CELLS_PER_FILE", 4)
    write_shards(
        shuffle_into_shards(spark.range(0, 200, 1, 4).selectExpr("'same' AS text"), 2),
        str(tmp_path),
    )
    for shard in range(2):
        files = sorted(tmp_path.glob(f"*/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))
