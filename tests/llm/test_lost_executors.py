"""Test that operators that shuffle return the same rows when recomputed after executor loss."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import SparkSession

from tablemend.llm import queries


def _simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle outputs and cached blocks, as Spark does when their executor is lost."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_executor_loss_reruns_shuffle_map_tasks(spark):
    uuid_rdd = (
        spark.sparkContext.range(2, numSlices=2)
        .map(lambda _: uuid.uuid4())
        .repartition(1)
    )
    before = set(uuid_rdd.collect())
    assert set(uuid_rdd.collect()) == before
    _simulate_executor_loss(spark)
    assert before.isdisjoint(uuid_rdd.collect())


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize(
    "query",
    [queries.shard_slots, queries.piece_ids, queries.exact_copies, queries.near_copies],
)
def test_results_are_unchanged_after_executor_loss(spark, odd_corpus_dir, query):
    result_df = query(spark, odd_corpus_dir)
    before = sorted(map(repr, result_df.collect()))
    _simulate_executor_loss(spark)
    assert sorted(map(repr, result_df.collect())) == before
