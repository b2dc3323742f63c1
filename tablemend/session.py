"""Spark session setup for the CLI, and helpers for sizing parallelism."""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Loopback TCP adds about 40 ms to every Python task, which dominates a training pass on a small table. Unix domain
# sockets are enabled only in local mode, because a cluster's temp paths may exceed the socket path length limit.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(sys.platform == "linux").lower()
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    local_conf = LOCAL_SETTINGS if (master or "").partition("[")[0] == "local" else {}
    builder = SparkSession.builder.appName("tablemend").config(
        map={**SETTINGS, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for an explicit shuffle: the session setting, but at least one per core."""
    return max(
        get_core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
