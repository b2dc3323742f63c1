"""Tests that streams resume after a stop or crash without losing or duplicating rows. All input data is synthetic."""

from __future__ import annotations

import time
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tablemend.operators.outliers import IqrFences
from tablemend.queries import streams, streams_sql
from tablemend.sources.deliveries import Field
from tablemend.streaming import monitors, sinks
from tablemend.streaming.feed import StreamJob, read_parquet_stream
from tablemend.streaming.ingest import ingest_csv
from tests.helpers import assert_same_table, make_single_column_df, run_sql

JANUARY = datetime(2025, 1, 31, 23, 59)
FEBRUARY = datetime(2025, 2, 1)


class _StreamSource:
    def __init__(self, spark, folder: Path) -> None:
        self._spark = spark
        self._folder = folder / "in"
        self.output = str(folder / "out")
        self._folder.mkdir()

    def deliver(self, *rows: tuple) -> None:
        schema = pa.schema(
            {
                "id": pa.int64(),
                "who": pa.string(),
                "x": pa.float64(),
                "at": pa.timestamp("us"),
            }
        )
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            pa.table(list(zip(*rows)), schema=schema),
            self._folder / f"{file_index}.parquet",
        )

    def stream(self):
        return read_parquet_stream(
            self._spark,
            str(self._folder),
            "id bigint, who string, x double, at timestamp_ntz",
            1,
        )


@pytest.fixture
def feed(spark, tmp_path) -> _StreamSource:
    return _StreamSource(spark, tmp_path)


def test_alerts_are_deduplicated_across_restarts(feed):
    def run() -> list:
        job = monitors.alert_on_outliers(
            feed.stream(), "id", IqrFences({"x": (0, 1, 2)}), [], feed.output
        )
        return sorted(job.catch_up().select("id", "side").collect())

    feed.deliver(
        *[(1, "a", 9.0, JANUARY)] * 3,
        (2, "a", 5.0, JANUARY),
        (3, "a", float("inf"), JANUARY),
    )
    assert run() == [(1, "high")]
    feed.deliver((1, "a", 9.0, JANUARY), (4, "a", -9.0, JANUARY))
    assert run() == run() == [(1, "high"), (4, "low")]


def test_upsert_does_not_overwrite_newer_record_with_late_data(feed, monkeypatch):
    def run() -> dict:
        return dict(
            monitors.upsert_latest_records(feed.stream(), ["who"], "id", feed.output)
            .catch_up()["who", "id"]
            .collect()
        )

    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 2)
    assert run() == {}
    feed.deliver((5, "a", 1.0, JANUARY), (2, None, 1.0, JANUARY))
    feed.deliver((7, "b", 1.0, JANUARY))
    assert run() == {"a": 5, None: 2, "b": 7}
    feed.deliver((1, "a", 1.0, FEBRUARY), (9, None, 1.0, JANUARY))
    assert run() == {"a": 5, None: 9, "b": 7}


def test_batch_retry_after_post_write_crash_is_idempotent(feed, monkeypatch):
    def run() -> list:
        job = monitors.monitor_data_quality(
            feed.stream(), "id", ["who"], ["x"], ["x"], feed.output
        )
        return sorted(job.catch_up().collect())

    def upsert_and_crash(*args, upsert=sinks._UpsertTable.upsert):
        upsert(*args)
        raise RuntimeError("made-up crash")

    feed.deliver(
        (1, "a", None, JANUARY),
        (2, "a", -1.0, JANUARY),
        (3, "b", -float("inf"), JANUARY),
    )
    with monkeypatch.context() as patch:
        patch.setattr(sinks._UpsertTable, "upsert", upsert_and_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            run()
    feed.deliver((2, "a", -1.0, JANUARY), (4, "a", 1.0, JANUARY))
    assert run() == [("a", 3, 1, 1), ("b", 1, 1, 0)]


def test_late_records_update_drift_for_earlier_month(spark, feed):
    reference_df = make_single_column_df(
        spark, "string", ["a", "b"] * 50
    ).withColumnRenamed("x", "who")

    def run() -> list:
        job = monitors.monitor_monthly_drift(
            feed.stream(), "id", "at", reference_df, ["who"], feed.output
        )
        return sorted(job.catch_up().select("month_start", "n2", "verdict").collect())

    feed.deliver(
        (0, "a", 1.0, JANUARY),
        (1, "b", 1.0, JANUARY),
        (2, None, 1.0, FEBRUARY),
        (3, "a", 1.0, None),
    )
    assert run() == [(date(2025, 1, 1), 2, "same"), (date(2025, 2, 1), 0, None)]
    feed.deliver(
        (0, "a", 1.0, JANUARY),
        *[(record_id, "a", 1.0, JANUARY) for record_id in range(10, 50)],
    )
    assert run() == [(date(2025, 1, 1), 42, "different"), (date(2025, 2, 1), 0, None)]


def test_ingest_csv_processes_only_new_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    fields = (Field("Id", "id", "bigint"), Field("Label", "label", "string"))

    def run() -> set:
        ingested_df = ingest_csv(
            spark, str(input_dir), fields, "label", f"{tmp_path}/out", files_per_batch=1
        ).catch_up()
        assert ingested_df.count() == ingested_df.distinct().count()
        return set(ingested_df.select("route", "raw_text", "label").collect())

    input_dir.mkdir()
    (input_dir / "a.csv").write_text("Id,Label\n1,yes\n2,NULL\n")
    assert run() == {("labelled", None, "yes"), ("unlabelled", None, None)}
    (input_dir / "b.csv").write_text("Id,Label\n3\n")
    (input_dir / "c.txt").write_text("Id,Label\n4,no\n")
    assert run() == {
        ("labelled", None, "yes"),
        ("unlabelled", None, None),
        ("quarantine", "3", None),
    }


def test_replay_to_same_output_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = sorted(
        streams.stream_ingest_csv(spark, awkward_dir, str(tmp_path)).collect()
    )
    assert (
        sorted(streams.stream_ingest_csv(spark, awkward_dir, str(tmp_path)).collect())
        == first_run_rows
    )


def test_scoring_resumes_after_stop(spark, awkward_dir, tmp_path, monkeypatch):
    def stop_after_one_batch(job: StreamJob) -> None:
        query = job.writer.trigger(processingTime="1000 hours").start()
        while query.isActive and not query.lastProgress:
            time.sleep(0.1)
        query.stop()
        raise InterruptedError(query.lastProgress["numInputRows"])

    with monkeypatch.context() as patch:
        patch.setattr(StreamJob, "catch_up", stop_after_one_batch)
        with pytest.raises(InterruptedError) as exc_info:
            streams.stream_score_arrivals(spark, awkward_dir, str(tmp_path))
    assert (
        0
        < exc_info.value.args[0]
        < pq.read_metadata(f"{awkward_dir}/arrivals.parquet").num_rows
    )
    resumed_df = streams.stream_score_arrivals(spark, awkward_dir, str(tmp_path))
    assert_same_table(
        resumed_df.toArrow(), run_sql(streams_sql.STREAM_SCORE_ARRIVALS, awkward_dir)
    )
