"""Streaming jobs that score and monitor incoming records, each identified by its ``key``.

Results do not depend on arrival order, batch boundaries or duplicate deliveries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.functions.columns import (
    column,
    nullify_non_finite,
    melt_text,
    select_columns,
    quoted,
    with_column_names,
)
from tablemend.jobs.cleaning import repair_new_rows
from tablemend.jobs.spec import TableSpec
from tablemend.models.classifier import Classifier
from tablemend.operators.drift import chi_square_of_counts
from tablemend.operators.negatives import any_negative
from tablemend.operators.outliers import IqrFences
from tablemend.sources.storage import checkpoint
from tablemend.streaming.feed import StreamJob, deduplicate_stream
from tablemend.streaming.sinks import append_rows, refresh_report, upsert_rows


def score_arrivals(
    stream: DataFrame,
    key: str,
    spec: TableSpec,
    medians: Mapping[str, float | None],
    model: Classifier,
    output: str,
) -> StreamJob:
    """Repair each new record using fitted medians, and write it with its ``predicted`` class and ``probability``."""
    scored_df = model.transform(
        repair_new_rows(
            deduplicate_stream(nullify_non_finite(stream), [key]), spec, medians
        )
    )
    return append_rows(scored_df.drop("scores", "probabilities"), output)


def alert_on_outliers(
    stream: DataFrame, key: str, fences: IqrFences, context: Sequence[str], output: str
) -> StreamJob:
    """Write an alert, with the record's ``context`` columns, for each value outside the fitted IQR fences."""
    outliers = fences.judge_values(stream, [key, *context]).filter("side IS NOT NULL")
    # Deduplicate after filtering so that state is kept only for alerts, a small fraction of the records.
    return append_rows(
        deduplicate_stream(
            with_column_names(outliers, fences.columns, "feature"), [key, "feature"]
        ),
        output,
    )


def upsert_latest_records(
    stream: DataFrame, keys: Sequence[str], sequence_column: str, output: str
) -> StreamJob:
    """Upsert the latest record for each key, ordered by ``sequence_column``. This needs no streaming state."""
    return upsert_rows(nullify_non_finite(stream), output, keys, sequence_column)


def monitor_data_quality(
    stream: DataFrame,
    key: str,
    by: Sequence[str],
    required: Sequence[str],
    non_negative: Sequence[str],
    output: str,
) -> StreamJob:
    """Maintain counts per ``by`` group of records, nulls in each ``required`` column and records with negatives."""
    checks = {f"missing_{name}": column(name).isNull() for name in required}
    checks["n_negative"] = any_negative(non_negative)
    records = deduplicate_stream(
        select_columns(
            nullify_non_finite(stream).withColumns(checks), [key, *by, *checks]
        ),
        [key],
    )
    counts = records.groupBy(*map(quoted, by)).agg(
        F.count("*").alias("n_arrivals"),
        *[F.count_if(column(name)).alias(name) for name in checks],
    )
    return upsert_rows(counts, output, by)


def monitor_monthly_drift(
    stream: DataFrame,
    key: str,
    time_column: str,
    baseline: DataFrame,
    features: Sequence[str],
    output: str,
) -> StreamJob:
    """After each batch, test each month (sample 2) against ``baseline`` for categorical drift using chi-square."""
    test_keys = ["month_start", "column_no"]
    baseline_counts = checkpoint(
        melt_text(baseline, features)
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("n"))
    )
    df = stream.withColumn(
        "month_start", F.trunc(column(time_column).cast("date"), "month")
    )
    records = deduplicate_stream(
        select_columns(
            df.filter("month_start IS NOT NULL"), [key, "month_start", *features]
        ),
        [key],
    )
    monthly_counts = (
        melt_text(records, features, ["month_start"])
        .groupBy(*test_keys, "value")
        .agg(F.count("*").alias("n"))
    )

    def build_drift_report(counts: DataFrame) -> DataFrame:
        months = F.broadcast(counts.select(*test_keys).distinct())
        monthly_baseline = baseline_counts.join(months, "column_no").selectExpr(
            *test_keys, "value", "n AS n1", "0L AS n2"
        )
        combined = monthly_baseline.unionByName(
            counts.selectExpr(*test_keys, "value", "0L AS n1", "n AS n2")
        ).filter("value IS NOT NULL")
        contingency_tables = combined.groupBy(*test_keys, "value").agg(
            F.sum("n1").alias("n1"), F.sum("n2").alias("n2")
        )
        test_results = F.broadcast(
            chi_square_of_counts(contingency_tables, test_keys).drop("dof")
        )
        report = (
            counts.select(*test_keys)
            .distinct()
            .join(test_results, test_keys, "left")
            .fillna(0, ["n1", "n2"])
        )
        return with_column_names(report, features, "feature")

    return refresh_report(monthly_counts, output, build_drift_report)
