"""Check that sketches stay within their error bounds and that the isolation forest detects outliers."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tablemend.operators.isolation import flag_isolation_forest
from tablemend.operators.outliers import approx_quartiles
from tablemend.operators.summary import detect_types
from tablemend.queries import drift, outliers, profile
from tablemend.queries.patients import NUMERIC_COLUMNS, PATIENTS
from tests.helpers import (
    collect_by_key,
    reference_ks_statistic,
    make_single_column_df,
    non_null_values,
    read_stored_rows,
    table,
    collect_column,
)


def _assert_quartiles_close(actual, values) -> None:
    values = np.array(values)
    assert (actual.n, actual.min_value, actual.max_value) == (
        len(values),
        values.min(),
        values.max(),
    )
    for probability, estimate in (
        (0.25, actual.q1),
        (0.5, actual.median),
        (0.75, actual.q3),
    ):
        assert (values < estimate).sum() <= (probability + 0.0005) * len(values) + 1
        assert (values > estimate).sum() <= (1 - probability + 0.0005) * len(values) + 1


def test_approx_quartiles_on_patient_table(spark, awkward_dir):
    visits = read_stored_rows(awkward_dir, "patients")
    actual = collect_by_key(
        outliers.approx_quartiles(spark, awkward_dir), "column_name"
    )
    for name in NUMERIC_COLUMNS:
        _assert_quartiles_close(actual[name], non_null_values(visits, name))


def test_approx_distinct_counts_on_text_columns(spark, awkward_dir):
    actual = profile.approx_detect_types(spark, awkward_dir).collect()
    assert len(actual) == 6
    for row in actual:
        assert row.n_distinct == len(
            set(
                non_null_values(
                    read_stored_rows(awkward_dir, row.table_name), row.column_name
                )
            )
        )


def test_approx_drift_by_month(spark, awkward_dir):
    visits = read_stored_rows(awkward_dir, "patients")
    arrivals_by_month = defaultdict(dict)
    for arrival in read_stored_rows(awkward_dir, "arrivals"):
        if arrival["admitted_at"]:
            arrivals_by_month[arrival["admitted_at"].date().replace(day=1)][
                arrival["arrival_id"]
            ] = arrival
    actual = collect_by_key(
        drift.approx_ks_by_month(spark, awkward_dir), "month_start", "feature"
    )
    assert actual.keys() == {
        (month, name) for month in arrivals_by_month for name in PATIENTS.measures
    }
    for (month, name), row in actual.items():
        baseline_values = non_null_values(visits, name)
        month_values = non_null_values(arrivals_by_month[month].values(), name)
        assert (row.n1, row.n2) == (len(baseline_values), len(month_values))
        assert row.statistic == (
            pytest.approx(
                reference_ks_statistic(baseline_values, month_values), abs=0.003
            )
            if month_values
            else None
        )


def test_isolation_forest_flags_injected_outliers_regardless_of_partitioning(spark):
    rng = random.Random(2)
    injected_outliers = [(9.0, 9.0), (-9.0, 8.0), (10.0, -9.0)]
    inliers = [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(997)]
    df = table(
        spark,
        "x double, `y z` double",
        [*injected_outliers, *inliers, (None, 99.0), (float("inf"), 0.0)],
    )
    flagged = flag_isolation_forest(df)
    flags = collect_column(flagged, "is_outlier")
    scores = collect_column(flagged, "score")
    assert (flags[:3], sum(flags), flags[-2:], scores[-2:]) == (
        [True] * 3,
        10,
        [False] * 2,
        [None] * 2,
    )
    squared_distances = [x * x + y * y for x, y in inliers]
    assert (
        np.corrcoef(np.argsort(np.argsort([scores[3:-2], squared_distances])))[0, 1]
        > 0.9
    )
    assert collect_column(flag_isolation_forest(df.repartition(5)), "score") == scores


@pytest.mark.parametrize(
    ("values", "expected"),
    [([1.0] * 5, [0.5] * 5), ([1.0, None], [0.5, None]), ([None], [None])],
)
def test_constant_or_null_columns_have_no_outliers(spark, values, expected):
    flagged = flag_isolation_forest(make_single_column_df(spark, "double", values))
    assert collect_column(flagged, "score") == pytest.approx(expected)
    assert not any(collect_column(flagged, "is_outlier"))


def test_isolation_forest_on_patient_table(spark, awkward_dir):
    actual = collect_by_key(
        outliers.flag_isolation_forest(spark, awkward_dir), "row_id"
    )
    cutoff = np.quantile([row.score for row in actual.values() if row.is_scored], 0.99)
    score_by_measures = {}
    for visit in read_stored_rows(awkward_dir, "patients"):
        row, measures = actual[visit["row_id"]], tuple(
            visit[name] for name in PATIENTS.measures
        )
        assert row.is_scored == (None not in measures)
        assert row.is_outlier == (row.is_scored and row.score > cutoff)
        assert score_by_measures.setdefault(measures, row.score) == row.score
