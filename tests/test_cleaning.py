"""Test handling of missing values, negatives, duplicates and outliers on small inputs, plus end-to-end cleaning."""

from __future__ import annotations

import math
import statistics
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from tablemend.operators import duplicates, imputation, outliers, rows
from tablemend.operators.negatives import repair_negatives
from tablemend.queries import features, repair
from tablemend.queries.patients import PATIENTS
from tablemend.queries.patients_sql import CLEANED_WITHOUT_RANDOM_FILL
from tablemend.sources.files import read_table
from tests.helpers import (
    assert_same_table,
    reference_ks_statistic,
    make_single_column_df,
    non_null_values,
    run_sql,
    table,
    collect_column,
)

SPECIAL_CHAR_COLUMN = "Blood `Pressure`.mm"


@pytest.mark.parametrize(
    ("strategy", "expected"),
    [
        ("mean", [4, 1, 4, 4, 2, 10, 3, 4]),
        ("median", [2.5, 1, 2.5, 2.5, 2, 10, 3, 2.5]),
        ("mode", [1, 1, 1, 1, 2, 10, 3, 1]),
        ("forward", [None, 1, 1, 1, 2, 10, 3, 3]),
        ("backward", [1, 1, 2, 2, 2, 10, 3, None]),
    ],
)
def test_imputes_missing_values_by_strategy(spark, strategy, expected):
    df = make_single_column_df(
        spark, "double", [None, 1, math.nan, -math.inf, 2, 10, 3, None]
    ).withColumnRenamed("x", SPECIAL_CHAR_COLUMN)
    imputed = imputation.handle_missing_values(df.repartition(3), strategy)
    assert collect_column(imputed, SPECIAL_CHAR_COLUMN) == expected
    assert (
        collect_column(
            imputation.handle_missing_values(imputed, strategy), SPECIAL_CHAR_COLUMN
        )
        == expected
    )


@pytest.mark.parametrize("strategy", imputation.FILL_STRATEGIES)
def test_all_missing_column_is_not_imputed(spark, strategy):
    assert collect_column(
        imputation.handle_missing_values(
            make_single_column_df(spark, "double", [None, math.nan]), strategy
        )
    ) == [None, None]


@pytest.mark.parametrize("strategy", ["mode", "random"])
def test_imputation_preserves_exact_values_across_data_types(spark, strategy):
    values = (
        datetime(2024, 3, 10, 2, 30, 0, 7),
        Decimal("1.10"),
        2**63 - 1,
        False,
        '"\\\n',
        0.1 + 0.2,
    )
    schema = "a timestamp_ntz, b decimal(9, 2), c bigint, d boolean, e string, f double"
    imputed = imputation.handle_missing_values(
        table(spark, schema, [values, (None,) * 6]), strategy
    )
    assert [tuple(row[1:]) for row in imputed.collect()] == [values, values]


def test_random_imputation_matches_observed_distribution_regardless_of_plan(
    spark, request
):
    observed = [1.0] * 600 + [2.0] * 200 + [float(number) for number in range(3, 203)]
    df = make_single_column_df(spark, "double", observed + [None] * 2_000)
    imputed = collect_column(imputation.impute_random(df))
    assert imputed[:1_000] == observed
    assert reference_ks_statistic(imputed[1_000:], observed) < 2 / math.sqrt(2_000)
    assert collect_column(imputation.impute_random(df, seed=1)) != imputed

    request.getfixturevalue("large_table_plans")
    assert collect_column(imputation.impute_random(df.repartition(5))) == imputed


def test_random_imputation_uses_observed_values_on_patient_table(spark, awkward_dir):
    result = repair.impute_random(spark, awkward_dir).toArrow().to_pylist()
    for name in PATIENTS.fills:
        observed = set(non_null_values(result, name))
        assert all(
            row[f"{name}_filled"] in (observed if row[name] is None else [row[name]])
            for row in result
        )


@pytest.mark.parametrize(
    ("strategy", "expected"),
    [("abs", [2, None, 0, 3]), ("zero", [0, None, 0, 3]), ("drop_rows", [None, 0, 3])],
)
def test_repairs_negative_values(spark, strategy, expected):
    assert (
        collect_column(
            repair_negatives(
                make_single_column_df(spark, "int", [-2, None, 0, 3]), strategy
            )
        )
        == expected
    )


def test_detects_and_drops_duplicate_rows(spark):
    df = make_single_column_df(spark, "double", [1.0, None, 1.0, math.nan, 2.0])
    assert collect_column(duplicates.drop_duplicates(df), "row_id") == [0, 1, 4]
    assert collect_column(duplicates.drop_duplicates(df, keep="last"), "row_id") == [
        2,
        3,
        4,
    ]
    assert collect_column(duplicates.get_duplicate_rows(df), "is_surplus") == [
        False,
        False,
        True,
        True,
    ]
    assert duplicates.duplicate_count(df).first().n_surplus == 2


def test_outlier_flags_stay_aligned_with_rows_after_filtering(spark):
    df = make_single_column_df(spark, "double", [1, 2, 3, 4, 100, None])
    assert outliers.IqrFences.fit(df).bounds("x") == (-1, 7)
    flagged = outliers.flag_zscore(
        outliers.flag_iqr(df, suffix="_fence"), "x", threshold=0.52
    )
    assert collect_column(outliers.remove_outliers(flagged, "x_fence")) == [
        1,
        2,
        3,
        4,
        None,
    ]
    filtered = outliers.remove_outliers(
        outliers.remove_outliers(flagged, "x_fence"), "x_outlier"
    )
    assert collect_column(filtered) == [2, 3, 4, None]


def test_iterative_trimming_detects_masked_outliers(spark):
    df = make_single_column_df(spark, "double", [1e15, 500.0, None, *[1.0, 2.0] * 15])
    assert collect_column(outliers.trim_until_stable(df, "x"), "removed_in_round") == [
        1,
        2,
        *[None] * 31,
    ]


def test_cleans_patient_table_end_to_end(spark, awkward_dir, tmp_path):
    cleaned = (
        repair.clean_patients(spark, awkward_dir, str(tmp_path))
        .toArrow()
        .sort_by("row_id")
    )
    expected = run_sql(f"FROM {CLEANED_WITHOUT_RANDOM_FILL}", awkward_dir).sort_by(
        "row_id"
    )
    assert_same_table(cleaned.drop_columns("gender"), expected.drop_columns("gender"))
    observed = set(expected["gender"].drop_null().to_pylist())
    for actual, original in zip(
        cleaned["gender"].to_pylist(), expected["gender"].to_pylist()
    ):
        assert actual in (observed if original is None else [original])
    assert_same_table(
        read_table(spark, f"{tmp_path}/cleaned.parquet").toArrow(), cleaned
    )
