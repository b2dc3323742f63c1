"""Tests for column expressions, with expected values computed by hand or taken from statistical tables."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablemend.functions.arrays import search_sorted_right
from tablemend.functions.bands import Bands
from tablemend.functions.columns import (
    nullify_non_finite,
    melt_numeric,
    resolve_columns,
)
from tablemend.functions.parsing import parse_columns
from tablemend.functions.text import terms
from tablemend.operators.derived import add_calendar_features, add_weight_class
from tests.helpers import make_single_column_df, table, collect_column


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        ("double", [3, 3, 2.5, -40, None, None, None, None, None]),
        ("bigint", [3, 3, None, -40, *[None] * 5]),
    ],
)
def test_parses_only_decimal_numbers(spark, data_type, expected):
    raw_values = ["3", " 3.0 ", "2.5", "-4e1", "1d", "inf", "1e999", "12,5", None]
    assert (
        collect_column(
            parse_columns(
                make_single_column_df(spark, "string", raw_values), {"x": data_type}
            )
        )
        == expected
    )


def test_custom_format_timestamp_is_not_shifted_by_daylight_saving(spark):
    df = make_single_column_df(
        spark, "string", ["10/03/2024 02:30", "31/02/2024 10:00", "junk"]
    )
    parsed_df = add_calendar_features(df, "x", layout="dd/MM/yyyy HH:mm")
    assert collect_column(parsed_df) == [datetime(2024, 3, 10, 2, 30), None, None]
    assert collect_column(parsed_df, "x_weekday") == [6, None, None]
    assert collect_column(parsed_df, "x_hour") == [2, None, None]


def test_terms_extracts_lowercase_unicode_tokens(spark):
    df = make_single_column_df(spark, "string", ["Été a x_1 über 42", None]).withColumn(
        "x", terms(F.col("x"))
    )
    assert collect_column(df) == [["été", "x_1", "über", "42"], []]


def test_boundary_value_falls_in_upper_band(spark):
    banded_df = add_weight_class(
        make_single_column_df(
            spark, "double", [18.49, 18.5, 25, 30, 35, 40, math.inf, None]
        ),
        "x",
    )
    assert collect_column(banded_df, "weight_class_rank") == [
        0,
        1,
        2,
        3,
        4,
        5,
        None,
        None,
    ]
    with pytest.raises(ValueError, match="rise"):
        Bands((2, 1), ("low", "middle", "high"))


def test_binary_search(spark):
    index_col = search_sorted_right(F.lit([1, 3, 3, 8, 9]), 5, F.col("x"))
    assert collect_column(
        make_single_column_df(spark, "int", [0, 1, 3, 7, 9, 10]).withColumn(
            "x", index_col
        )
    ) == [0, 1, 3, 3, 5, 5]


def test_columns_are_resolved_by_exact_name(spark):
    df = table(spark, "`a.b` float, `c d` string, value int", [(math.nan, "x", 1)])
    assert resolve_columns(df, kind="numeric") == ["a.b", "value"]
    assert collect_column(nullify_non_finite(df), "a.b") == [None]
    with pytest.raises(ValueError, match="no column 'C D'"):
        resolve_columns(df, "C D")
    with pytest.raises(ValueError, match="clash"):
        melt_numeric(df, ["a.b"], keep=["value"])
