"""Test scaling (including on unseen data), one-hot encoding and TF-IDF."""

from __future__ import annotations

import json
import math
import re
from collections import Counter

import pytest
from tablemend.operators.scaling import Scaler, scale
from tablemend.operators.tfidf import Vocabulary
from tablemend.queries import features
from tablemend.queries.patients import BINARY_COLUMNS
from tests.helpers import (
    collect_by_key,
    make_single_column_df,
    read_stored_rows,
    collect_column,
)


@pytest.mark.parametrize(
    ("method", "expected"),
    [("standard", [-1, 1, None, 3]), ("minmax", [0, 1, None, 2])],
)
def test_scaling_does_not_clip_new_values(spark, method, expected):
    scaler = Scaler.fit(
        make_single_column_df(spark, "int", [1, 3, None]), {"x": method}
    )
    assert (
        collect_column(
            scaler.transform(
                make_single_column_df(spark, "double", [1, 3, math.nan, 5])
            )
        )
        == expected
    )
    assert (
        collect_column(
            scale(
                make_single_column_df(spark, "double", [0.1] * 7).repartition(3),
                method=method,
            )
        )
        == [0] * 7
    )


def test_one_hot_encoding_on_patient_table(spark, awkward_dir):
    visits = read_stored_rows(awkward_dir, "patients")
    actual = collect_by_key(features.onehot_columns(spark, awkward_dir), "row_id")
    assert len(actual) == len(visits)
    for visit in visits:
        active_columns = {
            name
            for name, value in actual[visit["row_id"]].asDict().items()
            if value == 1.0
        }
        assert active_columns == {
            f"{name}_{'MISSING' if visit[name] is None else visit[name]}"
            for name in BINARY_COLUMNS
        }


def test_tfidf_columns(spark):
    df = make_single_column_df(spark, "string", ["aa aa bb", "AA cc", "x"])
    wide_df = Vocabulary.fit(df, "x").wide_columns(df, "x")
    assert wide_df.columns == ["row_id", "x", "x_tfidf_aa", "x_tfidf_bb", "x_tfidf_cc"]
    weights = [weight for row in sorted(wide_df.collect()) for weight in row[2:]]
    assert weights == pytest.approx(
        [0.835592, 0.549351, 0, 0.605349, 0, 0.795961, 0, 0, 0], abs=1e-6
    )


def test_tfidf_on_visit_notes(spark, awkward_dir):
    term_counts_by_row = {
        visit["row_id"]: Counter(
            re.findall(r"\w\w+", (visit["random_notes"] or "").lower())
        )
        for visit in read_stored_rows(awkward_dir, "patients")
    }
    doc_freq = Counter(
        term for term_counts in term_counts_by_row.values() for term in term_counts
    )
    actual = collect_by_key(features.tfidf_column(spark, awkward_dir), "row_id")
    assert actual.keys() == term_counts_by_row.keys()
    for row_id, term_counts in term_counts_by_row.items():
        raw_weights = {
            term: n
            * (math.log((1 + len(term_counts_by_row)) / (1 + doc_freq[term])) + 1)
            for term, n in term_counts.items()
        }
        expected = {
            term: weight / math.hypot(*raw_weights.values())
            for term, weight in raw_weights.items()
        }
        assert json.loads(actual[row_id].random_notes_tfidf) == pytest.approx(expected)
