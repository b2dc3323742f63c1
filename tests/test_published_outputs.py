"""Tests that the side outputs published by queries are readable and contain the expected data."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from tablemend.operators.tfidf import Vocabulary
from tablemend.queries import features, outliers, profile, repair, selection
from tablemend.queries.patients import PATIENTS, load_patients
from tablemend.sources.files import read_table
from tests.helpers import collect_by_key, non_null_values, read_stored_rows


@pytest.fixture(scope="module")
def visits(sample_dir) -> list[dict]:
    return sorted(
        read_stored_rows(sample_dir, "patients"), key=lambda visit: visit["row_id"]
    )


def _is_complete(visit: dict) -> bool:
    return all(visit[name] is not None for name in PATIENTS.columns)


def test_publishes_iqr_fences(spark, sample_dir, visits, tmp_path):
    outliers.flag_iqr(spark, sample_dir, str(tmp_path))
    fences = collect_by_key(read_table(spark, f"{tmp_path}/fences.csv"), "column_name")
    assert set(fences) == set(PATIENTS.watched)
    for name, row in fences.items():
        q1, q3 = np.quantile(non_null_values(visits, name), [0.25, 0.75])
        margin = 1.5 * (q3 - q1)
        assert (row.lower_fence, row.upper_fence) == pytest.approx(
            (q1 - margin, q3 + margin)
        )


def test_publishes_complete_rows(spark, sample_dir, visits, tmp_path):
    selection.incomplete_rows(spark, sample_dir, str(tmp_path))
    published = (
        read_table(spark, f"{tmp_path}/complete_rows.parquet")
        .toArrow()
        .sort_by("row_id")
        .to_pylist()
    )
    assert published == list(filter(_is_complete, visits))


def test_publishes_table_without_columns_containing_nulls(
    spark, sample_dir, visits, tmp_path
):
    repair.drop_null_columns(spark, sample_dir, str(tmp_path))
    expected_columns = [
        name
        for name in visits[0]
        if name not in PATIENTS.columns
        or len(non_null_values(visits, name)) == len(visits)
    ]
    published = (
        read_table(spark, f"{tmp_path}/without_gaps.parquet")
        .toArrow()
        .sort_by("row_id")
        .to_pylist()
    )
    assert published == [
        {name: visit[name] for name in expected_columns} for visit in visits
    ]


def test_publishes_note_counts(spark, sample_dir, visits, tmp_path):
    profile.noise_profile(spark, sample_dir, str(tmp_path))
    published = (
        read_table(spark, f"{tmp_path}/note_counts.parquet")
        .select("value", "n_rows")
        .collect()
    )
    assert dict(published) == Counter(
        non_null_values(
            (visit for visit in visits if not _is_complete(visit)), "random_notes"
        )
    )


def test_publishes_tfidf_vocabulary(spark, sample_dir, tmp_path):
    weights = features.tfidf_notes(spark, sample_dir, str(tmp_path)).collect()
    published = (
        Vocabulary.load(spark, f"{tmp_path}/vocabulary")
        .entries.select("term", "doc_count")
        .collect()
    )
    assert dict(published) == Counter(row.term for row in weights)
