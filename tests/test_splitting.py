"""Tests that test sets and folds have exactly the expected sizes and class proportions."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from tablemend.queries import training
from tablemend.sources.files import read_table
from tests.helpers import non_null_values, read_stored_rows


def test_stratified_split_preserves_class_proportions(spark, awkward_dir, tmp_path):
    class_sizes = Counter(
        non_null_values(read_stored_rows(awkward_dir, "patients"), "medical_condition")
    )
    split_rows = training.stratified_split(spark, awkward_dir, str(tmp_path)).collect()
    n_test = math.ceil(class_sizes.total() / 5)
    test_counts = Counter(
        row.medical_condition for row in split_rows if row.split == "test"
    )
    assert (len(split_rows), test_counts.total()) == (class_sizes.total(), n_test)
    assert all(
        abs(test_counts[label] - n_test * size / class_sizes.total()) < 1
        for label, size in class_sizes.items()
    )
    assert all(
        row.class_size == class_sizes[row.medical_condition] for row in split_rows
    )
    published_df = read_table(spark, f"{tmp_path}/test.parquet")
    assert published_df.count() == n_test
    assert "class_size" not in published_df.columns
