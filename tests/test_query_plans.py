"""Tests that queries read only the required data and avoid unnecessary shuffles."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pytest

from tablemend.operators import density, duplicates, summary
from tablemend.operators import outliers as outlier_operators
from tablemend.queries import drift, features, outliers, profile, selection
from tablemend.queries.patients import NUMERIC_COLUMNS, load_patients
from tests.helpers import plan_of


def _query_name(query) -> str | None:
    return getattr(query, "__name__", None)


def _count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "n_scans"),
    [
        (drift.chi_square_two_sample, 2),
        (drift.share_comparison, 2),
        (profile.category_shares, 1),
        (outliers.extreme_values, 1),
    ],
    ids=_query_name,
)
def test_each_table_is_scanned_once(spark, sample_dir, monkeypatch, query, n_scans):
    def checkpoint_spy(df, checkpoint=type(spark.range(0)).checkpoint):
        plans.append(plan_of(df))
        return checkpoint(df)

    plans = []
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint_spy)
    plans.append(plan_of(query(spark, sample_dir)))
    assert (
        len(re.findall(r"^\(\d+\) Scan parquet", "".join(plans), re.MULTILINE))
        == n_scans
    )


def test_profile_session_computes_duplicate_groups_and_moments_once(
    spark, awkward_dir, monkeypatch
):
    spy_targets = dict.fromkeys([summary, density], ["summarise_values"])
    spy_targets[duplicates] = ["duplicate_groups", "duplicate_count"]
    for module, names in spy_targets.items():
        for name in names:
            monkeypatch.setattr(module, name, Mock(wraps=getattr(module, name)))
    profile.profile_session(spark, awkward_dir)
    assert (
        duplicates.duplicate_groups.call_count,
        duplicates.duplicate_count.call_count,
    ) == (1, 0)
    input_dfs = [
        call.args[0]
        for module in (summary, density)
        for call in module.summarise_values.call_args_list
    ]
    # Exclude correlation plans: they need separate moments over complete rows, so they also read the gender column.
    assert (
        sum(
            "patients.parquet" in plan and "gender" not in plan
            for plan in map(plan_of, input_dfs)
        )
        == 1
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, sample_dir):
    assert "partial_min_by" in plan_of(selection.dedup_keep_first(spark, sample_dir))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    assert "EqualTo(medical_condition,Healthy)" in plan_of(
        outliers.outlier_drilldown(spark, sample_dir)
    )
    assert "IsNotNull(glucose)" in plan_of(selection.complete_rows(spark, sample_dir))
    expected_read_schema = (
        "ReadSchema: struct<smoking:bigint,alcohol:bigint,family_history:bigint>"
    )
    assert expected_read_schema in plan_of(profile.binary_counts(spark, sample_dir))


def test_job_count_does_not_grow_with_column_count(spark, sample_dir):
    def count_jobs(columns) -> int:
        context = spark.sparkContext
        job_group = f"fences of {len(columns)}"
        context.setJobGroup(job_group, job_group)
        outlier_operators.IqrFences.fit(load_patients(spark, sample_dir), columns)
        context.setLocalProperty("spark.jobGroup.id", None)
        return len(context.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(NUMERIC_COLUMNS) == count_jobs(["glucose"]) > 0
