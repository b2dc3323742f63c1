"""Check raking against a reference iterative proportional fit, and samples against their target proportions."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemend.llm import queries
from tablemend.llm.mixing import Mixture
from tablemend.llm.topics import with_tokens_and_topic
from tests.helpers import collect_by_key, plan_of
from tests.llm.corpora import make_corpus_df, collect_in_id_order

TARGETS = {
    "source": {"0": 2, "1": 1, "2": 1},
    "lang": {"0": 0.5, "1": 0.5},
    "topic": {"0": 0.6, "1": 0.4},
}


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents with correlated source, language and topic columns."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "least(id % 5, 2) AS source",
        "int(id % 7 < 2 + id % 5) AS lang",
        "int(id % 11 < 2 + id % 7) AS topic",
        "10 + id % 13 AS n_tokens",
    )


def _token_shares(df, column_name: str) -> dict:
    token_counts = dict(
        df.groupBy(F.col(column_name).cast("string")).sum("n_tokens").collect()
    )
    return {
        value: count / sum(token_counts.values())
        for value, count in token_counts.items()
    }


def test_rates_match_reference_raking_and_sample_matches_target_margins(docs):
    mixture = Mixture.rake(docs, TARGETS, fraction=0.15)
    tokens, rates = np.zeros((2, 3, 2, 2))
    for cell in mixture.cells.collect():
        index = int(cell.value_0), int(cell.value_1), int(cell.value_2)
        tokens[index], rates[index] = cell.tokens, cell.rate
    fitted = tokens.copy()
    for axis, weights in list(enumerate(TARGETS.values())) * 100:
        view = np.moveaxis(fitted, axis, -1)
        target = np.array(list(weights.values()))
        view *= 0.15 * tokens.sum() * target / target.sum() / view.sum(axis=(0, 1))
    assert tokens * rates == pytest.approx(fitted, rel=2e-3)
    assert mixture.error <= 1e-4

    sample = mixture.sample(docs)
    for name, weights in TARGETS.items():
        target = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert _token_shares(sample, name) == pytest.approx(target, abs=0.02)
    assert sorted(sample.collect()) == sorted(
        mixture.sample(docs.repartition(3)).collect()
    )


def test_margins_are_met_when_a_cell_rate_is_capped(docs):
    mixture = Mixture.rake(
        docs, {"source": 0.0, "topic": {"0": 1, "1": 2}}, fraction=0.48
    )
    assert mixture.cells.agg(F.max("rate")).first()[0] == 1
    assert all(
        row.expected == pytest.approx(row.wanted, rel=1e-3)
        for row in mixture.margins().collect()
    )


def test_infeasible_target_reports_error_unless_oversampling_is_allowed(docs):
    targets = {"source": {"0": 1, "1": 1, "absent": 5}}
    assert Mixture.rake(docs, targets, fraction=1.0).error == pytest.approx(
        0.3, abs=0.01
    )
    oversampled = Mixture.rake(docs, targets, fraction=1.0, max_rate=4).sample(docs)
    assert _token_shares(oversampled, "source") == pytest.approx(
        {"0": 0.5, "1": 0.5}, abs=0.01
    )
    assert dict(oversampled.groupBy("copy").count().collect()) == pytest.approx(
        {0: 12_000, 1: 12_000, 2: 6000}, rel=0.03
    )


@pytest.mark.usefixtures("either_plan")
def test_treats_null_as_a_category_and_invalid_token_counts_as_zero(spark):
    rows = [
        (None, None, None, 30),
        (None, "x", "a", 10),
        (2, "y", "a", None),
        (2, "y", "a", -4),
        (3, "", "b", 0),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, n_tokens int"
    )
    mixture = Mixture.rake(docs, {"source": {None: 3, "a": 1, "b": 9}}, fraction=1.0)
    margins = collect_by_key(mixture.margins(), "value")
    assert {value: row.expected for value, row in margins.items()} == {
        None: 30,
        "a": 10,
        "b": 0,
    }
    assert {row[:4] for row in mixture.sample(docs).collect()} == set(rows[:4])


def test_adds_token_counts_and_topics(spark):
    texts = [
        "The COURT ruled on the software license.",
        "doctor, market",
        "naïve x2 — ok",
        None,
    ]
    annotated = with_tokens_and_topic(make_corpus_df(spark, texts))
    assert collect_in_id_order(annotated, "topic") == [
        "law",
        "business",
        "general",
        "general",
    ]
    assert collect_in_id_order(annotated, "n_tokens") == [7, 2, 3, 0]


def test_downsamples_large_source_without_python_udfs_or_shuffle(spark, corpus_dir):
    sample = queries.mixed_sample(spark, corpus_dir)
    rates = dict(sample.groupBy("source").avg("rate").collect())
    assert rates.pop("large") < 0.6 * min(rates.values())
    assert not re.search(r"Python|Arrow|\) Exchange", plan_of(sample))
