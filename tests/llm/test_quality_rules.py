"""Check rule statistics against reference counts, and isolation forest predictions against ground-truth labels."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from tablemend.llm import quality_rules, queries, rule_statistics
from tablemend.llm.quality_rules import (
    IsolationForest,
    QualityRules,
    materialize_rule_statistics,
)
from tablemend.llm.recipe import read_documents, labels
from tests.helpers import plan_of, read_stored_rows
from tests.llm.corpora import make_labelled_corpus, split_on_whitespace, write_corpus

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _expected_counts(text: str | None) -> tuple[int, ...]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _actual_counts(texts: list[str]) -> list[tuple]:
    rows = rule_statistics.measure_texts(pa.array(texts, pa.large_string())).to_pylist()
    return [tuple(row[name] for name in COUNT_COLUMNS) for row in rows]


@given(
    st.lists(
        st.lists(st.sampled_from([*"a é\n\r\x1c#", "a a a ", "b "]), max_size=40).map(
            "".join
        ),
        min_size=1,
    )
)
@settings(max_examples=300, deadline=None, database=None)
def test_statistics_do_not_leak_between_adjacent_texts(texts):
    assert _actual_counts(texts) == list(map(_expected_counts, texts))


def test_repeated_ngram_detection_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(rule_statistics, "_HASH_MULTIPLIER", np.uint64(0))
    texts = ["a b c d e f g a b c d e", "a b c d e x"]
    assert _actual_counts(texts) == list(map(_expected_counts, texts))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir"])
def test_computes_statistics_and_applies_base_rules_to_every_document(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    expected = Counter()
    for document in read_stored_rows(data_dir, "documents"):
        counts = _expected_counts(document["text"])
        expected[
            (document["doc_id"], *counts, counts[0] < 10 or 5 * counts[4] > counts[0])
        ] += 1
    actual = queries.rule_verdicts(spark, data_dir).collect()
    assert Counter(row[:7] for row in actual) == expected
    assert not any(row.kept for row in actual if row.base_failed)
    filtered = corpus_pipeline.apply_quality_rules(
        spark, read_documents(spark, data_dir), data_dir
    ).select("doc_id")
    assert Counter(filtered.collect()) == Counter(row[:1] for row in actual if row.kept)


def test_isolation_forest_rejects_low_quality_documents_with_held_out_labels(
    spark, corpus_dir
):
    docs = read_documents(spark, corpus_dir)
    filtered = QualityRules.fit(
        materialize_rule_statistics(docs),
        labels(spark, corpus_dir).filter("doc_id < 250"),
    ).filter(docs)
    high_quality_ids = {
        row["doc_id"] for row in make_labelled_corpus()[1] if row["quality"]
    }
    assert len({row.doc_id for row in filtered.collect()} ^ high_quality_ids) <= 3
    assert filtered.schema == docs.schema
    assert "Exchange" not in plan_of(filtered)


def test_heavily_duplicated_low_quality_document_is_still_rejected(spark, tmp_path):
    doc_rows, label_rows = make_labelled_corpus()
    data_dir = write_corpus(
        tmp_path,
        doc_rows + [doc_rows[0] | {"doc_id": doc_id} for doc_id in range(1000, 3000)],
        label_rows,
    )
    retained_ids = {
        row.doc_id
        for row in queries.rule_verdicts(spark, data_dir).filter("kept").collect()
    }
    assert retained_ids == {row["doc_id"] for row in label_rows if row["quality"]}


def test_isolation_forest_rejects_nothing_without_low_quality_labels(spark, corpus_dir):
    docs = read_documents(spark, corpus_dir)
    rules = QualityRules.fit(
        materialize_rule_statistics(docs),
        labels(spark, corpus_dir).filter("quality = 1"),
    )
    assert rules.filter(docs).count() == docs.count()


def test_outliers_have_highest_anomaly_scores():
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(500, 3)), [[9, 0, 9], [0, -9, 0]]]
    )
    scores = IsolationForest.grow(points, trees=100, rows_per_tree=256, seed=0).anomaly(
        points
    )
    assert scores[-2:].min() > np.quantile(scores, 0.98)
    assert np.median(scores) < 0.5
    assert IsolationForest.grow(np.ones((9, 2)), 5, 256, 0).anomaly(
        np.ones((1, 2))
    ) == pytest.approx([0.5])


def test_threshold_is_midpoint_of_optimal_range():
    low_quality_hist = np.bincount([300, 700, 700, 800], minlength=1001)
    high_quality_hist = np.bincount([400, 400, 500], minlength=1001)
    assert (
        quality_rules._find_best_threshold(low_quality_hist, high_quality_hist) == 0.6
    )
