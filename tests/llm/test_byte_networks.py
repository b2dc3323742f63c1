"""Test the byte-level network against a reference implementation, and its two operators on held-out accuracy."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tablemend.llm import byte_network, queries
from tablemend.llm.byte_network import N_SYMBOLS, ByteNetwork, Design
from tablemend.llm.language import LanguageIdentifier
from tablemend.llm.learning import extract_binary_labels, sample_labelled_documents
from tablemend.llm.quality_classifier import QualityClassifier
from tablemend.llm.recipe import read_documents, labels
from tests.helpers import collect_by_key, plan_of
from tests.llm.corpora import (
    make_corpus_df,
    collect_in_id_order,
    make_labelled_corpus,
    generate_text,
    write_corpus,
)


@pytest.fixture
def network() -> ByteNetwork:
    rng = np.random.default_rng(0)
    filters = [rng.normal(size=(width, N_SYMBOLS, 2)) for width in (1, 3, 4)]
    layers = [rng.normal(size=shape) for shape in ((6, 5), 5, (5, 3), 3)]
    return ByteNetwork(Design(window=10, widths=(1, 3, 4)), filters, layers)


def _reference_logits(network: ByteNetwork, window: bytes) -> np.ndarray:
    def convolve_at(bank: np.ndarray, start: int) -> np.ndarray:
        return sum(weights[byte] for weights, byte in zip(bank, window[start:]))

    pooled = [
        np.max([convolve_at(bank, i) for i in range(len(window) - len(bank) + 1)], 0)
        for bank in network.filters
    ]
    hidden_weights, hidden_bias, output_weights, output_bias = network.layers
    return (
        np.maximum(np.concatenate(pooled) @ hidden_weights + hidden_bias, 0)
        @ output_weights
        + output_bias
    )


def _is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_overlapping_windows_cover_the_whole_text(network):
    padding = bytes([byte_network.PAD_SYMBOL])
    cases = {
        "": [padding * 10],
        "né": ["né".encode() + padding * 7],
        "abcdefghijklmnopqrst": [b"abcdefghij", b"hijklmnopq", b"klmnopqrst"],
    }
    expected = [
        np.mean([_reference_logits(network, window) for window in windows], axis=0)
        for windows in cases.values()
    ]
    assert network.mean_logits(pa.array(cases, pa.large_string())) == pytest.approx(
        np.array(expected)
    )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    symbols = rng.integers(N_SYMBOLS, size=(10, 4), dtype=np.uint8)
    classes = np.array([0, 2, 1, 2])

    def compute_loss() -> float:
        logits = np.array(
            [_reference_logits(network, bytes(window)) for window in symbols.T]
        )
        return -np.log(byte_network.softmax(logits)[np.arange(4), classes]).mean()

    for params, gradient in zip(
        [*network.filters, *network.layers], network.gradients(symbols, classes)
    ):
        step = 1e-7 * rng.normal(size=params.shape)
        loss_before = compute_loss()
        params += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_encoding_marks_repeated_byte_sequences():
    window = np.frombuffer(b"stop stop it", np.uint8)[None]
    assert (
        bytes(byte_network._encode_windows(window, np.array([12]), 6)[:, 0])
        == b"stop sto\xff\xffit"
    )


def test_training_excerpt_samples_start_middle_and_end_of_long_text(spark):
    excerpt = byte_network.extract_training_excerpt(
        Design(window=2, widths=(1,), stretches=3, stretch_bytes=2)
    )
    docs_df = make_corpus_df(spark, ["abcdefghijkl", "abcdef", None]).withColumn(
        "excerpt", excerpt
    )
    assert collect_in_id_order(docs_df, "excerpt") == [b"abfgkl", b"abcdef", b""]


def test_quality_classifier_is_accurate_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    documents, true_labels = make_labelled_corpus()
    scores_df = queries.quality_scores(spark, corpus_dir)
    actual = collect_by_key(scores_df, "doc_id")
    assert [actual[row["doc_id"]].held_out for row in true_labels] == [
        _is_held_out(row["doc_id"]) for row in true_labels
    ]
    assert all(row.predicted == (row.score >= 0.7) for row in actual.values())
    correct = [
        actual[row["doc_id"]].predicted == row["quality"]
        for row in true_labels
        if _is_held_out(row["doc_id"])
    ]
    assert np.mean(correct) > 0.98
    assert "Exchange" not in plan_of(scores_df)

    flipped = [
        row | {"quality": row["quality"] ^ _is_held_out(row["doc_id"])}
        for row in true_labels
    ]
    rescored = collect_in_id_order(
        queries.quality_scores(spark, write_corpus(tmp_path, documents[::-1], flipped)),
        "score",
    )
    assert rescored == pytest.approx(
        [actual[row["doc_id"]].score for row in true_labels]
    )


def test_identifies_languages_of_held_out_documents(spark, tmp_path):
    documents, true_labels = make_labelled_corpus()
    masked = [
        row | {"lang": "unseen"} if _is_held_out(row["doc_id"]) else row
        for row in documents
    ]
    actual = collect_in_id_order(
        queries.languages(spark, write_corpus(tmp_path, masked, true_labels)),
        "lang_pred",
    )
    assert actual == [row["lang"] for row in documents]


def test_language_prediction_uses_full_text(spark, corpus_dir):
    rng = random.Random(5)
    identifier = LanguageIdentifier.fit(read_documents(spark, corpus_dir), max_rows=90)
    texts = [
        f"{generate_text(rng, 'aa', 2000)} {generate_text(rng, 'cc', 9000)}",
        generate_text(rng, "bb").upper(),
        None,
        "",
        "12 ?! 😀",
    ]
    predictions_df = identifier.identify(make_corpus_df(spark, texts))
    assert collect_in_id_order(predictions_df, "lang_pred") == [
        "cc",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert collect_in_id_order(predictions_df, "score")[2:] == [0, 0, 0]


def test_models_fitted_on_empty_corpus_return_neutral_predictions(
    spark, empty_corpus_dir
):
    empty_df = read_documents(spark, empty_corpus_dir)
    docs_df = make_corpus_df(spark, ["some words", None])
    classifier = QualityClassifier.fit(empty_df, labels(spark, empty_corpus_dir))
    assert collect_in_id_order(classifier.score(docs_df), "score") == [0.5] * 2
    assert (
        collect_in_id_order(
            LanguageIdentifier.fit(empty_df).identify(docs_df), "lang_pred"
        )
        == ["und"] * 2
    )


def test_invalid_and_conflicting_labels_are_ignored(spark):
    rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (3, 0), (None, 1), (4, 7)]
    assert sorted(
        extract_binary_labels(
            spark.createDataFrame(rows, "doc_id long, x int"), "x"
        ).collect()
    ) == [(1, 1), (3, 0)]


def test_training_sample_is_bounded_and_weighted_to_class_counts(spark, corpus_dir):
    sample_df = sample_labelled_documents(
        read_documents(spark, corpus_dir),
        labels(spark, corpus_dir),
        "quality",
        200,
        seed=0,
    )
    assert 150 < sample_df.count() <= 200
    assert dict(sample_df.groupBy("label").sum("weight").collect()) == pytest.approx(
        {0: 86, 1: 514}, rel=0.2
    )
