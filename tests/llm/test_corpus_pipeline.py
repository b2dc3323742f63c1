"""Test that each pipeline stage removes only the expected documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tablemend.llm.recipe import read_documents
from tablemend.llm.tokenization import decode_pieces
from tests.llm.corpora import make_labelled_corpus, generate_text, write_corpus


def test_stages_remove_low_quality_and_duplicate_documents(spark, vocabulary, tmp_path):
    documents, true_labels = make_labelled_corpus(300)
    long_text = generate_text(random.Random(9), n_words=8000)
    injected = {
        1000: documents[1]["text"],
        1001: documents[1]["text"],
        1002: long_text,
        1003: long_text + " The end.",
    }
    documents += [
        {"doc_id": doc_id, "text": text, "lang": "aa", "source": "large"}
        for doc_id, text in injected.items()
    ]
    data_dir = write_corpus(tmp_path, documents, true_labels)

    docs_df, removed, remaining = (
        read_documents(spark, data_dir),
        {},
        {row["doc_id"] for row in documents},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.schema == read_documents(spark, data_dir).schema
        removed[name] = remaining - {
            row.doc_id for row in docs_df.select("doc_id").collect()
        }
        remaining -= removed[name]
    assert removed["quality_rules"] == {
        row["doc_id"] for row in true_labels if not row["quality"]
    }
    assert (removed["exact_dedup"], removed["simhash_near_dedup"]) == (
        {1, 1000},
        {1003},
    )
    assert len(remaining) / len(remaining | removed["mix_sources"]) == pytest.approx(
        0.55, abs=0.15
    )

    decoded_df = decode_pieces(corpus_pipeline.run(spark, data_dir), vocabulary).select(
        "doc_id", "text"
    )
    assert sorted(decoded_df.collect()) == [
        (row["doc_id"], row["text"]) for row in documents if row["doc_id"] in remaining
    ]
