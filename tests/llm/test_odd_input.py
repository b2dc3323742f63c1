"""Test every query, operator and stage with nulls, edge-case texts, duplicates, empty tables and column name conflicts."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from tablemend.functions.columns import column
from tablemend.llm import queries
from tablemend.llm.byte_network import Design
from tablemend.llm.exact_dedup import drop_exact_duplicates
from tablemend.llm.language import LanguageIdentifier
from tablemend.llm.mixing import Mixture
from tablemend.llm.pii import find_pii
from tablemend.llm.quality_classifier import QualityClassifier
from tablemend.llm.quality_rules import QualityRules, materialize_rule_statistics
from tablemend.llm.recipe import read_documents, labels
from tablemend.llm.rule_statistics import with_rule_statistics
from tablemend.llm.sharding import shuffle_into_shards
from tablemend.llm.simhash import drop_near_duplicates
from tablemend.llm.tokenization import decode_pieces, encode_pieces
from tablemend.llm.topics import with_tokens_and_topic
from tablemend.llm.toxicity import ToxicityScorer
from tests.helpers import run_concurrently, read_stored_rows

PER_DOCUMENT_QUERIES = [
    queries.quality_scores,
    queries.near_copies,
    queries.languages,
    queries.rule_verdicts,
    queries.piece_ids,
    queries.shard_slots,
    queries.exact_copies,
    queries.toxicity_scores,
    queries.personal_data,
]
SAMPLING_QUERIES = [queries.mixed_sample, corpus_pipeline.run]

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """score Label weight rank kept keep_id group_size row_id node name hash content document others chunk ids
    spans shard SLOT place draw order receiver rate copy tokens n_tokens topic value_0 lang_pred n_words anomaly _salt
    _key_0 _hot_key _result_0 _rate_0 _tokens_0 _position_0 a.b""".split()
OVERWRITTEN_COLUMNS = {
    "quality": {"score"},
    "language": {"score", "lang_pred"},
    "rules": {"kept", "n_words", "anomaly"},
    "toxicity": {"score"},
    "personal data": {"spans"},
    "pieces": {"ids"},
    "shards": {"shard", "SLOT"},
    "mixture": {"rate", "copy", "n_tokens", "topic"},
    "exact copies": set(),
    "near copies": set(),
    **{
        name: {"ids", "n_tokens"} if name == "sentencepiece" else set()
        for name, _ in corpus_pipeline.STAGES
    },
}


@pytest.fixture(scope="module")
def results(spark, odd_corpus_dir, empty_corpus_dir) -> dict:
    runs = [
        (query, data_dir)
        for query in SAMPLING_QUERIES + PER_DOCUMENT_QUERIES
        for data_dir in (odd_corpus_dir, empty_corpus_dir)
    ]
    return run_concurrently(lambda run: run[0](spark, run[1]).toArrow(), runs)


@pytest.mark.parametrize(
    "query", PER_DOCUMENT_QUERIES + SAMPLING_QUERIES, ids=lambda query: query.__name__
)
def test_queries_handle_edge_case_rows_and_empty_tables(
    results, odd_corpus_dir, empty_corpus_dir, query
):
    actual = results[query, odd_corpus_dir].result()
    empty_result = results[query, empty_corpus_dir].result()
    input_id_counts = Counter(
        row["doc_id"] for row in read_stored_rows(odd_corpus_dir, "documents")
    )
    assert (
        empty_result.num_rows,
        empty_result.schema.names,
        empty_result.schema.types,
    ) == (0, actual.schema.names, actual.schema.types)
    if query in SAMPLING_QUERIES:
        assert Counter() < Counter(actual["doc_id"].to_pylist()) < input_id_counts
        return
    assert Counter(actual["doc_id"].to_pylist()) == input_id_counts
    columns_with_nulls = {
        name for name in actual.column_names if actual[name].null_count
    }
    assert columns_with_nulls <= {"doc_id", "keep_id", "component_id", "grown_shard"}
    assert all(
        0 <= row.get("score", 0) <= 1 and row.get("round_trip", True)
        for row in actual.to_pylist()
    )


def test_sharding_preserves_edge_case_texts(results, odd_corpus_dir):
    contents = [
        (row["doc_id"], (row["text"] or "").encode())
        for row in read_stored_rows(odd_corpus_dir, "documents")
    ]
    actual = results[queries.shard_slots, odd_corpus_dir].result().to_pylist()
    assert Counter(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in actual
    ) == Counter(
        (doc_id, len(content) + 16, zlib.crc32(content)) for doc_id, content in contents
    )
    assert sorted(row["slot"] * 40 + row["shard"] for row in actual) == list(
        range(len(contents))
    )


@pytest.fixture(scope="module")
def with_clashing_columns(spark, odd_corpus_dir, vocabulary) -> dict:
    docs = read_documents(spark, odd_corpus_dir).withColumns(
        {name: F.lit(["mine"]) for name in CONFLICTING_COLUMNS}
    )
    labels_df = labels(spark, odd_corpus_dir).withColumns(
        {"text": F.lit(0), "label": F.lit(9)}
    )
    small_config = Design(window=16, widths=(2,), steps=5)
    annotated = with_tokens_and_topic(docs)
    operators: dict[str, Callable[[], DataFrame]] = {
        "quality": lambda: QualityClassifier.fit(
            docs, labels_df, design=small_config
        ).score(docs),
        "language": lambda: LanguageIdentifier.fit(docs, design=small_config).identify(
            docs
        ),
        "rules": lambda: QualityRules.fit(
            materialize_rule_statistics(docs), labels_df
        ).judge(with_rule_statistics(docs)),
        "toxicity": lambda: ToxicityScorer.fit(docs, labels_df).score(docs),
        "personal data": lambda: find_pii(docs),
        "pieces": lambda: decode_pieces(encode_pieces(docs, vocabulary), vocabulary),
        "shards": lambda: shuffle_into_shards(docs, 3),
        "mixture": lambda: Mixture.rake(annotated, {"source": 0.5}, 0.5).sample(
            annotated
        ),
        "exact copies": lambda: drop_exact_duplicates(docs),
        "near copies": lambda: drop_near_duplicates(docs),
        **{
            name: lambda stage=stage: stage(spark, docs, odd_corpus_dir)
            for name, stage in corpus_pipeline.STAGES
        },
    }
    return run_concurrently(
        lambda name: operators[name]()
        .select(*map(column, CONFLICTING_COLUMNS))
        .collect(),
        operators,
    )


@pytest.mark.parametrize("operator", OVERWRITTEN_COLUMNS)
def test_operators_overwrite_only_their_output_columns(with_clashing_columns, operator):
    rows = with_clashing_columns[operator].result()
    assert rows
    assert {
        name
        for row in rows
        for name, value in zip(CONFLICTING_COLUMNS, row)
        if value != ["mine"]
    } == OVERWRITTEN_COLUMNS[operator]
