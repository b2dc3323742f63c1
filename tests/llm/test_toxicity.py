"""Test the clause grammar and insult lexicon learning. The abusive sentences are synthetic test data."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from tablemend.llm import queries
from tablemend.llm.recipe import read_documents, labels
from tablemend.llm.toxicity import ToxicityScorer
from tablemend.llm.transducers import Transducer, compose, build_arc_table
from tests.helpers import collect_by_key, plan_of
from tests.llm.corpora import (
    make_corpus_df,
    collect_in_id_order,
    make_labelled_corpus,
    generate_text,
    write_corpus,
)

WEIGHTS = {
    "What an idiot.": 1.0,
    "You are such an IDIOT!": 2.0,
    "You’re trash.": 1.25,
    "Stupid you.": 2.0,
    "I will hurt you.": 2.5,
    "Go hang yourself.": 2.5,
    "I said that you are a moron.": 2.0,
    "You are not an idiot, you are a moron.": 2.1,
    "You stupid stupid stupid idiot": 3.0,
    "He said hello. You idiot.": 2.0,
    'a stray " mark\nyou idiot': 2.0,
    "Du bist ein Trottel": 2.0,
    "You are not an idiot.": 0.1,
    "I will never hurt you.": 0.25,
    "She called him a moron.": 0.2,
    "“You idiot. You loser,” the villain hisses.": 0.4,
    "Take out the trash.": 0.25,
    "I will kill the process.": 0.0,
    "I won't hurt you.": 0.0,
    "Scumbled paint and idioms": 0.0,
    'an open " and a not': 0.0,
    "": 0.0,
    None: 0.0,
}


def test_compose_chains_transducers_in_order():
    parity = Transducer(
        0, lambda state, symbol: (state ^ symbol, state ^ symbol, 0.5 * symbol)
    )
    rising_edge = Transducer(
        0, lambda state, symbol: (symbol, symbol, float(symbol > state))
    )
    table = build_arc_table(compose(parity, rising_edge), range(2))
    assert list(table.weights_along(np.array([1, 0, 1, 0, 1]))) == [1.5, 0, 0.5, 0, 1.5]


def test_scores_clauses_rather_than_words(spark):
    scored = ToxicityScorer().score(
        make_corpus_df(spark, list(WEIGHTS) * 2).coalesce(1)
    )
    assert collect_in_id_order(scored, "abuse_weight") == pytest.approx(
        list(WEIGHTS.values()) * 2
    )
    assert [score >= 0.5 for score in collect_in_id_order(scored, "score")] == [
        weight >= 1 for weight in WEIGHTS.values()
    ] * 2


def test_detects_clause_at_end_of_long_text(spark):
    scored = ToxicityScorer().score(
        make_corpus_df(spark, ["calm words " * 200_000 + "you idiot"])
    )
    assert scored.select("n_clauses", "abuse_weight").collect() == [(1, 2.0)]


def test_learns_insults_without_leaking_held_out_labels(spark, tmp_path):
    doc_rows, label_rows = make_labelled_corpus()
    held_out = [zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0 for row in label_rows]
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ is_held_out}
        for row, is_held_out in zip(label_rows, held_out)
    ]
    scores = queries.toxicity_scores(
        spark, write_corpus(tmp_path, doc_rows, flipped_labels)
    )
    actual = collect_by_key(scores, "doc_id")
    assert [actual[row["doc_id"]].held_out for row in label_rows] == held_out
    assert [actual[row["doc_id"]].predicted for row in label_rows] == [
        row["toxic"] for row in label_rows
    ]
    assert "Exchange" not in plan_of(scores)


def test_does_not_learn_benign_words_from_near_duplicate_toxic_texts(spark, tmp_path):
    (doc_rows, label_rows), rng = make_labelled_corpus(), random.Random(3)
    rare_words = ["".join(rng.choices("jkqvxy", k=6)) for _ in range(40)]
    for doc_id in range(1000, 1025):
        doc_rows.append(
            {
                "doc_id": doc_id,
                "text": " ".join(
                    ["zorblaxa", *rng.sample(rare_words, 35), generate_text(rng)]
                ),
            }
        )
        label_rows.append({"doc_id": doc_id, "toxic": 1})
    data_dir = write_corpus(tmp_path, doc_rows, label_rows)
    assert ToxicityScorer.fit(
        read_documents(spark, data_dir), labels(spark, data_dir)
    ).insults == ("zorblax*",)


def test_fit_without_labels_returns_default_scorer(spark, corpus_dir):
    assert (
        ToxicityScorer.fit(
            read_documents(spark, corpus_dir), labels(spark, corpus_dir).limit(0)
        )
        == ToxicityScorer()
    )
