"""Check that token IDs match the SentencePiece library and decode back to the original text."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tablemend.llm import lattice, queries, recipe, tokenization
from tablemend.llm.pieces import Vocabulary
from tablemend.llm.tokenization import decode_pieces, encode_pieces, load_vocabulary
from tests.helpers import collect_by_key, read_stored_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    collect_in_id_order,
    generate_text,
)

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE)

REPEATED_CHAR_RUNS = ["  ", " " * 17, "-" * 21, "a" * 19]
FRAGMENTS = [
    *" \n\r.-=*aé漢😀\U0010fffd▁",
    *REPEATED_CHAR_RUNS,
    "the",
    "ing",
    "international",
    "<s>",
    "07",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=60).map("".join)
BYTE_FALLBACK_REPLACEMENTS = str.maketrans("\n漢\U0010fffd", "n字x")


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(MODEL_PATH))


@pytest.fixture(scope="module")
def unigram() -> Vocabulary:
    """Return a vocabulary with the same pieces and scores, but with the model type patched to unigram."""
    return Vocabulary.from_model(
        MODEL_PATH.read_bytes().replace(
            b"\x18\x02\x20\x80\xfa\x01", b"\x18\x01\x20\x80\xfa\x01"
        )
    )


def _tokenize_in_chunks(
    vocabulary: Vocabulary, text: str, chunk_chars: int
) -> list[int]:
    [chunk_rows] = tokenization._split_into_chunks(
        vocabulary, chunk_chars, pa.array([text], pa.large_string())
    ).to_pylist()
    chunks = [lattice.Chunk(**fields) for fields in chunk_rows]
    states = lattice.find_boundary_states(
        lattice.compute_transfer_matrices(vocabulary, chunks)
    )
    segments = [
        chunk.text[
            chunk.start
            + lattice.get_overhang(entry_state) : chunk.end
            + lattice.get_overhang(exit_state)
        ]
        for chunk, (entry_state, exit_state) in zip(chunks, states, strict=True)
    ]
    return lattice.find_best_paths(vocabulary, segments).flatten().to_pylist()


@given(text=TEXTS, chunk_chars=st.integers(16, 50))
@settings(max_examples=200, deadline=None, database=None)
def test_chunked_bpe_matches_sentencepiece_for_any_chunk_boundaries(
    vocabulary, library, text, chunk_chars
):
    assert _tokenize_in_chunks(vocabulary, text, chunk_chars) == library.encode(text)


@given(
    text=TEXTS.map(lambda text: text.translate(BYTE_FALLBACK_REPLACEMENTS)),
    chunk_chars=st.integers(16, 50),
)
@settings(max_examples=100, deadline=None, database=None)
def test_chunked_unigram_finds_highest_scoring_path(
    unigram, library, text, chunk_chars
):
    normalized = library.normalize(text)
    best_scores = [0.0]
    for end in range(1, len(normalized) + 1):
        pieces = {
            start: library.piece_to_id(normalized[start:end])
            for start in range(max(end - 16, 0), end)
        }
        best_scores.append(
            max(
                best_scores[start] + library.get_score(piece)
                for start, piece in pieces.items()
                if piece > 258
            )
        )
    ids = _tokenize_in_chunks(unigram, text, chunk_chars)
    assert "".join(library.id_to_piece(ids)) == normalized
    assert sum(map(library.get_score, ids)) == best_scores[-1]


@pytest.mark.parametrize(
    "sizes",
    [{}, {"giant_bytes": 20, "chunk_chars": 16}],
    ids=["usual chunks", "tiny chunks"],
)
def test_edge_case_and_oversized_texts_match_sentencepiece_and_round_trip(
    spark, vocabulary, library, sizes
):
    texts = [
        *EDGE_CASE_TEXTS[: -2 if sizes else None],
        generate_text(random.Random(0), "bb", 400),
    ] * 2
    encoded = encode_pieces(make_corpus_df(spark, texts), vocabulary, **sizes)
    actual = decode_pieces(encoded, vocabulary).toArrow().sort_by("doc_id")
    assert actual["ids"].to_pylist() == [library.encode(text or "") for text in texts]
    assert actual["text"].to_pylist() == [text or "" for text in texts]


def test_oversized_documents_with_duplicate_ids_are_encoded_separately(
    spark, vocabulary, library
):
    texts = ["first " * 20, "second " * 20, "second " * 20]
    encoded = encode_pieces(
        make_corpus_df(spark, texts, [None] * 3),
        vocabulary,
        giant_bytes=20,
        chunk_chars=16,
    )
    assert sorted(row.ids for row in encoded.collect()) == sorted(library.encode(texts))


def test_full_word_cache_does_not_affect_encoding(vocabulary, library, monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_BYTES", 300)
    rng = random.Random(1)
    encode = tokenization._Encoder(vocabulary)
    for text in [generate_text(rng) for _ in range(4)] * 2:
        assert encode(pa.array([f" {text}"], pa.large_string())).to_pylist() == [
            library.encode(text)
        ]


def test_sample_documents_match_sentencepiece(spark, sample_dir, library):
    expected = {}
    for document in read_stored_rows(sample_dir, "documents"):
        ids = library.encode(document["text"])
        expected[document["doc_id"]] = (document["doc_id"], len(ids), ids, True)
    assert collect_by_key(queries.piece_ids(spark, sample_dir), "doc_id") == expected


def test_decode_handles_null_special_and_invalid_ids(spark, library):
    sequences = [
        None,
        [1, *library.encode("hi"), 2],
        [library.piece_to_id("<0xFF>")],
        [None],
        [10**6],
    ]
    encoded = spark.createDataFrame(enumerate(sequences), "doc_id long, ids array<int>")
    decoded = decode_pieces(encoded, load_vocabulary(spark, str(MODEL_PATH)))
    assert collect_in_id_order(decoded, "text") == ["", "hi", "�", "⁇ ", "⁇ "]


def test_rejects_model_that_removes_whitespace():
    with pytest.raises(ValueError, match="normalisation"):
        Vocabulary.from_model(
            MODEL_PATH.read_bytes().replace(
                b"\x18\x01\x20\x00\x32\x00", b"\x18\x01\x20\x01\x32\x00"
            )
        )
