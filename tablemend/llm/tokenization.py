"""SentencePiece encoding and decoding. Encoding finds a max-plus best path, using a parallel scan for oversized texts.

An oversized document is split into chunks at fixed offsets. Each chunk yields a transfer matrix between the states at
its two boundaries. The matrices are combined associatively to resolve those states, and each chunk is then backtraced
independently on any executor. Every other document is a single chunk with known boundary states and is not shuffled.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.columns import ROW_ID, column
from tablemend.llm.lattice import (
    Chunk,
    find_best_paths,
    find_boundary_states,
    get_overhang,
    compute_transfer_matrices,
)
from tablemend.llm.pieces import SPACE_MARK, Vocabulary
from tablemend.llm.texts import (
    SLICE_BYTES,
    TEXT,
    from_utf8_buffers,
    limit_batch_bytes,
    map_texts,
    lengths_to_offsets,
    iter_slices,
    to_utf8_buffers,
    text_or_empty,
)
from tablemend.sources.storage import read_bytes, stage

IDS = "ids"

REMEMBERED_BYTES = 2 << 20

_CHUNKS_TYPE = pa.list_(
    pa.struct([("text", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
_MATRIX_TYPE = pa.list_(
    pa.struct(
        [("entering", pa.int64()), ("leaving", pa.int64()), ("score", pa.float64())]
    )
)
_OVERHANGS_TYPE = pa.list_(
    pa.struct([("at_start", pa.int32()), ("at_end", pa.int32())])
)


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load the vocabulary from a SentencePiece model file at any path that Spark can read."""
    return Vocabulary.from_model(read_bytes(spark, path))


def encode_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    giant_bytes: int = 32_000,
    chunk_chars: int = 8000,
) -> DataFrame:
    """Replace ``text`` with ``ids``, an array of piece ids, keeping one row per document and all other columns.

    Texts larger than ``giant_bytes`` are scanned in chunks of ``chunk_chars`` with no loss of path quality: BPE ids
    match the SentencePiece library, and unigram ids have the highest score, though chunk boundaries may affect
    tie-breaking. Null or empty text produces no ids. Rows are tracked independently of ``doc_id``, so null and
    duplicate values have no effect. Empty input gives empty output, and an existing ``ids`` column is overwritten.
    """
    if chunk_chars < vocabulary.longest:
        raise ValueError(
            f"A chunk must be at least as long as the longest piece, {vocabulary.longest} characters"
        )
    passthrough = F.struct(
        F.lit(True).alias(IDS), *map(column, docs.drop(TEXT, IDS).columns)
    )
    packed = docs.select(passthrough.alias("others"), text_or_empty().alias(TEXT))
    is_oversized = F.octet_length(TEXT) > giant_bytes
    encode = _Encoder(vocabulary)
    ids = map_texts(lambda texts: encode(_normalise(vocabulary, texts)), "array<int>")
    encoded = packed.filter(~is_oversized).select("others", ids.alias(IDS))
    encoded = encoded.union(
        _encode_oversized_documents(
            packed.filter(is_oversized), vocabulary, chunk_chars
        )
    )
    return encoded.select(
        *(F.col("others")[name].alias(name) for name in docs.drop(TEXT, IDS).columns),
        IDS,
    )


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, without a shuffle.

    The result matches the original text, except that SentencePiece treats its space marker, U+2581, as a space. A null
    array decodes to an empty string. Control ids produce no text, null and out-of-range ids decode to the unknown
    piece, and invalid UTF-8 bytes become U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        return pa.concat_arrays(
            [
                _decode(vocabulary, ids[part])
                for part in iter_slices(offsets, SLICE_BYTES)
            ]
        )

    limit_batch_bytes(encoded.sparkSession)
    return encoded.withColumn(
        TEXT, F.arrow_udf(decode_batch, "string").asNondeterministic()(IDS)
    )


def _encode_oversized_documents(
    docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int
) -> DataFrame:
    """Encode chunks in parallel. Only a document's small transfer matrices and final ids are gathered in one task."""
    chunk_array = map_texts(
        partial(_split_into_chunks, vocabulary, chunk_chars),
        "array<struct<text string, start int, end int>>",
    )
    chunks = (
        docs.select(
            F.monotonically_increasing_id().alias(ROW_ID),
            "others",
            chunk_array.alias("chunks"),
        )
        .selectExpr(ROW_ID, "others", "posexplode(chunks) AS (chunk_no, chunk)")
        .selectExpr(
            ROW_ID, "chunk_no", "IF(chunk_no = 0, others, NULL) AS others", "chunk.*"
        )
    )
    chunks = stage(chunks, "chunks")

    def compute_matrices(text: pa.Array, start: pa.Array, end: pa.Array) -> pa.Array:
        sparse = compute_transfer_matrices(
            vocabulary,
            list(map(Chunk, text.to_pylist(), start.to_pylist(), end.to_pylist())),
        )
        return pa.array(
            [
                [(*states, score) for states, score in matrix.items()]
                for matrix in sparse
            ],
            _MATRIX_TYPE,
        )

    matrix = F.arrow_udf(
        compute_matrices, "array<struct<entering long, leaving long, score double>>"
    )(TEXT, "start", "end")
    matrices = (
        chunks.select(ROW_ID, "chunk_no", matrix.alias("matrix"))
        .groupBy(ROW_ID)
        .agg(_collect_in_chunk_order("matrix"))
    )
    overhangs = F.arrow_udf(
        _compute_overhangs, "array<struct<at_start int, at_end int>>"
    ).asNondeterministic()("matrix")
    resolved = matrices.select(ROW_ID, overhangs.alias("overhangs"))
    boundaries = resolved.selectExpr(
        ROW_ID, "posexplode(overhangs) AS (chunk_no, overhang)"
    )

    repartitioned = chunks.repartition(ROW_ID, "chunk_no")
    text_start = F.col("start") + F.col("overhang.at_start")
    text_end = F.col("end") + F.col("overhang.at_end")
    chunk_text = F.substr(F.col(TEXT), text_start + 1, text_end - text_start)
    ids = map_texts(_Encoder(vocabulary), "array<int>", chunk_text)
    encoded = repartitioned.join(boundaries, [ROW_ID, "chunk_no"]).select(
        ROW_ID, "chunk_no", "others", ids.alias(IDS)
    )
    merged = encoded.groupBy(ROW_ID).agg(
        F.first("others", ignorenulls=True).alias("others"),
        _collect_in_chunk_order(IDS),
    )
    return merged.select("others", F.flatten(IDS).alias(IDS))


def _collect_in_chunk_order(name: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("chunk_no", name)))[name].alias(name)


def _normalise(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    texts = pc.replace_substring(texts, SPACE_MARK, " ")
    if not vocabulary.adds_prefix:
        return texts
    return pc.if_else(
        pc.equal(pc.binary_length(texts), 0),
        texts,
        pc.binary_replace_slice(texts, 0, 0, " "),
    )


def _split_into_chunks(
    vocabulary: Vocabulary, chunk_chars: int, texts: pa.Array
) -> pa.Array:
    """Split texts into overlapping chunks. The last chunk includes the remainder, so none is shorter than a piece."""
    margin = vocabulary.longest

    def split_text(text: str) -> list[Chunk]:
        bounds = [
            0,
            *range(chunk_chars, len(text) - chunk_chars + 1, chunk_chars),
            len(text),
        ]
        spans = (
            (max(start - margin, 0), start, end) for start, end in pairwise(bounds)
        )
        return [
            Chunk(text[offset : end + margin], start - offset, end - offset)
            for offset, start, end in spans
        ]

    return pa.array(
        [split_text(text) for text in _normalise(vocabulary, texts).to_pylist()],
        _CHUNKS_TYPE,
    )


def _compute_overhangs(documents: pa.Array) -> pa.Array:
    def resolve_overhangs(matrices: list[list[dict]]) -> list[tuple[int, int]]:
        sparse = [
            {(cell["entering"], cell["leaving"]): cell["score"] for cell in matrix}
            for matrix in matrices
        ]
        return [
            (get_overhang(in_state), get_overhang(out_state))
            for in_state, out_state in find_boundary_states(sparse)
        ]

    return pa.array(
        [resolve_overhangs(document.as_py()) for document in documents], _OVERHANGS_TYPE
    )


class _Encoder:
    """Best-path encoder for normalised texts.

    Texts are split into *words* between byte pairs that no piece can span, so a text's best path is the concatenation
    of its words' paths. Each task caches the words it has encoded and builds a lattice only for cache misses.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.Array:
        content, offsets = to_utf8_buffers(texts)
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = ~self._vocabulary.can_join.take(
            content[:-1].astype(np.uint16) << 8 | content[1:]
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = from_utf8_buffers(content, bounds).dictionary_encode()
        ids = self._paths_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(bounds, offsets)), ids.values
        )

    def _paths_of(self, unique_words: pa.Array) -> pa.Array:
        """Return each word's piece ids. Frequent words appear early, so a full cache evicts its newest entries."""
        matches = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays(
            [self._ids, find_best_paths(self._vocabulary, new_words.to_pylist())]
        )
        words = pa.concat_arrays([self._words, new_words])
        n_cached = np.searchsorted(to_utf8_buffers(words)[1][1:], REMEMBERED_BYTES)
        self._words, self._ids = words[:n_cached], ids[:n_cached]
        return ids.take(cache_indices)


def _decode(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    pieces = ids.flatten().fill_null(-1).to_numpy()
    pieces = np.where(
        (pieces >= 0) & (pieces < len(vocabulary.surfaces)), pieces, vocabulary.unknown
    )
    content, piece_offsets = to_utf8_buffers(vocabulary.surfaces.take(pieces))
    bounds = piece_offsets[
        lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    ].tolist()
    prefix = " " * vocabulary.adds_prefix
    texts = (
        str(content[start:end], "utf-8", "replace").removeprefix(prefix)
        for start, end in pairwise(bounds)
    )
    return pa.array(texts, pa.string())
