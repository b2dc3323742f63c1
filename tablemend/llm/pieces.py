"""SentencePiece vocabulary tables for vectorised lookups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

SPACE_MARK = "▁"
CODE_POINT_BITS = 21

# Protobuf field numbers and enum values of the SentencePiece model format.
_TRAINER, _NORMALIZER = 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADDS_PREFIX = 3
_REMOVES_SPACES = 4
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_PENALTY = 10.0

_CACHE_SLOTS = 2_097_143


@dataclass(frozen=True)
class Merges:
    """The byte-pair encoding (BPE) merge history of each piece, used to check which pieces can be adjacent.

    A piece sequence is the BPE encoding of its text if and only if every adjacent pair is the BPE encoding of its own
    text (Berglund and van der Merwe 2023). The encoding is therefore the only path whose adjacent pairs are all valid.

    ``first``, ``last`` and ``next_score`` are indexed by (piece id, merge step). They hold the leftmost symbol, the
    rightmost symbol and the score of the next merge.
    """

    pairs: pd.Index
    pair_scores: np.ndarray
    first: np.ndarray
    last: np.ndarray
    next_score: np.ndarray

    def allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each piece in ``right`` can follow the corresponding piece in ``left``."""
        keys = left.astype(np.int64) * len(self.first) + right
        entries = self._memo[keys % _CACHE_SLOTS]
        if (cache_misses := entries >> 1 != keys).any():
            inverse, new_keys = pd.factorize(keys[cache_misses])
            new_entries = new_keys << 1 | self._stay_apart(
                *np.divmod(new_keys, len(self.first))
            )
            self._memo[new_keys % _CACHE_SLOTS] = new_entries
            entries[cache_misses] = new_entries[inverse]
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs where no merge crosses the boundary between the two pieces.

        Replays both pieces' merges, highest score first and leftmost on ties.
        """
        is_valid = np.ones(len(left), bool)
        active = np.arange(len(left))
        left = left * self.first.shape[1]
        right = right * self.first.shape[1]
        while len(active):
            boundary_keys = self.last.take(left).astype(np.int64) * len(
                self.first
            ) + self.first.take(right)
            boundary_scores = self.pair_scores[self.pairs.get_indexer(boundary_keys)]
            left_scores = self.next_score.take(left)
            right_scores = self.next_score.take(right)
            merged = (boundary_scores > left_scores) & (boundary_scores >= right_scores)
            is_valid[active[merged]] = False
            pending = ~merged & (np.maximum(left_scores, right_scores) > -np.inf)
            left_first = left_scores >= right_scores
            active = active[pending]
            left = (left + left_first)[pending]
            right = (right + ~left_first)[pending]
        return is_valid

    @cached_property
    def _memo(self) -> np.ndarray:
        """Direct-mapped cache of pair keys, with each pair's validity in the lowest bit."""
        return np.full(_CACHE_SLOTS, -1, np.int64)


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces indexed by id, with the whitespace marker replaced by a plain space.

    Node 0 is the root of the trie, and the edge at position ``n`` of ``trie`` leads to node ``n + 1``. The best
    encoding is the path with the largest sum of ``weights``, subject to the constraints in ``merges`` if present.
    ``can_join[256 * a + b]`` indicates whether byte ``b`` can follow byte ``a`` within a piece or a character.
    """

    surfaces: pa.Array
    lengths: np.ndarray
    weights: np.ndarray
    byte_ids: np.ndarray
    unknown: int
    trie: pd.Index
    piece_at_node: np.ndarray
    merges: Merges | None
    adds_prefix: bool
    can_join: np.ndarray

    @cached_property
    def longest(self) -> int:
        return int(self.lengths.max())

    @cached_property
    def splits_at_words(self) -> bool:
        """Whether a space after a non-space character always starts a new piece."""
        return not np.delete(self.can_join[ord(" ") :: 256], ord(" ")).any()

    @classmethod
    def from_model(cls, model: bytes) -> Vocabulary:
        """Load a serialised unigram or BPE model. It must be lossless: byte fallback and no input normalisation."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        fields = dict(_iter_protobuf_fields(model))
        trainer, normalizer = (
            dict(_iter_protobuf_fields(fields.get(number, b"")))
            for number in (_TRAINER, _NORMALIZER)
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        is_lossy = (
            normalizer.get(_CHARACTER_MAP)
            or normalizer.get(_REMOVES_SPACES, 1)
            or processor.unk_id() in byte_ids
        )
        if (
            is_lossy
            or trainer.get(_SPACE_AS_SUFFIX)
            or model_type not in (_UNIGRAM, _BPE)
        ):
            raise ValueError(
                "Only unigram and BPE models with byte fallback and without normalisation are supported"
            )

        vocab_size = processor.get_piece_size()
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        pieces = [
            (
                ""
                if any(check(piece_id) for check in special_checks)
                else processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            )
            for piece_id in range(vocab_size)
        ]
        surfaces = [piece.encode() for piece in pieces]
        for value, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([value])
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()

        piece_to_id = {
            piece: piece_id for piece_id, piece in enumerate(pieces) if piece
        }
        weights = np.array(
            [processor.get_score(piece_id) for piece_id in range(vocab_size)]
        )
        merges = None
        weights[processor.unk_id()] = weights.min() - _UNKNOWN_PENALTY
        if model_type == _BPE:
            merges, piece_to_id = _build_merge_histories(piece_to_id, weights.tolist())
            weights = np.zeros(vocab_size)
        return cls(
            pa.array(surfaces, pa.large_binary()),
            np.array([len(piece) or 1 for piece in pieces]),
            weights,
            np.array(byte_ids),
            processor.unk_id(),
            *_build_trie(piece_to_id),
            merges,
            adds_prefix=bool(normalizer.get(_ADDS_PREFIX, 1)),
            can_join=_find_joinable_byte_pairs(piece_to_id),
        )


def _find_joinable_byte_pairs(pieces: Iterable[str]) -> np.ndarray:
    is_utf8_continuation = np.arange(1 << 16) & 0xC0 == 0x80
    byte_pairs = {
        256 * first + second
        for piece in pieces
        for first, second in pairwise(piece.encode())
    }
    return is_utf8_continuation | np.isin(np.arange(1 << 16), list(byte_pairs))


def _build_trie(piece_to_id: Mapping[str, int]) -> tuple[pd.Index, np.ndarray]:
    edges: dict[int, int] = {}
    node_to_piece_id = {}
    for piece, piece_id in piece_to_id.items():
        node = 0
        for character in piece:
            node = edges.setdefault(
                node << CODE_POINT_BITS | ord(character), len(edges) + 1
            )
        node_to_piece_id[node] = piece_id
    return pd.Index(list(edges)), np.array(
        [node_to_piece_id.get(node, -1) for node in range(len(edges) + 1)], np.int32
    )


def _build_merge_histories(
    piece_to_id: Mapping[str, int], scores: list[float]
) -> tuple[Merges, dict[str, int]]:
    """Run BPE on each piece's characters and return the merge histories and the reachable pieces with their ids."""
    shape = (len(scores), max(map(len, piece_to_id)))
    first = np.zeros(shape, np.int32)
    last = np.zeros(shape, np.int32)
    next_score = np.full(shape, -np.inf, np.float32)
    piece_scores = {piece: scores[piece_id] for piece, piece_id in piece_to_id.items()}
    reachable, pair_scores = {}, {}
    for piece, piece_id in piece_to_id.items():
        symbols = list(piece)
        if not all(symbol in piece_to_id for symbol in symbols):
            continue
        for step in range(len(piece)):
            first[piece_id, step], last[piece_id, step] = (
                piece_to_id[symbols[0]],
                piece_to_id[symbols[-1]],
            )
            merge_scores = [
                piece_scores.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                break
            index, next_score[piece_id, step] = (
                merge_scores.index(best_score),
                best_score,
            )
            pair_scores[
                piece_to_id[symbols[index]] * len(scores)
                + piece_to_id[symbols[index + 1]]
            ] = best_score
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        if len(symbols) == 1:
            reachable[piece] = piece_id
    scores_with_sentinel = np.array([*pair_scores.values(), -np.inf], np.float32)
    return (
        Merges(
            pd.Index(list(pair_scores), np.int64),
            scores_with_sentinel,
            first,
            last,
            next_score,
        ),
        reachable,
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""

    def read_varint(start: int) -> tuple[int, int]:
        end = start + 1
        while message[end - 1] & 0x80:
            end += 1
        return (
            sum(
                (byte & 0x7F) << 7 * index
                for index, byte in enumerate(message[start:end])
            ),
            end,
        )

    position = 0
    while position < len(message):
        tag, position = read_varint(position)
        fixed_width = {1: 8, 5: 4}.get(tag & 7)
        value, position = (
            (fixed_width, position) if fixed_width else read_varint(position)
        )
        if tag & 7:
            value, position = message[position : position + value], position + value
        yield tag >> 3, value
