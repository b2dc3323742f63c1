"""Toxicity scoring with a weighted finite-state grammar over clauses, extended with insults learned from labelled data."""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemend.llm.abuse_grammar import (
    CLAUSE_ENDS,
    MAX_CLAUSE_WEIGHT,
    Role,
    build_grammar,
    get_word_roles,
)
from tablemend.llm.learning import Calibration, sample_labelled_documents
from tablemend.llm.texts import (
    DOC_ID,
    as_struct,
    build_byte_mask,
    from_utf8_buffers,
    map_texts,
    sum_segments,
    to_utf8_buffers,
    with_struct_fields,
)
from tablemend.llm.transducers import ArcTable
from tablemend.sources.storage import stage

STEM_LENGTHS = (4, 5, 6, 7)
STEM_WILDCARD = "*"

# Minimum significance of a term's association with toxic documents, as -ln(p).
_MIN_SIGNIFICANCE = 8.0
# Minimum count and fraction of a term's toxic documents that must remain unexplained by any single stronger term.
_MIN_INDEPENDENT_DOCUMENTS = 3
_MIN_INDEPENDENT_FRACTION = 0.15
# Stems also match unseen words, so they are allowed only this fraction of the error rate allowed for whole words.
_STEM_TOLERANCE = 0.1

_IS_WORD = build_byte_mask(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
)
_IS_PUNCTUATION = build_byte_mask(b'",:().!?;\n')
_CHAR_REPLACEMENTS = {"[“”„«»]": '"', "’": "'", r"[^\x00-\x7F\p{L}\p{M}\p{N}]": " "}


@dataclass(frozen=True)
class ToxicityScorer:
    """Grammar-based scorer with additional ``insults`` (words, or stems ending in ``*``). Fitting is optional."""

    insults: tuple[str, ...] = ()
    calibration: Calibration = Calibration(slope=6.0, intercept=-3.8)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_rows: int = 20_000,
        min_precision: float = 0.8,
        max_insults: int = 20_000,
        seed: int = 42,
    ) -> ToxicityScorer:
        """Learn insults and a calibration from at most ``max_rows`` documents that ``labels`` marks toxic (1) or not.

        A word is learned only if at least ``min_precision`` of the documents containing it are toxic. Null and
        conflicting labels are ignored. If there are no labels, the result is the unfitted scorer.
        """
        sample = sample_labelled_documents(docs, labels, label_col, max_rows, seed)
        scorer = cls(_learn_insults(sample, min_precision, max_insults))
        raw_score = F.log1p(scorer._result()["abuse_weight"])
        return replace(
            scorer, calibration=scorer.calibration.refitted(sample, raw_score)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the matched clause count ``n_clauses``, their total ``abuse_weight``, and the probability ``score``.

        Requires no shuffle. All three columns depend only on the full text, so duplicate texts get the same values.
        A null or empty text has no clauses and scores the same as any other non-toxic text. Empty input gives empty
        output, and existing columns with these names are overwritten.
        """
        return with_struct_fields(docs, self._result())

    def _result(self) -> Column:
        roles = get_word_roles() | dict.fromkeys(self.insults, Role.INSULT)
        score_fn = partial(_score_texts, build_grammar(), roles, self.calibration)
        return map_texts(
            score_fn, "struct<score double, n_clauses long, abuse_weight double>"
        )


class _Tokens(NamedTuple):
    """Lowercased words and punctuation as indices into ``distinct``, with the start offset of each text's tokens."""

    numbers: np.ndarray
    distinct: pa.Array
    offsets: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def _tokenize(texts: pa.Array) -> _Tokens:
    for pattern, replacement in _CHAR_REPLACEMENTS.items():
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    # Append a newline to each text so that words, clauses and grammar state do not carry over into the next one.
    newline, separator = pa.array(["\n", ""], pa.large_string())
    content, offsets = to_utf8_buffers(
        pc.binary_join_element_wise(pc.utf8_lower(texts), newline, separator)
    )
    in_word = _IS_WORD.take(content)
    in_word[1:-1] |= (content[1:-1] == ord("'")) & in_word[:-2] & in_word[2:]
    in_token = in_word | _IS_PUNCTUATION.take(content)
    starts_token = in_token & ~(in_word & np.roll(in_word, 1))
    tokens = from_utf8_buffers(
        content[in_token], np.flatnonzero(np.append(starts_token[in_token], True))
    ).dictionary_encode()
    return _Tokens(
        tokens.indices.to_numpy(),
        tokens.dictionary,
        np.searchsorted(np.flatnonzero(starts_token), offsets),
    )


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return one array of stems per stem length (null where a word is too short), followed by the whole words."""
    lengths = pc.utf8_length(words)
    max_length = pc.max(lengths).as_py() or 0
    stems = (
        pc.utf8_replace_slice(words, length, max(length, max_length), STEM_WILDCARD)
        for length in STEM_LENGTHS
    )
    return [
        *(
            pc.if_else(pc.less(lengths, length), None, stem)
            for length, stem in zip(STEM_LENGTHS, stems)
        ),
        words,
    ]


def _score_texts(
    arcs: ArcTable, roles: Mapping[str, Role], calibration: Calibration, texts: pa.Array
) -> pa.Array:
    tokens = _tokenize(texts)
    lexicon = pa.array(roles, pa.large_string())
    lexicon_roles = np.array([*roles.values(), Role.WORD], np.int8)
    *stem_roles, word_roles = (
        lexicon_roles[pc.index_in(terms, lexicon).fill_null(-1)]
        for terms in _extract_terms(tokens.distinct)
    )
    is_overridable = np.isin(word_roles, (Role.WORD, Role.SLIGHT))
    symbols = np.where(
        is_overridable & np.any(stem_roles, axis=0), np.int8(Role.INSULT), word_roles
    ).take(tokens.numbers)

    # Skip texts with no INSULT, SLIGHT or HARM token, since every arc on their path has weight 0.
    is_candidate = (
        sum_segments(
            np.isin(symbols, (Role.INSULT, Role.SLIGHT, Role.HARM)), tokens.offsets
        )
        > 0
    )
    token_mask = np.repeat(is_candidate, np.diff(tokens.offsets))
    symbols = symbols[token_mask]
    text_ids = tokens.owners[token_mask]
    clause_ends = np.flatnonzero(np.isin(symbols, CLAUSE_ENDS))
    clause_weights = np.minimum(
        sum_segments(arcs.weights_along(symbols), np.append(0, clause_ends + 1)),
        MAX_CLAUSE_WEIGHT,
    )
    text_offsets = np.searchsorted(text_ids[clause_ends], np.arange(len(texts) + 1))
    weights = sum_segments(clause_weights, text_offsets)
    score = calibration.probability(np.log1p(weights))
    return as_struct(
        score=score,
        n_clauses=sum_segments(clause_weights > 0, text_offsets),
        abuse_weight=weights,
    )


def _extract_distinct_terms(texts: pa.Array) -> pa.Array:
    tokens = _tokenize(texts)
    terms = pa.concat_arrays(_extract_terms(tokens.distinct)).dictionary_encode()
    term_ids_by_word = (
        terms.indices.fill_null(-1).to_numpy().reshape(-1, len(tokens.distinct)).T
    )
    text_ids, word_ids = np.divmod(
        pc.unique(tokens.owners << 32 | tokens.numbers).to_numpy(), 1 << 32
    )
    pairs = (text_ids[:, None] << 32 | term_ids_by_word[word_ids]).ravel()
    text_ids, term_ids = np.divmod(pc.unique(pairs[pairs >= 0]).to_numpy(), 1 << 32)
    offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        offsets, terms.dictionary.cast(pa.string()).take(term_ids)
    )


def _learn_insults(
    sample: DataFrame, min_precision: float, max_insults: int
) -> tuple[str, ...]:
    """Return the discriminative terms that have enough support independent of any single stronger term.

    Ordinary words in a heavily duplicated toxic text also look discriminative, but always co-occur with the same
    stronger term.
    """
    occurrences = sample.select(
        DOC_ID,
        "label",
        "weight",
        map_texts(_extract_distinct_terms, "array<string>").alias("terms"),
    )
    occurrences = occurrences.select(
        DOC_ID, "label", "weight", F.explode("terms").alias("term")
    )
    candidates = stage(
        _find_discriminative_terms(
            occurrences, sample.agg(F.avg("label")).first()[0], min_precision
        ),
        "telling-terms",
    )

    toxic_docs = sample.filter("label = 1").select(
        DOC_ID, map_texts(_extract_distinct_terms, "array<string>").alias("terms")
    )
    matches = toxic_docs.select(DOC_ID, F.explode("terms").alias("term")).join(
        candidates, "term"
    )
    with_top_term = matches.withColumn(
        "leader",
        F.max(F.struct("surprise", "term")).over(Window.partitionBy(DOC_ID))["term"],
    )
    n_explained = F.max(
        F.when(F.col("leader") != F.col("term"), F.col("count")).otherwise(0)
    )
    support = (
        with_top_term.groupBy("term", "surprise", "leader")
        .count()
        .groupBy("term", "surprise")
        .agg(F.sum("count").alias("n_toxic"), n_explained.alias("n_explained"))
        .filter(
            f"n_toxic - n_explained >= greatest({_MIN_INDEPENDENT_DOCUMENTS}, {_MIN_INDEPENDENT_FRACTION} * n_toxic)"
        )
    )
    return tuple(
        row.term
        for row in support.orderBy(F.desc("surprise"), "term")
        .limit(max_insults)
        .collect()
    )


def _find_discriminative_terms(
    occurrences: DataFrame, toxic_fraction: float | None, min_precision: float
) -> DataFrame:
    """Find terms that occur almost only in toxic documents, with their Chernoff-bound significance as ``surprise``.

    Terms that occur in exactly the same documents are deduplicated, keeping the most specific one.
    """
    max_error_rate = (1 - min_precision) * F.when(
        F.col("term").endswith(STEM_WILDCARD), _STEM_TOLERANCE
    ).otherwise(1)
    term_stats = occurrences.groupBy("term").agg(
        F.count("*").alias("n_docs"),
        F.avg("label").alias("share"),
        F.expr("sum(weight * (1 - label)) / sum(weight) AS exceptions"),
        F.bit_xor(F.xxhash64(DOC_ID)).alias("documents"),
    )
    term_rate = F.col("share")
    base_rate = F.lit(toxic_fraction or 0.0)
    kl_divergence = sum(
        F.when(
            observed > 0, observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0)
        for observed, expected in (
            (term_rate, base_rate),
            (1 - term_rate, 1 - base_rate),
        )
    )
    scored = term_stats.withColumn("surprise", F.col("n_docs") * kl_divergence)
    candidates = scored.filter(
        (F.col("exceptions") <= max_error_rate)
        & (term_rate > base_rate)
        & (F.col("surprise") >= _MIN_SIGNIFICANCE)
    )
    specificity = F.struct(
        ~F.col("term").endswith(STEM_WILDCARD), F.length("term"), "term"
    )
    return (
        candidates.groupBy("documents", "surprise")
        .agg(F.max(specificity)["term"].alias("term"))
        .drop("documents")
    )
