"""Exact deduplication: group documents by a 128-bit hash, then compare the bytes within each group.

Only hashes and ids are shuffled to form the groups. For the comparison each task emits one text per group that it has
seen, so a text with millions of duplicates costs no more than any other.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemend.llm.survivors import (
    DOCUMENT_JOIN_KEYS,
    mark_survivors,
    join_key_columns,
    filter_survivors,
    materialize_with_row_id,
)
from tablemend.llm.texts import DOC_ID, text_or_empty
from tablemend.plans.lookup import lookup_join, estimate_table_size
from tablemend.sources.storage import stage

Normaliser = Callable[[Column], Column]

HASH_BYTES = 16


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def find_exact_duplicates(
    docs: DataFrame, normalise: Normaliser | None = None, keep: str = "smallest"
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are byte-identical after ``normalise``; null and empty texts are treated as equal.
    Exactly one row per group is kept, even if rows repeat: the one with the smallest or largest id, or with a null id
    if the group has no other. Other columns are ignored, and empty input returns no rows.
    """
    digest = F.lower(F.hex("sha256")).alias("text_sha256")
    return _mark_exact_duplicates(docs, normalise, keep).select(
        DOC_ID, "keep_id", "group_size", "kept", digest
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser | None = None, keep: str = "smallest"
) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` marks as kept, with their columns unchanged."""
    return filter_survivors(docs, _mark_exact_duplicates(docs, normalise, keep))


def _mark_exact_duplicates(
    docs: DataFrame, normalise: Normaliser | None, keep: str
) -> DataFrame:
    texts = docs.select(*join_key_columns(), text_or_empty().alias("content"))

    def add_hash_columns(df: DataFrame) -> DataFrame:
        df = df.withColumn("content", normalise(F.col("content"))) if normalise else df
        df = df.withColumn("sha256", F.unhex(F.sha2("content", 256)))
        return df.withColumn("hash", F.substring("sha256", 1, HASH_BYTES))

    doc_hashes = materialize_with_row_id(add_hash_columns(texts).drop("content"))
    collisions = stage(
        _find_hash_collisions(
            add_hash_columns(_find_duplicate_candidates(texts, doc_hashes))
        ),
        "collisions",
    )
    if collisions.isEmpty():
        return mark_survivors(doc_hashes, ["hash"], keep)
    texts_with_variant = lookup_join(
        add_hash_columns(texts), collisions, ["hash", "content"]
    )
    return mark_survivors(
        materialize_with_row_id(texts_with_variant.drop("content")),
        ["hash", "variant"],
        keep,
    )


def _find_duplicate_candidates(texts: DataFrame, doc_hashes: DataFrame) -> DataFrame:
    """Return the texts whose hash is not unique, or all texts if filtering would require shuffling them."""
    duplicate_hashes = stage(
        doc_hashes.groupBy("hash").count().filter("count > 1").select("hash"),
        "shared-hashes",
    )
    key_hash = F.xxhash64(*DOCUMENT_JOIN_KEYS)
    candidate_keys = stage(
        lookup_join(doc_hashes, duplicate_hashes, ["hash"], "inner").select(
            key_hash.alias("mark")
        ),
        "possible-copies",
    )
    if not estimate_table_size(candidate_keys).fits_broadcast:
        return texts
    return texts.join(
        F.broadcast(candidate_keys), key_hash == F.col("mark"), "left_semi"
    )


def _find_hash_collisions(texts: DataFrame) -> DataFrame:
    """Number the distinct texts within each hash as ``variant`` and return all but the first."""
    variant = F.row_number().over(Window.partitionBy("hash").orderBy("content"))
    return (
        texts.select("hash", "content")
        .distinct()
        .withColumn("variant", variant)
        .filter("variant > 1")
    )
