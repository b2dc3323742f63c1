"""Select one surviving document per duplicate group and remove the rest from a corpus.

Selection runs on a *document index*: a materialized table with a few bytes per document. Texts are only read again
for the final filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.functions.columns import ROW_ID, require_choice
from tablemend.llm.texts import DOC_ID, pack_documents, unpack_documents, text_or_empty
from tablemend.plans.lookup import lookup_join
from tablemend.sources.storage import stage

KEEP_CHOICES = ("smallest", "largest")

# Text checksums distinguish documents with duplicate or null ids.
DOCUMENT_JOIN_KEYS = (DOC_ID, "text_hash", "text_crc")


def join_key_columns() -> list[Column]:
    """Return the key columns for joining the document index back to the documents."""
    text = text_or_empty()
    return [
        F.col(DOC_ID),
        F.xxhash64(text).alias("text_hash"),
        F.crc32(text.cast("binary")).alias("text_crc"),
    ]


def materialize_with_row_id(df: DataFrame) -> DataFrame:
    """Materialize a narrow table with a ``row_id`` that is stable once written and unique even for identical rows."""
    return stage(df.withColumn(ROW_ID, F.monotonically_increasing_id()), "roster")


def mark_survivors(
    doc_index: DataFrame, group_cols: Sequence[str], keep: str = "smallest"
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, which is true for exactly one row per group.

    The survivor has the group's smallest or largest id. A null id is chosen only if all ids in the group are null.
    """
    require_choice("id to keep", keep, KEEP_CHOICES)
    doc_id = F.col(DOC_ID)
    agg_func, null_order = (
        (F.min, doc_id.isNull()) if keep == "smallest" else (F.max, doc_id.isNotNull())
    )
    survivors = (
        doc_index.groupBy(*group_cols)
        .agg(
            agg_func(F.struct(null_order, DOC_ID, ROW_ID)).alias("winner"),
            F.count("*").alias("group_size"),
        )
        .filter("group_size > 1")
        .selectExpr(
            *group_cols,
            f"winner.{DOC_ID} AS keep_id",
            f"winner.{ROW_ID} AS keep_row",
            "group_size",
        )
    )
    is_singleton = F.col("keep_row").isNull()
    result_cols = {
        "keep_id": F.when(is_singleton, doc_id).otherwise(F.col("keep_id")),
        "group_size": F.coalesce("group_size", F.lit(1)),
        "kept": is_singleton | (F.col("keep_row") == F.col(ROW_ID)),
    }
    return (
        lookup_join(doc_index, stage(survivors, "winners"), group_cols)
        .withColumns(result_cols)
        .drop("keep_row")
    )


def filter_survivors(docs: DataFrame, marked_index: DataFrame) -> DataFrame:
    """Return the documents that ``mark_survivors`` marked as kept, with all their columns.

    Among rows with the same id and text, keep the one whose JSON representation sorts first.
    """
    affected_keys = (
        marked_index.filter("group_size > 1")
        .groupBy(*DOCUMENT_JOIN_KEYS)
        .agg(F.bool_or("kept").alias("one_stays"), F.count("*").alias("n_rows"))
        .filter("NOT one_stays OR n_rows > 1")
        .drop("n_rows")
    )
    affected_keys = stage(affected_keys, "affected")
    joined = lookup_join(
        pack_documents(docs, *join_key_columns()), affected_keys, DOCUMENT_JOIN_KEYS
    )
    survivors = joined.filter("one_stays IS NULL").select("document")
    if not affected_keys.filter("one_stays").isEmpty():
        duplicates = joined.filter("one_stays").groupBy(*DOCUMENT_JOIN_KEYS)
        survivors = survivors.union(
            duplicates.agg(
                F.min_by("document", F.to_json("document")).alias("first")
            ).select("first")
        )
    return unpack_documents(survivors)
