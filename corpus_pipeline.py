"""Pipeline from raw documents to token IDs: quality filtering, exact and near deduplication, mixing and tokenization.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. All stages process texts
without truncation, treat null text as empty, accept null and duplicate IDs, and return an empty DataFrame for empty
input. Extra columns pass through regardless of name, except that the last stage overwrites ``ids`` and ``n_tokens``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.llm import recipe
from tablemend.llm.exact_dedup import drop_exact_duplicates
from tablemend.llm.mixing import Mixture
from tablemend.llm.quality_rules import QualityRules, materialize_rule_statistics
from tablemend.llm.simhash import drop_near_duplicates
from tablemend.llm.texts import DOC_ID, TEXT, pack_documents, unpack_documents
from tablemend.llm.tokenization import IDS, encode_pieces
from tablemend.llm.topics import with_tokens_and_topic
from tablemend.sources.storage import ScratchFolder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the fixed rules or the isolation forest, including null and empty texts."""
    return QualityRules.fit(
        materialize_rule_statistics(docs), recipe.labels(spark, sf_dir)
    ).filter(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest ID per group."""
    return drop_exact_duplicates(docs, **recipe.EXACT_DEDUP_PARAMS)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping one row with the smallest ID per connected component of SimHash fingerprints."""
    return drop_near_duplicates(docs, **recipe.NEAR_DEDUP_PARAMS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target source, language and topic proportions. A null source or language is its own category."""
    annotated_df = with_tokens_and_topic(
        pack_documents(docs, DOC_ID, TEXT, "source", "lang")
    )
    return unpack_documents(
        Mixture.rake(annotated_df, **recipe.MIXTURE_PARAMS).sample(annotated_df)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ``ids`` and token count, ``n_tokens``."""
    return encode_pieces(docs, recipe.load_tokenizer_vocabulary()).withColumn(
        "n_tokens", F.size(IDS).cast("long")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each result is materialized as Parquet in the session's shared directory, so losing an executor recomputes at most
    the current stage. A stage's output is deleted as soon as the next stage completes.
    """
    docs = recipe.read_documents(spark, sf_dir)
    previous_scratch = None
    for name, stage in STAGES:
        scratch = ScratchFolder(spark, name)
        docs = scratch.hold(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.discard()
        previous_scratch = scratch
    return docs
