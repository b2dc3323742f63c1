"""Predefined queries over a corpus directory. Each applies one operator to every document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.llm import recipe
from tablemend.llm.exact_dedup import find_exact_duplicates
from tablemend.llm.language import LanguageIdentifier
from tablemend.llm.mixing import Mixture, document_sampling_key
from tablemend.llm.pii import find_pii
from tablemend.llm.quality_classifier import QualityClassifier
from tablemend.llm.quality_rules import QualityRules, materialize_rule_statistics
from tablemend.llm.recipe import read_documents, labels
from tablemend.llm.sharding import shuffle_into_shards
from tablemend.llm.simhash import find_near_duplicates
from tablemend.llm.texts import DOC_ID, TEXT, text_or_empty
from tablemend.llm.tokenization import IDS, decode_pieces, encode_pieces
from tablemend.llm.topics import with_tokens_and_topic
from tablemend.llm.toxicity import ToxicityScorer
from tablemend.sources.storage import stage

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
RECORD_OVERHEAD_BYTES = 16
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(2, of=4)
    classifier = QualityClassifier.fit(docs, labels(spark, data_dir).filter(~held_out))
    return classifier.score(docs).select(
        DOC_ID, held_out.alias("held_out"), "score", _predict_label(QUALITY_THRESHOLD)
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    return find_near_duplicates(
        read_documents(spark, data_dir), **recipe.NEAR_DEDUP_PARAMS
    )


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sample matching the target source, language and topic proportions, with each row's sampling rate."""
    metadata_df = with_tokens_and_topic(read_documents(spark, data_dir)).withColumn(
        "key", document_sampling_key()
    )
    metadata_df = stage(
        metadata_df.select(DOC_ID, "source", "lang", "topic", "n_tokens", "key"),
        "described",
    )
    return (
        Mixture.rake(metadata_df, **recipe.MIXTURE_PARAMS)
        .sample(metadata_df, F.col("key"))
        .drop("key", "copy")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions_df = LanguageIdentifier.fit(docs.filter(~held_out)).identify(
        docs.select(DOC_ID, TEXT)
    )
    return predictions_df.select(
        DOC_ID, held_out.alias("held_out"), "lang_pred", "score"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main rule statistics and whether it passes the base rules and the isolation forest."""
    stats_df = materialize_rule_statistics(read_documents(spark, data_dir))
    scored_df = QualityRules.fit(stats_df, labels(spark, data_dir)).judge(stats_df)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored_df.select(DOC_ID, *count_cols, "base_failed", "kept", "anomaly")


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    vocabulary = recipe.load_tokenizer_vocabulary(tokenizer_dir)
    docs = _read_texts(spark, data_dir).withColumn(
        "checksum", F.xxhash64(text_or_empty())
    )
    decoded_df = decode_pieces(encode_pieces(docs, vocabulary), vocabulary)
    round_trip = F.xxhash64(TEXT) == F.col("checksum")
    return decoded_df.select(
        DOC_ID,
        F.size(IDS).cast("long").alias("n_tokens"),
        IDS,
        round_trip.alias("round_trip"),
    )


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum after a uniform shuffle into shards of equal row count."""
    sharded_df = shuffle_into_shards(
        _read_texts(spark, data_dir), recipe.N_SHARDS, from_files=True
    )
    return sharded_df.select(
        DOC_ID,
        (F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest id in each document's exact-duplicate group, ignoring ASCII case."""
    return find_exact_duplicates(
        read_documents(spark, data_dir), **recipe.EXACT_DEDUP_PARAMS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a grammar-based model, holding out a fifth of the labels from training."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(0, of=5)
    scored_df = ToxicityScorer.fit(
        docs, labels(spark, data_dir).filter(~held_out)
    ).score(docs)
    feature_cols = ("n_clauses", "abuse_weight")
    return scored_df.select(
        DOC_ID,
        held_out.alias("held_out"),
        "score",
        _predict_label(TOXICITY_THRESHOLD),
        *feature_cols,
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's spans of personal data, with counts and a digest of mail and IP addresses, cards and phones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return find_pii(_read_texts(spark, data_dir)).select(
        DOC_ID,
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select(DOC_ID, TEXT)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of the document id modulo ``of`` equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col(DOC_ID).cast("string").cast("binary")) % of).eqNullSafe(fold)


def _predict_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
