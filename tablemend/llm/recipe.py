"""Table readers and shared configuration for the corpus queries and pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablemend.llm.exact_dedup import lower_ascii
from tablemend.llm.pieces import Vocabulary

EXACT_DEDUP_PARAMS = {"normalise": lower_ascii, "keep": "largest"}
NEAR_DEDUP_PARAMS = {"shingle_words": 4, "max_distance": 4}
# Sample half of the tokens. The exponents smooth the observed proportions: source the most, topic the least.
MIXTURE_PARAMS = {
    "targets": {"source": 0.5, "lang": 0.7, "topic": 0.9},
    "fraction": 0.5,
}
N_SHARDS = 40
TOKENIZER_FILE = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels (0 or 1), keyed by ``doc_id``. Only some documents are labelled."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def load_tokenizer_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable.

    The model file is read on the submitting machine, so executors do not need a copy.
    """
    return Vocabulary.from_model(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_bytes()
    )
