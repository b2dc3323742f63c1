"""Document quality scoring with a byte-level convolutional network applied to overlapping chunks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablemend.llm.byte_network import (
    ByteNetwork,
    Design,
    train_network,
    extract_training_excerpt,
)
from tablemend.llm.learning import Calibration, sample_labelled_documents
from tablemend.llm.texts import map_texts

NETWORK_CONFIG = Design(window=128, widths=(2, 4, 6), echo_reach=24, steps=1000)


@dataclass(frozen=True)
class QualityClassifier:
    """Binary quality classifier that averages per-chunk log-odds and calibrates the mean to a probability."""

    network: ByteNetwork
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_rows: int = 8000,
        design: Design = NETWORK_CONFIG,
        seed: int = 42,
    ) -> QualityClassifier:
        """Train on up to ``max_rows`` documents labelled good (1) or bad (0) in ``labels``, joined on ``doc_id``.

        Null and conflicting labels are ignored. If there are no labels, every text scores 0.5.
        """
        sample_df = sample_labelled_documents(docs, labels, label_col, max_rows, seed)
        train_table = (
            sample_df.select(
                extract_training_excerpt(design).alias("excerpt"), "label", "rank"
            )
            .toArrow()
            .sort_by("rank")
        )
        network = train_network(
            train_table["excerpt"].to_pylist(),
            train_table["label"].to_numpy(),
            2,
            design,
            seed,
        )
        log_odds = map_texts(
            lambda texts: pa.array(_predict_log_odds(network, texts)), "double"
        )
        return cls(network, Calibration().refitted(sample_df, log_odds))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text is high quality, without a shuffle.

        The score depends only on the text, so duplicates score the same. Null or empty text is scored as a single
        chunk of padding, and long texts are not truncated. Empty input returns an empty DataFrame, and an existing
        ``score`` column is overwritten.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.calibration.probability(_predict_log_odds(self.network, texts))
            )

        return docs.withColumn("score", map_texts(predict_proba, "double"))


def _predict_log_odds(network: ByteNetwork, texts: pa.Array) -> np.ndarray:
    negative_logits, positive_logits = network.mean_logits(texts).T
    return positive_logits - negative_logits
