"""Language identification with a byte-level convolutional network, averaged over a text's fixed-length windows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.functions.columns import column
from tablemend.llm.byte_network import (
    ByteNetwork,
    Design,
    softmax,
    train_network,
    extract_training_excerpt,
)
from tablemend.llm.learning import downsample_by_class
from tablemend.llm.texts import (
    TEXT,
    as_struct,
    map_texts,
    text_or_empty,
    with_struct_fields,
)

UNDETERMINED = "und"
NETWORK_CONFIG = Design(window=64, widths=(2, 3, 4))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier whose network has one output class per entry in ``languages``."""

    languages: tuple[str, ...]
    network: ByteNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        label: str = "lang",
        max_rows: int = 8000,
        design: Design = NETWORK_CONFIG,
        seed: int = 42,
    ) -> LanguageIdentifier:
        """Train on at most ``max_rows`` distinct texts, roughly balanced across the values of column ``label``.

        Rows with no label or no letters are ignored. If no rows remain, the model predicts ``und`` for every text.
        """
        labelled_docs = docs.select(
            text_or_empty().alias(TEXT), column(label).cast("string").alias("label")
        )
        labelled_docs = labelled_docs.filter("label IS NOT NULL")
        sampled_docs = downsample_by_class(
            labelled_docs, F.xxhash64(TEXT, "label"), max_rows, seed
        ).filter(F.col(TEXT).rlike(r"\p{L}"))
        excerpts = sampled_docs.select(
            extract_training_excerpt(design).alias("excerpt"), "label", "rank"
        ).distinct()
        training_data = excerpts.orderBy("rank").limit(max_rows).toArrow()

        languages, class_ids = np.unique(
            np.array(training_data["label"].to_pylist(), object), return_inverse=True
        )
        languages = tuple(languages) or (UNDETERMINED,)
        lowercase_excerpts = [
            excerpt.lower() for excerpt in training_data["excerpt"].to_pylist()
        ]
        return cls(
            languages,
            train_network(lowercase_excerpts, class_ids, len(languages), design, seed),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred`` and its probability ``score``, without a shuffle.

        Both depend only on the full text, so duplicate texts get the same result. Ties go to the language that sorts
        first, and texts that are null or have no letters get ``und`` with score 0. Empty input returns no rows, and
        existing columns with either name are overwritten.
        """
        return with_struct_fields(
            docs, map_texts(self._predict, "struct<lang_pred string, score double>")
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        probabilities = softmax(self.network.mean_logits(pc.ascii_lower(texts)))
        top_language = pa.array(self.languages).take(probabilities.argmax(axis=1))
        language = pc.if_else(
            pc.match_substring_regex(texts, r"\p{L}"), top_language, UNDETERMINED
        )
        score = pc.if_else(
            pc.equal(language, UNDETERMINED), 0.0, probabilities.max(axis=1)
        )
        return as_struct(lang_pred=language, score=score)
