"""Derive token counts and keyword-based topics for documents that lack them, using built-in Spark functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.functions.arrays import array_argmax
from tablemend.functions.columns import nested_literal
from tablemend.llm.texts import unique_column_name, text_or_empty

DEFAULT_TOPIC = "general"

# Space-separated lowercase keywords for each topic.
KEYWORDS = {
    "business": "customer economy finance investor invoice market profit revenue salary shareholder",
    "computing": "algorithm compiler database linux password python server software token version",
    "health": "clinic diagnosis disease doctor hospital medicine patient symptom therapy vaccine",
    "law": "attorney copyright court lawsuit liability license licensed plaintiff rights statute",
    "science": "biology chemistry equation experiment hypothesis molecule physics quantum species theorem",
    "sport": "athlete basketball championship coach football league olympic soccer tennis tournament",
}


def with_tokens_and_topic(
    docs: DataFrame, keywords: Mapping[str, str] = KEYWORDS
) -> DataFrame:
    """Add ``n_tokens``, the alphanumeric token count, and the ``topic`` with the most distinct keyword matches.

    Ties go to the topic listed first. Texts with no keywords, including null and empty texts, are labelled ``general``.
    """
    word_lists = [words.split() for words in keywords.values()]
    tokens_col = unique_column_name(docs, "tokens")
    matches_col = unique_column_name(docs, "found")
    tokenized = docs.withColumn(
        tokens_col,
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"[\p{L}\p{N}]+"), 0),
    )
    matched = tokenized.withColumn(
        matches_col,
        F.array_intersect(
            tokens_col, nested_literal(sum(word_lists, []), "array<string>")
        ),
    )
    keywords_by_topic = nested_literal([[], *word_lists], "array<array<string>>")
    match_counts = F.transform(
        keywords_by_topic, lambda words: F.size(F.array_intersect(words, matches_col))
    )
    topic = F.get(
        nested_literal([DEFAULT_TOPIC, *keywords], "array<string>"),
        array_argmax(match_counts),
    )
    return matched.withColumns(
        {"n_tokens": F.size(tokens_col).cast("long"), "topic": topic}
    ).drop(tokens_col, matches_col)
