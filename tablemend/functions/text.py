"""Expressions on free text. Null text is treated as empty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a sequence of two or more Unicode letters, numbers or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def terms(text: Column) -> Column:
    """Tokenize the full text into lowercase terms, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(_null_to_empty(text)), F.lit(TERM_PATTERN), 0)


def text_length(text: Column) -> Column:
    """Return the text length in Unicode code points."""
    return F.length(_null_to_empty(text)).cast("bigint")


def _null_to_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))
