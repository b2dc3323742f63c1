"""Text statistics used by quality rules. Words are separated by ASCII whitespace, and lines by line feeds."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablemend.llm.texts import (
    as_struct,
    build_byte_mask,
    map_texts,
    sum_segments,
    to_utf8_buffers,
    with_struct_fields,
)

REPEAT_WINDOW = 5

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a five-word window that occurs more than once, its first occurrence included",
    "n_lines": "lines with a word",
    "n_marks": "ASCII punctuation characters, symbols included",
    "n_marked_words": "words with ASCII punctuation",
    "n_letterless_words": "words without a letter",
    "n_capital_words": "words whose letters are all capitals",
    "n_echo_words": "words that equal the word before them",
}

_IS_SYMBOL = build_byte_mask(b"#*$%&|<>")
_IS_PUNCTUATION = build_byte_mask(string.punctuation.encode())
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add exact ``STATISTICS`` columns for each full text, without a shuffle. All are 0 for null or blank text."""
    fields = ", ".join(f"{name} long" for name in STATISTICS)
    return with_struct_fields(docs, map_texts(measure_texts, f"struct<{fields}>"))


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Compute the ``STATISTICS`` for each text in an array."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    word_ids, unique_words = encoded.indices.to_numpy(), encoded.dictionary
    is_word = pc.binary_length(unique_words).to_numpy()[word_ids] > 0
    word_ids, text_indices = (
        word_ids[is_word],
        word_lists.value_parent_indices().to_numpy()[is_word],
    )

    per_word = {
        name: values.take(word_ids)
        for name, values in _compute_per_word_counts(unique_words).items()
    }
    per_word["n_repeat_words"] = _in_repeated_window(word_ids, text_indices)
    per_word["n_echo_words"] = (np.diff(word_ids, prepend=-1) == 0) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    counts = {
        name: sum_segments(values, offsets) for name, values in per_word.items()
    } | {"n_words": np.diff(offsets)}

    line_counts = [
        _count_lines(content) for content in texts.cast(pa.large_binary()).to_pylist()
    ]
    counts["n_lines"], counts["n_dup_lines"] = (
        np.array(line_counts, np.int64).reshape(-1, 2).T
    )
    return as_struct(**{name: counts[name] for name in STATISTICS})


def _compute_per_word_counts(words: pa.Array) -> dict[str, np.ndarray]:
    content, offsets = to_utf8_buffers(words)
    punctuation_counts = sum_segments(_IS_PUNCTUATION[content], offsets)
    return {
        "word_chars": pc.utf8_length(words).to_numpy(),
        "n_symbols": sum_segments(_IS_SYMBOL[content], offsets),
        "n_marks": punctuation_counts,
        "n_marked_words": punctuation_counts > 0,
        "n_letterless_words": ~pc.match_substring_regex(words, r"\p{L}").to_numpy(
            zero_copy_only=False
        ),
        "n_capital_words": pc.utf8_is_upper(words).to_numpy(zero_copy_only=False),
    }


def _in_repeated_window(word_ids: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Flag words in n-grams that repeat within a text. Candidates are found by hash, then compared word by word."""
    n_windows = max(len(word_ids) - REPEAT_WINDOW + 1, 0)
    keys = [
        text_indices[:n_windows],
        *(word_ids[shift : shift + n_windows] for shift in range(REPEAT_WINDOW)),
    ]
    hashes = np.zeros(n_windows, np.uint64)
    for key in keys:
        hashes = (hashes + key.astype(np.uint64)) * _HASH_MULTIPLIER
    starts = _find_adjacent_duplicates(np.argsort(hashes), [hashes])
    starts = starts[text_indices[starts] == text_indices[starts + REPEAT_WINDOW - 1]]
    starts = _find_adjacent_duplicates(
        starts[np.lexsort([key[starts] for key in keys])], keys
    )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated


def _find_adjacent_duplicates(order: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
    equals_previous = np.zeros(len(order) + 1, bool)
    equals_previous[1:-1] = np.all([np.diff(key[order]) == 0 for key in keys], axis=0)
    return order[equals_previous[:-1] | equals_previous[1:]]


def _count_lines(content: bytes) -> tuple[int, int]:
    lines = [line for line in content.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))
