"""PII detection and redaction using anchor expansion.

A single Aho-Corasick pass over the text finds every *anchor*: an at-sign, a digit, a URL scheme, or a keyword such as
"IBAN". A small parser for each PII kind then expands the anchor to a candidate span, which is validated. The remaining
text is never rescanned, so the cost is linear in text length regardless of the number of kinds.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.functions.columns import as_list, require_choice
from tablemend.llm.texts import TEXT, map_texts

Bounds = tuple[int, int]
Span = tuple[str, int, int]


class Kind(NamedTuple):
    """A kind of personal data.

    ``expand`` gets the text, the bounds of an anchor, and the end of the kind's previous candidate, before which it
    must not reach. It returns the bounds of a candidate, or nothing.
    """

    anchors: Iterable[str]
    expand: Callable[[str, int, int, int], Bounds | None]
    is_valid: Callable[[str], bool] = bool


_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_OBFUSCATED_DOMAIN = re.compile(
    r"[A-Za-z0-9-]+(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]+)+"
)
_URL_USERINFO = re.compile(r"[^\s/?#@]+(?=@[\w\[])")
_STREET_ADDRESS_PREFIX = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w'.-]*|[0-9]+(?:st|nd|rd|th))){1,4}\Z"
)
_ADDRESS_LOOKBACK_CHARS = 80
# Separators allowed between a keyword and its value, e.g. "account no. 123" or 'token = "abc"'.
_NUMBER_PREFIX = r"(?i: ?(?:number|no\.?))?(?: is)?[ :#=]{1,4}"
_ASSIGNMENT = r"""["']? {0,3}[:=] {0,3}["']?"""


def _parse_email(
    domain: re.Pattern, text: str, start: int, end: int, floor: int
) -> Bounds | None:
    local_start = start
    while local_start > floor and text[local_start - 1] in _EMAIL_LOCAL_CHARS:
        local_start -= 1
    domain_match = domain.match(text, end) if local_start < start else None
    return (local_start, domain_match.end()) if domain_match else None


def _parse_url_userinfo(text: str, start: int, end: int, floor: int) -> Bounds | None:
    match = _URL_USERINFO.match(text, end)
    return match.span() if match else None


def _parse_street_address(text: str, start: int, end: int, floor: int) -> Bounds | None:
    if text[start:end].islower() or text[end : end + 1].isalnum():
        return None
    match = _STREET_ADDRESS_PREFIX.search(
        text, max(floor, start - _ADDRESS_LOOKBACK_CHARS), start
    )
    return (match.start(), end) if match else None


def _make_anchored_parser(value_regex: str) -> Callable:
    """Build a parser for values that start with their anchor."""
    pattern = re.compile(value_regex)

    def expand(text: str, start: int, end: int, floor: int) -> Bounds | None:
        match = pattern.match(text, start)
        return match.span() if match else None

    return expand


def _make_keyword_parser(separator_regex: str, value_regex: str) -> Callable:
    """Build a parser for values that follow a keyword anchor. The keyword must not be the suffix of a longer word."""
    pattern = re.compile(f"{separator_regex}({value_regex})")

    def expand(text: str, start: int, end: int, floor: int) -> Bounds | None:
        match = (
            None if start and text[start - 1].isalpha() else pattern.match(text, end)
        )
        return match.span(1) if match else None

    return expand


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _has_digit_count(fewest: int, most: int, value: str) -> bool:
    return fewest <= sum(map(value.count, string.digits)) <= most


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    """Validate a card number's length and Luhn checksum."""
    if not _has_digit_count(13, 19, value):
        return False
    digits = _extract_digits(value)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_iban(value: str) -> bool:
    """Validate an IBAN's minimum length and ISO 13616 mod-97 checksum."""
    compact = value.replace(" ", "")
    number = int(
        "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    )
    return len(compact) >= 15 and number % 97 == 1


def _is_social_security_number(value: str) -> bool:
    digits = "".join(map(str, _extract_digits(value)))
    return (
        "000" < digits[:3] < "900"
        and digits[:3] != "666"
        and digits[3:5] != "00"
        and digits[5:] != "0000"
    )


PII_KINDS = {
    "email": Kind(["@"], partial(_parse_email, _DOMAIN)),
    "ip": Kind(
        string.digits, _make_anchored_parser(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_ip
    ),
    "card": Kind(
        string.digits, _make_anchored_parser(r"[0-9](?:[ -]?[0-9])+"), _is_card_number
    ),
    "phone": Kind(
        ["+"],
        _make_anchored_parser(r"\+[0-9][ ().0-9-]+[0-9]"),
        partial(_has_digit_count, 9, 15),
    ),
    "spelled_email": Kind(
        ["[at]", "(at)", " [at] ", " (at) "], partial(_parse_email, _OBFUSCATED_DOMAIN)
    ),
    "local_phone": Kind(
        ["tel:", "tel.", "phone", "telephone", "mobile", "fax"],
        _make_keyword_parser(
            f"(?:{_NUMBER_PREFIX})?", r"\(?[0-9][ ().0-9-]{5,22}[0-9](?![0-9])"
        ),
        partial(_has_digit_count, 7, 15),
    ),
    "login": Kind(["://"], _parse_url_userinfo),
    "secret": Kind(
        [
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "api-key",
            "apikey",
            "access_key",
        ],
        _make_keyword_parser(_ASSIGNMENT, r"""[^\s"',;]{6,}"""),
        lambda value: not value.rstrip(".").isalpha(),
    ),
    "access_key": Kind(
        ["akia", "ghp_"],
        _make_anchored_parser(r"\b(?:AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36})\b"),
    ),
    "iban": Kind(
        ["iban"],
        _make_keyword_parser(
            _NUMBER_PREFIX,
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        ),
        _is_iban,
    ),
    "account": Kind(
        ["account", "acct"],
        _make_keyword_parser(_NUMBER_PREFIX, r"[0-9][0-9-]{4,24}[0-9]\b"),
        partial(_has_digit_count, 6, 20),
    ),
    "ssn": Kind(
        ["ssn", "social security"],
        _make_keyword_parser(_NUMBER_PREFIX, r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}\b"),
        _is_social_security_number,
    ),
    "address": Kind(
        [" street", " avenue", " road", " boulevard", " lane", " drive"],
        _parse_street_address,
    ),
}


def find_pii(
    docs: DataFrame, kinds: str | Iterable[str] = tuple(PII_KINDS)
) -> DataFrame:
    """Add ``spans``, an array of PII matches as ``(kind, start, end)`` with end-exclusive code point offsets.

    Spans are ordered by position in ``kinds``, then by start offset. Spans of the same kind never overlap: the leftmost
    candidate is used, and substrings of a candidate that fails validation are not retried. Null or empty text has no
    spans. Each row is scanned independently and in full, so ids and duplicate rows do not affect the result. Empty
    input returns an empty DataFrame, and an existing ``spans`` column is overwritten.
    """
    kinds = _validate_kinds(kinds)

    def detect_batch(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
        )
        return pa.array(_find_spans(texts, kinds), pa.list_(span_type))

    return docs.withColumn(
        "spans",
        map_texts(detect_batch, "array<struct<kind string, start int, end int>>"),
    )


def redact_pii(
    docs: DataFrame, kinds: str | Iterable[str] = tuple(PII_KINDS)
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, merging overlapping spans and preserving nulls."""
    kinds = _validate_kinds(kinds)

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_spans, texts.to_pylist(), _find_spans(texts, kinds)),
            pa.string(),
        )

    return docs.withColumn(
        TEXT, F.when(F.col(TEXT).isNotNull(), map_texts(redact_batch, "string"))
    )


def _validate_kinds(kinds: str | Iterable[str]) -> list[str]:
    kinds = as_list(kinds)
    for kind in kinds or [None]:
        require_choice("kind of personal data", kind, PII_KINDS)
    return kinds


def _find_spans(texts: pa.Array, kinds: Sequence[str]) -> list[list[Span]]:
    automaton = ahocorasick.Automaton()
    for kind in kinds:
        for anchor in PII_KINDS[kind].anchors:
            automaton.add_word(
                anchor, [*automaton.get(anchor, []), (kind, len(anchor))]
            )
    automaton.make_automaton()
    anchor_matches = map(automaton.iter, pc.ascii_lower(texts).to_pylist())
    return [
        _expand_anchors(text, matches, kinds)
        for text, matches in zip(texts.to_pylist(), anchor_matches)
    ]


def _expand_anchors(
    text: str, anchor_matches: Iterable[tuple[int, list]], kinds: Sequence[str]
) -> list[Span]:
    spans, last_end_by_kind = [], {}
    for last_index, entries in anchor_matches:
        for kind, length in entries:
            start = last_index + 1 - length
            floor = last_end_by_kind.get(kind, 0)
            if start >= floor and (
                bounds := PII_KINDS[kind].expand(text, start, last_index + 1, floor)
            ):
                last_end_by_kind[kind] = bounds[1]
                if PII_KINDS[kind].is_valid(text[slice(*bounds)]):
                    spans.append((kind, *bounds))
    return sorted(spans, key=lambda span: (kinds.index(span[0]), span[1]))


def _redact_spans(text: str, spans: Iterable[Span]) -> str:
    parts, offset = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])
