"""Regex detection of PII by its format or surrounding context. Every search runs in linear time in the text length."""

import re
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled range of code points in a text. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip_address(text: str) -> bool:
    return all(
        len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
        for octet in text.split(".")
    )


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# Each kind maps to (prefilter characters, regex, validator). A match counts only if its capture group matched. Where the
# group is optional, the regex consumes a run of leading characters once instead of retrying from each position.
DIGITS = "0123456789"
STRUCTURED_PATTERNS = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?"),
        bool,
    ),
    "ip": (DIGITS, re.compile(r"[0-9]+((?:\.[0-9]+){3})?"), _is_ip_address),
    "card": (DIGITS, re.compile(r"[0-9]((?:[ -]?[0-9])++)"), _is_card_number),
    "phone": (
        "+",
        re.compile(r"\+([0-9][ ().0-9-]+[0-9])"),
        lambda text: 10 <= len(_extract_digits(text)) <= 15,
    ),
}

# Lower-confidence patterns, good enough for labelling training examples. The capture group is the PII.
CONTEXT_PATTERNS = (
    (
        "secret",
        "=:",
        re.compile(
            r"""(?i)(?:password|passwd|secret|token|key) ?[=:] ?["']?(\w[\w.+-]{6,}\w)"""
        ),
    ),
    ("secret", "K", re.compile(r"(AKIA[0-9A-Z]{16})\b")),
    (
        "account",
        DIGITS,
        re.compile(
            r"\b([0-9]{13,19}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}[0-9A-Z]{11,30})\b"
        ),
    ),
    (
        "name",
        ".",
        re.compile(r"(?:Mr\.|Mrs\.|Ms\.|Dr\.|Prof\.) ([A-Z][a-z]+(?: [A-Z][a-z]+)?)\b"),
    ),
    ("name", " ", re.compile(r"y name is ([A-Z][a-z]+(?: [A-Z][a-z]+)?)\b")),
)
# Token patterns for the kinds that may be mentioned again without their context.
MENTION_PATTERNS = {
    "secret": re.compile(r"\w(?:[\w.+-]*\w)?"),
    "name": re.compile(r"\w+"),
}


def _find_with_prefilter(
    pattern: re.Pattern, prefilter_chars: str, text: str
) -> Iterator[re.Match]:
    return pattern.finditer(
        text if any(character in text for character in prefilter_chars) else ""
    )


def formal_spans(text: str) -> list[Span]:
    """Return the valid leftmost, non-overlapping matches of each of the ``STRUCTURED_PATTERNS``, by start and then kind."""
    spans = [
        Span(kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in STRUCTURED_PATTERNS.items()
        for match in _find_with_prefilter(pattern, prefilter_chars, text)
        if match[1] and is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def add_spans(spans: list[Span], further: list[Span]) -> list[Span]:
    """Return ``spans`` plus each span in ``further`` that overlaps no previously accepted span, sorted by start."""
    if not further:
        return spans
    combined = []
    covered = bytearray(max(span.end for span in spans + further))
    for index, span in enumerate(spans + further):
        if index < len(spans) or not any(covered[span.start : span.end]):
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            combined.append(span)
    return sorted(combined, key=lambda span: span.start)


def find_weak_spans(text: str) -> list[Span]:
    """Return structured PII, ``CONTEXT_PATTERNS`` matches, and case-insensitive mentions of matched names and secrets."""
    context_spans = [
        Span(kind, *match.span(1))
        for kind, prefilter_chars, pattern in CONTEXT_PATTERNS
        for match in _find_with_prefilter(pattern, prefilter_chars, text)
    ]
    mentions = []
    for kind, token_pattern in MENTION_PATTERNS.items():
        known_words = {
            word
            for span in context_spans
            if span.kind == kind
            for word in text[span.start : span.end].lower().split()
        }
        matches = token_pattern.finditer(text if known_words else "")
        mentions += [
            Span(kind, *match.span())
            for match in matches
            if match[0].lower() in known_words
        ]
    return add_spans(formal_spans(text), context_spans + mentions)
