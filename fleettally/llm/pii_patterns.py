"""PII kinds and the regex patterns that match their standard formats."""

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(KINDS))

# An at sign, or an obfuscated form such as "[at]" used to evade email scrapers.
AT_MARK = r"@|[\[({<][aA][tT][\])}>]"
# Minimum digit count for a plausible value of each numeric kind.
MIN_DIGITS = {IP: 4, CARD: 13, PHONE: 7}

_PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
# A match that fails at the start of a run fails throughout it; skip retries to avoid quadratic time.
_LOOKBEHIND_GUARDS = (r"(?<![A-Za-z0-9._%+-])", r"(?<![0-9])", "", "")
_MATCH_REGEXES = [re.compile(pattern) for pattern in _PATTERNS]
_SEARCH_REGEXES = [
    re.compile(guard + pattern) for guard, pattern in zip(_LOOKBEHIND_GUARDS, _PATTERNS)
]


class Span(NamedTuple):
    """A half-open range of code points, ``[start, end)``. Spans sort by start, then kind."""

    start: int
    kind: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, dropping those that fail validation."""
    return sorted(
        span for span in find_pattern_matches(text) if is_valid_span(span, text)
    )


def find_pattern_matches(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches without validating them."""
    for kind, (match_regex, search_regex) in enumerate(
        zip(_MATCH_REGEXES, _SEARCH_REGEXES)
    ):
        position = 0
        while match := match_regex.match(text, position) or search_regex.search(
            text, position
        ):
            yield Span(match.start(), kind, position := match.end())


def is_valid_span(span: Span, text: str) -> bool:
    """Validate IP octets (up to 255), card length and Luhn checksum, or phone digits (10 to 15)."""
    value = text[span.start : span.end]
    if span.kind == IP:
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    digits = extract_digits(value)
    if span.kind == CARD:
        doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
        return (
            14 <= len(digits) <= 19
            and (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0
        )
    return span.kind == EMAIL or 10 <= len(digits) <= 15


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in a string."""
    return re.sub("[^0-9]+", "", value)
