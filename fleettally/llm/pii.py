"""Detect and mask PII using regex patterns and a character-level tagger.

The tagger scans each text in sliding windows with 50% overlap. Candidate spans from all windows of
a text are then resolved together: pattern spans are always kept, and the non-overlapping subset of
the remaining spans with the highest total score is selected.
"""

import re
import string
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from fleettally.llm.arrays import flatten_code_points, lengths_to_offsets
from fleettally.llm.frames import make_batch_udf, temp_column_name, sanitize_text
from fleettally.llm.pii_examples import Example
from fleettally.llm.pii_patterns import (
    AT_MARK,
    EMAIL,
    KINDS,
    MIN_DIGITS,
    Span,
    extract_digits,
    find_pattern_spans,
)
from fleettally.llm.tagger import Tagger

WINDOW = 128
STRIDE = WINDOW // 2
# Spans this close to an interior window boundary are left to the adjacent window.
MARGIN = 4
MIN_CONFIDENCE = 0.7

# Characters in a group share one tagger symbol. Unlisted characters map to the first letter group.
_ALIKE = (
    "ghijklmnpqrsuvwxyz",
    "bcef",
    *"adot",
    string.digits,
    " \t",
    "\r\n",
    *string.punctuation,
)
_SYMBOLS = np.array(
    [
        next((n for n, group in enumerate(_ALIKE) if chr(c).lower() in group), 0)
        for c in range(128)
    ]
)
_FEWEST_DIGITS = min(MIN_DIGITS.values())
_WINDOWS_AT_ONCE = 128
_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)


def train_tagger(
    examples: Sequence[Example], steps: int = 500, seed: int = 0
) -> Tagger:
    """Train a tagger on labelled examples, such as those from ``pii_examples.corpus_examples``."""
    windows, tags = [], []
    for text, spans in examples:
        char_tags = np.zeros(len(text) + WINDOW, np.intp)
        for span in _merge_overlapping_spans(spans):
            char_tags[span.start : span.end] = 2 * span.kind + 2
            char_tags[span.start] -= 1
        for start in _window_starts(len(text)):
            windows.append(text[start : start + WINDOW])
            tags.append(char_tags[start : start + WINDOW])
    if not windows:
        raise ValueError("there are no examples to learn from")
    tagger = Tagger(len(_ALIKE), len(KINDS), seed=seed)
    tagger.fit(_encode_windows(windows), np.array(tags).T, steps)
    return tagger


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``pii`` column with the ``kind``, ``start``, ``end`` and ``by_pattern`` of each span.

    Offsets are code points in ``text``, ``end`` is exclusive, and spans are sorted by start, then
    kind. Only pattern spans of different kinds may overlap. Null and empty texts have no spans.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = [[]] * len(texts)
        for row, (pattern_spans, tagger_spans) in detect_spans(texts, tagger).items():
            spans = sorted(
                [(span, True) for span in pattern_spans]
                + [(span, False) for span in tagger_spans]
            )
            spans_by_row[row] = [
                (KINDS[s.kind], s.start, s.end, by_pattern) for s, by_pattern in spans
            ]
        return pa.array(spans_by_row, pa.list_(_SPAN))

    return_type = (
        "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    )
    return docs.withColumn(
        "pii", make_batch_udf(detect_batch, return_type)(sanitize_text())
    )


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span with a label like ``[EMAIL]``, leaving rows without PII unchanged.

    Overlapping spans are merged and take the label of the first.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        masked_texts = [None] * len(texts)
        for row, (pattern_spans, tagger_spans) in detect_spans(texts, tagger).items():
            masked_texts[row] = _mask_with_labels(
                texts[row].as_py(), pattern_spans + tagger_spans
            )
        return pa.array(masked_texts, pa.string())

    masked_col = temp_column_name()
    docs = docs.withColumn(
        masked_col, make_batch_udf(mask_batch, "string")(sanitize_text())
    )
    return docs.withColumn("text", coalesce(masked_col, "text")).drop(masked_col)


def detect_spans(
    texts: pa.Array, tagger: Tagger
) -> dict[int, tuple[list[Span], list[Span]]]:
    """Map the row index of each text containing PII to its pattern spans and tagger spans.

    Every span requires an at sign (possibly obfuscated) or several digits, so texts and windows
    without them are safely skipped. Pattern spans are masked as plain words before tagging;
    otherwise the tagger would merge them with adjacent values.
    """
    rows = np.flatnonzero(
        pc.match_substring_regex(texts, f"[0-9]|{AT_MARK}").fill_null(False)
    )
    candidates = dict(zip(rows.tolist(), texts.take(rows).to_pylist()))
    matches_by_row = {row: find_pattern_spans(text) for row, text in candidates.items()}
    masked_texts = {
        row: _mask_preserving_length(text, matches_by_row[row])
        for row, text in candidates.items()
    }
    scores = _score_candidate_spans(masked_texts, tagger)
    spans_by_row = {}
    for row, pattern_spans in matches_by_row.items():
        tagger_spans = resolve_span_overlaps(scores[row], pattern_spans)
        if pattern_spans or tagger_spans:
            spans_by_row[row] = (pattern_spans, tagger_spans)
    return spans_by_row


def resolve_span_overlaps(
    scores: Mapping[Span, float], fixed_spans: Sequence[Span]
) -> list[Span]:
    """Select the highest-scoring set of spans that overlap neither each other nor fixed spans."""
    occupied = _merge_overlapping_spans(fixed_spans)

    def is_unoccupied(span: Span) -> bool:
        next_index = bisect_right(occupied, span.start, key=lambda other: other.end)
        return next_index == len(occupied) or occupied[next_index].start >= span.end

    spans = sorted(filter(is_unoccupied, scores), key=lambda span: (span.end, span))
    predecessor_counts = [
        bisect_right(spans, span.start, key=lambda other: other.end) for span in spans
    ]
    best_scores = [0.0]
    for span, count in zip(spans, predecessor_counts):
        best_scores.append(max(best_scores[-1], best_scores[count] + scores[span]))
    selected, remaining = [], len(spans)
    while remaining:
        if best_scores[remaining] > best_scores[remaining - 1]:
            selected.append(spans[remaining - 1])
            remaining = predecessor_counts[remaining - 1]
        else:
            remaining -= 1
    return selected[::-1]


def _score_candidate_spans(
    texts: Mapping[int, str], tagger: Tagger
) -> dict[int, Counter]:
    """Score each text's plausible spans by length times confidence, summed over all windows."""
    scores = defaultdict(Counter)
    windows = (
        (row, start) for row, text in texts.items() for start in _marked_windows(text)
    )
    for batch in batched(windows, _WINDOWS_AT_ONCE):
        symbols = _encode_windows(
            [texts[row][start : start + WINDOW] for row, start in batch]
        )
        for window_index, kind, start, end, confidence in tagger.spans(symbols):
            row, offset = batch[window_index]
            text = texts[row]
            in_left_margin = offset > 0 and start < MARGIN
            in_right_margin = offset + WINDOW < len(text) and end > WINDOW - MARGIN
            span = _trim_span(Span(offset + start, kind, offset + end), text)
            is_complete = not (in_left_margin or in_right_margin)
            if (
                is_complete
                and confidence >= MIN_CONFIDENCE
                and _is_plausible(span, text)
            ):
                scores[row][span] += confidence * (span.end - span.start)
    return scores


def _trim_span(span: Span, text: str) -> Span:
    """Clip a span to the text and trim leading and trailing whitespace."""
    value = text[span.start : span.end]
    start = span.start + len(value) - len(value.lstrip())
    return Span(start, span.kind, start + len(value.strip()))


def _window_starts(length: int) -> range:
    return range(0, max(length - STRIDE, 1), STRIDE)


def _marked_windows(text: str) -> Iterator[int]:
    code_points = flatten_code_points([text])[0]
    weights = ((code_points >= ord("0")) & (code_points <= ord("9"))).astype(np.int8)
    weights[[match.start() for match in re.finditer(AT_MARK, text)]] = _FEWEST_DIGITS
    prefix_sums = lengths_to_offsets(weights)
    starts = np.array(_window_starts(len(text)))
    window_sums = (
        prefix_sums[np.minimum(starts + WINDOW, len(text))] - prefix_sums[starts]
    )
    return iter(starts[window_sums >= _FEWEST_DIGITS].tolist())


def _encode_windows(windows: Sequence[str]) -> np.ndarray:
    code_points = flatten_code_points(
        [window.ljust(WINDOW, "\n") for window in windows]
    )[0]
    return _SYMBOLS[np.minimum(code_points, 127)].reshape(-1, WINDOW).T


def _is_plausible(span: Span, text: str) -> bool:
    """Check that a span meets its kind's requirements and does not split a word or number."""
    edges = [
        text[pos - 1 : pos + 1] for pos in (span.start, span.end) if 0 < pos < len(text)
    ]
    if any(edge.isascii() and edge.isalnum() for edge in edges):
        return False
    value = text[span.start : span.end]
    if span.kind == EMAIL:
        return (
            re.fullmatch(rf"\w.*({AT_MARK}).*(\.|dot).*\w", value, re.IGNORECASE)
            is not None
        )
    return len(extract_digits(value)) >= MIN_DIGITS[span.kind]


def _merge_overlapping_spans(spans: Sequence[Span]) -> list[Span]:
    merged = []
    for span in sorted(spans):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(span.end, merged[-1].end))
        else:
            merged.append(span)
    return merged


def _mask_with_labels(text: str, spans: Sequence[Span]) -> str:
    return _replace_spans(text, spans, lambda span: f"[{KINDS[span.kind].upper()}]")


def _mask_preserving_length(text: str, spans: Sequence[Span]) -> str:
    return _replace_spans(text, spans, lambda span: "x" * (span.end - span.start))


def _replace_spans(
    text: str, spans: Sequence[Span], get_replacement: Callable[[Span], str]
) -> str:
    parts, position = [], 0
    for span in _merge_overlapping_spans(spans):
        parts += [text[position : span.start], get_replacement(span)]
        position = span.end
    return "".join(parts) + text[position:]
