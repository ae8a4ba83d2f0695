"""Generate training examples for the PII tagger from an unlabelled corpus.

Corpus snippets are labelled with the regex patterns, then augmented with synthetic values: PII in
formats that the patterns miss, and similar-looking non-PII numbers as hard negatives.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence
from itertools import cycle
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, regexp_instr

from fleettally.functions.draws import uniform
from fleettally.llm.frames import sanitize_text
from fleettally.llm.pii_patterns import (
    CARD,
    EMAIL,
    IP,
    MIN_DIGITS,
    PHONE,
    Span,
    find_pattern_spans,
)

# Synthetic value templates: 9 is any digit, h a hex digit, W a word and D a top-level domain.
VALUE_TEMPLATES = {
    EMAIL: (
        "W@W.D",
        "W.W@W.D",
        "W.99@W9.W.D",
        "W_W99@W-W.D",
        "W @ W.D",
        "W.W @ W . D",
        "W [at] W [dot] D",
        "W.W[at]W[dot]D",
        "W99 (at) W (dot) D",
        "W(at)W.D",
        "W.W [at] W.D",
        "W {at} W {dot} W {dot} D",
        "W <at> W.D",
    ),
    IP: (
        "199.199.9.99",
        "99.99.199.9",
        "9.199.99.199",
        "199.99.99.99",
        "199[.]99[.]9[.]199",
        "99.199.99[.]99",
        "2001:hhh:99hh:9:hh99:hhhh:99h:hhhh",
        "2001:hh9:99h::hh99:9",
    ),
    CARD: (
        "9999999999999999",
        "9999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999.9999.9999.9999",
        "9999 999999 99999",
    ),
    PHONE: (
        "+9 (999) 999-9999",
        "+99 99 9999 9999",
        "+999999999999",
        "+9-999-999-9999",
        "(999) 999-9999",
        "(999)999-9999",
        "999-999-9999",
        "999.999.9999",
        "9-999-999-9999",
        "9999 999 9999",
        "99 99 99 99 99",
        "(999) 9999 9999",
    ),
    None: (
        "9999",
        "9999",
        "99",
        "999",
        "9.9",
        "9.9.",
        "99.99%",
        "$9,999.99",
        "9,999,999",
        "99999",
        "9999-99-99",
        "99/99/9999",
        "99.99.9999",
        "99:99:99",
        "9999-99-99 99:99",
        "9999-9999",
        "v9.99.9",
        "version 9.9.9",
        "(9999)",
        "pp. 999-999",
        "#999999",
        "99999999",
        "9999999999",
        "99.999999",
        "ISBN 999-9-99-999999-9",
        "@W",
        "W99",
        "hhhhhhhh-hhhh-hhhh-hhhh-hhhhhhhhhhhh",
        "h" * 32,
        'W = "' + "h" * 40 + '"',
        "W.D/W/9999",
        "9999, 9999, 9999",
        "999 999",
    ),
}
PLAIN_TEXT = "Write or call at any time, and we will answer as soon as we can. Thanks for reading!"

_SNIPPET_CHARS = 96
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es", "io", "info")
_LONG_NUMBER = re.compile(
    rf"(?<!\w)[0-9](?:\W{{0,2}}[0-9]){{{MIN_DIGITS[PHONE] - 1},}}(?!\w)|@"
)


class Example(NamedTuple):
    """A training text with all of its PII spans."""

    text: str
    spans: list[Span]


def corpus_examples(
    docs: DataFrame, count: int = 4000, max_snippets: int = 1000, seed: int = 0
) -> list[Example]:
    """Generate ``count`` examples from a hash-based sample of up to ``max_snippets`` snippets."""
    first_match_pos = regexp_instr("text", lit("[0-9@]"))
    snippet = col("text").substr(
        greatest(first_match_pos - 32, lit(1)), lit(_SNIPPET_CHARS)
    )
    sample_key = uniform(seed, "snippet", "doc_id", "text")
    sample = (
        docs.select(sanitize_text().alias("text"), sample_key.alias("draw"))
        # Downsample first so that each task does not send its own full top N to be ranked.
        .filter(col("draw") * docs.count() < 2 * max_snippets)
        .select(snippet.alias("snippet"), "draw")
        .orderBy("draw", "snippet")
        .take(max_snippets)
    )
    examples = generate_synthetic_examples([row.snippet for row in sample], seed)
    return [next(examples) for _ in range(count)]


def generate_synthetic_examples(
    snippets: Sequence[str], seed: int = 0
) -> Iterator[Example]:
    """Yield examples indefinitely by inserting synthetic values between the words of snippets."""
    rng = random.Random(seed)
    labelled = (
        Example(snippet, find_pattern_spans(snippet))
        for snippet in [PLAIN_TEXT, *snippets]
    )
    for example in cycle(
        [example for example in labelled if _is_fully_labelled(example)]
    ):
        for kind in (
            rng.choice(list(VALUE_TEMPLATES)),
            rng.choice(list(VALUE_TEMPLATES)),
            None,
        ):
            example = _inject_value(example, kind, rng)
        yield example


def _is_fully_labelled(example: Example) -> bool:
    """Check that no potential PII missed by the patterns remains outside the labelled spans."""
    return all(
        any(span.start <= match.start() < span.end for span in example.spans)
        for match in _LONG_NUMBER.finditer(example.text)
    )


def _inject_value(example: Example, kind: int | None, rng: random.Random) -> Example:
    text, spans = example
    insert_positions = [
        match.end()
        for match in re.finditer(r"(^|(?<=[^\d\s]{2})\s)(?=[^\d\s]{2}|$)", text)
        if not any(span.start <= match.end() <= span.end + 1 for span in spans)
    ]
    if not insert_positions:
        return example
    pos = rng.choice(insert_positions)
    value = _generate_value(rng.choice(VALUE_TEMPLATES[kind]), rng)
    prefix, suffix = rng.choice(
        [("", "")] * 6 + [("", ","), ("", "."), ("", "!!"), '""', "<>"]
    )
    inserted = prefix + value + suffix + rng.choice("     \n")
    spans = [
        (
            Span(s.start + len(inserted), s.kind, s.end + len(inserted))
            if s.start > pos
            else s
        )
        for s in spans
    ]
    if kind is not None:
        spans.append(Span(pos + len(prefix), kind, pos + len(prefix) + len(value)))
    return Example(text[:pos] + inserted + text[pos:], sorted(spans))


def _generate_value(template: str, rng: random.Random) -> str:
    generators = {
        "9": lambda: rng.choice(string.digits),
        "h": lambda: rng.choice("0123456789abcdef"),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8))),
        "D": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
