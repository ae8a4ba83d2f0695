"""Brute-force reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import chain, combinations, groupby

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_similar_texts(
    texts: list, shingle_size: int, threshold: Fraction
) -> list[tuple]:
    """Return each text's index, distinct shingle count, component ID and similarity graph degree."""
    shingle_sets = []
    for text in texts:
        words = WORD_PATTERN.findall(
            re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingle_sets.append({" ".join(words[i : i + shingle_size]) for i in starts})
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(set_a & set_b))
        and overlap >= threshold * (len(set_a) + len(set_b) - overlap)
    ]
    components = find_connected_components(range(len(shingle_sets)), edges)
    degrees = Counter(chain(*edges))
    return [
        (i, len(shingles), components[i], degrees[i])
        for i, shingles in enumerate(shingle_sets)
    ]


def leaks(
    texts: list, items: list, shingle_size: int, threshold: Fraction
) -> dict[int, list[tuple]]:
    """Find the items leaked into each text by weighted shingle overlap in a sliding window.

    Each match is the item index, the best similarity, and the offset of the first matched word.
    """

    def get_shingles(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return [
            " ".join(words[i : i + shingle_size])
            for i in range(len(words) - shingle_size + 1)
        ]

    texts, items = list(map(get_shingles, texts)), list(map(get_shingles, items))
    item_counts = Counter(chain(*map(set, items)))
    matches = {text_index: [] for text_index in range(len(texts))}
    for item_index, item in enumerate(items):
        weights = {shingle: Fraction(1, item_counts[shingle]) for shingle in item}
        window_size = len(item) + 2 * int((1 - threshold) * len(item))
        min_score = threshold * (total_weight := sum(weights.values()))
        for text_index, text in enumerate(texts):
            if (
                not item
                or sum(weights[shingle] for shingle in weights.keys() & text)
                < min_score
            ):
                continue
            windows = [
                weights.keys() & text[i : i + window_size] for i in range(len(text))
            ]
            scores = [sum(weights[shingle] for shingle in window) for window in windows]
            if (best_score := max(scores)) >= min_score:
                start = next(
                    i
                    for i in range(scores.index(best_score), len(text))
                    if text[i] in weights
                )
                matches[text_index].append(
                    (item_index, float(best_score / total_weight), start)
                )
    return matches


def remove_repeated_spans(texts: list, window_size: int) -> list[tuple[list, bytes]]:
    """Remove repeated byte spans and return each text's removed ranges and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + window_size] for i in range(len(data) - window_size + 1)]
        for data in encoded
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    results = []
    for data, text_windows in zip(encoded, windows):
        removal_mask = bytearray(len(data))
        for i, window in enumerate(text_windows):
            if counts[window] > 1:
                removal_mask[i : i + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def quality_counts(text: str | None) -> tuple:
    """Return a text's quality counts, followed by whether it fails the base quality rules.

    The counts are of words, characters in words, symbols, duplicate lines, and words in repeated
    5-grams.
    """
    text = text or ""
    words = WORD_PATTERN.findall(text)
    ngram_starts = defaultdict(list)
    for i in range(len(words) - 4):
        ngram_starts[tuple(words[i : i + 5])].append(i)
    repeated_positions = {
        i + n
        for starts in ngram_starts.values()
        if len(starts) > 1
        for i in starts
        for n in range(5)
    }
    lines = sorted(line for line in text.split("\n") if WORD_PATTERN.search(line))
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(list(groupby(lines))),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_card_number(value: str) -> bool:
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(_extract_digits(value)))
    ]
    return (
        14 <= len(luhn_terms) <= 19
        and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_pii(text: str | None) -> list[tuple[str, int, int]]:
    """Return the type, start and end of each PII match, sorted by start and then rule order."""
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
