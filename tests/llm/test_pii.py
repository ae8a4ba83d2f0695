"""Tests for PII patterns, tagging and masking. All addresses and numbers are fictional."""

import random
from itertools import islice, permutations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from fleettally.llm import pii
from fleettally.llm.pii_examples import corpus_examples, generate_synthetic_examples
from fleettally.llm.pii_patterns import KINDS, Span, find_pattern_spans
from fleettally.llm.tagger import Tagger
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_records, rows

FRAGMENTS = [
    *"a_@.+- (\né٣",
    "1",
    "255",
    "256",
    "007",
    "b.c",
    "4111 1111 1111 1111",
    "5550100",
]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(12)
    texts = [generate_prose(rng, 40, lang) for lang in ("en", "fr") * 200]
    return pii.train_tagger(
        corpus_examples(create_documents_df(spark, texts + EDGE_CASE_TEXTS))
    )


@pytest.fixture(scope="module")
def held_out():
    rng = random.Random(13)
    return list(
        islice(
            generate_synthetic_examples(
                [generate_prose(rng, 60) for _ in range(500)], seed=1
            ),
            500,
        )
    )


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@example(
    "a@b.c_d@e.f 1.2.3.4.5.6.7.8 256.1.2.3.4 +4111111111111111@b.c +1 (555) 555-0100"
)
def test_patterns_find_leftmost_valid_matches(text):
    actual = [
        (KINDS[span.kind], span.start, span.end) for span in find_pattern_spans(text)
    ]
    assert actual == brute_force.find_pii(text)


def test_patterns_handle_long_character_runs():
    assert find_pattern_spans("a" * 10**6 + " " + "9" * 10**6 + " @") == []
    assert find_pattern_spans("0" * 10_000 + ".0.0.1") == [
        Span(0, KINDS.index("ip"), 10_006)
    ]


def test_tagger_detects_held_out_spans_missed_by_patterns(tagger, held_out):
    detected = pii.detect_spans(
        pa.array([example.text for example in held_out]), tagger
    )
    expected = {
        (row, span) for row, example in enumerate(held_out) for span in example.spans
    }
    pattern_spans, tagger_spans = (
        {(row, s) for row in detected for s in detected[row][source]}
        for source in (0, 1)
    )
    assert len(pattern_spans & expected) < 0.5 * len(expected)
    assert len((pattern_spans | tagger_spans) & expected) > 0.95 * len(expected)
    assert len(tagger_spans & expected) > 0.95 * len(tagger_spans)


def test_skipping_unmarked_windows_preserves_results(tagger, held_out, monkeypatch):
    texts = pa.array([example.text for example in held_out[:150]])
    detected = pii.detect_spans(texts, tagger)
    monkeypatch.setattr(
        pii, "_marked_windows", lambda text: pii._window_starts(len(text))
    )
    assert pii.detect_spans(texts, tagger) == detected


def test_detects_span_once_regardless_of_window_boundaries(tagger):
    filler = generate_prose(random.Random(14), 100)
    phone = "(555) 555-0142"
    texts = [
        f"{filler[:offset]} {phone} {filler}"
        for offset in range(40, 40 + 2 * pii.WINDOW)
    ]
    detected = pii.detect_spans(pa.array(texts), tagger)
    matches = [
        [texts[row][span.start : span.end] for span in detected[row][1]]
        for row in detected
    ]
    assert matches == [[phone]] * len(texts)


def test_masks_both_adjacent_values(spark, tagger):
    """Patterns match greedily across adjacent numbers, and the longer match fails validation."""
    values = {
        "[EMAIL]": "ann.07@example.com",
        "[IP]": "192.0.2.14",
        "[CARD]": "4111111111111111",
        "[PHONE]": "+1 (555) 555-0142",
    }
    filler = generate_prose(random.Random(33), 20)
    pairs = list(permutations(values, 2))
    texts = [
        f"{filler} {values[first]} {values[second]} {filler}" for first, second in pairs
    ]
    expected = [f"{filler} {first} {second} {filler}" for first, second in pairs]
    masked_df = pii.mask_personal_data(create_documents_df(spark, texts), tagger)
    assert rows(masked_df, "doc_id", "text") == list(enumerate(expected))


def test_overlap_resolution_respects_fixed_spans_and_maximizes_score():
    left = Span(0, 0, 5)
    wide = Span(3, 0, 9)
    right = Span(5, 0, 10)
    conflicting = Span(10, 0, 13)
    scores = {left: 2.0, wide: 3.0, right: 2.0, conflicting: 9.0}
    assert pii.resolve_span_overlaps(scores, [Span(12, 1, 20), Span(13, 2, 15)]) == [
        left,
        right,
    ]
    assert pii.resolve_span_overlaps(scores | {wide: 5.0}, []) == [wide, conflicting]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    tagger = Tagger(n_symbols=4, n_kinds=2, hidden=3)
    tagger.weights = {
        name: rng.normal(0, 0.5, param.shape) for name, param in tagger.weights.items()
    }
    symbols = rng.integers(4, size=(5, 2))
    tags = np.array([[0, 1, 2, 2, 0], [3, 4, 1, 0, 3]]).T
    loss, gradients = tagger.loss_and_gradients(symbols, tags)
    for name, weights in tagger.weights.items():
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            numerical_gradient = (
                tagger.loss_and_gradients(symbols, tags)[0] - loss
            ) / 1e-6
            weights[index] -= 1e-6
            assert numerical_gradient == pytest.approx(
                gradients[name][index], abs=1e-4
            ), (name, index)


def test_tag_sequence_probabilities_sum_to_one_and_most_likely_is_decoded():
    rng = np.random.default_rng(3)
    tagger = Tagger(n_symbols=4, n_kinds=1, hidden=3)
    tagger.weights = {
        name: rng.normal(0, 1, param.shape) for name, param in tagger.weights.items()
    }
    symbols = np.array([[0], [3], [1], [2]])
    losses = {
        tags: tagger.loss_and_gradients(symbols, np.array(tags)[:, None])[0]
        for tags in product(range(3), repeat=4)
    }
    assert sum(np.exp(-loss) for loss in losses.values()) == pytest.approx(1)
    tagged_offsets = {
        offset
        for _, _, start, end, _ in tagger.spans(symbols)
        for offset in range(start, end)
    }
    assert tagged_offsets == set(np.flatnonzero(min(losses, key=losses.get)))


def test_scans_full_documents_and_masks_only_pii_spans(spark, tagger):
    long_text = generate_prose(random.Random(15), 400_000, "fr")
    clean_text = "In 2024 version 3.1 cost $1,250.00 and shipped on 2024-05-17."
    pii_text = (
        "😀 Ask ann@example.com or bob [at] example [dot] org from 192.0.2.1 today."
    )
    masked_text = "😀 Ask [EMAIL] or [EMAIL] from [IP] today."
    texts = [
        pii_text,
        pii_text,
        f"{long_text} {pii_text}",
        clean_text,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts))

    masked_df = pii.mask_personal_data(docs_df, tagger)
    assert masked_df.columns == docs_df.columns
    expected = [masked_text, masked_text, f"{long_text} {masked_text}", *texts[3:]]
    assert rows(masked_df, "doc_id", "text") == list(enumerate(expected))

    spans_by_doc = {
        row["doc_id"]: row["pii"]
        for row in collect_records(pii.find_personal_data(docs_df, tagger))
    }
    assert [tuple(span.values()) for span in spans_by_doc[0]] == [
        ("email", 6, 21, True),
        ("email", 25, 51, False),
        ("ip", 57, 66, True),
    ]
    assert not any(spans_by_doc[doc_id] for doc_id in range(3, len(texts)))


def test_empty_input_yields_training_examples_but_no_rows(spark, tagger):
    assert any(
        example.spans
        for example in corpus_examples(create_documents_df(spark, []), count=10)
    )
    assert rows(pii.find_personal_data(create_documents_df(spark, []), tagger)) == []
