"""Tests that compare repeated-passage removal with brute-force window counting."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleettally.llm.repeats import remove_repeats
from fleettally.llm.suffixes import bucket_pointers, window_runs
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_records


def generate_repetitive_texts() -> list:
    rng = random.Random(4)
    passage = generate_prose(rng, 60, "fr")
    original = generate_prose(rng, 400)
    self_repeat = generate_prose(rng, 50)
    at_threshold = generate_prose(rng, 100)[:200]
    below_threshold = generate_prose(rng, 100)[:199]
    texts = [
        f"{generate_prose(rng, rng.randrange(40))}{passage}{generate_prose(rng, 30)}"
        for _ in range(40)
    ]
    texts += [apply_random_edits(rng, original, 8) for _ in range(5)] + [passage] * 20
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        f"{self_repeat} # {self_repeat}",
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "cd" * 100 + "c",
        "efg" * 5000,
        self_repeat[:150],
        self_repeat[150:],
    ]
    return [
        *texts,
        "é" + "ü" * 150 + "é",
        "è" + "ü" * 99 + "è",
        generate_prose(rng, 50_000),
        *EDGE_CASE_TEXTS,
    ]


def collect_removal_results(result_df) -> list:
    sorted_rows = sorted(
        collect_records(result_df),
        key=lambda row: (row["doc_id"] or 0, row["text"] or ""),
    )
    return [
        ([tuple(span.values()) for span in row["removed"]], row["kept"])
        for row in sorted_rows
    ]


@pytest.mark.parametrize(
    ("window", "bucket_segments"), [(200, 1000), (200, 2), (13, 10)]
)
def test_removed_bytes_match_brute_force(spark, window, bucket_segments):
    texts = generate_repetitive_texts()
    result_df = remove_repeats(
        create_documents_df(spark, texts), window, bucket_segments
    )
    assert collect_removal_results(result_df) == brute_force.remove_repeated_spans(
        texts, window
    )


def test_salting_skewed_buckets_preserves_results(spark, tiny_hot_keys):
    texts = generate_repetitive_texts()
    assert collect_removal_results(
        remove_repeats(create_documents_df(spark, texts))
    ) == brute_force.remove_repeated_spans(texts, 200)


def test_counts_rows_separately_regardless_of_ids_and_columns(spark):
    rng = random.Random(5)
    duplicate_text, unique_text, shared_text = (
        f"{letter} {generate_prose(rng, 60)}" for letter in "abc"
    )
    texts = [
        shared_text,
        duplicate_text,
        duplicate_text,
        unique_text,
        shared_text + "!",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [None, 1, 1, 1, 2])
    )
    result_df = remove_repeats(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed", "kept"]
    assert collect_removal_results(result_df) == brute_force.remove_repeated_spans(
        texts, 200
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_removal_results(remove_repeats(create_documents_df(spark, []))) == []


@given(st.text("ab\0", max_size=80), st.integers(1, 30))
def test_bucket_pointers_rank_suffixes_by_prefix(text, depth):
    data = np.frombuffer(text.encode(), np.uint8)
    pointers = bucket_pointers(data, np.zeros_like(data), depth)
    ranked = sorted(
        {
            (text[offset : offset + depth], pointers[offset])
            for offset in range(len(text) - depth + 1)
        }
    )
    assert all(a < b and x < y for (a, x), (b, y) in zip(ranked, ranked[1:]))


@given(st.lists(st.text("ab", max_size=40), min_size=1), st.integers(1, 12))
def test_runs_cover_each_window_once_and_equal_windows_share_a_bucket(
    texts, ngram_size
):
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *map(len, texts)])
    runs = window_runs(np.frombuffer(data, np.uint8), offsets, 12, ngram_size)
    buckets = {}
    seen = []
    for text_index, bucket, start, count, _ in zip(*runs.values()):
        for offset in range(start, start + count):
            assert (
                buckets.setdefault(texts[text_index][offset : offset + 12], bucket)
                == bucket
            )
            seen.append((text_index, offset))
    assert seen == [
        (i, offset) for i, text in enumerate(texts) for offset in range(len(text) - 11)
    ]
