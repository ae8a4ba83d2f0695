"""Tests for benchmark decontamination, using synthetic benchmark items."""

import random
from fractions import Fraction

import numpy as np
import pytest

from fleettally.llm import leaks
from fleettally.llm.leaks import MatchConfig, drop_leaks, flag_leaks
from fleettally.llm.simhash import MAX_WINDOW_LENGTH, BitCounts, HammingIndex
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import rows


def create_benchmark_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def collect_leaks_by_document(flagged_df):
    return {row.doc_id: list(map(tuple, row.leaks)) for row in flagged_df.collect()}


def compute_expected_leaks(texts, items):
    return {
        doc_id: [
            (item_id, pytest.approx(similarity), start)
            for item_id, similarity, start in matches
        ]
        for doc_id, matches in brute_force.leaks(
            texts, items, 5, Fraction(4, 5)
        ).items()
    }


@pytest.mark.parametrize("size", [1, 11, MAX_WINDOW_LENGTH])
def test_fingerprints_use_bitwise_majority(size):
    features = np.random.default_rng(0).integers(2**64, size=900, dtype=np.uint64)
    features[300:600] = 2**64 - 1
    bits = features[:, None] >> np.arange(64, dtype=np.uint64) & 1
    majority_bits = (
        np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(axis=2)
        > size / 2
    )
    expected = (majority_bits.astype(np.uint64) << np.arange(64, dtype=np.uint64)).sum(
        axis=1
    )
    assert BitCounts(features).fingerprints(size).tolist() == expected.tolist()


@pytest.mark.parametrize("radius", [0, 5, 8, 9])
def test_hamming_index_search_matches_brute_force(radius):
    rng = random.Random(19)
    fingerprints = [rng.getrandbits(64) for _ in range(50)] * 2
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 12)) for n in range(6000)
    ]
    probes = np.array(
        [rng.choice(fingerprints) ^ mask for mask in flip_masks], np.uint64
    )
    fingerprints = np.array(fingerprints, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    np.testing.assert_array_equal(
        HammingIndex(fingerprints, radius).search(probes), expected
    )


@pytest.mark.parametrize("block_words", [100_000, 500])
def test_detects_items_regardless_of_length_position_and_formatting(spark, block_words):
    rng = random.Random(20)
    items = [
        generate_prose(rng, size, "fr") + " straße"
        for size in (4, 5, 9, 14, 30, 57, 100, 700)
    ]
    texts, expected = [], []
    for item_id, item in enumerate(items):
        reformatted = item.upper().replace(" ", " —\n")
        texts += [
            item,
            f"{generate_prose(rng, 20)} «{reformatted}» {item}",
            f"{generate_prose(rng, 20_000)} {item}",
        ]
        expected += [[(item_id, 1.0, start)] for start in (0, 20, 20_000)]
    words = items[5].split()
    clean_texts = [
        " ".join(words[:28]),
        " ".join(words[28:]),
        " ".join(sorted(words)),
        *EDGE_CASE_TEXTS,
    ]

    benchmark_df = create_benchmark_df(spark, [*items, "too short", None, ""])
    docs_df = create_documents_df(spark, texts + clean_texts)
    flagged_df = flag_leaks(
        docs_df, benchmark_df.union(benchmark_df), block_words=block_words
    )
    assert collect_leaks_by_document(flagged_df) == dict(
        enumerate(expected + [[]] * len(clean_texts))
    )


def test_matches_all_benchmark_blocks_in_single_corpus_scan(spark, monkeypatch):
    monkeypatch.setattr(leaks, "_SLICE_BYTES", 500)
    monkeypatch.setattr(leaks, "_HELD_BYTES", 2_000)
    rng = random.Random(29)
    rows_read = spark.sparkContext.accumulator(0)
    items = [generate_prose(rng, 40) for _ in range(30)]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = create_documents_df(spark, [*items, generate_prose(rng, 40)]).coalesce(1)
    docs_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    clean_df = drop_leaks(docs_df, create_benchmark_df(spark, items), block_words=200)
    assert rows_read.value == len(items) + 1
    assert rows(clean_df, "doc_id") == [(len(items),)]


def test_detects_items_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(leaks, "_WINDOWS_AT_ONCE", 7)
    rng, starts = random.Random(31), range(15)
    # Each item has exactly one window: minimum length for the first, maximum for the second.
    items = ["alpha beta", generate_prose(rng, MAX_WINDOW_LENGTH + 1)]
    texts = [
        f"{generate_prose(rng, start)} {item}" for item in items for start in starts
    ]
    flagged_df = flag_leaks(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, items),
        MatchConfig(2, 1, 0),
    )
    expected = [
        [(item_id, 1.0, start)] for item_id in range(len(items)) for start in starts
    ]
    assert collect_leaks_by_document(flagged_df) == dict(enumerate(expected))


def test_detects_all_truncated_and_most_edited_copies(spark):
    rng = random.Random(21)
    items = [generate_prose(rng, rng.randrange(30, 90)).split() for _ in range(200)]
    truncated = [
        words[3:] if item_id % 2 else words[:-3] for item_id, words in enumerate(items)
    ]
    edited = [list(words) for words in items]
    for words in edited:
        words[rng.randrange(len(words))] = "changed"
    texts = [
        f"{generate_prose(rng, 30)} zz {' '.join(variant)} zz {generate_prose(rng, 30)}"
        for variant in truncated + edited
    ]

    benchmark_df = create_benchmark_df(spark, [" ".join(words) for words in items])
    actual = collect_leaks_by_document(
        flag_leaks(create_documents_df(spark, texts), benchmark_df)
    )
    for item_id, words in enumerate(items):
        assert actual[item_id] == [
            (item_id, pytest.approx(1 - 3 / (len(words) - 4)), 31)
        ]
    assert sum(
        bool(actual[len(items) + item_id]) for item_id in range(len(items))
    ) >= 0.9 * len(items)


def test_detects_all_copies_truncated_at_both_ends(spark):
    rng, items, texts = random.Random(33), [], []
    for size in [69, 104, 156, 233, 234] * 4:
        words, slack = generate_prose(rng, size).split(), MatchConfig().slack(size)
        items.append(" ".join(words))
        texts += [
            " ".join(words[start : size - slack + start]) for start in range(1, slack)
        ]

    actual = collect_leaks_by_document(
        flag_leaks(create_documents_df(spark, texts), create_benchmark_df(spark, items))
    )
    assert sum(map(bool, actual.values())) == len(texts)


def test_detects_edited_copies_iff_similarity_meets_threshold(spark):
    rng = random.Random(34)
    items = [generate_prose(rng, size) for size in range(8, 90)]
    copies = [
        apply_random_edits(rng, item, n_edits)
        for item in items
        for n_edits in (1, 1, 2, 2, 3, 4)
    ]
    texts = [
        f"{generate_prose(rng, 15)} {copy} {generate_prose(rng, 15)}" for copy in copies
    ]

    actual = collect_leaks_by_document(
        flag_leaks(create_documents_df(spark, texts), create_benchmark_df(spark, items))
    )
    expected = compute_expected_leaks(texts, items)
    assert sum(map(bool, actual.values())) == sum(map(bool, expected.values()))
    assert actual == expected


def test_item_with_middle_word_changed_needs_29_words_to_match(spark):
    rng, sizes = random.Random(35), range(5, 40)
    items = [generate_prose(rng, size) for size in sizes]
    texts = [
        " ".join([*words[: len(words) // 2], "changed", *words[len(words) // 2 + 1 :]])
        for words in map(str.split, items)
    ]
    actual = collect_leaks_by_document(
        flag_leaks(create_documents_df(spark, texts), create_benchmark_df(spark, items))
    )
    assert [size for doc_id, size in enumerate(sizes) if actual[doc_id]] == list(
        range(29, 40)
    )


def test_shared_prompt_is_not_flagged_as_leak(spark, tiny_hot_keys):
    rng = random.Random(22)
    prompt = generate_prose(rng, 60)
    items = [f"{prompt} {generate_prose(rng, 6)}" for _ in range(20)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [prompt, prompt, *items[3:5]], [1, 1, 1, None])
    )
    clean_df = drop_leaks(
        docs_df,
        with_conflicting_columns(create_benchmark_df(spark, items)),
        MatchConfig(),
    )
    assert clean_df.columns == docs_df.columns and rows(clean_df, "text") == [
        (prompt,),
        (prompt,),
    ]


@pytest.mark.parametrize("prompt_words", [20, 60])
def test_detects_question_without_shared_prompt(spark, prompt_words):
    rng = random.Random(32)
    prompt = generate_prose(rng, prompt_words)
    questions = [generate_prose(rng, 30) for _ in range(100)]
    items = [f"{prompt} {question}" for question in questions]
    texts = [
        f"{generate_prose(rng, 40)} {question} {generate_prose(rng, 40)}"
        for question in questions
    ]
    texts += questions

    actual = collect_leaks_by_document(
        flag_leaks(create_documents_df(spark, texts), create_benchmark_df(spark, items))
    )
    assert sum(map(bool, actual.values())) == len(texts)
    assert actual == compute_expected_leaks(texts, items)


def test_empty_inputs_return_no_leaks(spark):
    docs_df = create_documents_df(spark, ["one two three four five six"])
    assert collect_leaks_by_document(
        flag_leaks(docs_df, create_benchmark_df(spark, []))
    ) == {0: []}
    assert (
        rows(
            flag_leaks(
                create_documents_df(spark, []),
                create_benchmark_df(spark, ["a b c d e f"]),
            )
        )
        == []
    )
