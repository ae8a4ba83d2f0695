"""Tests for quality metrics and for filtering clean and synthetic low-quality texts."""

import random

import numpy as np
import pytest

from fleettally.llm.quality import (
    LanguageProfiles,
    assess_quality,
    fit_language_profiles,
    jensen_shannon,
    filter_by_quality,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
JUNK_GENERATORS = {
    "shouting": lambda words: " ".join(f"{word.upper()}!!" for word in words),
    "symbols": lambda words: " ".join(f"{word}$#%" for word in words),
    "keywords": lambda words: " ".join(word for word in words if len(word) > 5),
    "numbers": lambda words: " ".join(
        f"{word} {7919 * n}" for n, word in enumerate(words)
    ),
}


@pytest.fixture(scope="module")
def references(spark):
    rng, langs = random.Random(6), ["en", "fr"] * 40
    texts = [generate_prose(rng, 200, lang) for lang in langs]
    texts[:16] = [JUNK_GENERATORS["shouting"](text.split()) for text in texts[:16]]
    return fit_language_profiles(
        create_documents_df(
            spark, texts + EDGE_CASE_TEXTS, lang=langs + [None] * len(EDGE_CASE_TEXTS)
        )
    )


def test_quality_counts_match_brute_force(spark, references):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 300_000),
        "a b c d e",
        "a b c d e",
        "x " * 9,
        "x " * 10,
    ]
    texts += [
        "".join(rng.choices("ab#é  \n\r", k=rng.randrange(200))) for _ in range(300)
    ]
    texts += [
        f"1 2 3 4 5 {' '.join(map(str, range(10, end)))} 1 2 3 4 5" for end in (49, 50)
    ]
    actual = rows(
        assess_quality(create_documents_df(spark, texts), references),
        "doc_id",
        *COUNT_COLUMNS,
    )
    assert actual == [
        (doc_id, *brute_force.quality_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_profiles_are_fitted_per_language_and_ignore_junk(references):
    profiles_by_lang = {profile.lang: profile for profile in references.major}
    assert {
        lang: profile.common_words[0] for lang, profile in profiles_by_lang.items()
    } == {"en": "the", "fr": "de"}
    assert set(COMMON_WORDS["fr"][:10]) <= set(profiles_by_lang["fr"].common_words)
    assert profiles_by_lang["en"].char_shares[0] > 0.75


def test_keeps_clean_texts_with_wrong_language_tag_and_drops_junk(spark, references):
    rng = random.Random(8)
    clean_texts = [
        generate_prose(rng, size, lang)
        for size in (12, 30, 80, 2000) * 5
        for lang in ("en", "fr")
    ]
    junk_texts = [
        generate_junk(generate_prose(rng, 400).split())
        for generate_junk in JUNK_GENERATORS.values()
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, clean_texts + junk_texts, lang="fr")
    )
    filtered_df = filter_by_quality(docs_df.union(docs_df), references)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "text") == sorted((text,) for text in clean_texts * 2)
    assert rows(assess_quality(docs_df, references), "doc_id", "reference_lang")[
        6:8
    ] == [(6, "en"), (7, "fr")]


def test_language_without_profile_is_not_scored_against_other_vocabularies(
    spark, references
):
    foreign_text = generate_prose(random.Random(26), 400).replace(" ", "u ")
    docs_df = create_documents_df(
        spark,
        [foreign_text] * 3 + [foreign_text.upper()],
        lang=["rare", "en", None, "rare"],
    )
    assert rows(filter_by_quality(docs_df, references), "doc_id") == [(0,)]


@pytest.mark.parametrize("major_languages", [0, 1, 3])
def test_each_language_uses_own_vocabulary_regardless_of_major_language_count(
    spark, major_languages
):
    rng = random.Random(30)
    langs = ["en", "en", "fr", None] * 8

    def generate_text(lang):
        return (
            generate_prose(rng, 300, lang)
            if lang
            else generate_prose(rng, 300).replace(" ", "u ")
        )

    texts = [generate_text(lang) for lang in langs]
    texts[:4] = [JUNK_GENERATORS["keywords"](text.split()) for text in texts[:4]]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*texts, None], lang=[*langs, "fr"])
    )
    profiles = fit_language_profiles(docs_df, major_languages=major_languages)
    assert len(profiles.major) == major_languages

    expected = list(enumerate(langs))[4:]
    filtered_df = filter_by_quality(docs_df, profiles)
    assert (
        rows(
            assess_quality(docs_df, profiles).filter("kept"), "doc_id", "reference_lang"
        )
        == expected
    )
    assert (
        filtered_df.columns == docs_df.columns
        and rows(filtered_df, "doc_id", "lang") == expected
    )


def test_metrics_are_computed_once_per_text(spark, references, capsys):
    docs_df = create_documents_df(spark, ["some text"])
    for result_df in (
        filter_by_quality(docs_df, references),
        assess_quality(docs_df, references),
    ):
        result_df.explain()
        assert capsys.readouterr().out.count("apply(") == 1


def test_short_texts_and_missing_profiles_use_only_base_rules(spark, references):
    assert fit_language_profiles(create_documents_df(spark, [])) == LanguageProfiles()
    docs_df = create_documents_df(spark, ["1 2 3 4 5 6 7 8 9 0", None])
    for profiles in (references, LanguageProfiles()):
        actual = rows(
            assess_quality(docs_df, profiles),
            "doc_id",
            "kept",
            "char_distance",
            "word_distance",
        )
        assert actual == [(0, True, None, None), (1, False, None, None)]


def test_jensen_shannon_distance_matches_known_values():
    distances = jensen_shannon(np.array([[3, 0], [0, 5], [2, 2]]), np.array([1.0, 0.0]))
    np.testing.assert_allclose(distances, [0, 1, 0.557923], atol=1e-6)
