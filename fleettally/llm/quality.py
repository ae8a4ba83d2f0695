"""Document quality rules based on repetition counts and distance from language profiles.

A language profile has two histograms: the typical proportions of character classes, and the
proportions of its most common words, grouped into log2 rank bands. Each document is compared with
its tagged language and the corpus's major languages. The nearest profile by Jensen-Shannon distance
is used, so that a wrong or missing language tag does not cause a rejection.
"""

import json
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    length,
    lit,
    percentile,
    row_number,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from fleettally.llm.arrays import (
    to_struct_array,
    chunk_by_size,
    flatten_code_points,
    mix_hashes,
    is_duplicated,
    lengths_to_offsets,
    offsets_to_run_indices,
    value_lengths,
)
from fleettally.llm.frames import (
    SLICE_SIZE,
    slice_batches,
    materialize,
    temp_column_name,
    sanitize_text,
    with_fields,
)
from fleettally.llm.words import Words, nonempty_parts, shingle_hashes, split_words
from fleettally.sources.scratch import create_scratch_folder

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)
SYMBOLS = "#*$%&|<>"
WORD_BANDS = 5
REPEAT_WORDS = 5

_SHARE_STEPS = 1000
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, reference_lang string, char_distance double, word_distance double"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    Sampling noise gives a sample of n items a squared distance proportional to 1 / n. Each squared
    threshold is therefore raised by ``noise / n``, and is skipped below its minimum sample size.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.2
    char_noise: float = 8.0
    min_compared_chars: int = 50
    max_word_distance: float = 0.28
    word_noise: float = 4.0
    min_compared_words: int = 25

    def fails_base(self, n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
        """Return whether each document is too short or too repetitive."""
        is_repetitive = 100 * n_repeat_words > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | is_repetitive

    def keeps(self, metrics: Column, n_chars: Column, has_profile: Column) -> Column:
        """Return whether a document passes. Word distance applies only to profiled languages."""
        char_threshold = self.max_char_distance**2 + try_divide(
            lit(self.char_noise), n_chars
        )
        word_noise = try_divide(lit(self.word_noise), metrics["n_words"])
        is_char_outlier = metrics["char_distance"] ** 2 > char_threshold
        is_word_outlier = (
            metrics["word_distance"] ** 2 > self.max_word_distance**2 + word_noise
        )
        return ~(
            metrics["base_failed"] | is_char_outlier | has_profile & is_word_outlier
        ).eqNullSafe(True)


@dataclass(frozen=True)
class LanguageProfile:
    """A language's ranked common words, word distribution and character class distribution.

    ``word_shares`` has one entry per rank band, plus a final entry for all other words.
    """

    lang: str | None
    common_words: list[str]
    word_shares: np.ndarray
    char_shares: np.ndarray


@dataclass(frozen=True)
class LanguageProfiles:
    """The ``major`` language profiles, sent to every task, and an optional ``minor`` DataFrame.

    ``minor`` has ``lang`` and ``summary`` columns and may be arbitrarily large.
    """

    major: Sequence[LanguageProfile] = ()
    minor: DataFrame | None = None

    def is_major(self) -> Column:
        """Return whether a document is tagged with a major language."""
        langs = [profile.lang for profile in self.major]
        return when(_lang().isNull(), None in langs).otherwise(
            _lang().isin(langs).eqNullSafe(True)
        )

    def with_own(self, docs: DataFrame, summary_col: str) -> DataFrame:
        """Add each document's minor-language summary, or null if there is none.

        Documents in major languages bypass the join to avoid a shuffle.
        """
        unjoined_df = docs.withColumn(summary_col, lit(None).cast("string"))
        join_key = temp_column_name()
        if self.minor is None:
            return unjoined_df
        minor_docs = docs.where(~self.is_major())
        joined_df = minor_docs.join(
            self.minor.toDF(join_key, summary_col),
            _lang().eqNullSafe(col(join_key)),
            "left",
        )
        return unjoined_df.where(self.is_major()).union(joined_df.drop(join_key))


def fit_language_profiles(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    min_words: int = 1000,
    major_languages: int = 256,
) -> LanguageProfiles:
    """Fit one profile per ``lang``, including null, from all documents that pass the base rules.

    Character class proportions are medians over documents, making them robust to outliers.
    Languages with fewer than ``min_words`` words get no profile: their documents are still
    assessed, but not on word distance. Only the ``major_languages`` largest profiles are collected
    to the driver; the rest stay in the shared scratch folder.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            languages = batch["lang"].dictionary_encode(null_encoding="encode")
            for index, lang in enumerate(languages.dictionary):
                counts = _count_frequencies(
                    batch["text"].filter(pc.equal(languages.indices, index)), rules
                )
                yield from counts.append_column(
                    "lang", pa.repeat(lang, len(counts))
                ).to_batches()

    counts_df = (
        docs.select(col("lang").cast("string"), sanitize_text().alias("text"))
        .mapInArrow(
            count_partition,
            "word string, n long, char_class int, share int, lang string",
        )
        .groupBy("lang", "word", "char_class", "share")
        .agg(F.sum("n").alias("n"))
    )
    with create_scratch_folder(docs.sparkSession, "language-counts") as scratch_dir:
        summaries_df = _summarize_languages(materialize(counts_df, scratch_dir)).where(
            col("total") >= min_words
        )
        summaries_df = materialize(
            summaries_df, create_scratch_folder(docs.sparkSession, "languages")
        )
    top_languages = summaries_df.orderBy(desc("total"), "lang").take(
        major_languages + 1
    )
    profiles = LanguageProfiles(
        tuple(
            _parse_language_profile(row.summary)
            for row in top_languages[:major_languages]
        )
    )
    if len(top_languages) <= major_languages:
        return profiles
    return LanguageProfiles(
        profiles.major, summaries_df.where(~profiles.is_major()).drop("total")
    )


def assess_quality(
    docs: DataFrame, profiles: LanguageProfiles, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each document.

    Words are split on ASCII whitespace, and a null text has none. ``word_chars`` counts their code
    points, ``n_symbols`` the characters in ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` the words in five-word shingles that repeat
    within the text. ``kept`` is false if ``base_failed`` or if a distance exceeds its threshold.
    Distances are null if the text is too short to compare or no profile is available. A null
    ``lang`` is assumed to be one of the languages that have a profile.
    """
    summary_col = temp_column_name()
    metrics_df = with_fields(
        profiles.with_own(docs, summary_col),
        _metrics_column(profiles.major, summary_col, rules),
    )
    metrics = struct("n_words", "base_failed", "char_distance", "word_distance")
    return metrics_df.withColumn(
        "kept", _passes_rules(metrics, profiles, summary_col, rules)
    ).drop(summary_col)


def filter_by_quality(
    docs: DataFrame, profiles: LanguageProfiles, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``assess_quality`` flags as ``kept``, unchanged."""
    summary_col = temp_column_name()
    passes_rules = _passes_rules(
        _metrics_column(profiles.major, summary_col, rules),
        profiles,
        summary_col,
        rules,
    )
    return profiles.with_own(docs, summary_col).where(passes_rules).drop(summary_col)


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) from each row of counts to a distribution."""
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(distribution * np.log2(np.maximum(distribution, 1e-300))).sum(axis=-1)

    divergence = (
        entropy((observed + reference) / 2)
        - (entropy(observed) + entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _lang() -> Column:
    return col("lang").cast("string")


def _passes_rules(
    metrics: Column, profiles: LanguageProfiles, summary_col: str, rules: QualityRules
) -> Column:
    has_profile = _lang().isNull() | profiles.is_major() | col(summary_col).isNotNull()
    return rules.keeps(metrics, length("text"), has_profile)


def _metrics_column(
    major_profiles: Sequence[LanguageProfile], summary_col: str, rules: QualityRules
) -> Column:
    def compute_batch_metrics(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, summaries in batches:
            for chunk in chunk_by_size(value_lengths(texts), SLICE_SIZE):
                yield _compute_metrics(
                    texts[chunk], major_profiles, summaries[chunk], rules
                )

    return arrow_udf(compute_batch_metrics, _METRICS_SCHEMA)(
        sanitize_text(), summary_col
    )


def _compute_metrics(
    texts: pa.Array,
    major_profiles: Sequence[LanguageProfile],
    summaries: pa.Array,
    rules: QualityRules,
) -> pa.Array:
    words = split_words(texts)
    class_counts = _class_counts(texts)
    n_words = np.diff(words.offsets)
    n_chars = class_counts.sum(axis=1)
    n_repeats = _count_repeated_words(words)
    base_failed = rules.fails_base(n_words, n_repeats)

    langs, distances = _find_nearest_language(words, class_counts, major_profiles)
    for summary in summaries.drop_null().unique():
        rows = np.flatnonzero(pc.equal(summaries, summary).fill_null(False))
        profile = _parse_language_profile(summary.as_py())
        minor_distances = _find_nearest_language(
            split_words(texts.take(rows)), class_counts[rows], [profile]
        )[1]
        is_closer = ~(
            (distances[:, rows] ** 2).sum(axis=0) <= (minor_distances**2).sum(axis=0)
        )
        langs[rows[is_closer]], distances[:, rows[is_closer]] = (
            profile.lang,
            minor_distances[:, is_closer],
        )

    char_distances, word_distances = distances
    char_distances[n_chars < rules.min_compared_chars] = np.nan
    word_distances[n_words < rules.min_compared_words] = np.nan
    return to_struct_array(
        n_words=n_words,
        word_chars=n_chars - class_counts[:, CHARACTER_CLASSES.index("space")],
        n_symbols=class_counts[:, CHARACTER_CLASSES.index("symbol")],
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=n_repeats,
        base_failed=base_failed,
        reference_lang=pa.array(langs, pa.string(), mask=n_words == 0),
        char_distance=pa.array(char_distances, from_pandas=True),
        word_distance=pa.array(word_distances, from_pandas=True),
    )


def _find_nearest_language(
    words: Words, class_counts: np.ndarray, profiles: Sequence[LanguageProfile]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's nearest language and its character and word distances to that language."""
    n_texts = len(class_counts)
    if not profiles:
        return np.full(n_texts, None), np.full((2, n_texts), np.nan)
    lowercase_vocab = pc.utf8_lower(words.vocabulary)
    bin_offsets = offsets_to_run_indices(words.offsets) * (WORD_BANDS + 1)
    distances = np.empty((len(profiles), 2, n_texts))
    for index, profile in enumerate(profiles):
        ranks = pc.index_in(lowercase_vocab, pa.array(profile.common_words)).fill_null(
            2**WORD_BANDS - 1
        )
        bands = _rank_to_band(ranks.to_numpy())[words.codes]
        band_counts = np.bincount(
            bin_offsets + bands, minlength=n_texts * (WORD_BANDS + 1)
        ).reshape(n_texts, -1)
        distances[index, 0] = jensen_shannon(class_counts, profile.char_shares)
        distances[index, 1] = jensen_shannon(band_counts, profile.word_shares)
    nearest = (distances**2).sum(axis=1).argmin(axis=0)
    langs = np.array([profile.lang for profile in profiles], object)
    return langs[nearest], distances[nearest, :, np.arange(n_texts)].T.copy()


def _rank_to_band(ranks: np.ndarray) -> np.ndarray:
    return np.log2(ranks + 1).astype(np.int32)


def _character_class(character: str) -> str:
    if character in " \t\n\v\f\r":
        return "space"
    if character in SYMBOLS:
        return "symbol"
    category = unicodedata.category(character)
    if category == "Lu":
        return "capital"
    class_by_category = {"L": "letter", "M": "letter", "N": "digit", "P": "punctuation"}
    return class_by_category.get(category[0], "other")


def _class_counts(texts: pa.Array) -> np.ndarray:
    code_points, offsets = flatten_code_points(texts.to_pylist())
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.int8)
    class_lookup[code_points] = 1
    for code_point in np.flatnonzero(class_lookup):
        class_lookup[code_point] = CHARACTER_CLASSES.index(
            _character_class(chr(code_point))
        )
    n_classes = len(CHARACTER_CLASSES)
    bin_indices = (
        offsets_to_run_indices(offsets) * n_classes + class_lookup[code_points]
    )
    return np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    doc_indices = offsets_to_run_indices(words.offsets)
    doc_word_hashes = mix_hashes(
        (doc_indices.astype(np.int64) << 32 | words.codes).view(np.uint64) + 1
    )
    starts = np.flatnonzero(
        is_duplicated(shingle_hashes(doc_word_hashes, REPEAT_WORDS))
    )
    is_repeated = np.zeros(len(doc_indices), bool)
    for offset in range(REPEAT_WORDS):
        is_repeated[starts + offset] = True
    return np.diff(lengths_to_offsets(is_repeated)[words.offsets])


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = nonempty_parts(pc.split_pattern(texts, "\n"))
    distinct_keys = np.unique(
        offsets_to_run_indices(lines.offsets).astype(np.int64) << 32 | lines.codes
    )
    return np.diff(lines.offsets) - np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_frequencies(texts: pa.Array, rules: QualityRules) -> pa.Table:
    """Return word counts and per-text character class proportions for texts passing base rules."""
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    passes_base = ~rules.fails_base(n_words, _count_repeated_words(words)) & (
        n_words > 0
    )
    counts = np.bincount(
        words.codes[np.repeat(passes_base, n_words)], minlength=len(words.vocabulary)
    )
    word_counts = pa.table(
        {"word": pc.utf8_lower(words.vocabulary), "n": counts}
    ).filter(counts > 0)

    class_counts = _class_counts(texts)[passes_base]
    shares = np.rint(
        _SHARE_STEPS * class_counts / class_counts.sum(axis=1, keepdims=True)
    ).astype(np.int32)
    class_ids = np.indices(shares.shape, np.int32)[1]
    share_counts = pa.table(
        {
            "n": np.ones(shares.size, int),
            "char_class": class_ids.ravel(),
            "share": shares.ravel(),
        }
    )
    return pa.concat_tables([word_counts, share_counts], promote_options="default")


def _summarize_languages(counts_df: DataFrame) -> DataFrame:
    """Aggregate each ``lang`` into a ``total`` word count and a JSON ``summary`` of its profile."""
    counts_df = counts_df.withColumn("language", struct("lang"))
    words_df = counts_df.where("word IS NOT NULL")
    rank_window = Window.orderBy(desc("n"), "word")
    common_words_df = (
        words_df.withColumn("rank", row_number().over(rank_window.partitionBy("lang")))
        .where(col("rank") < 2**WORD_BANDS)
        .groupBy("language")
        .agg(sort_array(collect_list(struct("rank", "word", "n"))).alias("common"))
    )
    medians_df = (
        counts_df.where("char_class IS NOT NULL")
        .groupBy("language", "char_class")
        .agg(percentile("share", 0.5, col("n")).alias("median"))
        .groupBy("language")
        .agg(sort_array(collect_list(struct("char_class", "median"))).alias("classes"))
    )
    totals_df = words_df.groupBy("lang").agg(F.sum("n").alias("total"))
    totals_df = totals_df.select(struct("lang").alias("language"), "total")
    return (
        totals_df.join(common_words_df, "language")
        .join(medians_df, "language")
        .select("language.lang", "total", "common.word", "common.n", "classes.median")
        .select("lang", "total", to_json(struct("*")).alias("summary"))
    )


def _parse_language_profile(summary: str) -> LanguageProfile:
    fields = json.loads(summary)
    total = fields["total"]
    counts = fields["n"]
    medians = fields["median"]
    band_counts = np.bincount(_rank_to_band(np.arange(len(counts))), counts, WORD_BANDS)
    return LanguageProfile(
        lang=fields.get("lang"),
        common_words=fields["word"],
        word_shares=np.append(band_counts, total - band_counts.sum()) / total,
        char_shares=np.array(medians) / max(sum(medians), 1),
    )
