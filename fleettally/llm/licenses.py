"""Per-file licence detection across source trees, using only built-in Spark functions.

Notices are matched to templates by the cosine similarity of their unigram and bigram TF-IDF
vectors. Inverse document frequencies are computed from the templates alone, so a file's result does
not depend on what else is scanned. A file with no notice inherits the licence of the nearest
enclosing directory that has a licence file.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    greatest,
    inline,
    length,
    lit,
    log,
    lower,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from fleettally.llm.frames import materialize
from fleettally.llm.license_templates import (
    LICENSE_KEYWORDS,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
)
from fleettally.partitioning.hot_keys import HotKeys
from fleettally.session import get_parallelism
from fleettally.sources.folder import Folder
from fleettally.sources.scratch import create_scratch_folder

UNRECOGNISED = "NOASSERTION"
MAX_TEMPLATE_CHARS = 20_000_000

_LICENSE_FILE = (
    r"(?i)^((un)?licen[sc]e|copying)([-_][\w-]+(\.[0-9]+)?)?(\.(txt|md|rst|lesser))?$"
)
_DIRECTORY_KEY = ["repo", "directory"]
_BLOCK_COMMENT_MARK = r"/\*|\*/|<!--|-->|\"{3}|'{3}"
# A blank line inside a comment can still contain comment markers.
_PARAGRAPH_END = r"\n[^\p{L}\p{N}]*\n"
# The periods in "2.0" and "v. 2" are not sentence boundaries.
_SENTENCE_END = r"[.!?](?<!\bv\.|\bver\.)[\"'”’»)\]]*[\s\h]+|[。！？]"
_STATEMENT_END = r"[\n\r;{}#|]|//"
# Texts are lowercased, so this sentinel cannot occur in them.
_GAP = "X"
# Approximate scoring workload per task: notice characters plus notice-template pairs.
_WORK_PER_TASK = 1 << 20


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    min_cosine: float = 0.65,
) -> DataFrame:
    """Return each file's ``doc_id``, ``repo`` and ``path`` with its detected licence.

    Any line, paragraph or sentence of ``text`` that contains a keyword from ``cues`` is a candidate
    notice, regardless of position. So is each run of consecutive such paragraphs or sentences, and
    the full text of a licence file. Comment markers also act as sentence boundaries. Each notice is
    matched to the template with the highest ``cosine``, provided it is at least ``min_cosine``.
    Within a file, licence grants take precedence over all-rights-reserved notices; matches are then
    ranked by the amount of matched text, with ties broken by identifier. The same ranking applies
    to multiple licence files in one directory.

    ``license_path`` is the file containing the notice, and ``inherited`` is true if that is a
    different file. An unmatched licence file yields ``NOASSERTION`` and still overrides licence
    files in ancestor directories. All licence columns are null if no notice applies. A null text
    has no notices, and a file with a null repo or path does not inherit a licence.
    """
    folder = create_scratch_folder(files.sparkSession, "licenses")
    parsed_df = materialize(_with_notices(files, cues), folder)
    notices = parsed_df.select("file", explode("notices").alias("notice"))
    vectors = materialize(_template_vectors(files.sparkSession, templates), folder)
    distinct_notices = _repartition_notices(
        materialize(notices.select("notice").distinct(), folder), templates
    )
    matches = materialize(_find_best_templates(distinct_notices, vectors), folder)

    file_notices = notices.select("file", _notice_key())
    file_matches = (
        HotKeys.find(file_notices, ["notice_key"])
        .join(file_notices, matches.filter(col("match.cosine") >= min_cosine), "inner")
        .groupBy("file")
        .agg(F.min("match").alias("match"))
    )
    fallback_match = _make_match_struct(
        lit(UNRECOGNISED), lit(None).cast("double"), lit(0.0)
    )
    match = coalesce("match", when(col("declares"), fallback_match))
    scored_df = parsed_df.drop("notices").join(file_matches, "file", "left")
    scored_df = materialize(
        scored_df.withColumn("match", match.withField("path", col("path"))), folder
    )

    resolved_df = HotKeys.find(scored_df, _DIRECTORY_KEY).join(
        scored_df, _resolve_inherited_licenses(scored_df, folder)
    )
    effective_match = coalesce("match", "from_above")
    return resolved_df.select(
        "doc_id",
        "repo",
        "path",
        effective_match["license"].alias("license"),
        effective_match["cosine"].alias("cosine"),
        effective_match["path"].alias("license_path"),
        when(effective_match.isNotNull(), col("match").isNull()).alias("inherited"),
    )


def _with_notices(files: DataFrame, cues: Sequence[str]) -> DataFrame:
    """Extract each file's directory and candidate notices.

    The generated ``file`` id is stable only after the result is materialized.
    """

    def has_keyword(text: Column) -> Column:
        return reduce(
            operator.or_, (text.contains(cue.lower()) for cue in cues), lit(False)
        )

    def merge_adjacent(parts: Column) -> Column:
        """Merge adjacent parts with keywords, ignoring parts without letters (e.g. numbering)."""
        text_parts = F.filter(parts, lambda part: part.rlike(r"\p{L}"))
        masked = transform(
            text_parts, lambda part: when(has_keyword(part), part).otherwise(_GAP)
        )
        return split(array_join(masked, "\n"), f"\n?{_GAP}\n?")

    def split_block(block: Column) -> Column:
        paragraphs = split(block, _PARAGRAPH_END)
        sentences = split(block, _SENTENCE_END)
        statements = split(block, f"{_SENTENCE_END}|{_STATEMENT_END}")
        return concat(
            paragraphs,
            merge_adjacent(paragraphs),
            sentences,
            merge_adjacent(sentences),
            statements,
        )

    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    text = col("text")
    filename = try_element_at("steps", lit(-1))
    is_license_file = coalesce(filename.rlike(_LICENSE_FILE), lit(False))
    blocks = F.filter(split(text, _BLOCK_COMMENT_MARK), has_keyword)
    block_passages = flatten(transform(blocks, split_block))
    passages = F.filter(
        concat(split(text, "\n"), split(text, r"\n\s*\n"), block_passages), has_keyword
    )
    notices = when(is_license_file, array_append(passages, text)).when(
        has_keyword(text), passages
    )
    directory = array_join(
        F.slice("steps", 1, greatest(size("steps") - 1, lit(0))), "/"
    )
    return files.select(
        "doc_id", "repo", "path", path_parts.alias("steps"), lower("text").alias("text")
    ).select(
        "doc_id",
        "repo",
        "path",
        directory.alias("directory"),
        is_license_file.alias("declares"),
        array_distinct(notices).alias("notices"),
        monotonically_increasing_id().alias("file"),
    )


def _notice_key() -> Column:
    return unhex(md5("notice")).alias("notice_key")


def _repartition_notices(
    notices: DataFrame, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add ``notice_key`` and repartition by it, bounding the workload per task.

    A notice's exploded terms are many times larger than its text. Every scoring step groups by this
    key, so the terms are generated and aggregated within one task and never shuffled.
    """
    n_passages = sum(map(len, templates.values()))
    total_work = notices.agg(F.sum(length("notice") + n_passages)).first()[0] or 0
    n_partitions = max(
        get_parallelism(notices.sparkSession), total_work // _WORK_PER_TASK
    )
    return notices.select(_notice_key(), "notice").repartition(
        n_partitions, "notice_key"
    )


def _term_frequencies(notices: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute sublinear unigram and bigram frequencies after normalising versions and spelling."""
    normalized = regexp_replace(
        regexp_replace("notice", "licenc", "licens"), r"(?<=\d)\.0\b", ""
    )
    words = regexp_extract_all(normalized, lit(r"\p{L}+|[0-9]+(\.[0-9]+)?"), 0)
    words_df = notices.select(*keys, words.alias("words"))
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda left, right: concat(left, lit(" "), right)
    )
    return (
        words_df.select(
            *words_df.columns[:-1], explode(concat("words", bigrams)).alias("term")
        )
        .filter("term IS NOT NULL")
        .groupBy(*words_df.columns[:-1], "term")
        .agg((1 + log(count("*"))).alias("frequency"))
    )


def _template_vectors(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each term's ``idf`` and its ``weight`` in each L2-normalised template vector.

    The total template size is validated here because the result is broadcast.
    """
    passages = [
        (spdx_id, text.lower())
        for spdx_id, texts in templates.items()
        for text in texts
    ]
    if not 0 < sum(len(text) for _, text in passages) <= MAX_TEMPLATE_CHARS:
        raise ValueError(f"templates must have 1 to {MAX_TEMPLATE_CHARS} characters")
    spdx_ids, texts = (lit(list(column)) for column in zip(*passages))
    templates_df = spark.range(1, numPartitions=1).select(
        posexplode(texts).alias("template", "notice")
    )

    doc_frequency = count("*").over(Window.partitionBy("term"))
    weight = col("frequency") * col("idf")
    entry = struct(
        "template", "license", "norm", (weight / col("norm")).alias("weight")
    )
    return (
        _term_frequencies(
            templates_df, "template", spdx_ids[col("template")].alias("license")
        )
        .withColumn("idf", 1 + log((1 + len(passages)) / (1 + doc_frequency)))
        .withColumn("norm", sqrt(F.sum(weight**2).over(Window.partitionBy("template"))))
        .groupBy("term", "idf")
        .agg(collect_list(entry).alias("entries"))
    )


def _make_match_struct(
    spdx_id: Column, cosine: Column, matched_weight: Column
) -> Column:
    """Build a match struct that sorts with the highest-priority match first."""
    priority = (
        when(spdx_id == UNRECOGNISED, 2)
        .when(spdx_id == ALL_RIGHTS_RESERVED, 1)
        .otherwise(0)
    )
    return struct(
        priority.alias("standing"),
        F.round(-matched_weight, 6).alias("unmatched"),
        spdx_id.alias("license"),
        cosine.alias("cosine"),
    )


def _find_best_templates(notices: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the best ``match`` per distinct notice. Out-of-vocabulary terms get the lowest IDF."""
    weight = col("frequency") * coalesce("idf", lit(1.0))
    notice_norm = sqrt(F.sum(weight**2).over(Window.partitionBy("notice_key")))
    terms = (
        _term_frequencies(notices, "notice_key")
        .join(broadcast(vectors), "term", "left")
        .withColumn("share", weight / notice_norm)
    )
    cosine = col("cosine")
    match = _make_match_struct(col("license"), cosine, cosine * col("norm"))
    return (
        terms.select("notice_key", "share", inline("entries"))
        .groupBy("notice_key", "template", "license", "norm")
        .agg(F.round(F.sum(col("share") * col("weight")), 9).alias("cosine"))
        .groupBy("notice_key")
        .agg(min_by(match, struct(-cosine, match)).alias("match"))
    )


def _resolve_inherited_licenses(files: DataFrame, folder: Folder) -> DataFrame:
    """Map each directory with files to the nearest licence file's match, in it or an ancestor."""
    directory_licenses = (
        files.filter("declares")
        .groupBy("repo", col("directory").alias("ancestor"))
        .agg(F.min("match").alias("match"))
    )
    path_parts = array_remove(split("directory", "/"), "")
    ancestor_paths = transform(
        sequence(lit(0), size(path_parts)),
        lambda n: array_join(F.slice(path_parts, 1, n), "/"),
    )
    directories = files.select(_DIRECTORY_KEY).dropna().distinct()
    ancestors = directories.select(
        *_DIRECTORY_KEY, posexplode(ancestor_paths).alias("depth", "ancestor")
    )
    ancestors = materialize(ancestors, folder)
    return (
        HotKeys.find(ancestors, ["repo", "ancestor"])
        .join(ancestors, directory_licenses, "inner")
        .groupBy(_DIRECTORY_KEY)
        .agg(max_by("match", "depth").alias("from_above"))
    )
