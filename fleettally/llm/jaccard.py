"""Near-duplicate document detection using an exact Jaccard similarity join on word shingles.

The join itself is the metric-space join in ``voronoi``. Pivots cannot separate unrelated texts,
which are all at distance 1 from each other, so the initial regions are built here, in three steps
that preserve every matching pair:

1. Deduplicate identical shingle sets.
2. Prune sets that have too many unshared shingles to reach the threshold.
3. Partition the remaining sets into regions connected by rare shingles.

Shingles are compared by their 64-bit hashes. Joins on a shingle, a set or a group are salted, since
any of these keys may be shared by a large part of the corpus.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from fleettally.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    run_start_mask,
)
from fleettally.llm.components import connected_components
from fleettally.llm.frames import (
    make_batch_udf,
    document_key,
    materialize,
    temp_column_name,
    sanitize_text,
)
from fleettally.llm.voronoi import join_regions
from fleettally.llm.words import shingle_hashes, split_words
from fleettally.partitioning.hot_keys import HotKeys
from fleettally.sources.scratch import create_scratch_folder

REGION_WEIGHT = 1_500_000

# Up to 1 / _CHANCE_RATIO of the overlap required for a match may be ignored as coincidental.
_CHANCE_RATIO = 16


@dataclass(frozen=True)
class Similarity:
    """Documents match if the Jaccard index of their shingle sets is at least ``threshold``.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words is one shingle. Null or blank text has no shingles and matches nothing.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator()
        )
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        words = split_words(pc.ascii_lower(texts))
        shingle_size = self.shingle_words
        hashes = words.hashes()
        shingles = shingle_hashes(hashes, shingle_size).view(np.int64)
        sets = []
        for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
            if end - start < shingle_size:
                doc_shingles = shingle_hashes(
                    hashes[start:end], max(end - start, 1)
                ).view(np.int64)
            else:
                doc_shingles = np.sort(shingles[start : end - shingle_size + 1])
            sets.append(doc_shingles[run_start_mask(doc_shingles)])
        return sets

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size must share with any match."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return floor((size.cast("long") * numerator + denominator - 1) / denominator)


def find_similar_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    region_weight: int = REGION_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    ``component_id`` is the smallest id in the row's connected component, including its own, and
    ``n_links`` counts its direct matches. Duplicate rows match each other, and null ids sort last.
    A task holds at most about twice ``region_weight`` shingles.
    """
    return _assign_groups(docs, similarity, region_weight).select(
        col("key.id").alias("doc_id"),
        "n_shingles",
        col("leader.id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    region_weight: int = REGION_WEIGHT,
) -> DataFrame:
    """Keep the lowest-id row of each ``find_similar_groups`` group, with all its columns."""
    key_col = temp_column_name()
    leaders = _assign_groups(docs, similarity, region_weight).filter("key = leader")
    return (
        docs.withColumn(key_col, document_key())
        .join(leaders.select(col("key").alias(key_col)), key_col, "semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _assign_groups(
    docs: DataFrame, similarity: Similarity, region_weight: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``n_links`` and group-minimum key, ``leader``."""
    spark = docs.sparkSession
    results_dir = create_scratch_folder(spark, "similar-groups")
    with create_scratch_folder(spark, "probes") as work_dir:
        profiles = materialize(_build_set_profiles(docs, similarity), work_dir)
        doc_profiles = materialize(profiles.drop("probes"), results_dir)
        sets = materialize(_deduplicate_sets(profiles, similarity), results_dir)

    with create_scratch_folder(spark, "regions") as work_dir:
        candidates = materialize(
            _recompute_shingle_sets(docs, sets.filter("may_link"), similarity), work_dir
        )
        regions = connected_components(
            _rare_shingle_edges(candidates, similarity), work_dir
        )
        regions = regions.union(
            regions.select("root").distinct().select("root", "root")
        )
        members = candidates.join(regions, "node").withColumn(
            "region", col("root").cast("string")
        )
        matches = materialize(
            join_regions(members, similarity.threshold, region_weight, work_dir),
            work_dir,
        )

        roots = connected_components(matches.select("node", "root"), work_dir)
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        linked = sets.join(roots, "node", "left").join(link_counts, "node", "left")
        linked = linked.select(
            "fingerprint",
            "key",
            coalesce("root", "node").alias("root"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        linked = materialize(linked.filter("n_links > 0"), results_dir)

    leaders = linked.groupBy("root").agg(F.min("key").alias("leader"))
    set_groups = HotKeys.find(linked, ["root"]).join(
        linked.drop("key"), leaders, "inner"
    )
    doc_groups = HotKeys.find(doc_profiles, ["fingerprint"]).join(
        doc_profiles, set_groups
    )
    return doc_groups.select(
        "key",
        "n_shingles",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("leader", "key").alias("leader"),
    )


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(sets), lengths_to_offsets([len(shingles) for shingles in sets])
    )


def _build_set_profiles(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Summarize each row's shingle set. The ``node`` id is nondeterministic until materialized.

    ``probes`` samples shingles by hash range, at twice the fraction that a match may be missing.
    """
    max_probe_hash = int(min(2 * (1 - similarity.threshold), 1) * (2**64 - 1)) - 2**63

    def compute_profiles(texts: pa.Array) -> pa.Array:
        sets = similarity.shingle_sets(texts)
        return to_struct_array(
            n_shingles=[len(shingles) for shingles in sets],
            fingerprint=[
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
            ],
            probes=_sets_to_list_array(
                [shingles[shingles <= max_probe_hash] for shingles in sets]
            ),
        )

    profile_udf = make_batch_udf(
        compute_profiles, "n_shingles long, fingerprint binary, probes array<long>"
    )
    profiles = docs.select(
        document_key().alias("key"), profile_udf(sanitize_text()).alias("set")
    )
    return profiles.select("key", "set.*", monotonically_increasing_id().alias("node"))


def _deduplicate_sets(profiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Deduplicate non-empty sets. ``may_link`` is false if unshared probes rule out a match."""
    by_set = profiles.filter("n_shingles > 0").groupBy("fingerprint", "n_shingles")
    min_node = F.min("node").alias("node")
    unshared_counts = (
        by_set.agg(min_node, first("probes").alias("probes"))
        .select("node", explode("probes").alias("probe"))
        .groupBy("probe")
        .agg(min_node, count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("unshared"))
    )
    size = col("n_shingles")
    may_link = size - coalesce("unshared", lit(0)) >= similarity.least_overlap(size)
    return (
        by_set.agg(min_node, F.min("key").alias("key"), count("*").alias("copies"))
        .join(unshared_counts, "node", "left")
        .select("node", "fingerprint", "key", "copies", may_link.alias("may_link"))
    )


def _recompute_shingle_sets(
    docs: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Recompute all shingles of the given sets from one representative document each."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        return _sets_to_list_array(similarity.shingle_sets(texts))

    elements = make_batch_udf(compute_shingles, "array<long>")(sanitize_text()).alias(
        "elements"
    )
    return (
        docs.select(document_key().alias("key"), "text")
        .join(sets, "key")
        .select("node", "copies", "text")
        .dropDuplicates(["node"])
        .select("node", "copies", elements)
    )


def _rare_shingle_edges(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Build edges connecting any two matching sets via the smallest node with a shared shingle.

    Prefix filtering drops each set's most frequent shingles, so boilerplate creates no edges. All
    sets use the same frequency order, so matches still share more than twice ``slack`` shingles.
    Each set can then drop ``slack`` more: those that form its lowest-weight edges.
    """
    shingles = sets.select(
        "node",
        similarity.least_overlap(F.size("elements")).alias("overlap"),
        explode("elements").alias("shingle"),
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("node").alias("first"))
        .filter("holders > 1")
    )
    by_frequency = sort_array(collect_list(struct("holders", "first")), asc=False)
    overlap = col("overlap")
    # The slack of any matching set is at most this set's ``overlap / _CHANCE_RATIO``.
    slack = floor(similarity.least_overlap(overlap) / _CHANCE_RATIO)
    rare_shingle_nodes = F.slice(
        "firsts", overlap - 2 * floor(overlap / _CHANCE_RATIO), F.size("firsts")
    )
    edges = (
        HotKeys.find(shingles, ["shingle"])
        .join(shingles, shared_shingles, "inner")
        .groupBy("node", "overlap")
        .agg(by_frequency["first"].alias("firsts"))
        .filter(F.size("firsts") >= overlap)
        .select("node", "overlap", explode(rare_shingle_nodes).alias("first"))
        .groupBy("node", "overlap", "first")
        .count()
    )
    weight_window = Window.partitionBy("node", "overlap").orderBy("count", "first")
    edges = edges.withColumn("so_far", F.sum("count").over(weight_window))
    return edges.filter(col("so_far") > slack).select("node", "first")
