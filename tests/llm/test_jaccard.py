"""Tests for the Jaccard similarity join and connected components against a brute-force reference."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleettally.llm import voronoi
from fleettally.llm.components import connected_components
from fleettally.llm.jaccard import Similarity, drop_near_duplicates, find_similar_groups
from fleettally.llm.voronoi import assign_cells
from fleettally.sources.scratch import create_scratch_folder
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import rows, override_setting


def generate_near_duplicate_texts() -> list:
    """Generate a corpus in which about a third of the texts are near-duplicates of one text.

    The rest are a long chain of cumulative edits, small clusters, boilerplate and edge cases.
    """
    rng = random.Random(1)
    hot_text, chain_text, boilerplate = (
        generate_prose(rng, 120),
        generate_prose(rng, 150),
        generate_prose(rng, 80),
    )
    texts = [apply_random_edits(rng, hot_text, rng.randrange(5)) for _ in range(150)]
    texts += [chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(150)]
    for n_words in (3, 8, 20, 60, 300, 3000):
        original = generate_prose(rng, n_words)
        texts += [
            apply_random_edits(rng, original, n_edits)
            for n_edits in (0, 1, 1, 2, n_words // 40)
        ]
    texts += [
        f"{generate_prose(rng, rng.randrange(40))} {boilerplate}" for _ in range(80)
    ]
    texts += [hot_text.upper(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("length", "threshold", "region_weight"),
    [
        (3, Fraction(9, 10), 10**6),
        (5, Fraction(4, 5), 20_000),
        (1, Fraction(1, 2), 10**6),
    ],
)
def test_groups_and_link_counts_match_brute_force(
    spark, length, threshold, region_weight
):
    texts = generate_near_duplicate_texts()
    groups_df = find_similar_groups(
        create_documents_df(spark, texts), Similarity(length, threshold), region_weight
    )
    assert rows(groups_df) == brute_force.cluster_similar_texts(
        texts, length, threshold
    )


def test_salting_hot_shingles_sets_and_groups_preserves_results(spark, tiny_hot_keys):
    texts = (
        generate_near_duplicate_texts() + [generate_prose(random.Random(28), 30)] * 200
    )
    groups_df = find_similar_groups(create_documents_df(spark, texts))
    assert rows(groups_df) == brute_force.cluster_similar_texts(
        texts, 5, Fraction(4, 5)
    )


def test_group_much_larger_than_region_is_joined_in_tiles(spark):
    rng = random.Random(25)
    original = generate_prose(rng, 200)
    texts = [apply_random_edits(rng, original, rng.randrange(4)) for _ in range(400)]
    groups_df = find_similar_groups(
        create_documents_df(spark, texts), Similarity(3, 0.9), region_weight=20_000
    )
    assert rows(groups_df) == brute_force.cluster_similar_texts(
        texts, 3, Fraction(9, 10)
    )


def test_single_word_variants_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(voronoi, "_join_in_memory", None)
    original = generate_prose(random.Random(27), 100)
    docs_df = create_documents_df(spark, [f"{original} page{i}" for i in range(3000)])
    groups_df = find_similar_groups(docs_df, region_weight=20_000)
    assert set(rows(groups_df, "component_id", "n_links")) == {(0, 2999)}


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{i}" for i in range(13)]
    texts = [" ".join(words[:count]) for count in (8, 9, 10, 11, 13)]
    groups_df = find_similar_groups(
        create_documents_df(spark, texts), Similarity(1, 0.9)
    )
    assert rows(groups_df) == [
        (0, 8, 0, 0),
        (1, 9, 1, 1),
        (2, 10, 1, 2),
        (3, 11, 1, 1),
        (4, 13, 4, 0),
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids_and_conflicting_columns(
    spark,
):
    rng = random.Random(2)
    first, second, third = (generate_prose(rng, 200) for _ in range(3))
    texts = [first, first, first + " more", second, second, third, third, "", ""]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [5, 5, 3, None, 3, None, None, 8, 9])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {(3, first + " more"), (3, second), (None, third), (8, ""), (9, "")}
    assert (
        deduplicated_df.count() == len(expected)
        and set(rows(deduplicated_df, "doc_id", "text")) == expected
    )


def test_empty_table_has_no_groups(spark):
    assert rows(find_similar_groups(create_documents_df(spark, []))) == []


@given(
    st.lists(
        st.tuples(st.frozensets(st.integers(0, 7), min_size=1), st.booleans()),
        min_size=3,
    ),
    st.sampled_from([0.1, 0.25, 0.5]),
)
def test_each_pair_within_radius_is_compared_in_exactly_one_cell(members, radius):
    sets = [shingles for shingles, _ in members]
    home_mask = np.array([is_home for _, is_home in members])
    distances = np.array([[1 - len(a & b) / len(a | b) for b in sets] for a in sets])
    comparison_counts = np.zeros(distances.shape, int)
    for cell_members, cell_home_mask in assign_cells(distances[:3], home_mask, radius):
        comparison_counts[np.ix_(cell_members, cell_members)] += (
            cell_home_mask[:, None] | cell_home_mask
        )
    within_radius = distances <= radius
    assert (
        comparison_counts[within_radius]
        == (home_mask[:, None] | home_mask)[within_radius]
    ).all()


def test_connected_components_merges_chains_and_stars_across_partitions(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(-1000, 1000), 900)
    edges = list(zip(nodes[:300], nodes[1:300])) + [
        (nodes[300], node) for node in nodes[300:600]
    ]
    edges += [tuple(rng.choices(nodes[600:], k=2)) for _ in range(150)] * 2
    with override_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        edges_df = spark.createDataFrame(edges, "a long, b long")
        components_df = connected_components(
            edges_df, create_scratch_folder(spark, "graph")
        )
    expected = brute_force.find_connected_components(nodes, edges).items()
    assert rows(components_df) == sorted(
        (node, root) for node, root in expected if node != root
    )
