"""Test the skew-handling utilities against plain Python, with and without hot keys."""

import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from fleettally.partitioning.blocks import OverlappingBlocks
from fleettally.partitioning.components import label_components
from fleettally.partitioning.hot_keys import HOT_KEY_ROWS_SETTING, SALT, HotKeys
from fleettally.partitioning.joins import skewed_left_join
from fleettally.partitioning.medians import compute_medians, with_median
from fleettally.partitioning.quantiles import compute_exact_quantiles
from fleettally.partitioning.running import (
    with_max_before,
    with_min_before,
    with_position,
    with_sum_before,
)
from fleettally.schemas import LONG, STRING, record
from fleettally.session import get_parallelism
from tests.datasets import create_dataframe
from tests.support import rows, override_setting

SCHEMA = record(key=STRING, at=LONG, value=LONG)
ROW_COUNTS_BY_KEY = {"hot": 600, None: 301, "warm": 40, "pair": 2, "single": 1}
_rng = random.Random(3)
VALUES_BY_KEY = {
    key: [_rng.randrange(-50, 50) for _ in range(size)]
    for key, size in ROW_COUNTS_BY_KEY.items()
}


@pytest.fixture
def skewed(spark):
    records = [
        {"key": key, "at": index, "value": value}
        for key, values in VALUES_BY_KEY.items()
        for index, value in enumerate(values)
    ]
    return create_dataframe(
        spark, SCHEMA, random.Random(4).sample(records, len(records))
    )


@pytest.fixture(params=[100, 100_000], ids=["split", "whole"])
def hot(request, spark, skewed):
    with override_setting(spark, HOT_KEY_ROWS_SETTING, str(request.param)):
        hot_keys = HotKeys.find(skewed, ["key"])
    assert len(hot_keys.hashes) == (2 if request.param == 100 else 0)
    return hot_keys


def test_key_with_a_third_of_rows_is_detected_and_salted(spark):
    df = spark.range(900_000).withColumn("key", expr("if(id % 3 = 0, -1, id % 1000)"))
    hot_keys = HotKeys.find(df, ["key"])
    max_group_size = (
        hot_keys.salted(df).groupBy("key", SALT).count().agg(F.max("count")).first()[0]
    )
    assert len(hot_keys.hashes) == 1 and max_group_size < 40_000


def test_hot_key_count_is_bounded(spark, tiny_hot_keys):
    df = spark.range(100_000).withColumn("key", col("id") % 10_000)
    assert len(HotKeys.find(df, ["key"]).hashes) == 4 * get_parallelism(spark)


@pytest.mark.parametrize(
    ("running", "in_python"),
    [
        (with_max_before, lambda preceding: max(preceding, default=None)),
        (with_min_before, lambda preceding: min(preceding, default=None)),
        (with_sum_before, sum),
    ],
)
def test_running_aggregates(skewed, hot, running, in_python):
    result = rows(
        running(skewed, hot, ["at"], "before", col("value")), "key", "at", "before"
    )
    assert len(result) == sum(ROW_COUNTS_BY_KEY.values())
    assert all(
        actual == in_python(VALUES_BY_KEY[key][:index]) for key, index, actual in result
    )


def test_identical_rows_get_distinct_positions(skewed, hot):
    numbered_df = with_position(
        skewed.select("key", lit(0).alias("at")), hot, ["at"], "position"
    )
    expected = {
        (key, position)
        for key, size in ROW_COUNTS_BY_KEY.items()
        for position in range(size)
    }
    assert (
        numbered_df.count() == len(expected)
        and set(rows(numbered_df, "key", "position")) == expected
    )


@pytest.mark.parametrize("lower", [False, True])
def test_medians(skewed, hot, lower):
    median_fn = statistics.median_low if lower else statistics.median
    for column, values in (
        ("value", VALUES_BY_KEY),
        ("at", {k: range(n) for k, n in ROW_COUNTS_BY_KEY.items()}),
    ):
        expected = {key: median_fn(values[key]) for key in ROW_COUNTS_BY_KEY}
        assert (
            dict(rows(compute_medians(skewed, hot, column, "median", lower)))
            == expected
        )
    annotated = rows(
        with_median(skewed, hot, "at", "median", lower, "n"), "key", "median", "n"
    )
    assert len(annotated) == sum(ROW_COUNTS_BY_KEY.values())
    assert set(annotated) == {
        (key, expected[key], size) for key, size in ROW_COUNTS_BY_KEY.items()
    }


def test_left_join_handles_hot_keys_on_either_side(spark, tiny_hot_keys):
    row_counts = {
        "left": (9, 1),
        "right": (1, 9),
        None: (5, 4),
        "alone": (7, 0),
        "unwanted": (0, 7),
    }
    left_df, right_df = (
        create_dataframe(
            spark,
            SCHEMA,
            [
                {"key": k, column: i}
                for k, n in row_counts.items()
                for i in range(n[side])
            ],
        ).select("key", column)
        for side, column in enumerate(["at", "value"])
    )
    expected = {
        (key, *pair)
        for key, (left_count, right_count) in row_counts.items()
        for pair in itertools.product(range(left_count), range(right_count) or [None])
    }
    hot_keys = (HotKeys.find(df, ["key"]) for df in (left_df, right_df))
    joined = rows(skewed_left_join(left_df, right_df, *hot_keys))
    assert len(joined) == len(expected) and set(joined) == expected


def test_overlapping_blocks_aggregate_across_boundaries(skewed):
    blocks = OverlappingBlocks(["key"], "at", size=4, behind=5, ahead=2)
    rolling_sum = F.sum("value").over(blocks.window.rangeBetween(-5, 2))
    summed_df = blocks.gather(blocks.spread(skewed).withColumn("sum", rolling_sum))
    result = rows(summed_df, "key", "at", "sum")
    assert len(result) == sum(ROW_COUNTS_BY_KEY.values())
    assert all(
        total == sum(VALUES_BY_KEY[key][max(0, index - 5) : index + 3])
        for key, index, total in result
    )


def test_exact_quantiles_across_all_magnitudes(spark):
    rng = random.Random(6)
    values = sorted(
        [0] * 300 + [rng.getrandbits(rng.randint(1, 41)) for _ in range(703)]
    )
    df = create_dataframe(spark, SCHEMA, [{"value": value} for value in values])
    permilles = [1, 299, 500, 777, 999, 1000]
    expected = [
        values[math.ceil(len(values) * permille / 1000) - 1] for permille in permilles
    ]
    assert rows(compute_exact_quantiles(df, "value", permilles, upper_bound=2**41)) == [
        (permille, len(values), value, sum(v <= value for v in values))
        for permille, value in zip(permilles, expected)
    ]


def test_connected_components_span_multiple_node_ranges(spark):
    rng = random.Random(7)
    edges = {(n, n + 3) for n in range(-300, 300, 3)} | {
        (n, n + 3) for n in range(-299, 100, 3)
    }
    edges |= {(n, n + rng.randint(1, 12)) for n in rng.sample(range(400, 900), 300)}
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for low, high in edges:
        merged = component_by_node[low] | component_by_node[high]
        component_by_node.update(dict.fromkeys(merged, merged))

    edges_df = create_dataframe(
        spark, record(low=LONG, high=LONG), [{"low": a, "high": b} for a, b in edges]
    )
    labelled = rows(label_components(edges_df, stretch=8), "component", "node")
    components = itertools.groupby(labelled, lambda row: row[0])
    actual = [frozenset(node for _, node in members) for _, members in components]
    assert len(labelled) == len(component_by_node) and set(actual) == set(
        component_by_node.values()
    )
