"""Test that Spark chooses physical plans that scale to large, skewed data."""

import re

import pytest

from fleettally.jobs.inspection import fetch_device
from fleettally.operators.messages import get_valid_messages
from fleettally.operators.rollup import roll_up
from fleettally.plans.catalog import QUERIES
from fleettally.schemas import ARRIVAL
from fleettally.sources.dataset import get_table_location
from fleettally.sources.parquet import load
from tests.support import override_setting


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with auto-broadcast disabled."""

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    with (
        override_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        override_setting(spark, "spark.sql.maxMetadataStringLength", "1000"),
    ):
        yield explain


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def test_rollup_decodes_once_prunes_columns_and_aggregates_before_shuffle(
    spark, small_data, plan_of
):
    arrivals = load(spark, get_table_location(small_data, "hub_messages"), ARRIVAL)
    plan = plan_of(roll_up(get_valid_messages(arrivals).filter("m1 > 0 AND c <> 'x'")))
    assert plan.count("from_json") == 1 and plan.count("split(") == 1
    assert "ReadSchema: struct<body:string>" in plan and "Python" not in plan
    assert (
        len(re.findall(r"Exchange .*\n.*HashAggregate", plan))
        == count_shuffles(plan)
        == 2
    )


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("generate_telemetry", 1),
        ("device_delivery_profile", 1),
        ("reconcile_all_windows", 1),
        ("dense_window_series", 2),
        ("smoothed_window_series", 3),
        ("report_columns", 3),
        ("tolerance_sweep", 3),
        ("send_lag", 0),
    ],
)
def test_queries_stay_within_shuffle_limit(spark, small_data, plan_of, name, most):
    plan = plan_of(QUERIES[name](spark, small_data))
    assert count_shuffles(plan) <= most
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_filters_are_pushed_down_to_file_scan(spark, small_data, plan_of):
    collection_path = get_table_location(small_data, "window_docs")
    assert "EqualTo(di,x)" in plan_of(fetch_device(spark, collection_path, "x"))
    assert "IsNotNull(sm1)" in plan_of(
        QUERIES["dense_window_series"](spark, small_data)
    )


def test_top_n_queries_apply_limit_per_partition(spark, small_data, plan_of):
    ranking_plan = plan_of(QUERIES["worst_devices_per_day"](spark, small_data))
    assert re.search("WindowGroupLimit .* Partial", ranking_plan)
    assert "TakeOrderedAndProject" in plan_of(
        QUERIES["first_document"](spark, small_data)
    )


def test_sampled_reconciliation_samples_before_shuffle(spark, small_data, plan_of):
    plan = plan_of(QUERIES["sampled_reconciliation"](spark, small_data))
    assert plan.index("Exchange") < plan.index("xxhash64")
