"""Tests that sketches, samples and generated data stay within their documented error bounds."""

import bisect
import math
from collections import Counter

import pytest
from pyspark.sql.functions import expr, timestamp_millis

from fleettally.operators import sketches, workload
from fleettally.operators.diagnostics import compare_sampled_windows
from fleettally.operators.messages import encode
from fleettally.operators.rollup import roll_up
from fleettally.plans.delivery import approx_lost_messages
from fleettally.plans.diagnostics import sampled_reconciliation
from fleettally.plans.traffic import (
    approx_distinct_traffic,
    approx_heavy_senders,
    approx_lag_quantiles,
)
from fleettally.plans.workloads import generate_telemetry
from fleettally.sources.dataset import read_table
from tests.support import assert_tables_equal, query, collect_records, rows

EXACT_TRAFFIC_SQL = """
SELECT resolution,
       CASE WHEN resolution <> 'all' THEN date_trunc(resolution, enqueued_at) END AS period_start,
       count(*) AS deliveries, count(DISTINCT di) AS devices,
       count(DISTINCT (di, id)) AS message_ids
FROM decoded, (VALUES ('hour'), ('day'), ('all')) r(resolution)
WHERE reason IS NULL GROUP BY 1, 2"""


def check_distinct_traffic(spark, data_dir):
    exact_by_period = {
        (r["resolution"], r["period_start"]): r
        for r in query(data_dir, EXACT_TRAFFIC_SQL)
    }
    for estimate in collect_records(approx_distinct_traffic(spark, data_dir)):
        exact = exact_by_period.pop((estimate["resolution"], estimate["period_start"]))
        assert estimate["deliveries"] == exact["deliveries"]
        for name in ("devices", "message_ids"):
            assert abs(estimate[name] - exact[name]) <= max(2, 0.05 * exact[name])
    assert not exact_by_period


def test_distinct_traffic(spark, data):
    check_distinct_traffic(spark, data)


def test_distinct_traffic_with_sketches_at_capacity(spark, large_data):
    check_distinct_traffic(spark, large_data)


def check_lag_quantiles(spark, data_dir):
    statement = "SELECT enqueued_at::DATE AS day, c, list(lag_ms) AS lags FROM valid GROUP BY 1, 2"
    exact_lags = {
        (row["day"], row["c"]): sorted(row["lags"])
        for row in query(data_dir, statement)
    }
    for day, category, count, *estimates, max_lag in rows(
        approx_lag_quantiles(spark, data_dir)
    ):
        lags = exact_lags.pop((day, category))
        assert (count, max_lag) == (len(lags), lags[-1]) and estimates == sorted(
            estimates
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99, 0.999), estimates):
            left = bisect.bisect_left(lags, estimate)
            right = bisect.bisect(lags, estimate)
            ranks = range(left + 1, right + 1)
            assert any(
                abs(rank - quantile * count) <= 0.0005 * count + 1 for rank in ranks
            )
    assert not exact_lags


def test_lag_quantiles(spark, data):
    check_lag_quantiles(spark, data)


def test_lag_quantiles_with_compressed_summaries(spark, large_data):
    check_lag_quantiles(spark, large_data)


def check_heavy_senders(result_df, exact_counts):
    """Check estimates against ``exact_counts``, a map of (day, sender) to (sender rows, day rows)."""
    estimates = {(day, sender): counts for day, sender, *counts in rows(result_df)}
    assert {
        key for key, (count, total) in exact_counts.items() if count >= 0.01 * total
    } <= set(estimates)
    for key, (estimate, day_rows) in estimates.items():
        count, total = exact_counts[key]
        assert day_rows == total
        assert abs(estimate - count) <= 0.005 * total <= count


def test_heavy_senders(spark, data):
    statement = """SELECT enqueued_at::DATE AS day, sender, count(*) AS n,
                          sum(n) OVER (PARTITION BY day)::BIGINT AS total
                   FROM bodies GROUP BY 1, 2"""
    exact_counts = {
        (r["day"], r["sender"]): (r["n"], r["total"]) for r in query(data, statement)
    }
    check_heavy_senders(approx_heavy_senders(spark, data), exact_counts)


def test_heavy_senders_when_cardinality_exceeds_sketch_capacity(spark):
    sender_expr = """CASE WHEN id % 100 < 30 THEN concat('at the limit ', id % 100)
                     WHEN id % 1000 BETWEEN 40 AND 43 THEN 'just too light' ELSE string(id) END"""
    arrivals_df = spark.range(200_000).select(
        expr(sender_expr).alias("sender"), timestamp_millis("id").alias("enqueued_at")
    )
    result_df = sketches.find_heavy_senders(arrivals_df)
    day = result_df.first().arrival_date
    exact_counts = {
        (day, name): (n, 200_000)
        for name, n in rows(arrivals_df.groupBy("sender").count())
    }
    check_heavy_senders(result_df, exact_counts)


def test_lost_messages(spark, data):
    statement = """SELECT di, id, count(*) AS transmissions, min(st) AS first_sent_ms
                   FROM send_log ANTI JOIN valid USING (di, id) GROUP BY 1, 2"""
    expected = sorted(tuple(row.values()) for row in query(data, statement))
    assert rows(approx_lost_messages(spark, data)) == expected


def test_bloom_filter_at_capacity_reports_only_lost_messages_with_high_recall(spark):
    num_ids, num_shards = 60_000, 200
    log_df = spark.range(num_ids).selectExpr(
        "string(id) AS id",
        "'a' AS di",
        "id AS dt",
        "id AS st",
        "'x' AS c",
        "1 AS m1",
        "1d AS m2",
    )
    arrivals_df = encode(log_df.filter("st % 7 != 0"))
    lost_ids = {str(number) for number in range(0, num_ids, 7)}
    reported_ids = {
        id
        for (id,) in rows(
            sketches.find_lost_messages(log_df, arrivals_df, least_shards=1), "id"
        )
    }
    assert reported_ids <= lost_ids and len(reported_ids) >= 0.995 * len(lost_ids)
    num_words = sum(
        len(words)
        for (words,) in rows(
            sketches.build_arrival_bloom_filter(arrivals_df, num_shards), "words"
        )
    )
    assert 8 * num_words == pytest.approx(2 * (num_ids - len(lost_ids)), rel=0.01)


def test_sampled_reconciliation_is_an_unbiased_ten_percent_sample(spark, data):
    statement = "SELECT window_end, di, c, m1_devicetime, m1_downstream, is_exception FROM expected"
    population = [tuple(row.values()) for row in query(data, statement)]
    sample = rows(sampled_reconciliation(spark, data))
    assert len(set(sample)) == len(sample) and set(sample) <= set(population)
    for group_key in (lambda row: "all", lambda row: row[1], lambda row: row[5]):
        sample_counts = Counter(map(group_key, sample))
        for group, size in Counter(map(group_key, population)).items():
            assert abs(sample_counts[group] - size / 10) <= 1.5 * math.sqrt(size) + 3


def test_sampling_depends_only_on_window_and_seed(spark, medium_data):
    docs_df = read_table(spark, medium_data, "window_docs")
    subset_sample = rows(
        compare_sampled_windows(docs_df.filter("c = 'cat-1'").repartition(3))
    )
    assert subset_sample == rows(compare_sampled_windows(docs_df).filter("c = 'cat-1'"))
    assert subset_sample != rows(
        compare_sampled_windows(docs_df, seed=1).filter("c = 'cat-1'")
    )


def test_generated_logs_follow_the_standard_workload(spark, data):
    statement = "SELECT di, epoch_ms(registered_at) AS start FROM device_registry"
    start_times = {row["di"]: row["start"] for row in query(data, statement)}
    log = {
        (row["di"], row["n"]): row
        for row in collect_records(generate_telemetry(spark, data))
    }
    assert set(log) == {(device, n) for device in start_times for n in range(300)}
    assert all(log[device, 0]["st"] == start for device, start in start_times.items())
    for (device, n), row in log.items():
        assert (row["id"], row["dt"], row["pattern"]) == (
            f"{device}-{n}",
            row["st"],
            "",
        )
    sequences = {
        tuple(log[device, n]["m1"] for n in range(300)) for device in start_times
    }
    assert len(sequences) == len(start_times)

    def assert_range_and_mean(values, low, high, mean, stddev):
        assert all(low <= value <= high for value in values)
        assert abs(sum(values) - mean * len(values)) <= 5 * stddev * math.sqrt(
            len(values)
        )

    gaps = [
        row["st"] - log[device, n - 1]["st"] for (device, n), row in log.items() if n
    ]
    assert_range_and_mean(gaps, 0, 99, 49.5, 28.87)
    assert_range_and_mean([row["m1"] for row in log.values()], 0, 99, 49.5, 28.87)
    assert_range_and_mean(
        [row["m2"] for row in log.values()], 0, math.nextafter(500, 0), 250, 144.3
    )
    for number in range(1, 5):
        assert_range_and_mean(
            [row["c"] == f"cat-{number}" for row in log.values()], 0, 1, 0.25, 0.433
        )


def test_generated_logs_depend_on_the_seed_but_not_on_partitioning(spark, small_data):
    devices_df = read_table(spark, small_data, "device_registry")
    log = rows(workload.generate_clean_log(devices_df, messages=20))
    assert log == rows(
        workload.generate_clean_log(devices_df.repartition(7), messages=20)
    )
    assert log != rows(workload.generate_clean_log(devices_df, messages=20, seed=35))


def test_generated_faults_match_configured_rates_and_resends_do_not_change_rollup(
    spark, medium_data
):
    draws_df = workload.generate_reading_draws(
        read_table(spark, medium_data, "device_registry")
    )
    log_df = workload.build_log_with_resends(draws_df, resend_rate=0.2, late_rate=0.03)
    num_readings = draws_df.count()
    pattern_counts = dict(rows(log_df.groupBy("pattern").count()))
    for pattern, rate in (("late", 0.03), ("re", 0.2)):
        assert abs(pattern_counts[pattern] - rate * num_readings) <= 5 * math.sqrt(
            rate * num_readings
        )
    assert_tables_equal(
        roll_up(log_df),
        roll_up(workload.build_log_with_late_readings(draws_df, late_rate=0.03)),
    )
