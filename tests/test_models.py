"""Test the models against brute-force NumPy implementations and held-out data."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from fleettally.models.clusters import cluster_devices
from fleettally.models.delays import fit_lag_mixture
from fleettally.models.forecast import forecast_next_window
from fleettally.models.levels import clipped_baselines
from fleettally.models.risk import predict_exceptions
from fleettally.operators.series import smooth_window_means
from fleettally.plans import models
from fleettally.plans.shared_sql import rollup_sql
from fleettally.schemas import ARRIVAL, SEND_LOG
from fleettally.sources.dataset import read_table
from tests.datasets import arrival, create_dataframe, make_transmission
from tests.support import assert_tables_equal, query, collect_records, rows


def fit_mixture_in_numpy(lags):
    x = np.log(lags)[:, None]
    weights = np.full(3, 1 / 3)
    means = np.log([50, 5_000, 270_000])
    stddevs = np.ones(3)
    for _ in range(20):
        densities = weights / stddevs * np.exp(-(((x - means) / stddevs) ** 2) / 2)
        posteriors = densities / densities.sum(axis=1, keepdims=True)
        weights = posteriors.mean(axis=0)
        means = (posteriors * x).sum(axis=0) / posteriors.sum(axis=0)
        variances = (posteriors * (x - means) ** 2).sum(axis=0) / posteriors.sum(axis=0)
        stddevs = np.maximum(np.sqrt(variances), 0.05)
    return np.column_stack([[1, 2, 3], weights, means, stddevs])


def test_lag_mixture(spark, data):
    sql = "SELECT lag_ms FROM valid WHERE lag_ms BETWEEN 1 AND 86400000"
    lags = [row["lag_ms"] for row in query(data, sql)]
    fitted = rows(models.lag_mixture_model(spark, data))
    np.testing.assert_allclose(
        fitted, fit_mixture_in_numpy(lags) if lags else [], rtol=1e-8
    )


def test_empty_mixture_component_keeps_initial_mean_and_stddev(spark):
    arrivals = create_dataframe(
        spark, ARRIVAL, [arrival(i, make_transmission("a-0", 0), 50) for i in range(3)]
    )
    fitted = rows(fit_lag_mixture(arrivals, typical_lags_ms=[40, 10**30], iterations=3))
    np.testing.assert_allclose(
        fitted, [(1, 1, math.log(50), 0.05), (2, 0, math.log(10**30), 1)]
    )


def test_forecast(spark, data):
    series, last_window_end = defaultdict(list), {}
    for window in query(data, f"{rollup_sql('send_log')} ORDER BY wt"):
        series[window["di"], window["c"]].append(window["sm1"] / window["nbevents"])
        last_window_end[window["di"], window["c"]] = window["wt"]
    forecasts = rows(models.window_forecast(spark, data))
    eligible_sensors = sorted(sensor for sensor in series if len(series[sensor]) >= 3)
    assert [row[:3] for row in forecasts] == [
        (*sensor, last_window_end[sensor]) for sensor in eligible_sensors
    ]
    if not forecasts:
        return

    examples = np.array(
        [[1, *s[i : i + 4]] for s in series.values() for i in range(len(s) - 3)]
    )
    penalized = np.vstack([examples, np.eye(5)[1:4]])
    weights = np.linalg.lstsq(penalized[:, :4], penalized[:, 4])[0]
    rmse = np.sqrt(np.mean((examples[:, :4] @ weights - examples[:, 4]) ** 2))
    expected = [(weights @ [1, *series[row[:2]][-3:]], rmse) for row in forecasts]
    np.testing.assert_allclose([row[3:] for row in forecasts], expected, rtol=1e-9)


def test_forecast_is_null_with_only_three_windows(spark):
    log = create_dataframe(
        spark, SEND_LOG, [make_transmission(f"a-{n}", n * 5_000) for n in range(3)]
    )
    assert rows(forecast_next_window(log), "forecast_m1", "training_rmse") == [
        (None, None)
    ]


@pytest.mark.parametrize("alpha", [0.2, 0.97])
def test_exponential_smoothing_matches_recurrence_across_blocks(spark, alpha):
    rng = random.Random(8)
    means = [rng.randrange(100) for _ in range(4_500)] + [0] * 100
    log = [make_transmission(f"a-{n}", n * 15_000, m1=m1) for n, m1 in enumerate(means)]
    levels = itertools.accumulate(
        means, lambda acc, mean: alpha * mean + (1 - alpha) * acc
    )
    result = rows(
        smooth_window_means(create_dataframe(spark, SEND_LOG, log), alpha),
        "wt",
        "smoothed_m1",
    )
    smoothed = [level for _, level in result]
    np.testing.assert_allclose(
        smoothed, [level * (level >= 1e-6) for level in levels], rtol=1e-11
    )


def create_log_with_outliers(spark):
    """Create a send log with 20 equal readings and six outliers, each masking all smaller ones."""
    values = [1.0] * 20 + [1 + 400 / 10**power for power in range(6)]
    return create_dataframe(
        spark,
        SEND_LOG,
        [make_transmission(f"a-{n}", n, m2=m2) for n, m2 in enumerate(values)],
    )


def test_clipping_removes_all_outliers(spark):
    assert rows(clipped_baselines(create_log_with_outliers(spark))) == [
        ("a", "cat-1", 20, 6, 6, 1.0, 0.0)
    ]


def test_clipping_removes_all_outliers_for_hot_key(spark, tiny_hot_keys):
    assert rows(clipped_baselines(create_log_with_outliers(spark))) == [
        ("a", "cat-1", 20, 6, 6, 1.0, 0.0)
    ]


def compute_best_kmeans_cost(points):
    """Return the lowest k-means cost from Lloyd's algorithm over 400 random initializations."""
    rng = np.random.default_rng(9)
    unique_points = np.unique(points, axis=0)
    costs = []
    for _ in range(400):
        centroids = rng.choice(unique_points, min(3, len(unique_points)), replace=False)
        for _ in range(25):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def check_clusters(clustered_df):
    devices = pd.DataFrame(collect_records(clustered_df))
    features = devices[["late_share", "resend_share"]]
    has_variance = features.nunique() > 1
    points = (
        ((features - features.mean()) / features.std(ddof=0).where(has_variance, 1))
        * has_variance
    ).to_numpy()
    num_clusters = min(3, len(np.unique(points, axis=0)))
    assert set(devices.cluster) == set(range(num_clusters))

    centroids = np.array(
        [points[devices.cluster == label].mean(axis=0) for label in range(num_clusters)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    expected_distances = distances[devices.index, devices.cluster]
    np.testing.assert_allclose(devices.distance, expected_distances, atol=1e-9)
    assert (devices.distance <= distances.min(axis=1) + 0.01).all()
    assert (devices.distance**2).sum() <= 1.02 * compute_best_kmeans_cost(
        points
    ) + 1e-12


def test_clusters(spark, data):
    clustered_df = models.device_fault_clusters(spark, data)
    sql = """SELECT di, count(*) FILTER (pattern = 'late') / count(*) AS late_share,
                          count(*) FILTER (pattern = 're') / count(*) AS resend_share
                   FROM send_log GROUP BY di"""
    expected_shares = sorted(tuple(row.values()) for row in query(data, sql))
    assert rows(clustered_df, "di", "late_share", "resend_share") == expected_shares
    assert_tables_equal(
        clustered_df,
        cluster_devices(read_table(spark, data, "send_log").repartition(5)),
    )
    if expected_shares:
        check_clusters(clustered_df)


@pytest.mark.parametrize("late_counts", [[3, 3, 3], [0, 0, 7], [0, 1, 0, 1, 999]])
def test_clustering_handles_few_or_nearly_equal_points(spark, late_counts):
    log = [
        make_transmission(f"{device}-{n}", n, pattern="late" if n < late_count else "")
        for device, late_count in enumerate(late_counts)
        for n in range(1_000)
    ]
    check_clusters(cluster_devices(create_dataframe(spark, SEND_LOG, log)))


WINDOWS_SQL = """
SELECT window_end, di, c, is_exception, coalesce(m1_sendtime = m1_devicetime, false) AS agrees,
       dense_rank() OVER (ORDER BY window_end::DATE DESC) <= 3 AS held_out
FROM expected"""


def test_risk_model_scores_all_windows_of_last_three_dates(spark, data):
    risks = rows(models.exception_risk_model(spark, data))
    held_out = [
        tuple(row.values())[:4] for row in query(data, WINDOWS_SQL) if row["held_out"]
    ]
    assert [row[:4] for row in risks] == sorted(held_out)
    assert all(0 < row[4] < 1 for row in risks)


def test_risk_model_outperforms_clock_agreement_baseline_on_held_out_days(
    spark, large_data
):
    windows = pd.DataFrame(query(large_data, WINDOWS_SQL))
    train_groups = windows[~windows.held_out].groupby("agrees").is_exception
    test_pdf = windows.merge(
        pd.DataFrame(collect_records(models.exception_risk_model(spark, large_data)))
    )
    baseline_risk = test_pdf.agrees.map(
        (train_groups.sum() + 1) / (train_groups.size() + 2)
    )
    is_exception = test_pdf.is_exception

    def log_loss(risk):
        return -np.log(risk.where(is_exception, 1 - risk)).mean()

    def roc_auc(risk):
        return (risk.rank()[is_exception].mean() - (is_exception.sum() + 1) / 2) / (
            ~is_exception
        ).sum()

    assert log_loss(test_pdf.risk) < log_loss(baseline_risk)
    assert roc_auc(test_pdf.risk) > roc_auc(baseline_risk)


def test_held_out_results_do_not_leak_into_risk_model(spark, medium_data):
    documents = read_table(spark, medium_data, "window_docs")
    risks = rows(predict_exceptions(documents), "window_end", "di", "c", "risk")
    is_held_out_result = col("sm1").isNotNull() & (
        col("wt") >= f"{risks[0][0]:%Y-%m-%d}"
    )
    predictions_df = predict_exceptions(
        documents.where(~is_held_out_result.eqNullSafe(True))
    )
    assert rows(predictions_df, "window_end", "di", "c", "risk") == risks
