"""Query plans that fit models to the fleet's readings, delays and exceptions."""

from pyspark.sql import DataFrame, SparkSession

from fleettally.models import clusters, delays, forecast, levels, risk
from fleettally.plans import shared_sql as sql
from fleettally.sources.dataset import read_table

_LOGGED = f"logged AS (SELECT DISTINCT {sql.PAYLOAD} FROM send_log)"


def clipped_measure_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's m2 mean and standard deviation after iterative sigma clipping."""
    return levels.clipped_baselines(read_table(spark, data_dir, "send_log"))


CLIPPED_MEASURE_BASELINE_SQL = f"""
WITH RECURSIVE {_LOGGED},
passes AS (
    SELECT di, c, count(*) AS total, 0 AS pass, list(m2) AS remaining
    FROM logged WHERE m2 IS NOT NULL GROUP BY di, c
    UNION ALL
    SELECT di, c, total, pass + 1, inside
    FROM (SELECT *, list_filter(remaining, lambda x: abs(x - mean) <= 3 * sd + 1e-6) AS inside
          FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_pop(remaining) AS sd
                FROM passes))
    WHERE len(inside) < len(remaining))
SELECT di, c, len(remaining) AS kept, total - len(remaining) AS discarded, pass AS rounds,
       list_avg(remaining) AS mean_m2,
       CASE WHEN list_stddev_pop(remaining) < 1e-6 THEN 0
            ELSE list_stddev_pop(remaining) END AS stddev_m2
FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY di, c)"""


def window_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each window's mean m2 against its sensor's baseline."""
    return levels.score_windows(read_table(spark, data_dir, "send_log"))


WINDOW_ANOMALIES_SQL = f"""
WITH {_LOGGED},
means AS (
    SELECT di, c, {sql.window_end("dt")} AS wt, avg(m2) AS mean_m2
    FROM logged WHERE m2 IS NOT NULL GROUP BY 1, 2, 3),
centred AS (SELECT *, median(mean_m2) OVER (PARTITION BY di, c) AS baseline FROM means),
spread AS (
    SELECT *, median(abs(mean_m2 - baseline)) OVER sensor AS mad, count(*) OVER sensor AS n
    FROM centred WINDOW sensor AS (PARTITION BY di, c)),
scored AS (
    SELECT *, CASE WHEN n >= 10 AND mad >= 1e-6
                   THEN abs(mean_m2 - baseline) / (1.4826 * mad) END AS raw
    FROM spread)
SELECT di, c, wt, mean_m2, baseline, CASE WHEN raw < 1e-6 THEN 0 ELSE raw END AS score,
       coalesce(raw > 3.5, false) AS is_anomaly
FROM scored"""


def impute_missing_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing m2 values using a per-device linear regression on m1."""
    return levels.impute_m2(read_table(spark, data_dir, "send_log"))


IMPUTE_MISSING_M2_SQL = f"""
WITH {_LOGGED},
lines AS (
    SELECT di, count(*) AS n, avg(m1) AS mean_m1, avg(m2) AS mean_m2,
           CASE WHEN count(DISTINCT m1) > 1 THEN regr_slope(m2, m1) ELSE 0 END AS slope
    FROM logged WHERE m2 IS NOT NULL GROUP BY di)
SELECT id, di, dt, c, m1, mean_m2 + slope * (m1 - mean_m1) AS estimated_m2,
       coalesce(n, 0) AS trained_on
FROM logged LEFT JOIN lines USING (di) WHERE m2 IS NULL"""


def window_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each sensor's mean m1 for the next window with a fleet-wide autoregressive model."""
    return forecast.forecast_next_window(read_table(spark, data_dir, "send_log"))


def device_fault_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into three groups by their late-send and resend rates."""
    return clusters.cluster_devices(read_table(spark, data_dir, "send_log"))


def exception_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the exception risk for each window in the last three days."""
    return risk.predict_exceptions(read_table(spark, data_dir, "window_docs"))


def lag_mixture_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-component log-normal mixture model to the arrival delays."""
    return delays.fit_lag_mixture(read_table(spark, data_dir, "hub_messages"))


def clock_and_hub_delay_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each sender's per-minute delay into sender offset and hub congestion."""
    return delays.decompose_delays(read_table(spark, data_dir, "hub_messages"))


_POLISH_SWEEPS = ",".join(f"""
sweep_{iteration} AS (
    SELECT *, quantile_disc(lag_ms - device_ms, 0.5) OVER (PARTITION BY minute_start) AS hub_ms
    FROM (SELECT sender, minute_start, lag_ms,
                 quantile_disc(lag_ms - hub_ms, 0.5) OVER (PARTITION BY sender) AS device_ms
          FROM sweep_{iteration - 1}))""" for iteration in range(1, 6))

CLOCK_AND_HUB_DELAY_SPLIT_SQL = f"""
WITH {sql.MESSAGES},
sweep_0 AS (
    SELECT sender, date_trunc('minute', enqueued_at) AS minute_start,
           quantile_disc(lag_ms, 0.5) AS lag_ms, 0 AS hub_ms
    FROM valid GROUP BY 1, 2),
{_POLISH_SWEEPS}
SELECT *, lag_ms - device_ms - hub_ms AS residual_ms FROM sweep_5"""
