"""Query plans that turn window sums into time series for charts."""

from pyspark.sql import DataFrame, SparkSession

from fleettally.jobs.report import write_resolutions
from fleettally.operators import series
from fleettally.plans import shared_sql as sql
from fleettally.sources.dataset import read_table, get_table_location
from fleettally.sources.scratch import create_scratch_folder


def multi_resolution_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up downstream sums by minute, hour and day."""
    output_path = create_scratch_folder(spark, "resolutions").location
    return write_resolutions(
        spark, get_table_location(data_dir, "window_docs"), output_path
    )


MULTI_RESOLUTION_ROLLUP_SQL = f"""
WITH {sql.DOCUMENTS}
SELECT resolution,
       date_trunc(resolution, window_end - INTERVAL 5 SECOND)::TIMESTAMP AS period_start,
       di, c, count(*) AS windows, sum(sm1)::BIGINT AS sm1, sum(sm2) AS sm2,
       sum(nbevents)::BIGINT AS nbevents, max(sm1) AS peak_sm1
FROM latest, (VALUES ('minute'), ('hour'), ('day')) r(resolution)
WHERE kind = 'downstream' GROUP BY 1, 2, 3, 4"""


def dense_window_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of up to a minute in downstream m1 sums and add a trailing one-minute total."""
    return series.fill_gaps(read_table(spark, data_dir, "window_docs"))


DENSE_WINDOW_SERIES_SQL = f"""
WITH {sql.DOCUMENTS},
spaced AS (
    SELECT di, c, epoch_ms(window_end) AS end_ms, sm1 AS last_sm1,
           lead(epoch_ms(window_end)) OVER (PARTITION BY di, c ORDER BY window_end)
           - epoch_ms(window_end) AS gap_ms
    FROM latest WHERE kind = 'downstream'),
steps AS (
    SELECT *, unnest(range(0, CASE WHEN gap_ms <= 60000 THEN gap_ms ELSE 1 END, 5000)) AS step_ms
    FROM spaced),
dense AS (
    SELECT di, c, epoch_ms(end_ms + step_ms) AS window_end,
           CASE WHEN step_ms = 0 THEN last_sm1 ELSE 0 END AS sm1, step_ms > 0 AS filled, last_sm1
    FROM steps)
SELECT *, sum(sm1) OVER (PARTITION BY di, c ORDER BY window_end
                         RANGE INTERVAL 59 SECOND PRECEDING)::BIGINT AS trailing_sm1
FROM dense"""


def smoothed_window_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each sensor's per-window mean of m1."""
    return series.smooth_window_means(read_table(spark, data_dir, "send_log"))


SMOOTHED_WINDOW_SERIES_SQL = f"""
WITH RECURSIVE means AS (
    SELECT *, row_number() OVER (PARTITION BY di, c ORDER BY wt) AS n
    FROM (SELECT di, c, wt, sm1 / nbevents AS mean_m1 FROM ({sql.rollup_sql("send_log")}))),
smoothed AS (
    SELECT *, mean_m1 AS level FROM means WHERE n = 1
    UNION ALL
    SELECT m.*, 0.2 * m.mean_m1 + 0.8 * s.level
    FROM smoothed s JOIN means m ON m.di = s.di AND m.c = s.c AND m.n = s.n + 1)
SELECT di, c, wt, mean_m1, CASE WHEN abs(level) < 1e-6 THEN 0 ELSE level END AS smoothed_m1
FROM smoothed"""
