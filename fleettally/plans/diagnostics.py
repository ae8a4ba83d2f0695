"""Query plans for diagnosing mismatches between downstream and expected sums."""

from pyspark.sql import DataFrame, SparkSession

from fleettally.operators import diagnostics, incidents
from fleettally.plans import shared_sql as sql
from fleettally.sources.dataset import read_table


def reconcile_all_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a status to every window, including unexpected windows and m2 mismatches."""
    return diagnostics.classify_windows(read_table(spark, data_dir, "window_docs"))


RECONCILE_ALL_WINDOWS_SQL = f"""
WITH {sql.DOCUMENTS}
SELECT *, CASE WHEN m1_devicetime IS NULL AND m1_downstream IS NULL THEN 'sendtime_only'
               WHEN m1_devicetime IS NULL THEN 'unexpected'
               WHEN m1_downstream IS NULL THEN 'missing'
               WHEN m1_devicetime <> m1_downstream THEN 'm1_differs'
               WHEN (m2_devicetime IS NULL) <> (m2_downstream IS NULL)
                 OR abs(m2_devicetime - m2_downstream) > 1e-6 THEN 'm2_differs'
               ELSE 'match' END AS status
FROM windows"""


def sampled_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a deterministic 10% sample of the expected windows."""
    return diagnostics.compare_sampled_windows(
        read_table(spark, data_dir, "window_docs")
    )


def clock_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's device-time, send-time and downstream m1 totals."""
    return diagnostics.compute_clock_totals(read_table(spark, data_dir, "window_docs"))


CLOCK_TOTALS_CHECK_SQL = f"""
WITH {sql.DOCUMENTS}
SELECT di, c, sum(d.m1_devicetime)::BIGINT AS m1_devicetime,
       sum(d.m1_sendtime)::BIGINT AS m1_sendtime, sum(d.m1_downstream)::BIGINT AS m1_downstream,
       coalesce(sum(d.m1_devicetime) = sum(d.m1_sendtime), false) AS clocks_agree,
       sum(delta)::BIGINT AS net_delta, sum(abs(delta))::BIGINT AS gross_delta
FROM deltas d GROUP BY di, c"""


def exception_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exception rate by firmware and site, with subtotals."""
    return diagnostics.compute_segment_exception_rates(
        read_table(spark, data_dir, "window_docs"),
        read_table(spark, data_dir, "device_registry"),
    )


EXCEPTION_RATES_SQL = f"""
WITH {sql.DOCUMENTS}
SELECT CASE grouping(firmware, site) WHEN 0 THEN 'firmware_site' WHEN 1 THEN 'firmware'
                                     WHEN 2 THEN 'site' ELSE 'all' END AS level,
       firmware, site, count(*) AS windows, count(*) FILTER (is_exception) AS exceptions,
       count(DISTINCT di) FILTER (is_exception) AS devices_affected,
       avg(is_exception::INT) AS exception_rate
FROM expected LEFT JOIN device_registry USING (di)
GROUP BY CUBE (firmware, site) HAVING count(*) > 0"""


def worst_devices_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten devices by exception count for each day."""
    return diagnostics.rank_devices_by_exceptions(
        read_table(spark, data_dir, "window_docs")
    )


WORST_DEVICES_PER_DAY_SQL = f"""
WITH {sql.DOCUMENTS},
daily AS (
    SELECT window_end::DATE AS window_date, di, count(*) AS windows,
           count(*) FILTER (is_exception) AS exceptions, sum(abs(delta))::BIGINT AS m1_error
    FROM expected GROUP BY 1, 2)
SELECT window_date, row_number() OVER (
           PARTITION BY window_date ORDER BY exceptions DESC, m1_error DESC, di)::INT AS place,
       di, windows, exceptions, m1_error
FROM daily WHERE exceptions > 0 QUALIFY place <= 10"""


def exception_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive mismatched or missing windows into time ranges to reprocess."""
    return incidents.find_exception_streaks(read_table(spark, data_dir, "window_docs"))


EXCEPTION_STREAKS_SQL = f"""
WITH {sql.DOCUMENTS},
starts AS (
    SELECT *, window_end - lag(window_end) OVER (PARTITION BY di, c ORDER BY window_end)
              IS DISTINCT FROM INTERVAL 5 SECOND AS is_start
    FROM expected WHERE is_exception),
numbered AS (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY di, c ORDER BY window_end) AS streak
    FROM starts)
SELECT di, c, min(window_end) - INTERVAL 5 SECOND AS range_start, max(window_end) AS range_end,
       count(*) AS windows, count(*) - count(m1_downstream) AS missing,
       sum(delta)::BIGINT AS m1_delta
FROM numbered GROUP BY di, c, streak"""


def exception_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exceptions connected by shared windows or devices into incidents."""
    return incidents.group_into_incidents(read_table(spark, data_dir, "window_docs"))


EXCEPTION_INCIDENTS_SQL = f"""
WITH RECURSIVE {sql.DOCUMENTS},
wrong AS (FROM expected WHERE is_exception),
links AS (
    SELECT DISTINCT a.window_end AS here, b.window_end AS there
    FROM wrong a JOIN wrong b
      ON a.di = b.di AND abs(epoch_ms(a.window_end) - epoch_ms(b.window_end)) <= 60000),
reach(origin, window_end) AS (
    SELECT here, here FROM links GROUP BY here HAVING min(there) = here
    UNION SELECT origin, there FROM reach JOIN links ON here = window_end)
SELECT min(window_end) AS first_window_end, max(window_end) AS last_window_end,
       count(*) AS exceptions, count(*) - count(m1_downstream) AS missing,
       count(DISTINCT di) AS devices
FROM wrong JOIN (SELECT window_end, min(origin) AS origin FROM reach GROUP BY 1) USING (window_end)
GROUP BY origin"""


def edge_shift_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adjacent windows with offsetting deltas, which suggest a window boundary mismatch."""
    return diagnostics.find_offsetting_windows(
        read_table(spark, data_dir, "window_docs")
    )


EDGE_SHIFT_PAIRS_SQL = f"""
WITH {sql.DOCUMENTS}
SELECT a.di, a.c, a.window_end AS edge, a.delta AS earlier_delta,
       CASE WHEN a.delta < 0 THEN 'counted_early' ELSE 'counted_late' END AS direction
FROM deltas a JOIN deltas b
  ON a.di = b.di AND a.c = b.c AND b.window_end = a.window_end + INTERVAL 5 SECOND
WHERE a.delta <> 0 AND a.delta + b.delta = 0"""


def label_offset_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the time zone offset that best aligns each sender's labels with downstream labels."""
    return diagnostics.detect_label_offsets(read_table(spark, data_dir, "window_docs"))


LABEL_OFFSET_DETECTION_SQL = f"""
WITH {sql.DOCUMENTS},
tried AS (
    SELECT e.di, shift::INT AS offset_minutes, count(*) AS windows, count(w.di) AS matches
    FROM (SELECT *, unnest(generate_series(-720, 840, 15)) AS shift FROM expected) e
    LEFT JOIN windows w ON w.di = e.di AND w.c = e.c AND w.m1_downstream = e.m1_devicetime
                       AND w.window_end = e.window_end - to_minutes(shift)
    GROUP BY 1, 2)
SELECT di, windows, offset_minutes, matches,
       max(matches) FILTER (offset_minutes = 0) OVER (PARTITION BY di) AS matches_unshifted
FROM tried
QUALIFY row_number() OVER (
    PARTITION BY di ORDER BY matches DESC, abs(offset_minutes), offset_minutes) = 1"""
