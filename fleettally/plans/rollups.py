"""Query plans for batch window rollups and the effects of late-data policies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis

from fleettally.functions.times import TumblingWindows
from fleettally.jobs import backfill, repair
from fleettally.operators import lateness
from fleettally.operators.documents import to_documents
from fleettally.operators.lateness import LatePolicy
from fleettally.operators.rollup import roll_up, roll_up_with_edge_counts
from fleettally.operators.timeliness import ACCEPTED, with_route
from fleettally.plans import shared_sql as sql
from fleettally.sources.collection import Collection
from fleettally.sources.dataset import read_table, get_table_location
from fleettally.sources.parquet import save
from fleettally.sources.scratch import create_scratch_folder


def window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all archived messages into sums by device, category and 5-second window."""
    work_dir = create_scratch_folder(spark, "rollup")
    arrivals_path = get_table_location(data_dir, "hub_messages")
    return backfill.backfill(
        spark, arrivals_path, work_dir / "sums", work_dir / "quarantine"
    )


WINDOW_ROLLUP_SQL = f"WITH {sql.MESSAGES} {sql.rollup_sql('valid')}"


def window_rollup_right_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the send log over right-closed windows, which include their end timestamp."""
    log_df = read_table(spark, data_dir, "send_log")
    return roll_up_with_edge_counts(log_df, TumblingWindows(closed="right"))


WINDOW_ROLLUP_RIGHT_CLOSED_SQL = f"""
SELECT epoch_ms((dt + 4999) // 5000 * 5000) AS wt, di, c, {sql.SUMS},
       count(*) FILTER (dt % 5000 = 0) AS on_edge
FROM (SELECT DISTINCT {sql.PAYLOAD} FROM send_log) GROUP BY 1, 2, 3"""


def incremental_rollup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build window sums incrementally with one merge per arrival date, counting revisions."""
    output_path = create_scratch_folder(spark, "daily") / "rollup"
    return backfill.merge_days(
        spark, get_table_location(data_dir, "hub_messages"), output_path
    )


INCREMENTAL_ROLLUP_MERGE_SQL = f"""
WITH {sql.MESSAGES}
SELECT {sql.window_end("dt")} AS wt, di, c, {sql.SUMS},
       count(DISTINCT first_day) AS revisions, max(first_day) AS last_changed
FROM (SELECT {sql.PAYLOAD}, min(enqueued_at)::DATE AS first_day FROM valid GROUP BY {sql.PAYLOAD})
GROUP BY 1, 2, 3"""


def late_arrival_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections to downstream sums from reprocessing messages dropped as late."""
    work_dir = create_scratch_folder(spark, "corrections")
    collection_path = work_dir / "collection"
    quarantine_path = work_dir / "quarantine"
    routed_df = with_route(read_table(spark, data_dir, "hub_messages"))
    stream_sums_df = roll_up(routed_df.filter(col("route") == ACCEPTED))
    Collection(spark, collection_path).append(
        to_documents(stream_sums_df, "downstream")
    )
    save(routed_df.filter(col("route") != ACCEPTED), quarantine_path)
    arrivals_path = get_table_location(data_dir, "hub_messages")
    return repair.correct_late_arrivals(
        spark, arrivals_path, collection_path, quarantine_path, work_dir / "list"
    )


LATE_ARRIVAL_CORRECTIONS_SQL = f"""
WITH {sql.MESSAGES},
streamed AS ({sql.rollup_sql("timely")}),
repaired AS ({sql.rollup_sql("(FROM valid WHERE lag_ms >= -600000)")})
SELECT wt, di, c, CASE WHEN s.nbevents IS NULL THEN 'insert' ELSE 'update' END AS action,
       r.nbevents - coalesce(s.nbevents, 0) AS recovered,
       s.sm1 AS old_sm1, s.sm2 AS old_sm2, s.nbevents AS old_nbevents,
       r.sm1 AS new_sm1, r.sm2 AS new_sm2, r.nbevents AS new_nbevents
FROM repaired r LEFT JOIN streamed s USING (wt, di, c)
WHERE r.nbevents IS DISTINCT FROM s.nbevents"""


def late_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event times under the keep, drop and clamp policies with a one-minute tolerance."""
    event_time_cols = {
        f"{action}_time": timestamp_millis(LatePolicy(action).event_ms())
        for action in ("keep", "drop", "clamp")
    }
    return (
        read_table(spark, data_dir, "send_log")
        .select("id", "di", "dt", "st")
        .withColumns(event_time_cols)
    )


LATE_POLICY_SQL = """
SELECT id, di, dt, st, epoch_ms(dt) AS keep_time,
       CASE WHEN st - dt <= 60000 THEN epoch_ms(dt) END AS drop_time,
       epoch_ms(greatest(dt, st - 60000)) AS clamp_time
FROM send_log"""


def late_policy_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window sums after dropping transmissions that are more than a minute late."""
    work_dir = create_scratch_folder(spark, "drop")
    log_path = get_table_location(data_dir, "send_log")
    sums_df = backfill.apply_late_policy(
        spark, log_path, work_dir / "sums", work_dir / "dropped"
    )
    return sums_df.drop("moved_in")


LATE_POLICY_DROP_SQL = sql.rollup_sql("(FROM send_log WHERE st - dt <= 60000)")


def late_policy_clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window sums after clamping event times to at most one minute before send time."""
    return lateness.roll_up_with_policy(
        read_table(spark, data_dir, "send_log"), LatePolicy("clamp")
    )


LATE_POLICY_CLAMP_SQL = f"""
SELECT wt, di, c, {sql.SUMS}, count(*) FILTER (dt < epoch_ms(wt) - 5000) AS moved_in
FROM (SELECT DISTINCT {sql.window_end("greatest(dt, st - 60000)")} AS wt, {sql.PAYLOAD}
      FROM send_log)
GROUP BY 1, 2, 3"""


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count report exceptions under the drop and clamp policies at six lateness tolerances."""
    return lateness.sweep_tolerances(read_table(spark, data_dir, "send_log"))


TOLERANCE_SWEEP_SQL = f"""
WITH settings AS (
    FROM (VALUES ('drop'), ('clamp')) p(policy),
         (VALUES (5), (60), (120), (300), (420), (600)) t(tolerance_seconds)),
expected AS (
    SELECT policy, tolerance_seconds, dt // 5000 AS slot, di, c, sum(m1) AS wanted
    FROM settings, send_log WHERE pattern IS DISTINCT FROM 're' GROUP BY 1, 2, 3, 4, 5),
placed AS (
    SELECT DISTINCT policy, tolerance_seconds, {sql.PAYLOAD},
           greatest(dt, st - tolerance_seconds * 1000) // 5000 AS slot
    FROM settings, send_log WHERE policy = 'clamp' OR st - dt <= tolerance_seconds * 1000),
actual AS (
    SELECT policy, tolerance_seconds, slot, di, c, sum(m1) AS got
    FROM placed GROUP BY 1, 2, 3, 4, 5),
compared AS (FROM expected FULL JOIN actual USING (policy, tolerance_seconds, slot, di, c))
SELECT policy, tolerance_seconds, count(wanted) AS windows,
       count(wanted) FILTER (got IS NULL) AS missing,
       count(wanted) FILTER (got IS DISTINCT FROM wanted) AS exceptions,
       count(got) FILTER (wanted IS NULL) AS unexpected
FROM settings LEFT JOIN compared USING (policy, tolerance_seconds) GROUP BY 1, 2"""


def minimal_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum lateness tolerance for window completeness targets from 95% to 100%."""
    return lateness.find_minimal_tolerances(read_table(spark, data_dir, "send_log"))


MINIMAL_TOLERANCE_SQL = """
WITH needs AS (
    SELECT greatest(max(st - dt), 0) AS need
    FROM send_log WHERE pattern IS DISTINCT FROM 're' GROUP BY di, c, dt // 5000),
ranked AS (
    SELECT need, row_number() OVER (ORDER BY need) AS k, count(*) OVER () AS windows,
           count(*) OVER (ORDER BY need) AS complete_windows
    FROM needs)
SELECT target_permille, windows, need AS tolerance_ms, complete_windows
FROM ranked, (VALUES (950), (980), (990), (999), (1000)) t(target_permille)
WHERE k = (windows * target_permille + 999) // 1000"""
