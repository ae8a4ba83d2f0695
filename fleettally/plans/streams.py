"""Streaming jobs, each run over an archived table until all its windows have closed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fleettally.functions.times import DAY_MS, FIVE_SECONDS
from fleettally.operators.messages import decode
from fleettally.operators.timeliness import DEFAULT_TOLERANCE
from fleettally.plans import shared_sql as sql
from fleettally.plans.collection import SCAN_COLLECTION_SQL
from fleettally.schemas import PAYLOAD, TIMESTAMP, WINDOW_SUMS
from fleettally.sources.collection import Collection
from fleettally.sources.dataset import TABLES, get_table_location
from fleettally.sources.parquet import load, save
from fleettally.sources.scratch import create_scratch_folder
from fleettally.streaming import checks, messages, monitoring, ordering, rollup, state
from fleettally.streaming.drill import CrashingCollection
from fleettally.streaming.inbox import Inbox
from fleettally.streaming.job import StreamJob, to_batches, file_sink_job
from fleettally.streaming.replay import Replay

_CLOCKS = {"hub_messages": "enqueued_at", "send_log": "st", "window_docs": "stored_at"}


def _build_replay(
    spark: SparkSession, data_dir: str, table: str, **options: int | bool
) -> Replay:
    archive_df = load(spark, get_table_location(data_dir, table), TABLES[table])
    return Replay(archive_df, _CLOCKS[table], **options)


def _run_replay_job(
    spark: SparkSession,
    data_dir: str,
    table: str,
    make_job: Callable[[Inbox, str, str], StreamJob],
) -> DataFrame:
    """Replay a table through a job built from an inbox, a sink and a checkpoint location."""
    with _build_replay(spark, data_dir, table) as replay:
        job = make_job(
            replay.inbox,
            create_scratch_folder(spark, "stream") / "sink",
            replay.progress,
        )
        replay.play(job)
    return job.read()


def _run_stream_transform(
    spark: SparkSession, data_dir: str, rows_of: Callable[[Inbox], DataFrame]
) -> DataFrame:
    """Replay the hub messages through a streaming transformation and return all output rows."""

    def make_job(inbox: Inbox, sink: str, checkpoint: str) -> StreamJob:
        return file_sink_job(rows_of(inbox), sink, checkpoint)

    return _run_replay_job(spark, data_dir, "hub_messages", make_job)


def stream_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main job's output documents: 5-second sums of deduplicated, on-time messages."""

    def make_job(inbox: Inbox, sink: str, checkpoint: str) -> StreamJob:
        collection = Collection(spark, f"{sink}/collection")
        return rollup.rollup_job(inbox, collection, f"{sink}/quarantine", checkpoint)

    return _run_replay_job(spark, data_dir, "hub_messages", make_job).select(
        WINDOW_SUMS.names
    )


_TIMELY_SUMS = f"WITH {sql.MESSAGES} {sql.rollup_sql('timely')}"

STREAM_ROLLUP_SQL = (
    f"SELECT * REPLACE ({sql.stream_label('wt')} AS wt) FROM ({_TIMELY_SUMS})"
)


def stream_rollup_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main job's sums after daily runs, one crash and a final run with no input."""
    work_dir = create_scratch_folder(spark, "drill")
    collection = CrashingCollection(spark, work_dir / "collection")
    with _build_replay(spark, data_dir, "hub_messages", period_ms=DAY_MS) as replay:
        job = rollup.rollup_job(
            replay.inbox, collection, work_dir / "quarantine", replay.progress
        )
        replay.play(job, restarts=1)
        job.run()
    return (
        job.read().select(WINDOW_SUMS.names).withColumn("wt", col("wt").cast(TIMESTAMP))
    )


STREAM_ROLLUP_RESTART_SQL = _TIMELY_SUMS


def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the main job's input rows, dropped rows, closed windows and latency per batch."""
    work_dir = create_scratch_folder(spark, "monitored")
    collection = Collection(spark, work_dir / "collection")
    with _build_replay(spark, data_dir, "hub_messages", period_ms=DAY_MS) as replay:
        job = rollup.rollup_job(
            replay.inbox, collection, work_dir / "quarantine", replay.progress
        )
        batches = replay.play(job, count_state=True)
    return save(monitoring.build_batch_report(spark, batches), work_dir / "batches")


def stream_rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit window sums immediately and upsert revisions for messages up to a day late."""
    return _run_replay_job(spark, data_dir, "hub_messages", rollup.serving_job).drop(
        "revisions"
    )


STREAM_ROLLUP_UPSERT_SQL = f"""
WITH {sql.MESSAGES}
SELECT {sql.window_end("dt")} AS wt, di, c, {sql.SUMS}, max(first_at) AS settled_at
FROM (SELECT {sql.PAYLOAD}, min(enqueued_at) AS first_at
      FROM valid WHERE lag_ms BETWEEN -600000 AND 86400000 GROUP BY {sql.PAYLOAD})
GROUP BY 1, 2, 3"""


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the send log by window with a one-minute watermark on device time."""
    work_dir = create_scratch_folder(spark, "quick")
    # Which rows are dropped depends on batch boundaries, so split batches by calendar day only.
    with _build_replay(
        spark, data_dir, "send_log", period_ms=DAY_MS, bounded=False
    ) as replay:
        job = rollup.quick_rollup_job(replay.inbox, work_dir / "sums", replay.progress)
        batches = replay.play(job)
    save(monitoring.late_drops(spark, batches), work_dir / "late_drops")
    return job.read()


def stream_ordering_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce a hosted streaming service's sums under its default event-ordering settings."""
    sums_df = _run_replay_job(
        spark, data_dir, "hub_messages", ordering.hosted_rollup_job
    )
    return sums_df.select(WINDOW_SUMS.names)


STREAM_ORDERING_PARITY_SQL = f"""
WITH {sql.MESSAGES},
punctual AS (
    SELECT *, greatest(dt, epoch_ms(enqueued_at) - 5000) AS stamp_ms
    FROM valid WHERE lag_ms >= -300000),
ordered AS (
    SELECT {sql.PAYLOAD}, greatest(stamp_ms, max(stamp_ms) OVER (
        PARTITION BY hub_partition ORDER BY epoch_ms(enqueued_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS stamp_ms
    FROM punctual)
SELECT wt, di, c, {sql.SUMS}
FROM (SELECT DISTINCT epoch_ms((stamp_ms + 4999) // 5000 * 5000) AS wt, {sql.PAYLOAD} FROM ordered)
GROUP BY 1, 2, 3"""


def stream_sliding_site_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per site and category over five-minute windows that slide every minute."""
    registry_path = get_table_location(data_dir, "device_registry")

    def make_job(inbox: Inbox, sink: str, checkpoint: str) -> StreamJob:
        return rollup.site_totals_job(inbox, registry_path, sink, checkpoint)

    return _run_replay_job(spark, data_dir, "hub_messages", make_job)


STREAM_SLIDING_SITE_TOTALS_SQL = f"""
WITH {sql.MESSAGES}
SELECT epoch_ms((dt // 60000 + ahead) * 60000) AS window_end, site, c, {sql.SUMS}, max(m2) AS max_m2
FROM (SELECT DISTINCT {sql.PAYLOAD} FROM timely) LEFT JOIN device_registry USING (di),
     generate_series(1, 5) minutes(ahead)
GROUP BY 1, 2, 3"""


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every delivery and route it as accepted, late, early or invalid."""
    return _run_replay_job(spark, data_dir, "hub_messages", messages.ingest_job).drop(
        "dt"
    )


STREAM_INGEST_SQL = f"""
WITH {sql.MESSAGES}
SELECT arrival_id,
       CASE WHEN lag_ms > 600000 THEN 'late' WHEN lag_ms < -600000 THEN 'early'
            ELSE 'accepted' END AS route,
       id, di, c, m1, m2, epoch_ms(dt) AS event_time, lag_ms
FROM valid
UNION ALL BY NAME
SELECT DISTINCT arrival_id, 'invalid' AS route FROM decoded WHERE reason IS NOT NULL"""


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on-time messages, emitting each on its first occurrence."""
    return _run_replay_job(spark, data_dir, "hub_messages", messages.dedup_job)


STREAM_DEDUP_SQL = f"""
WITH {sql.MESSAGES} SELECT DISTINCT {sql.PAYLOAD}, epoch_ms(dt) AS event_time FROM timely"""


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each device and category."""
    latest_df = _run_replay_job(
        spark, data_dir, "hub_messages", messages.latest_reading_job
    )
    return latest_df.select(
        "di", "c", "id", "dt", "m1", "m2", "arrival_id", "enqueued_at"
    )


STREAM_LATEST_READING_SQL = f"""
WITH {sql.MESSAGES}
SELECT di, c, id, dt, m1, m2, arrival_id, enqueued_at FROM valid WHERE lag_ms >= -600000
QUALIFY row_number() OVER (PARTITION BY di, c ORDER BY dt DESC, enqueued_at, arrival_id) = 1"""


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sender's arrivals, splitting on gaps longer than 30 seconds."""
    return _run_replay_job(spark, data_dir, "hub_messages", messages.sessions_job)


STREAM_DEVICE_SESSIONS_SQL = """
WITH deliveries AS (
    SELECT DISTINCT arrival_id, sender, epoch_ms(enqueued_at) AS ms,
           coalesce(strlen(body), 0) AS size
    FROM hub_messages),
gaps AS (SELECT *, ms - lag(ms) OVER (PARTITION BY sender ORDER BY ms) AS gap FROM deliveries),
numbered AS (
    SELECT *, sum(if(gap > 30000, 1, 0)) OVER (PARTITION BY sender ORDER BY ms) AS run FROM gaps)
SELECT sender, epoch_ms(min(ms)) AS first_at, epoch_ms(max(ms)) AS last_at, count(*) AS arrivals,
       sum(size)::BIGINT AS body_bytes
FROM numbered GROUP BY sender, run"""


def stream_out_of_order_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp out-of-order send log events to at most 5 seconds behind their device's latest time."""
    return _run_replay_job(spark, data_dir, "send_log", ordering.adjust_job)


STREAM_OUT_OF_ORDER_ADJUST_SQL = """
SELECT *, adjusted_dt <> dt AS adjusted
FROM (SELECT id, di, dt, st, greatest(dt, max(dt) OVER (
          PARTITION BY di ORDER BY st RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000
      ) AS adjusted_dt
      FROM send_log)"""


def stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each expected document against downstream documents stored within 30 minutes."""
    return _run_replay_job(spark, data_dir, "window_docs", checks.reconcile_job)


STREAM_RECONCILE_SQL = f"""
WITH {sql.DOCUMENTS}
SELECT e.doc_id AS expected_doc_id, d.doc_id AS downstream_doc_id, e.window_end, e.di, e.c,
       e.m1_sum AS m1_expected, d.m1_sum AS m1_downstream, e.m1_sum - d.m1_sum AS delta_m1,
       CASE WHEN d.doc_id IS NULL THEN 'missing' WHEN e.m1_sum = d.m1_sum THEN 'match'
            ELSE 'differs' END AS status
FROM (FROM usable WHERE kind = 'devicetime') e
LEFT JOIN (FROM usable WHERE kind = 'downstream') d
  ON e.window_end = d.window_end AND e.di = d.di AND e.c = d.c
 AND abs(epoch_ms(e.stored_at) - epoch_ms(d.stored_at)) <= 1800000"""


def stream_delivery_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for logged messages that did not reach the hub within two minutes."""
    sink = create_scratch_folder(spark, "timeouts") / "alerts"
    with (
        _build_replay(spark, data_dir, "send_log") as log_replay,
        _build_replay(spark, data_dir, "hub_messages") as hub_replay,
    ):
        job = checks.timeouts_job(
            log_replay.inbox, hub_replay.inbox, sink, log_replay.progress
        )
        log_replay.play(job, hub_replay)
    return job.read()


STREAM_DELIVERY_TIMEOUTS_SQL = f"""
WITH {sql.MESSAGES}
SELECT DISTINCT di, id, dt, st, epoch_ms(st + 120000) AS deadline FROM send_log s
WHERE pattern IS DISTINCT FROM 're' AND NOT EXISTS (
    FROM valid v WHERE v.di = s.di AND v.id = s.id AND v.dt = s.dt
                   AND abs(epoch_ms(v.enqueued_at) - s.st) <= 120000)"""


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the hub stream, including duplicate and invalid rows."""
    return _run_stream_transform(
        spark,
        data_dir,
        lambda inbox: decode(inbox.rows()).select("arrival_id", *PAYLOAD, "reason"),
    )


STREAM_SOURCE_SQL = f"""
WITH {sql.MESSAGES}
SELECT arrival_id, {sql.PAYLOAD} FROM decoded WHERE reason IS NULL
UNION ALL BY NAME SELECT arrival_id, reason FROM decoded WHERE reason IS NOT NULL"""


def stream_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time messages, including duplicates, with device time as the event time."""
    return _run_stream_transform(
        spark,
        data_dir,
        lambda inbox: state.read_timed_messages(inbox, DEFAULT_TOLERANCE),
    )


STREAM_EVENT_TIME_SQL = f"""
WITH {sql.MESSAGES}
SELECT {sql.PAYLOAD}, enqueued_at, epoch_ms(dt) AS event_time
FROM decoded WHERE reason IS NULL AND abs(lag_ms) <= 600000"""


def stream_tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time rows across all devices per 5-second tumbling window."""

    def count_by_window(inbox: Inbox) -> DataFrame:
        grouped = state.read_timed_messages(inbox, DEFAULT_TOLERANCE).groupBy(
            state.time_window(FIVE_SECONDS)
        )
        counts_df = grouped.agg(count("*").alias("deliveries"))
        return counts_df.select(
            state.window_end(FIVE_SECONDS).alias("wt"), "deliveries"
        )

    return _run_stream_transform(spark, data_dir, count_by_window)


STREAM_TUMBLING_WINDOW_SQL = f"""
SELECT {sql.window_end("dt")} AS wt, count(*) AS deliveries
FROM ({STREAM_EVENT_TIME_SQL}) GROUP BY 1"""


def stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a document stream to a collection in micro-batches and return its contents."""

    def make_job(inbox: Inbox, sink: str, checkpoint: str) -> StreamJob:
        collection = Collection(spark, sink)
        return to_batches(inbox.rows(), collection.append, collection.read, checkpoint)

    return _run_replay_job(spark, data_dir, "window_docs", make_job)


STREAM_SINK_SQL = SCAN_COLLECTION_SQL
