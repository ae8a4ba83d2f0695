"""Query plans for message serialization, event times and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis

from fleettally.functions.labels import sender_label, stream_label
from fleettally.functions.times import FIVE_SECONDS
from fleettally.jobs.backfill import decode_archive
from fleettally.operators import duplicates
from fleettally.operators.documents import union_by_name
from fleettally.operators.messages import encode, with_wire_fields
from fleettally.plans import shared_sql as sql
from fleettally.sources.dataset import read_table, get_table_location
from fleettally.sources.scratch import create_scratch_folder
from fleettally.streaming.inbox import create_message_inbox


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each logged transmission to a JSON body, with its sender and send time."""
    return encode(read_table(spark, data_dir, "send_log"))


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the send log to a directory as JSON messages, then read them back and parse them."""
    inbox = create_message_inbox(
        spark, create_scratch_folder(spark, "published") / "messages"
    )
    inbox.publish(encode(read_table(spark, data_dir, "send_log")))
    return with_wire_fields(
        inbox.read().select(col("sender").alias("message_key"), "body")
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each delivery into a typed message, or return its rejection reason."""
    work_dir = create_scratch_folder(spark, "decoded")
    arrivals_path = get_table_location(data_dir, "hub_messages")
    valid_df, rejected_df = decode_archive(
        spark, arrivals_path, work_dir / "messages", work_dir / "quarantine"
    )
    return union_by_name(
        valid_df.drop("repaired"), rejected_df.select("arrival_id", "reason")
    )


DECODE_MESSAGES_SQL = f"""
WITH {sql.MESSAGES}
SELECT arrival_id, {sql.PAYLOAD}, epoch_ms(dt) AS event_time FROM valid
UNION ALL BY NAME
SELECT DISTINCT arrival_id, reason FROM decoded WHERE reason IS NOT NULL"""


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages, adding the delivery count and the first and last enqueue times."""
    return duplicates.count_copies(read_table(spark, data_dir, "hub_messages"))


DEDUP_MESSAGES_SQL = f"""
WITH {sql.MESSAGES}
SELECT {sql.PAYLOAD}, count(*) AS copies,
       min(enqueued_at) AS first_enqueued_at, max(enqueued_at) AS last_enqueued_at
FROM valid GROUP BY {sql.PAYLOAD}"""


def conflicting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message IDs received with conflicting payloads and list the fields that differ."""
    return duplicates.find_conflicting_ids(read_table(spark, data_dir, "hub_messages"))


CONFLICTING_IDS_SQL = f"""
WITH {sql.MESSAGES}
SELECT di, id, count(*) AS versions,
       concat_ws(',', CASE WHEN count(DISTINCT dt) > 1 THEN 'dt' END,
                      CASE WHEN count(DISTINCT c) > 1 THEN 'c' END,
                      CASE WHEN count(DISTINCT [m1]) > 1 THEN 'm1' END,
                      CASE WHEN count(DISTINCT [m2]) > 1 THEN 'm2' END) AS differing_fields,
       min(dt) AS first_dt, max(dt) AS last_dt
FROM (SELECT DISTINCT {sql.PAYLOAD} FROM valid) GROUP BY di, id HAVING count(*) > 1"""


def dedup_horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates that deduplication would miss at each state retention horizon."""
    return duplicates.sweep_dedup_horizons(read_table(spark, data_dir, "hub_messages"))


DEDUP_HORIZON_SWEEP_SQL = f"""
WITH {sql.MESSAGES},
repeats AS (
    SELECT di, c, dt // 5000 AS slot, m1,
           epoch_ms(enqueued_at) - min(epoch_ms(enqueued_at)) OVER copies AS after_ms
    FROM valid WINDOW copies AS (PARTITION BY {sql.PAYLOAD} ORDER BY enqueued_at)
    QUALIFY row_number() OVER copies > 1)
SELECT horizon_seconds, (SELECT count(*) FROM repeats) AS duplicates, count(di) AS leaked,
       coalesce(sum(m1), 0)::BIGINT AS m1_excess,
       count(DISTINCT (di, c, slot)) FILTER (di IS NOT NULL) AS windows_affected
FROM (VALUES (0), (5), (60), (600), (3600), (86400)) h(horizon_seconds)
LEFT JOIN repeats ON after_ms >= horizon_seconds * 1000 GROUP BY 1"""


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each transmission's device time to a timestamp."""
    log_df = read_table(spark, data_dir, "send_log")
    return log_df.select("id", "di", "dt", timestamp_millis("dt").alias("event_time"))


EVENT_TIME_SQL = "SELECT id, di, dt, epoch_ms(dt) AS event_time FROM send_log"


def window_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end of the 5-second window containing each transmission's device time."""
    log_df = read_table(spark, data_dir, "send_log")
    return log_df.select("id", "di", "dt", FIVE_SECONDS.end("dt").alias("wt"))


WINDOW_END_SQL = f"SELECT id, di, dt, {sql.window_end('dt')} AS wt FROM send_log"


def format_window_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each transmission's window end as both a sender label and a stream label."""
    label_cols = {
        "sender_label": sender_label("wt"),
        "stream_label": stream_label("wt"),
    }
    return window_end(spark, data_dir).withColumns(label_cols)


FORMAT_WINDOW_LABEL_SQL = f"""
SELECT *, {sql.sender_label("wt")} AS sender_label, {sql.stream_label("wt")} AS stream_label
FROM ({WINDOW_END_SQL})"""
