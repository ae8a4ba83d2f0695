"""Streaming jobs that ingest, deduplicate and track individual messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    octet_length,
    session_window,
    struct,
    timestamp_millis,
    when,
    xxhash64,
)

from fleettally.functions.times import SECOND_MS, utc_date
from fleettally.functions.values import zero_if_null
from fleettally.operators.documents import union_by_name
from fleettally.operators.messages import get_valid_messages
from fleettally.operators.timeliness import (
    ACCEPTED,
    EARLY,
    INVALID,
    LATE,
    DEFAULT_TOLERANCE,
    Tolerance,
    with_route,
)
from fleettally.schemas import (
    ARRIVAL,
    DATE,
    LONG,
    MESSAGE,
    PAYLOAD,
    SENSOR,
    STRING,
    TIMESTAMP,
    record,
)
from fleettally.sources.keyed import KeyedTable
from fleettally.sources.parquet import Batch, BatchFolder
from fleettally.streaming.feed import EVENT_TIME, Feed
from fleettally.streaming.job import StreamJob, to_batches, file_sink_job
from fleettally.streaming.state import emit_first_occurrences, read_timed_messages

TIMED_MESSAGE = record(MESSAGE, event_time=TIMESTAMP)
LANDED_MESSAGE = record(
    record(arrival_id=LONG, route=STRING), TIMED_MESSAGE, lag_ms=LONG
)
LATEST_READING = record(MESSAGE, arrival_id=LONG, enqueued_at=TIMESTAMP)


class LandingZone:
    """Accepted, untimely and invalid tables that together hold every arrival exactly once."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        accepted_schema = record(LANDED_MESSAGE, event_date=DATE)
        self.accepted = BatchFolder(
            spark, f"{location}/accepted", accepted_schema, ["event_date"]
        )
        self.untimely = BatchFolder(spark, f"{location}/untimely", LANDED_MESSAGE)
        self.invalid = BatchFolder(
            spark, f"{location}/invalid", record(ARRIVAL, reason=STRING)
        )

    def append(self, routed: DataFrame, batch: Batch) -> None:
        """Append each arrival to the table for its route."""
        route = col("route")
        with_date = routed.withColumn("event_date", utc_date("event_time"))
        self.accepted.append(with_date.filter(route == ACCEPTED), batch)
        self.untimely.append(routed.filter(route.isin(LATE, EARLY)), batch)
        self.invalid.append(routed.filter(route == INVALID), batch)

    def read(self) -> DataFrame:
        """Read all ingested arrivals; invalid ones have only an ID and a route."""
        invalid = self.invalid.read().select("arrival_id", lit(INVALID).alias("route"))
        return union_by_name(
            self.accepted.read().drop("event_date"), self.untimely.read(), invalid
        )


def ingest_job(
    inbox: Feed, sink: str, progress: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> StreamJob:
    """Decode and deduplicate deliveries, then route them into the ``LandingZone`` at ``sink``.

    Resends have their own arrival IDs, so a retry storm causes no skew and needs no partial
    aggregation. Rows are deduplicated individually, and the state holds only a short key for each.
    """
    zone = LandingZone(inbox.spark, sink)
    # Keep the body only for invalid arrivals, to reduce shuffle size.
    routed = with_route(inbox.watermarked(), tolerance).withColumn(
        "body", when(col("route") == INVALID, col("body"))
    )
    # The digest distinguishes rows if a feed reuses an arrival ID within the same millisecond.
    deduplicated = (
        routed.withColumn("_digest", xxhash64(*routed.columns))
        .dropDuplicates([EVENT_TIME, "arrival_id", "_digest"])
        .drop("_digest")
        .withColumn(EVENT_TIME, timestamp_millis("dt"))
    )
    return to_batches(deduplicated, zone.append, zone.read, progress, "update")


def dedup_job(
    inbox: Feed, sink: str, progress: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> StreamJob:
    """Append each on-time message to the ``sink`` table immediately and drop later duplicates.

    A message is evicted from state once hub time shows that no on-time duplicate can still arrive.
    """
    table = BatchFolder(inbox.spark, sink, TIMED_MESSAGE)
    new_messages = emit_first_occurrences(
        read_timed_messages(inbox, tolerance), PAYLOAD
    )
    return to_batches(new_messages, table.append, table.read, progress, "update")


def latest_reading_job(
    inbox: Feed, sink: str, progress: str, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> StreamJob:
    """Upsert each sensor's latest reading into ``sink``, breaking ties by earliest arrival.

    Late data is harmless here, so only the early-arrival tolerance applies.
    """

    def get_latest_readings(readings: DataFrame) -> DataFrame:
        sort_key = struct(-col("dt"), "enqueued_at", "arrival_id")
        latest = min_by(struct(LATEST_READING.names), sort_key)
        return readings.groupBy(*SENSOR).agg(latest.alias("winner")).select("winner.*")

    table = KeyedTable(inbox.spark, sink, LATEST_READING, get_latest_readings)
    valid_messages = get_valid_messages(inbox.rows()).filter(~tolerance.is_early())
    readings = valid_messages.select(LATEST_READING.names)
    return to_batches(readings, table.upsert_from_stream, table.read, progress)


def sessions_job(
    inbox: Feed, sink: str, progress: str, gap_ms: int = 30 * SECOND_MS
) -> StreamJob:
    """Sessionize arrivals by sender, appending each session once inactive for over ``gap_ms``."""
    sessions = (
        inbox.watermarked()
        .groupBy(EVENT_TIME, "enqueued_at", "arrival_id", "sender")
        .agg(F.max(zero_if_null(octet_length("body"))).alias("bytes"))
        .groupBy("sender", session_window(EVENT_TIME, f"{gap_ms} milliseconds"))
        .agg(
            F.min("enqueued_at").alias("first_at"),
            F.max("enqueued_at").alias("last_at"),
            count("*").alias("arrivals"),
            F.sum("bytes").alias("body_bytes"),
        )
        .drop("session_window")
    )
    return file_sink_job(sessions, sink, progress)
