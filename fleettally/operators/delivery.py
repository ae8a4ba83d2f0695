"""Delivery checks that reconcile the senders' log against arrivals at the hub.

The two sides are unioned and aggregated instead of joined. This allows partial aggregation before
the shuffle and avoids a many-to-many join on messages that were sent and received repeatedly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    inline,
    length,
    lit,
    regexp_substr,
    struct,
    substr,
    unix_millis,
    when,
)

from fleettally.functions.times import FIVE_SECONDS, TumblingWindows
from fleettally.functions.values import zero_if_null
from fleettally.operators.documents import union_by_name
from fleettally.operators.expected import filter_originals
from fleettally.operators.messages import deduplicate_arrivals, get_valid_messages
from fleettally.operators.rollup import deduplicate_messages
from fleettally.operators.timeliness import DEFAULT_TOLERANCE, Tolerance
from fleettally.partitioning.hot_keys import HotKeys
from fleettally.partitioning.running import with_max_before
from fleettally.schemas import PAYLOAD, SENSOR
from fleettally.sources.scratch import materialize


def reconcile_windows(
    log: DataFrame, arrivals: DataFrame, windows: TumblingWindows = FIVE_SECONDS
) -> DataFrame:
    """Compare logged originals with deduplicated received messages per window, including late ones."""
    is_logged = col("logged")
    combined = union_by_name(
        filter_originals(log).select(*PAYLOAD, lit(True).alias("logged")),
        deduplicate_messages(get_valid_messages(arrivals)).withColumn(
            "logged", lit(False)
        ),
    )
    return (
        combined.groupBy(windows.end("dt").alias("wt"), *SENSOR)
        .agg(
            count_if(is_logged).alias("expected_events"),
            count_if(~is_logged).alias("received_events"),
            F.sum(when(is_logged, col("m1"))).alias("expected_m1"),
            F.sum(when(~is_logged, col("m1"))).alias("received_m1"),
        )
        .withColumn("delta_m1", col("expected_m1") - col("received_m1"))
        .withColumn("is_exception", ~col("delta_m1").eqNullSafe(0))
    )


def attribute_differences(
    log: DataFrame,
    arrivals: DataFrame,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Break down each window's m1 difference (expected minus streamed) by cause.

    A message is classified as ``unlogged``, ``logged_repeatedly``, ``untimely`` or ``not_received``
    if the senders' count for it differs from that of a stream with the given tolerance.
    """
    combined = union_by_name(
        filter_originals(log).select(*PAYLOAD),
        get_valid_messages(arrivals).select(
            *PAYLOAD, tolerance.admits().alias("timely")
        ),
    )
    messages = combined.groupBy(*PAYLOAD).agg(
        count_if(col("timely").isNull()).alias("logged"),
        F.max("timely").alias("timely"),
    )
    count_delta = col("logged") - zero_if_null(col("timely").cast("int"))
    cause = (
        when(col("logged") == 0, "unlogged")
        .when(col("timely"), "logged_repeatedly")
        .when(col("timely").isNotNull(), "untimely")
        .otherwise("not_received")
    )
    return (
        messages.filter(count_delta != 0)
        .groupBy(windows.end("dt").alias("wt"), *SENSOR, cause.alias("cause"))
        .agg(
            count("*").alias("messages"),
            F.sum(count_delta * zero_if_null("m1")).alias("m1_effect"),
        )
    )


def audit_messages(log: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the sent count, received count and delivery status for each message id.

    The status is ``lost``, ``unlogged``, ``altered`` (a received payload matches no logged one)
    or ``delivered``.
    """
    combined = union_by_name(
        log.select(*PAYLOAD, "st"),
        deduplicate_arrivals(get_valid_messages(arrivals), *PAYLOAD, "enqueued_at"),
    )
    payload_stats = combined.groupBy(*PAYLOAD).agg(
        count("st").alias("sent"),
        count("arrival_id").alias("received"),
        F.min("st").alias("st"),
        F.min("enqueued_at").alias("enqueued_at"),
    )
    status = (
        when(F.sum("received") == 0, "lost")
        .when(F.sum("sent") == 0, "unlogged")
        .when(F.min("sent") == 0, "altered")
        .otherwise("delivered")
    )
    return payload_stats.groupBy("di", "id").agg(
        F.sum("sent").alias("sent"),
        F.sum("received").alias("received"),
        F.min("st").alias("first_sent_ms"),
        F.min("enqueued_at").alias("first_enqueued_at"),
        status.alias("status"),
    )


def compute_transit_times(log: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Match each arrival to the latest transmission of its reading at or before the arrival time.

    This as-of join is a single scan over a combined timeline of transmissions and arrivals. An
    unmatched arrival is ``clock_ahead`` if the reading was logged later, otherwise ``unlogged``.
    """
    reading_key = ["di", "id", "dt"]
    # Send times are never negative, so a sentinel of -1 that sorts first marks the reading as logged.
    logged_sentinel = -1
    sentinel_entry = struct(lit(None).alias("at_ms"), lit(logged_sentinel).alias("st"))
    entries = array(sentinel_entry, struct(col("st").alias("at_ms"), "st"))
    received = materialize(
        deduplicate_arrivals(
            get_valid_messages(arrivals),
            *reading_key,
            unix_millis("enqueued_at").alias("at_ms")
        )
    )
    timeline = union_by_name(log.select(*reading_key, inline(entries)), received)
    with_latest_st = with_max_before(
        timeline,
        HotKeys.find(timeline, reading_key),
        ["at_ms", "arrival_id"],
        "latest",
        col("st"),
    )
    latest_st = col("latest")
    matched_st = when(latest_st != logged_sentinel, latest_st)
    status = (
        when(latest_st.isNull(), "unlogged")
        .when(latest_st == logged_sentinel, "clock_ahead")
        .otherwise("matched")
    )
    return with_latest_st.filter(col("arrival_id").isNotNull()).select(
        "arrival_id",
        "di",
        "id",
        matched_st.alias("matched_st"),
        (col("at_ms") - matched_st).alias("transit_ms"),
        status.alias("status"),
    )


def find_sequence_gaps(arrivals: DataFrame) -> DataFrame:
    """Find ranges of missing sequence numbers below the highest one received from each device."""
    prefix = concat("di", lit("-"))
    suffix = when(col("id").startswith(prefix), substr("id", length(prefix) + 1))
    sequence_number = (
        regexp_substr(suffix, lit(r"\A\d{1,18}\z")).cast("long").alias("number")
    )
    received = materialize(
        get_valid_messages(arrivals).select("di", sequence_number).distinct().dropna()
    )
    with_next_expected = with_max_before(
        received,
        HotKeys.find(received, ["di"]),
        ["number"],
        "next_due",
        col("number") + 1,
    )
    first_missing = zero_if_null("next_due")
    return with_next_expected.filter(first_missing < col("number")).select(
        "di",
        first_missing.alias("first_missing"),
        (col("number") - 1).alias("last_missing"),
        (col("number") - first_missing).alias("missing"),
    )
