"""Stateful transformations shared by the streaming jobs.

Resends are deduplicated by aggregation rather than ``dropDuplicates``. Partial aggregation combines
rows in each task before the shuffle, so a burst of resends does not overload one executor.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, window

from fleettally.functions.times import TumblingWindows, shift_timestamp
from fleettally.operators.rollup import measure_sum_aggs
from fleettally.operators.timeliness import Tolerance, get_timely_messages
from fleettally.schemas import PAYLOAD, SENSOR
from fleettally.streaming.feed import EVENT_TIME, Feed, with_event_time


def read_timed_messages(feed: Feed, tolerance: Tolerance) -> DataFrame:
    """Read on-time messages, with device time as an event time that the watermark never drops."""
    on_time_df = get_timely_messages(feed.watermarked(tolerance.late_ms), tolerance)
    return with_event_time(
        on_time_df.select(*PAYLOAD, "enqueued_at", EVENT_TIME), col("dt")
    )


def time_window(windows: TumblingWindows) -> Column:
    """Return the ``window`` grouping column, whose state Spark evicts as the watermark passes."""
    duration = f"{windows.length_ms} milliseconds"
    offset = f"{windows.offset_ms} milliseconds"
    return window(EVENT_TIME, duration, startTime=offset)


def window_end(windows: TumblingWindows) -> Column:
    """Return the nominal end of a ``time_window``, with the offset removed."""
    return shift_timestamp("window.end", -windows.offset_ms)


def deduplicate_on_window_close(
    messages_df: DataFrame, windows: TumblingWindows
) -> DataFrame:
    """Emit distinct messages and their ``copies`` counts in the batch closing their ``window``."""
    return messages_df.groupBy(time_window(windows), *PAYLOAD).agg(
        count("*").alias("copies")
    )


def closed_windows(
    messages_df: DataFrame, windows: TumblingWindows, *extra_aggs: Column
) -> DataFrame:
    """Sum distinct messages per ``window`` and sensor, emitting once when the window closes.

    ``copies`` counts the input rows, including resends. ``extra_aggs`` are additional aggregates.
    """
    return (
        deduplicate_on_window_close(messages_df, windows)
        .groupBy("window", *SENSOR)
        .agg(*measure_sum_aggs(), F.sum("copies").alias("copies"), *extra_aggs)
    )


def emit_first_occurrences(
    df: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Emit each distinct key in the batch where it first appears. Write the result in update mode.

    The aggregates cover the key's rows in that batch. A key stays in state until the watermark has
    passed its ``event_time``, which must be the same for all its duplicates.
    """
    # In a stream, current_timestamp() is the batch timestamp, which is stable across retries.
    timestamped_df = df.withColumn("_batch", current_timestamp())
    is_first_batch = (F.min("_batch") == F.max("_batch")).alias("_new")
    aggregated_df = timestamped_df.groupBy(EVENT_TIME, *keys).agg(is_first_batch, *aggs)
    return aggregated_df.filter("_new").drop("_new")
