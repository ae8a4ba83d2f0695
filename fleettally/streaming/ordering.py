"""Timestamp adjustment for late and out-of-order events, based on per-key high-water marks.

Spark keeps one watermark for a whole stream. These jobs keep a high-water mark per device or hub
partition instead. The marks are stored in a table rather than in per-key state, because a stateful
function would receive all rows of a hot key in one task.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct, unix_millis
from pyspark.sql.types import StructType

from fleettally.functions.times import MINUTE_MS, SECOND_MS, TumblingWindows
from fleettally.operators.documents import union_by_name
from fleettally.operators.messages import get_valid_messages
from fleettally.operators.timeliness import Tolerance
from fleettally.partitioning.hot_keys import HotKeys
from fleettally.partitioning.running import with_max_before
from fleettally.schemas import BOOLEAN, INT, LONG, PAYLOAD, STRING, record
from fleettally.sources.keyed import KeyedTable
from fleettally.sources.parquet import Batch, BatchFolder
from fleettally.sources.scratch import cached
from fleettally.sources.totals import (
    COUNTED_MESSAGE,
    WindowTotals,
    compute_increments,
    find_uncounted_messages,
)
from fleettally.streaming.feed import Feed
from fleettally.streaming.job import StreamJob, to_batches

ADJUSTED_ROW = record(
    id=STRING, di=STRING, dt=LONG, st=LONG, adjusted_dt=LONG, adjusted=BOOLEAN
)


class HighWaterMarks:
    """Computes each row's ``mark``: the maximum value of its key's earlier rows, across batches.

    ``schema`` names three columns: the key, the time column that orders the stream, and the value.
    Rows with the same time never raise each other's mark above their own value.
    """

    def __init__(self, spark: SparkSession, location: str, schema: StructType) -> None:
        self._key, self._clock, self._value = schema.names
        self._table = KeyedTable(
            spark, location, record(schema, mark=LONG), self._summary
        )

    def apply(
        self, df: DataFrame, batch: Batch, callback: Callable[[DataFrame], None]
    ) -> None:
        """Pass the rows with their ``mark`` to ``callback``, then update the stored marks.

        After a crash between the two steps, the retried batch gets the same marks again.
        """
        self._table.changes.finish_rewrite()
        if self._table.changes.includes(batch):
            return
        state_df = self._table.read().join(
            df.select(self._key).distinct(), self._key, "semi"
        )
        combined_df = union_by_name(
            df.withColumn("_current", lit(True)), self._stand_ins(state_df)
        )
        hot_keys = HotKeys.find(df, [self._key])
        order_cols = [self._clock, self._value]
        with cached(
            with_max_before(combined_df, hot_keys, order_cols, "mark", col(self._value))
        ) as marked_df:
            callback(marked_df.filter("_current").drop("_current"))
            self._table.upsert_from_stream(marked_df, batch)

    def _summary(self, marked_df: DataFrame) -> DataFrame:
        """Return each key's latest time, maximum value, and maximum before that time (``mark``)."""
        time_col, value_col = self._clock, self._value
        return marked_df.groupBy(self._key).agg(
            F.max(time_col).alias(time_col),
            F.max(value_col).alias(value_col),
            F.min(struct(-col(time_col), "mark"))["mark"].alias("mark"),
        )

    def _stand_ins(self, state_df: DataFrame) -> DataFrame:
        """Expand each key's state into two seed rows, as the next batch may share its last time."""
        time_col, value_col = self._clock, self._value
        previous = struct(
            (col(time_col) - 1).alias(time_col), col("mark").alias(value_col)
        )
        latest = struct(time_col, value_col)
        return state_df.select(self._key, inline(array(previous, latest))).dropna()


class OpenWindowMessages:
    """Deduplication state: the messages already counted in open windows, saved once per batch."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._folder = BatchFolder(spark, location, COUNTED_MESSAGE)

    def before(self, batch: Batch) -> DataFrame:
        """Read the latest snapshot written before this batch and discard older snapshots."""
        earlier_batches = [
            other for other in self._folder.batches() if other.number < batch.number
        ]
        self._folder.discard(earlier_batches[:-1])
        return self._folder.read_batches(earlier_batches[-1:])

    def leave(
        self, messages_df: DataFrame, min_window_end_ms: int, batch: Batch
    ) -> None:
        """Save a snapshot of the messages whose windows end at or after ``min_window_end_ms``."""
        self._folder.append(
            messages_df.filter(unix_millis("wt") >= min_window_end_ms), batch
        )


def adjust_job(
    inbox: Feed, sink: str, progress: str, tolerance_ms: int = 5 * SECOND_MS
) -> StreamJob:
    """Build a job that appends send-log rows to ``sink`` with a nearly ordered ``adjusted_dt``.

    ``adjusted_dt`` is at most ``tolerance_ms`` behind the maximum device time among the rows that
    the same device sent strictly earlier.
    """
    sink_table = BatchFolder(inbox.spark, sink, ADJUSTED_ROW)
    marks = HighWaterMarks(
        inbox.spark, f"{progress}/marks", record(di=STRING, st=LONG, dt=LONG)
    )
    adjusted_dt = greatest("dt", col("mark") - tolerance_ms)
    adjusted_cols = {"adjusted_dt": adjusted_dt, "adjusted": adjusted_dt != col("dt")}

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        marks.apply(
            batch_df,
            batch,
            lambda marked_df: sink_table.append(
                marked_df.withColumns(adjusted_cols), batch
            ),
        )

    send_log_df = inbox.rows().select("id", "di", "dt", "st")
    return to_batches(send_log_df, process_batch, sink_table.read, progress)


@dataclass(frozen=True)
class EventOrdering:
    """The event-ordering settings that hosted streaming services offer, with their usual defaults.

    An event more than ``early_ms`` ahead of its arrival time is always dropped. One that is more
    than ``late_ms`` behind its arrival time, or more than ``out_of_order_ms`` behind its hub
    partition's high-water mark, is clamped to that bound or dropped, depending on ``action``.
    """

    late_ms: int = 5 * SECOND_MS
    out_of_order_ms: int = 0
    action: Literal["adjust", "drop"] = "adjust"
    early_ms: int = 5 * MINUTE_MS

    def __post_init__(self) -> None:
        if self.action not in ("adjust", "drop"):
            raise ValueError(f"action must be 'adjust' or 'drop', got {self.action!r}")

    def not_before(self, df: DataFrame, lower_bound_ms: Column) -> DataFrame:
        """Clamp or drop rows whose ``stamp_ms`` is below the bound; a null bound has no effect."""
        clamped_ms = greatest("stamp_ms", lower_bound_ms)
        if self.action == "drop":
            return df.filter(col("stamp_ms") == clamped_ms)
        return df.withColumn("stamp_ms", clamped_ms)


HOSTED_DEFAULTS = EventOrdering()
RIGHT_CLOSED = TumblingWindows(closed="right")


def hosted_rollup_job(
    inbox: Feed,
    sink: str,
    progress: str,
    ordering: EventOrdering = HOSTED_DEFAULTS,
    windows: TumblingWindows = RIGHT_CLOSED,
) -> StreamJob:
    """Build a job that reproduces a hosted service's window totals, for validating a migration.

    Such a service windows events by their adjusted time and deduplicates only within a window,
    so a resend that is adjusted into a later window is counted again there.
    """
    totals = WindowTotals(inbox.spark, sink)
    dedup_state = OpenWindowMessages(inbox.spark, f"{progress}/open")
    marks = HighWaterMarks(
        inbox.spark,
        f"{progress}/marks",
        record(hub_partition=INT, arrived_ms=LONG, stamp_ms=LONG),
    )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        def upsert_totals(marked_df: DataFrame) -> None:
            ordered_df = ordering.not_before(
                marked_df, col("mark") - ordering.out_of_order_ms
            )
            windowed_df = ordered_df.withColumn("wt", windows.end("stamp_ms"))
            counted_df = dedup_state.before(batch)
            min_window_end_ms = (
                marked_df.agg(F.max("arrived_ms")).first()[0] - ordering.late_ms
            )
            with cached(
                find_uncounted_messages(windowed_df, counted_df)
            ) as uncounted_df:
                totals.upsert_from_stream(compute_increments(uncounted_df), batch)
                dedup_state.leave(
                    counted_df.unionByName(uncounted_df), min_window_end_ms, batch
                )

        marks.apply(batch_df, batch, upsert_totals)

    timestamped_df = (
        get_valid_messages(inbox.rows())
        .filter(~Tolerance(early_ms=ordering.early_ms).is_early())
        .select(*PAYLOAD, "enqueued_at", "hub_partition")
        .withColumns({"arrived_ms": unix_millis("enqueued_at"), "stamp_ms": col("dt")})
    )
    on_time_df = ordering.not_before(
        timestamped_df, col("arrived_ms") - ordering.late_ms
    )
    return to_batches(on_time_df, process_batch, totals.read, progress)
