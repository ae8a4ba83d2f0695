"""Source-agnostic input for streaming jobs: rows that arrive ordered by a time column."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from fleettally.schemas import LONG, TIMESTAMP

EVENT_TIME = "event_time"
HEARTBEAT = "heartbeat_ms"


def clock_to_epoch_ms(schema: StructType, name: str) -> Column:
    """Return a time column as epoch milliseconds, converting it if it is a timestamp."""
    return unix_millis(name) if schema[name].dataType == TIMESTAMP else col(name)


def with_event_time(df: DataFrame, event_ms: Column) -> DataFrame:
    """Replace ``event_time`` on a watermarked stream, leaving the watermark on the feed's clock.

    This allows windowing by device time while hub time drives the watermark, so a device whose
    clock runs ahead cannot close other devices' windows.
    """
    updated = df.withColumn(EVENT_TIME, timestamp_millis(event_ms))
    return updated.withMetadata(EVENT_TIME, df.schema[EVENT_TIME].metadata)


class Feed:
    """A stream of ``schema`` rows, at most ``disorder_ms`` out of order by the ``clock`` column.

    A ``source`` row with ``heartbeat_ms`` set is a control row signalling that the clock has
    reached that time, which closes windows while the source is idle. If ``disorder_ms`` is None,
    only heartbeats close windows. Times must be after the Unix epoch, Spark's initial watermark.
    """

    spark: SparkSession
    source: DataFrame
    schema: StructType
    clock: str
    disorder_ms: int | None

    def rows(self) -> DataFrame:
        """Return the stream of data rows, excluding heartbeats."""
        return self.source.filter(self._heartbeat().isNull()).select(self.schema.names)

    def watermarked(self, lag_ms: int = 0, time_col: str | None = None) -> DataFrame:
        """Return data rows with ``time_col`` (by default the feed's clock) as ``event_time``.

        The watermark trails the time up to which the feed is complete by just over ``lag_ms``.
        """
        event_ms = clock_to_epoch_ms(self.schema, time_col or self.clock)
        lower_bound_ms = (
            lit(0) if self.disorder_ms is None else event_ms - self.disorder_ms
        )
        watermark_time = timestamp_millis(coalesce(self._heartbeat(), lower_bound_ms))
        # Drop heartbeats with a generator, because Spark would push a plain filter, here or
        # downstream, below the watermark operator.
        data = when(self._heartbeat().isNull(), array(struct(self.schema.names)))
        timestamped = self.source.withColumn(EVENT_TIME, watermark_time)
        watermarked = timestamped.withWatermark(
            EVENT_TIME, f"{lag_ms + 1} milliseconds"
        )
        return with_event_time(watermarked.select(inline(data), EVENT_TIME), event_ms)

    def _heartbeat(self) -> Column:
        return (
            col(HEARTBEAT) if HEARTBEAT in self.source.columns else lit(None).cast(LONG)
        )


@dataclass(frozen=True)
class StreamFeed(Feed):
    """A feed over a caller-supplied streaming DataFrame, such as a message broker source."""

    source: DataFrame
    clock: str
    disorder_ms: int | None = 0

    @property
    def spark(self) -> SparkSession:
        """The source's Spark session."""
        return self.source.sparkSession

    @property
    def schema(self) -> StructType:
        """The schema of the data rows."""
        return self.source.drop(HEARTBEAT).schema.toNullable()
