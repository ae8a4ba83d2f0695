"""Epoch arithmetic and tumbling windows, independent of the session time zone."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
)

from fleettally.functions import ColumnOrName, as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Timestamps on or after 2100-01-01 are treated as clock errors.
YEAR_2100_MS = 4_102_444_800_000


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    value = as_column(value)
    return value - pmod(value, lit(step))


def period_start(timestamp: ColumnOrName, length_ms: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period, such as the UTC hour."""
    return timestamp_millis(floor_to(unix_millis(timestamp), length_ms))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(floor(unix_millis(timestamp) / DAY_MS).cast("int"))


def shift_timestamp(timestamp: ColumnOrName, offset_ms: int) -> Column:
    """Shift a timestamp by a fixed number of milliseconds."""
    return timestamp_millis(unix_millis(timestamp) + offset_ms)


@dataclass(frozen=True)
class TumblingWindows:
    """Fixed-length tumbling windows, aligned to the epoch and identified by their end time.

    ``closed`` specifies which boundary is inclusive: ``"left"`` is [start, end) and
    ``"right"`` is (start, end].
    """

    length_ms: int = 5 * SECOND_MS
    closed: Literal["left", "right"] = "left"

    def __post_init__(self) -> None:
        if self.length_ms <= 0:
            raise ValueError(f"window length must be positive, got {self.length_ms} ms")
        if self.closed not in ("left", "right"):
            raise ValueError(f"closed must be 'left' or 'right', got {self.closed!r}")

    @property
    def offset_ms(self) -> int:
        """Offset from a window's nominal start to its first included millisecond."""
        return 1 if self.closed == "right" else 0

    def end_ms(self, epoch_ms: ColumnOrName) -> Column:
        """Return the end of the window containing ``epoch_ms``, in epoch milliseconds."""
        return (
            floor_to(as_column(epoch_ms) - self.offset_ms, self.length_ms)
            + self.length_ms
        )

    def end(self, epoch_ms: ColumnOrName) -> Column:
        """Return the end of the window containing ``epoch_ms``, as a timestamp."""
        return timestamp_millis(self.end_ms(epoch_ms))

    def slot(self, window_end: ColumnOrName) -> Column:
        """Return the window index for ``window_end``; adjacent windows differ by one."""
        return floor(unix_millis(window_end) / self.length_ms)


FIVE_SECONDS = TumblingWindows()
