"""Format and parse the window-end labels stored in documents. All labels are in UTC.

Senders write ``2025-03-01 08:00:05``. The stream writes ``2025-03-01T08:00:05Z``, and some
writers add all-zero fractional seconds before the ``Z``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_replace,
    replace,
    substring,
    timestamp_add,
    translate,
    unix_millis,
    when,
)

from fleettally.functions import ColumnOrName, as_column
from fleettally.functions.times import FIVE_SECONDS, TumblingWindows
from fleettally.schemas import TIMESTAMP

_LABEL = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:[0-5]\d(?:\.0+)?Z?\z"


def sender_label(instant: ColumnOrName) -> Column:
    """Format a timestamp as a sender label."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MILLISECOND", unix_millis(instant), epoch).cast("string")


def stream_label(instant: ColumnOrName) -> Column:
    """Format a timestamp as a stream label (ISO 8601)."""
    return concat(replace(sender_label(instant), lit(" "), lit("T")), lit("Z"))


def to_sender_format(label: ColumnOrName) -> Column:
    """Convert a stream label to the sender format without validating the timestamp."""
    return regexp_replace(translate(label, "TZ", " "), r"\.0+\z", "")


def parse_label(label: ColumnOrName, windows: TumblingWindows = FIVE_SECONDS) -> Column:
    """Parse a label in either format; return null if it is invalid or not on a window boundary."""
    label = as_column(label)
    timestamp = concat(substring(label, 1, 19), lit("Z")).try_cast(TIMESTAMP)
    return when(
        label.rlike(_LABEL) & (unix_millis(timestamp) % windows.length_ms == 0),
        timestamp,
    )
