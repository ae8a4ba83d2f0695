"""Expected window sums, computed from the send log for reconciliation.

Resends are excluded by their tag rather than by comparing rows, so these sums remain an
independent check of the rollup's deduplication.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, when

from fleettally.functions.labels import sender_label
from fleettally.functions.times import FIVE_SECONDS, SECOND_MS, TumblingWindows
from fleettally.operators.documents import SUM_FIELDS

RESEND = "re"
LATE = "late"

# Maps each kind of expected document to the send-log time column used for window assignment.
CLOCKS = {"devicetime": "dt", "sendtime": "st"}


def has_pattern(tag: str) -> Column:
    """Return whether a send-log row's ``pattern`` equals ``tag``; false for a null pattern."""
    return col("pattern").eqNullSafe(tag)


def filter_originals(log: DataFrame) -> DataFrame:
    """Filter resends out of the log, keeping late rows."""
    return log.filter(~has_pattern(RESEND))


def compute_expected_sums(
    log: DataFrame, clock: str, windows: TumblingWindows = FIVE_SECONDS
) -> DataFrame:
    """Compute ``sm1`` and ``sm2`` per window using one of the ``CLOCKS``, excluding resends."""
    return (
        filter_originals(log)
        .groupBy(windows.end(CLOCKS[clock]).alias("wt"), "di", "c")
        .agg(F.sum("m1").alias("sm1"), F.sum("m2").alias("sm2"))
    )


def build_expected_documents(
    log: DataFrame, windows: TumblingWindows = FIVE_SECONDS
) -> DataFrame:
    """Build sender documents with sums by device time and by send time, in one scan of the log."""
    window_ends = array([windows.end(column) for column in CLOCKS.values()])
    sum_aggs = [
        F.sum(when(col("clock") == clock_index, col(measure))).alias(name)
        for clock_index, kind in enumerate(CLOCKS)
        for measure, name in SUM_FIELDS[kind]._asdict().items()
    ]
    return (
        filter_originals(log)
        .select("*", posexplode(window_ends).alias("clock", "wt"))
        .groupBy("clock", "wt", "di", "c")
        .agg(*sum_aggs)
        .withColumn("wt", sender_label("wt"))
        .drop("clock")
    )


def compute_send_lags(
    log: DataFrame, windows: TumblingWindows = FIVE_SECONDS
) -> DataFrame:
    """Compute each transmission's send lag and its device-time and send-time windows."""
    window_shift = (windows.end_ms("st") - windows.end_ms("dt")) / windows.length_ms
    return log.select(
        "id",
        "di",
        "st",
        "pattern",
        ((col("st") - col("dt")) / SECOND_MS).alias("lag_seconds"),
        sender_label(windows.end("dt")).alias("device_window"),
        sender_label(windows.end("st")).alias("send_window"),
        window_shift.cast("long").alias("windows_shifted"),
    )
