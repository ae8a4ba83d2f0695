"""Persisted window totals, updated incrementally as new messages arrive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, expr, lit

from fleettally.functions.times import utc_date
from fleettally.operators.documents import union_by_name
from fleettally.operators.rollup import measure_sum_aggs
from fleettally.schemas import (
    DATE,
    LONG,
    MESSAGE,
    TIMESTAMP,
    WINDOW_KEY,
    WINDOW_SUMS,
    record,
)
from fleettally.sources.keyed import KeyedTable
from fleettally.sources.parquet import Batch, BatchFolder
from fleettally.sources.scratch import cached

REVISED_SUMS = record(WINDOW_SUMS, revisions=LONG, settled_at=TIMESTAMP, wt_date=DATE)
COUNTED_MESSAGE = record(MESSAGE, wt=TIMESTAMP, enqueued_at=TIMESTAMP)


class WindowTotals(KeyedTable):
    """One row per window, partitioned by date. Each batch stores increments for affected windows.

    ``revisions`` counts the batches that updated a window, and ``settled_at`` is the latest
    first-arrival time among its messages.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(
            spark, location, REVISED_SUMS, _sum_increments, ["wt_date"], WINDOW_KEY
        )

    def read(self) -> DataFrame:
        """Read the current totals."""
        return super().read().drop("wt_date")

    def upsert(self, df: DataFrame, batch: Batch) -> None:
        """Apply a batch from ``compute_increments``, which already has one row per window."""
        self.changes.append(df, batch)


def compute_increments(new_messages: DataFrame) -> DataFrame:
    """Aggregate previously uncounted messages into increments for their windows (``wt``)."""
    return new_messages.groupBy(*WINDOW_KEY, utc_date("wt").alias("wt_date")).agg(
        *measure_sum_aggs(),
        lit(1).cast(LONG).alias("revisions"),
        F.max("enqueued_at").alias("settled_at"),
    )


def find_uncounted_messages(incoming: DataFrame, counted: DataFrame) -> DataFrame:
    """Return the first arrival of each incoming message not yet counted in its window.

    Uses a union instead of a join, so one shuffle removes both duplicates and counted messages.
    """
    return (
        union_by_name(
            incoming.select(COUNTED_MESSAGE.names), counted.select(*MESSAGE.names, "wt")
        )
        .groupBy(*MESSAGE.names, "wt")
        .agg(
            F.min("enqueued_at").alias("enqueued_at"),
            every(col("enqueued_at").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )


def _date_filter(dates: Sequence[date]) -> Column:
    """Build a ``wt_date IN (...)`` predicate, avoiding the per-value JVM calls of ``isin``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"wt_date IN ({date_literals})") if dates else lit(False)


def _sum_increments(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*WINDOW_KEY, "wt_date").agg(
        *(F.sum(name).alias(name) for name in ("sm1", "sm2", "nbevents", "revisions")),
        F.max("settled_at").alias("settled_at"),
    )


class RunningRollup:
    """Running ``totals`` with a ledger of counted messages, to drop duplicates however late.

    Incorrect clocks spread a few messages over thousands of dates, so the ledger is not partitioned
    by date. Its files are sorted by date instead, and merges use their statistics to skip data.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.totals = WindowTotals(spark, f"{location}/totals")
        ledger_schema = record(COUNTED_MESSAGE, wt_date=DATE)
        self._ledger = BatchFolder(spark, f"{location}/ledger", ledger_schema)

    def includes(self, batch: Batch) -> bool:
        """Return whether the batch has been committed to the ledger."""
        return self._ledger.includes(batch)

    def merge(self, messages: DataFrame, batch: Batch) -> None:
        """Add uncounted messages to the totals. Each must have ``wt`` and ``enqueued_at``."""
        with cached(messages.select(COUNTED_MESSAGE.names)) as incoming:
            dates = [
                day for (day,) in incoming.select(utc_date("wt")).distinct().collect()
            ]
            uncounted = find_uncounted_messages(
                incoming, self._ledger.read().filter(_date_filter(dates))
            )
            ledger_rows = uncounted.withColumn("wt_date", utc_date("wt"))
            self._ledger.append(ledger_rows.sortWithinPartitions("wt_date"), batch)
        self._add(batch)

    def settle(self) -> None:
        """Apply batches that an interrupted merge wrote only to the ledger, then compact totals."""
        for batch in set(self._ledger.batches()).difference(
            self.totals.changes.batches()
        ):
            self._add(batch)
        self.totals.compact()

    def _add(self, batch: Batch) -> None:
        self.totals.upsert(
            compute_increments(self._ledger.read_batches([batch])), batch
        )
