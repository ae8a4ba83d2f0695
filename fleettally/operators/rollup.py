"""Sums of both measures per device, category and window, over deduplicated messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from fleettally.functions.times import FIVE_SECONDS, TumblingWindows
from fleettally.schemas import PAYLOAD, WINDOW_KEY


def measure_sum_aggs() -> list[Column]:
    """Return the per-window aggregates. Sums ignore nulls, and are null if all inputs are null."""
    return [
        F.sum("m1").alias("sm1"),
        F.sum("m2").alias("sm2"),
        count("*").alias("nbevents"),
    ]


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate on all six payload fields, so different messages that reuse an id are kept."""
    return messages.select(*PAYLOAD).distinct()


def roll_up(
    messages: DataFrame,
    windows: TumblingWindows = FIVE_SECONDS,
    *extra_aggs: Column,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Sum deduplicated messages by device-time window, also computing any ``extra_aggs``.

    Deduplication and summing are separate aggregations that both combine rows map-side before
    the shuffle, so neither a burst of resends nor a high-volume window causes task skew.
    """
    windowed = (
        messages.select(*PAYLOAD, *also_by)
        .distinct()
        .withColumn("wt", windows.end("dt"))
    )
    return windowed.groupBy(*WINDOW_KEY, *also_by).agg(*measure_sum_aggs(), *extra_aggs)


def roll_up_by_assigned_window(windowed: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum messages by their assigned window ``wt``, deduplicating within each window."""
    messages = windowed.select("wt", *PAYLOAD).distinct()
    return messages.groupBy(*WINDOW_KEY).agg(*measure_sum_aggs(), *extra_aggs)


def roll_up_with_edge_counts(
    messages: DataFrame, windows: TumblingWindows
) -> DataFrame:
    """Run ``roll_up`` and add ``on_edge``, the count of messages exactly on a window boundary.

    These messages would change windows if the opposite boundary were inclusive.
    """
    on_edge = count_if(col("dt") % windows.length_ms == 0)
    return roll_up(messages, windows, on_edge.alias("on_edge"))


def compute_window_means(
    messages: DataFrame, measure: str, windows: TumblingWindows = FIVE_SECONDS
) -> DataFrame:
    """Compute ``mean_<measure>`` for each window with a non-null value of the measure."""
    mean = avg(measure).alias(f"mean_{measure}")
    sums = roll_up(messages.filter(col(measure).isNotNull()), windows, mean)
    return sums.select("di", "c", "wt", f"mean_{measure}")
