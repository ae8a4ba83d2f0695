"""Window sums as time series per sensor: downsampling, gap filling and smoothing."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    timestamp_millis,
    when,
)

from fleettally.functions.times import (
    FIVE_SECONDS,
    MINUTE_MS,
    TumblingWindows,
    period_start,
    shift_timestamp,
)
from fleettally.functions.values import zero_if_negligible
from fleettally.operators.documents import get_current_documents, union_by_name
from fleettally.operators.rollup import compute_window_means
from fleettally.partitioning.blocks import OverlappingBlocks
from fleettally.partitioning.hot_keys import HotKeys
from fleettally.partitioning.running import with_position
from fleettally.schemas import SENSOR
from fleettally.sources.scratch import materialize

# Decay of a block's first value by the end of the block; its inverse is well below overflow.
_MIN_SCALE = 2.0**-640


def get_window_periods(
    documents: DataFrame, windows: TumblingWindows = FIVE_SECONDS
) -> DataFrame:
    """Return the stream's current sums as single-window periods, the input to ``downsample``."""
    return get_current_documents(documents, ["downstream"], windows).select(
        shift_timestamp("window_end", -windows.length_ms).alias("period_start"),
        *SENSOR,
        lit(1).alias("windows"),
        col("m1_sum").alias("sm1"),
        col("m2_sum").alias("sm2"),
        "nbevents",
        col("m1_sum").alias("peak_sm1"),
    )


def downsample(periods: DataFrame, length_ms: int) -> DataFrame:
    """Aggregate periods into longer ones. The result can be downsampled again."""
    start = period_start("period_start", length_ms).alias("period_start")
    return periods.groupBy(start, *SENSOR).agg(
        *(F.sum(name).alias(name) for name in ("windows", "sm1", "sm2", "nbevents")),
        F.max("peak_sm1").alias("peak_sm1"),
    )


def fill_gaps(
    documents: DataFrame,
    max_gap_ms: int = MINUTE_MS,
    trailing_ms: int = MINUTE_MS,
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Zero-fill short gaps in the stream's m1 sums, and add a forward-filled sum and a trailing
    total."""
    max_gap_slots, trailing_slots = (
        max(ms // windows.length_ms, 1) for ms in (max_gap_ms, trailing_ms)
    )
    blocks = OverlappingBlocks(
        SENSOR, "slot", behind=max(max_gap_slots, trailing_slots), ahead=max_gap_slots
    )
    observed = get_current_documents(documents, ["downstream"], windows).select(
        *SENSOR,
        windows.slot("window_end").alias("slot"),
        col("m1_sum").alias("last_sm1"),
    )
    slots_to_next = lead("slot").over(blocks.window) - col("slot")
    is_filled = col("step") > 0
    dense = (
        blocks.spread(observed)
        .withColumn(
            "empty_after",
            when(slots_to_next <= max_gap_slots, slots_to_next - 1).otherwise(0),
        )
        .withColumn("step", explode(sequence(lit(0), "empty_after")))
        .withColumn("slot", col("slot") + col("step"))
        .withColumn("sm1", when(is_filled, 0).otherwise(col("last_sm1")))
        .withColumn(
            "trailing_sm1",
            F.sum("sm1").over(blocks.window.rangeBetween(1 - trailing_slots, 0)),
        )
    )
    return blocks.gather(dense).select(
        *SENSOR,
        timestamp_millis(col("slot") * windows.length_ms).alias("window_end"),
        "sm1",
        is_filled.alias("filled"),
        "last_sm1",
        "trailing_sm1",
    )


def compute_indexed_means(
    log: DataFrame, windows: TumblingWindows = FIVE_SECONDS
) -> DataFrame:
    """Compute ``mean_m1`` per sensor and non-empty window, with its ``position`` in time order."""
    means = compute_window_means(log, "m1", windows)
    return with_position(means, HotKeys.find(log, SENSOR), ["wt"], "position")


def smooth_window_means(
    log: DataFrame, alpha: float = 0.2, windows: TumblingWindows = FIVE_SECONDS
) -> DataFrame:
    """Exponentially smooth the window means: ``alpha * mean + (1 - alpha) * previous_smoothed``.

    The recurrence expands to a geometrically weighted sum, computed as a running sum by scaling
    each term according to its offset in a block. Blocks are short enough to keep the scale factor
    from overflowing, and each is seeded with the last smoothed value of the previous block.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie strictly between 0 and 1, got {alpha}")
    block_size = math.ceil(math.log(_MIN_SCALE, 1 - alpha))
    position = col("position")
    block_cols = {
        "block": floor(position / block_size),
        "offset": position % block_size + 1,
    }
    weighted = when(position == 0, 1.0).otherwise(alpha) * col("mean_m1")
    means = materialize(
        compute_indexed_means(log, windows).withColumns(
            {**block_cols, "weighted": weighted}
        )
    )

    decay = F.pow(1 - alpha, "offset")
    term = col("weighted") / decay
    block_window = Window.partitionBy(*SENSOR, "block").orderBy("offset")
    smoothed = _clamp_to_range(
        decay * F.sum(term).over(block_window), "mean_m1", "mean_m1", block_window
    )
    return (
        union_by_name(
            means, _compute_block_carryover(means, term, (1 - alpha) ** block_size)
        )
        .withColumn("smoothed", smoothed)
        .filter("offset > 0")
        .select(
            *SENSOR,
            "wt",
            "mean_m1",
            zero_if_negligible("smoothed").alias("smoothed_m1"),
        )
    )


def _compute_block_carryover(
    means: DataFrame, term: Column, block_decay: float
) -> DataFrame:
    """Return each block's last smoothed value as a seed row at offset 0 of the next block."""
    running_window = Window.partitionBy(*SENSOR).orderBy("block")
    totals = collect_list("total").over(running_window)
    carryover = aggregate(
        totals, lit(0.0), lambda acc, total: (acc + total) * block_decay
    )
    return (
        means.groupBy(*SENSOR, "block")
        .agg(F.sum(term), F.min("mean_m1"), F.max("mean_m1"))
        .toDF(*SENSOR, "block", "total", "low", "high")
        .withColumn(
            "mean_m1", _clamp_to_range(carryover, "low", "high", running_window)
        )
        .selectExpr(
            *SENSOR,
            "block + 1 AS block",
            "0 AS offset",
            "mean_m1",
            "mean_m1 AS weighted",
        )
    )


def _clamp_to_range(
    value: Column, min_col: str, max_col: str, running_window: WindowSpec
) -> Column:
    """Clamp to the running min and max, so rounding errors cannot make a constant series drift."""
    return greatest(
        F.min(min_col).over(running_window),
        least(F.max(max_col).over(running_window), value),
    )
