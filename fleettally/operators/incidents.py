"""Grouping exceptions into time ranges to reprocess, and into incidents to investigate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, lead

from fleettally.functions.times import (
    FIVE_SECONDS,
    MINUTE_MS,
    TumblingWindows,
    shift_timestamp,
)
from fleettally.operators.diagnostics import get_expected_windows, m1_delta
from fleettally.operators.documents import DOCUMENT_WINDOW_KEY
from fleettally.partitioning.blocks import OverlappingBlocks
from fleettally.partitioning.components import label_components
from fleettally.partitioning.hot_keys import HotKeys
from fleettally.partitioning.running import with_position
from fleettally.schemas import SENSOR
from fleettally.sources.scratch import materialize


def _get_exceptions(documents: DataFrame, windows: TumblingWindows) -> DataFrame:
    slot = windows.slot("window_end").alias("slot")
    exceptions = get_expected_windows(documents, windows=windows).filter("is_exception")
    return exceptions.select(
        *DOCUMENT_WINDOW_KEY, slot, "is_missing", m1_delta().alias("m1_delta")
    )


def find_exception_streaks(
    documents: DataFrame, windows: TumblingWindows = FIVE_SECONDS
) -> DataFrame:
    """Return one row per run of consecutive exception windows for a sensor, with its time range."""
    numbered = with_position(
        _get_exceptions(documents, windows),
        HotKeys.find(documents, SENSOR),
        ["slot"],
        "position",
    )
    # Gaps and islands: slot minus position is constant within a run, so it identifies the run.
    return (
        numbered.groupBy(*SENSOR, (col("slot") - col("position")).alias("run"))
        .agg(
            shift_timestamp(F.min("window_end"), -windows.length_ms).alias(
                "range_start"
            ),
            F.max("window_end").alias("range_end"),
            count("*").alias("windows"),
            count_if("is_missing").alias("missing"),
            F.sum("m1_delta").alias("m1_delta"),
        )
        .drop("run")
    )


def group_into_incidents(
    documents: DataFrame,
    max_gap_ms: int = MINUTE_MS,
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Return one row per connected component of exceptions, so each outage is reported once.

    Exceptions are connected if they share a window end, or share a device and are at most
    ``max_gap_ms`` apart. Graph nodes are window ends rather than exceptions, so the graph scales
    with the time range and not with fleet size.
    """
    exceptions = materialize(_get_exceptions(documents, windows).drop("m1_delta"))
    components = label_components(
        _build_slot_edges(exceptions, max_gap_ms // windows.length_ms)
    )
    labelled = HotKeys.find(exceptions, ["slot"]).join(
        exceptions, components.withColumnRenamed("node", "slot")
    )
    return (
        labelled.groupBy(coalesce("component", "slot").alias("incident"))
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            count("*").alias("exceptions"),
            count_if("is_missing").alias("missing"),
            count_distinct("di").alias("devices"),
        )
        .drop("incident")
    )


def _build_slot_edges(exceptions: DataFrame, max_gap_slots: int) -> DataFrame:
    """Build edges between a device's successive exception slots at most ``max_gap_slots`` apart."""
    blocks = OverlappingBlocks(["di"], "slot", ahead=max_gap_slots)
    slots = blocks.spread(exceptions.select("di", "slot").distinct())
    return (
        blocks.gather(slots.withColumn("high", lead("slot").over(blocks.window)))
        .filter(col("high") - col("slot") <= max_gap_slots)
        .select(col("slot").alias("low"), "high")
        .distinct()
    )
