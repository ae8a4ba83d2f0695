"""Diagnose where and why the stream's sums differ from the senders'.

All functions use the current document for each kind and window. An expected window is an
*exception* if its downstream document is missing or has a different m1 sum.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    grouping_id,
    lead,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    unix_millis,
    when,
)

from fleettally.functions.draws import uniform
from fleettally.functions.times import (
    FIVE_SECONDS,
    MINUTE_MS,
    TumblingWindows,
    utc_date,
)
from fleettally.functions.values import ZERO_TOLERANCE, zero_if_null
from fleettally.operators.documents import (
    KINDS,
    DOCUMENT_WINDOW_KEY,
    get_current_windows,
)
from fleettally.partitioning.blocks import OverlappingBlocks
from fleettally.schemas import SENSOR

COMPARED_KINDS = ("devicetime", "downstream")

# Candidate UTC offsets, in minutes: 15-minute steps from -12:00 to +14:00.
_OFFSET_STEP = 15
_LEAST_OFFSET = -720
_GREATEST_OFFSET = 840


def m1_delta() -> Column:
    """Return a window's expected minus downstream m1 sum, treating a missing document as 0."""
    return zero_if_null("m1_devicetime") - zero_if_null("m1_downstream")


def get_expected_windows(
    documents: DataFrame,
    kinds: tuple[str, ...] = COMPARED_KINDS,
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Return current windows that have a device-time sum, adding ``is_exception`` and ``is_missing``."""
    return (
        get_current_windows(documents, kinds, windows)
        .filter(col("m1_devicetime").isNotNull())
        .withColumn(
            "is_exception", ~col("m1_devicetime").eqNullSafe(col("m1_downstream"))
        )
        .withColumn("is_missing", col("m1_downstream").isNull())
    )


def classify_windows(
    documents: DataFrame, windows: TumblingWindows = FIVE_SECONDS
) -> DataFrame:
    """Assign a status to every window, including unexpected ones, by comparing m1 and m2 sums."""
    m1_expected = col("m1_devicetime")
    m1_actual = col("m1_downstream")
    m2_expected = col("m2_devicetime")
    m2_actual = col("m2_downstream")
    status = (
        when(m1_expected.isNull() & m1_actual.isNull(), "sendtime_only")
        .when(m1_expected.isNull(), "unexpected")
        .when(m1_actual.isNull(), "missing")
        .when(m1_expected != m1_actual, "m1_differs")
        .when(m2_expected.isNull() != m2_actual.isNull(), "m2_differs")
        .when(F.abs(m2_expected - m2_actual) > ZERO_TOLERANCE, "m2_differs")
        .otherwise("match")
    )
    return get_current_windows(documents, KINDS, windows).select(
        *DOCUMENT_WINDOW_KEY,
        m1_expected,
        "m1_sendtime",
        m1_actual,
        m2_expected,
        m2_actual,
        status.alias("status"),
    )


def compare_sampled_windows(
    documents: DataFrame,
    rate: float = 0.1,
    seed: int = 0,
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Compare a deterministic sample of the expected windows.

    For a given seed, the sampling predicate depends only on the window key, so Spark pushes it
    below the shuffle and each sampled window retains all its documents.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"the sampling rate must lie between 0 and 1, got {rate}")
    expected = get_expected_windows(documents, windows=windows)
    sampled = expected.filter(uniform(seed, "spot check", *DOCUMENT_WINDOW_KEY) < rate)
    return sampled.select(
        *DOCUMENT_WINDOW_KEY, "m1_devicetime", "m1_downstream", "is_exception"
    )


def compute_clock_totals(
    documents: DataFrame, windows: TumblingWindows = FIVE_SECONDS
) -> DataFrame:
    """Sum each sensor's m1 over all windows to distinguish misassigned readings from lost ones.

    Readings in the wrong window raise ``gross_delta`` but cancel out in ``net_delta``; lost
    readings affect both.
    """
    clocks_agree = (F.sum("m1_devicetime") == F.sum("m1_sendtime")).eqNullSafe(True)
    return (
        get_current_windows(documents, KINDS, windows)
        .groupBy(*SENSOR)
        .agg(
            *(F.sum(f"m1_{kind}").alias(f"m1_{kind}") for kind in KINDS),
            clocks_agree.alias("clocks_agree"),
            F.sum(m1_delta()).alias("net_delta"),
            F.sum(F.abs(m1_delta())).alias("gross_delta"),
        )
    )


def _exception_count_aggs() -> list[Column]:
    return [count("*").alias("windows"), count_if("is_exception").alias("exceptions")]


def compute_segment_exception_rates(
    documents: DataFrame, registry: DataFrame, windows: TumblingWindows = FIVE_SECONDS
) -> DataFrame:
    """Compute the exception rate by firmware and site, by each separately, and overall.

    Windows are aggregated per device first, so the join to the registry is one-to-one.
    """
    grouping_levels = lit(["firmware_site", "firmware", "site", "all"])
    return (
        get_expected_windows(documents, windows=windows)
        .groupBy("di")
        .agg(*_exception_count_aggs())
        .join(registry, "di", "left")
        .cube("firmware", "site")
        .agg(
            get(grouping_levels, grouping_id().cast("int")).alias("level"),
            F.sum("windows").alias("windows"),
            F.sum("exceptions").alias("exceptions"),
            count_if(col("exceptions") > 0).alias("devices_affected"),
        )
        .select(
            "level", "firmware", "site", "windows", "exceptions", "devices_affected"
        )
        .withColumn("exception_rate", col("exceptions") / col("windows"))
    )


def rank_devices_by_exceptions(
    documents: DataFrame, top_n: int = 10, windows: TumblingWindows = FIVE_SECONDS
) -> DataFrame:
    """Return each day's ``top_n`` devices by exception count, breaking ties by absolute m1 error.

    Spark applies the rank limit in every task before the shuffle, so a full day's rows are never
    moved to a single partition.
    """
    rank_spec = Window.partitionBy("window_date").orderBy(
        desc("exceptions"), desc("m1_error"), "di"
    )
    return (
        get_expected_windows(documents, windows=windows)
        .groupBy(utc_date("window_end").alias("window_date"), "di")
        .agg(*_exception_count_aggs(), F.sum(F.abs(m1_delta())).alias("m1_error"))
        .filter(col("exceptions") > 0)
        .withColumn("place", row_number().over(rank_spec))
        .filter(col("place") <= top_n)
        .select("window_date", "place", "di", "windows", "exceptions", "m1_error")
    )


def find_offsetting_windows(
    documents: DataFrame, windows: TumblingWindows = FIVE_SECONDS
) -> DataFrame:
    """Find adjacent windows whose errors cancel out, e.g. when a boundary reading is misassigned."""
    blocks = OverlappingBlocks(SENSOR, "slot", ahead=1)
    mismatches = (
        get_current_windows(documents, COMPARED_KINDS, windows)
        .select(
            *DOCUMENT_WINDOW_KEY,
            windows.slot("window_end").alias("slot"),
            m1_delta().alias("delta"),
        )
        .filter(col("delta") != 0)
    )
    offsetting_next = struct(
        (col("slot") + 1).alias("slot"), (-col("delta")).alias("delta")
    )
    is_cancelled = lead(struct("slot", "delta")).over(blocks.window) == offsetting_next
    direction = when(col("delta") < 0, "counted_early").otherwise("counted_late")
    return (
        blocks.gather(blocks.spread(mismatches).withColumn("cancelled", is_cancelled))
        .filter("cancelled")
        .select(
            *SENSOR,
            col("window_end").alias("edge"),
            col("delta").alias("earlier_delta"),
            direction.alias("direction"),
        )
    )


def detect_label_offsets(
    documents: DataFrame, windows: TumblingWindows = FIVE_SECONDS
) -> DataFrame:
    """Find the UTC offset per device that matches the most expected windows to downstream ones.

    A nonzero offset means that the sender labels its windows in local time.
    """
    expected = get_current_windows(documents, ["devicetime"], windows)
    matches = _count_matches_by_offset(
        expected, get_current_windows(documents, ["downstream"], windows)
    )
    offset = col("offset_minutes")
    sort_key = struct(-col("matches"), F.abs(offset), offset)
    best_offsets = matches.groupBy("di").agg(
        min_by(offset, sort_key).alias("offset_minutes"),
        F.max("matches").alias("matches"),
        F.max(when(offset == 0, col("matches"))).alias("matches_unshifted"),
    )
    window_counts = expected.groupBy("di").agg(count("*").alias("windows"))
    return window_counts.join(best_offsets, "di", "left").fillna(0)


def _count_matches_by_offset(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Count windows with equal sums per device and offset, using a bucketed range join.

    Instead of trying each offset, the join key includes the position within the quarter hour and
    a four-day bucket. That leaves at most a few hundred candidates per window, even for a stuck
    sensor.
    """
    step_ms = _OFFSET_STEP * MINUTE_MS
    bucket_ms = 4 * 24 * 60 * MINUTE_MS
    end_ms = unix_millis("window_end")
    phase = pmod(end_ms, lit(step_ms)).alias("phase")

    def time_bucket(offset_minutes: int) -> Column:
        return floor((end_ms - offset_minutes * MINUTE_MS) / bucket_ms)

    expected_bucketed = expected.select(
        *SENSOR,
        col("m1_devicetime").alias("m1"),
        phase,
        explode(
            sequence(time_bucket(_GREATEST_OFFSET), time_bucket(_LEAST_OFFSET))
        ).alias("span"),
        end_ms.alias("labelled_ms"),
    )
    actual_bucketed = actual.select(
        *SENSOR,
        col("m1_downstream").alias("m1"),
        phase,
        time_bucket(0).alias("span"),
        end_ms.alias("actual_ms"),
    )
    offset = ((col("labelled_ms") - col("actual_ms")) / MINUTE_MS).cast("int")
    return (
        expected_bucketed.join(actual_bucketed, [*SENSOR, "m1", "phase", "span"])
        .filter(offset.between(_LEAST_OFFSET, _GREATEST_OFFSET))
        .groupBy("di", offset.alias("offset_minutes"))
        .agg(count("*").alias("matches"))
    )
