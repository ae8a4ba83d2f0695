"""Deterministic late-data policies over a send log, and analyses for choosing a tolerance.

The rows a live stream drops depend on its micro-batch boundaries. These policies use only each
transmission's own lag, ``st - dt``, so their results are reproducible.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_get,
    bit_or,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from fleettally.functions.times import (
    FIVE_SECONDS,
    MINUTE_MS,
    SECOND_MS,
    YEAR_2100_MS,
    TumblingWindows,
)
from fleettally.functions.values import zero_if_null
from fleettally.operators.expected import LATE, RESEND, has_pattern, filter_originals
from fleettally.operators.rollup import roll_up_by_assigned_window
from fleettally.partitioning.hot_keys import HotKeys
from fleettally.partitioning.quantiles import compute_exact_quantiles
from fleettally.partitioning.running import with_max_before
from fleettally.schemas import PAYLOAD, WINDOW_KEY


def _lag_ms() -> Column:
    return col("st") - col("dt")


@dataclass(frozen=True)
class LatePolicy:
    """Policy for handling a transmission whose lag exceeds the tolerance.

    ``keep`` counts it at its device time, ``drop`` discards it, and ``clamp`` advances its event
    time so that its lag equals the tolerance.
    """

    action: Literal["keep", "drop", "clamp"]
    tolerance_ms: int = MINUTE_MS

    def __post_init__(self) -> None:
        if self.action not in ("keep", "drop", "clamp"):
            raise ValueError(
                f"action must be 'keep', 'drop' or 'clamp', got {self.action!r}"
            )
        if self.tolerance_ms < 0:
            raise ValueError(
                f"tolerance must not be negative, got {self.tolerance_ms} ms"
            )

    def event_ms(self) -> Column:
        """Return a transmission's effective event time, or null if it is dropped."""
        if self.action == "drop":
            return when(_lag_ms() <= self.tolerance_ms, col("dt"))
        if self.action == "clamp":
            return greatest("dt", col("st") - self.tolerance_ms)
        return col("dt")


def get_dropped_transmissions(log: DataFrame, policy: LatePolicy) -> DataFrame:
    """Return the log rows that the policy drops."""
    return log.filter(policy.event_ms().isNull())


def roll_up_with_policy(
    log: DataFrame, policy: LatePolicy, windows: TumblingWindows = FIVE_SECONDS
) -> DataFrame:
    """Compute window sums after applying the late-data policy.

    ``moved_in`` counts messages whose device time falls in another window. Clamping can assign
    duplicates of a message to different windows, in which case it is counted once in each.
    """
    windowed = log.withColumn("wt", windows.end(policy.event_ms())).filter(
        col("wt").isNotNull()
    )
    return roll_up_by_assigned_window(
        windowed, count_if(windows.end("dt") != col("wt")).alias("moved_in")
    )


def sweep_tolerances(
    log: DataFrame,
    tolerances_s: Sequence[int] = (5, 60, 120, 300, 420, 600),
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Count the missing, mismatched and unexpected windows under each policy and tolerance.

    All policies are evaluated in one pass. Each row has a bitmask of the policies that assign it
    to a window, so on-time rows (the majority) are shuffled once rather than once per policy.
    """
    policies = [
        LatePolicy(a, s * SECOND_MS) for a in ("drop", "clamp") for s in tolerances_s
    ]
    if not 0 < len(policies) < 64:
        raise ValueError("a sweep takes from 1 to 31 tolerances")

    def sum_m1_for_policy(bit: int) -> Column:
        is_included = bit_get("policies", lit(bit)) == 1
        return F.sum(when(is_included, col("m1"))).alias(f"m1_{bit}")

    sums = (
        log.select(*PAYLOAD, inline(_window_assignments(policies, windows)))
        .filter(col("wt").isNotNull())
        .groupBy("wt", *PAYLOAD)
        .agg(bit_or("policies").alias("policies"), F.sum("expected").alias("expected"))
        .groupBy(*WINDOW_KEY)
        .agg(
            F.sum("expected").alias("expected"),
            *map(sum_m1_for_policy, range(len(policies))),
        )
    )

    def summarize_policy(policy: LatePolicy, actual: Column) -> Column:
        expected = col("expected")
        return struct(
            lit(policy.action).alias("policy"),
            lit(policy.tolerance_ms // SECOND_MS).alias("tolerance_seconds"),
            count(expected).alias("windows"),
            count_if(expected.isNotNull() & actual.isNull()).alias("missing"),
            count_if(expected.isNotNull() & ~expected.eqNullSafe(actual)).alias(
                "exceptions"
            ),
            count_if(expected.isNull() & actual.isNotNull()).alias("unexpected"),
        )

    summaries = [
        summarize_policy(policy, col(f"m1_{bit}"))
        for bit, policy in enumerate(policies)
    ]
    return sums.agg(array(summaries).alias("outcomes")).select(inline("outcomes"))


def _window_assignments(
    policies: Sequence[LatePolicy], windows: TumblingWindows
) -> Column:
    """Return an array of a row's assigned windows, each with a policy bitmask and expected m1."""

    def build_assignment(
        event_ms: Column, policy_mask: int, expected: Column
    ) -> Column:
        return struct(
            windows.end_ms(event_ms).alias("wt"),
            lit(policy_mask).cast("long").alias("policies"),
            expected.alias("expected"),
        )

    expected = when(~has_pattern(RESEND), col("m1"))
    is_on_time = _lag_ms() <= min(policy.tolerance_ms for policy in policies)
    shared_assignment = build_assignment(col("dt"), 2 ** len(policies) - 1, expected)
    policy_assignments = [
        build_assignment(p.event_ms(), 2**bit, lit(None))
        for bit, p in enumerate(policies)
    ]
    return when(is_on_time, array(shared_assignment)).otherwise(
        array(build_assignment(col("dt"), 0, expected), *policy_assignments)
    )


def find_minimal_tolerances(
    log: DataFrame,
    targets_permille: Sequence[int] = (950, 980, 990, 999, 1000),
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Find the smallest tolerance at which each target fraction of windows is complete.

    A window is complete if it retains all of its original transmissions.
    """
    required_tolerances = (
        filter_originals(log)
        .groupBy(windows.end_ms("dt"), "di", "c")
        .agg(greatest(F.max(_lag_ms()), lit(0)).alias("need"))
    )
    return compute_exact_quantiles(
        required_tolerances, "need", targets_permille, upper_bound=YEAR_2100_MS
    ).select(
        col("permille").alias("target_permille"),
        col("total").alias("windows"),
        col("value").alias("tolerance_ms"),
        col("at_most").alias("complete_windows"),
    )


def build_delivery_profiles(log: DataFrame) -> DataFrame:
    """Compute volume, resend, lateness and out-of-order metrics per device.

    An original transmission is out of order if one sent strictly earlier has a later device time.
    """
    original_dt = when(~has_pattern(RESEND), col("dt"))
    # Break send-time ties by ascending dt, so tied rows never mark each other as out of order.
    with_high_watermark = with_max_before(
        log.select("di", "st", "dt", "pattern"),
        HotKeys.find(log, ["di"]),
        ["st", "dt"],
        "mark",
        original_dt,
    )
    send_lag_ms = col("st") - original_dt
    watermark_lag_ms = col("mark") - original_dt
    out_of_order_ms = when(watermark_lag_ms > 0, watermark_lag_ms)
    return with_high_watermark.groupBy("di").agg(
        count("*").alias("transmissions"),
        count_if(has_pattern(RESEND)).alias("resends"),
        count_if(has_pattern(LATE)).alias("late"),
        avg(send_lag_ms).alias("mean_lag_ms"),
        F.max(send_lag_ms).alias("max_lag_ms"),
        count(out_of_order_ms).alias("out_of_order"),
        zero_if_null(F.max(out_of_order_ms)).alias("max_disorder_ms"),
    )
