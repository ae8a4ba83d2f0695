"""Classify arrivals as accepted, late, early or invalid based on their lag from device time."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, when

from fleettally.functions.times import FIVE_SECONDS, MINUTE_MS, TumblingWindows
from fleettally.operators.messages import (
    arrival_lag_ms,
    decode,
    is_valid,
    get_valid_messages,
)
from fleettally.operators.rollup import measure_sum_aggs
from fleettally.schemas import PAYLOAD, SENSOR

ROUTES = ACCEPTED, LATE, EARLY, INVALID = "accepted", "late", "early", "invalid"


@dataclass(frozen=True)
class Tolerance:
    """Inclusive bounds on how late or early a message may arrive relative to its device time.

    Lag is measured against the hub's clock, so the result does not depend on other messages or
    on batch boundaries. ``early_ms=None`` disables the early-arrival check.
    """

    late_ms: int = 10 * MINUTE_MS
    early_ms: int | None = 10 * MINUTE_MS

    def __post_init__(self) -> None:
        if self.late_ms < 0 or (self.early_ms or 0) < 0:
            raise ValueError(f"tolerances must not be negative, got {self}")

    def is_late(self) -> Column:
        """Return whether a decoded arrival's lag exceeds ``late_ms``."""
        return arrival_lag_ms() > self.late_ms

    def is_early(self) -> Column:
        """Return whether a decoded arrival's device time is more than ``early_ms`` ahead."""
        return (
            lit(False) if self.early_ms is None else arrival_lag_ms() < -self.early_ms
        )

    def admits(self) -> Column:
        """Return whether a decoded arrival is neither late nor early."""
        return ~self.is_late() & ~self.is_early()


DEFAULT_TOLERANCE = Tolerance()


def get_timely_messages(
    arrivals: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the valid messages that arrived within the tolerance."""
    return get_valid_messages(arrivals).filter(tolerance.admits())


def with_route(
    arrivals: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Decode arrivals and add the ``lag_ms`` and ``route`` columns."""
    route = (
        when(~is_valid(), INVALID)
        .when(tolerance.is_late(), LATE)
        .when(tolerance.is_early(), EARLY)
        .otherwise(ACCEPTED)
    )
    return decode(arrivals).withColumns({"lag_ms": arrival_lag_ms(), "route": route})


def roll_up_with_late_messages(
    messages: DataFrame,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Compute window sums over deduplicated messages, including late ones.

    ``recovered`` counts the messages that a stream dropped because every copy arrived late.
    """
    return (
        messages.filter(~tolerance.is_early())
        .groupBy(*PAYLOAD)
        .agg(F.min(tolerance.is_late()).alias("dropped"))
        .groupBy(windows.end("dt").alias("wt"), *SENSOR)
        .agg(*measure_sum_aggs(), count_if("dropped").alias("recovered"))
    )
