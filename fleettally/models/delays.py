"""Models of the lag between a reading and its arrival."""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    greatest,
    inline,
    lit,
    log,
    struct,
)

from fleettally.functions.times import DAY_MS, MINUTE_MS, period_start
from fleettally.functions.values import evaluate_once, zero_if_null
from fleettally.operators.messages import (
    arrival_lag_ms,
    deduplicate_arrivals,
    get_valid_messages,
)
from fleettally.partitioning.hot_keys import HotKeys
from fleettally.partitioning.medians import compute_medians, with_median
from fleettally.sources.scratch import materialize

# Keeps a component from collapsing onto a single, frequently repeated lag.
_MIN_STDDEV = 0.05


def decompose_delays(arrivals: DataFrame, iterations: int = 5) -> DataFrame:
    """Decompose each sender's median lag per minute into a device effect, hub effect and residual.

    Uses Tukey's median polish. Clock skew shows up in ``device_ms`` for all of the sender's
    minutes, and congestion in ``hub_ms`` for all senders in that minute.
    """
    cell_key = ["sender", "minute_start"]
    bucketed = arrivals.withColumn(
        "minute_start", period_start("enqueued_at", MINUTE_MS)
    )
    lags = deduplicate_arrivals(
        get_valid_messages(bucketed), *cell_key, arrival_lag_ms().alias("lag")
    )
    cells = materialize(
        compute_medians(
            lags, HotKeys.find(bucketed, cell_key), "lag", "lag_ms", lower=True
        )
    )

    steps = [
        (HotKeys.find(cells, ["sender"]), "device_ms", "hub_ms"),
        (HotKeys.find(cells, ["minute_start"]), "hub_ms", "device_ms"),
    ]
    cells = cells.withColumns({"device_ms": lit(0.0), "hub_ms": lit(0.0)})
    for hot_keys, effect, other_effect in steps * iterations:
        cells = cells.withColumn("rest", col("lag_ms") - col(other_effect))
        # With hot keys, each step reads its input several times. Materialize it so that
        # recomputation does not compound across steps.
        cells = with_median(
            materialize(cells) if hot_keys else cells,
            hot_keys,
            "rest",
            effect,
            lower=True,
        )

    lag_cols = [col(name).cast("long") for name in ("lag_ms", "device_ms", "hub_ms")]
    residual = col("lag_ms") - col("device_ms") - col("hub_ms")
    return cells.select(*cell_key, *lag_cols).withColumn("residual_ms", residual)


class MixtureComponent(NamedTuple):
    """One component of a Gaussian mixture over ln(lag)."""

    weight: float
    mean_log_lag: float
    stddev_log_lag: float


def fit_lag_mixture(
    arrivals: DataFrame,
    typical_lags_ms: Sequence[int] = (50, 5_000, 270_000),
    iterations: int = 20,
) -> DataFrame:
    """Fit a log-normal mixture to the arrival lags by expectation-maximization (EM).

    The default initial lags represent on-time, resent and late messages. Lags that are not
    positive or exceed a day are excluded as clock errors. EM runs over a histogram of the
    remaining lags, whose size is bounded by the number of milliseconds in a day.
    """
    lags = deduplicate_arrivals(
        get_valid_messages(arrivals), arrival_lag_ms().alias("lag")
    )
    histogram = materialize(
        lags.filter(col("lag").between(1, DAY_MS))
        .groupBy("lag")
        .agg(log("lag").alias("x"), count("*").alias("arrivals"))
    )
    mixture = [
        MixtureComponent(1 / len(typical_lags_ms), math.log(ms), 1.0)
        for ms in typical_lags_ms
    ]
    has_lags = not histogram.isEmpty()
    compute_moments = _membership_moments(histogram, len(mixture))
    for _ in range(iterations if has_lags else 0):
        moments = compute_moments(mixture)
        total_count = sum(soft_count for soft_count, _, _ in moments)
        mixture = [
            _update_component(component, *sums, total_count)
            for component, sums in zip(mixture, moments)
        ]

    rows = [
        struct(
            lit(component_id).alias("component"),
            *(lit(value).alias(name) for name, value in component._asdict().items()),
        )
        for component_id, component in enumerate(mixture, start=1)
    ]
    return arrivals.sparkSession.range(int(has_lags)).select(inline(array(rows)))


def _membership_moments(
    histogram: DataFrame, num_components: int
) -> Callable[[Sequence[MixtureComponent]], Row]:
    """Build the E-step function, which soft-assigns each lag to a mixture's components.

    For each component, the function returns the soft count and the weighted sums of offsets and
    squared offsets from its mean. The mixture is passed as a column so that all iterations reuse
    the same generated code.
    """
    offsets, log_densities = [], []
    for k in range(num_components):
        weight, mean, stddev = (col("mixture")[k][i] for i in range(3))
        offsets.append(col("x") - mean)
        log_densities.append(log(weight) - log(stddev) - (offsets[k] / stddev) ** 2 / 2)

    # Subtract the maximum log density so that the densities cannot all underflow. A zero-weight
    # component has a null log density, which is treated as a density of 0.
    max_log_density = reduce(greatest, log_densities)
    densities = {
        f"density_{k}": zero_if_null(exp(log_densities[k] - max_log_density))
        for k in range(num_components)
    }
    scale = col("arrivals") / reduce(add, map(col, densities))
    moments = [
        array([F.sum(col(density) * scale * offset**power) for power in range(3)])
        for density, offset in zip(densities, offsets)
    ]

    def compute_moments(mixture: Sequence[MixtureComponent]) -> Row:
        with_mixture = histogram.withColumn(
            "mixture", evaluate_once(lit([list(component) for component in mixture]))
        )
        return with_mixture.withColumns(densities).agg(*moments).first()

    return compute_moments


def _update_component(
    component: MixtureComponent,
    soft_count: float,
    offset_sum: float,
    squared_offset_sum: float,
    total_count: float,
) -> MixtureComponent:
    if soft_count == 0:
        return component._replace(weight=0.0)
    mean_shift = offset_sum / soft_count
    variance = max(squared_offset_sum / soft_count - mean_shift**2, _MIN_STDDEV**2)
    return MixtureComponent(
        soft_count / total_count,
        component.mean_log_lag + mean_shift,
        math.sqrt(variance),
    )
