"""Per-sensor baselines, anomaly scoring and missing-value imputation for m2."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    regr_slope,
    size,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from fleettally.functions.times import FIVE_SECONDS, TumblingWindows
from fleettally.functions.values import (
    ZERO_TOLERANCE,
    zero_if_negligible,
    let,
    evaluate_once,
    zero_if_null,
)
from fleettally.operators.rollup import deduplicate_messages, compute_window_means
from fleettally.partitioning.hot_keys import HotKeys
from fleettally.partitioning.medians import with_median
from fleettally.schemas import SENSOR
from fleettally.sources.scratch import materialize

# Converts the median absolute deviation (MAD) of normally distributed values to a standard deviation.
_MAD_TO_SIGMA = 1.4826


def clipped_baselines(log: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of each sensor's m2.

    Values more than ``sigmas`` standard deviations from the mean of the retained values are
    discarded until no outliers remain. Regular sensors are clipped as an array within a single
    row; hot keys are clipped in repeated distributed passes.
    """
    if sigmas < 1:
        raise ValueError(
            f"fewer than one deviation could discard every value, got {sigmas}"
        )
    hot_keys = HotKeys.find(log, SENSOR)
    values = (
        deduplicate_messages(log).filter(col("m2").isNotNull()).select(*SENSOR, "m2")
    )
    regular_rows, hot_rows = hot_keys.split(values)
    clipped = _clip_within_rows(regular_rows, sigmas)
    if hot_keys:
        clipped = clipped.unionByName(
            _clip_iteratively(hot_rows, sigmas).select(clipped.columns)
        )
    return clipped.select(
        *SENSOR,
        "kept",
        (col("total") - col("kept")).alias("discarded"),
        col("passes").alias("rounds"),
        col("mean").alias("mean_m2"),
        zero_if_negligible("deviation").alias("stddev_m2"),
    )


def _clipping_bounds(
    mean: Column, stddev: Column, sigmas: float
) -> tuple[Column, Column]:
    margin = sigmas * stddev + ZERO_TOLERANCE
    return mean - margin, mean + margin


def _clip_within_rows(values: DataFrame, sigmas: float) -> DataFrame:
    def build_state(retained: Column, passes: Column) -> Column:
        def finalize(total: Column) -> Column:
            mean = total / size(retained)
            sum_of_squares = aggregate(
                retained, lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
            )
            return struct(
                retained.alias("kept"),
                passes.alias("passes"),
                mean.alias("mean"),
                sqrt(sum_of_squares / size(retained)).alias("deviation"),
                lit(False).alias("settled"),
            )

        return aggregate(retained, lit(0.0), lambda acc, x: acc + x, finalize)

    def clip(state: Column, _: Column) -> Column:
        def update_state(inliers: Column) -> Column:
            has_outliers = size(inliers) < size(state["kept"])
            converged_state = state.withField("settled", lit(True))
            return when(
                has_outliers, build_state(inliers, state["passes"] + 1)
            ).otherwise(converged_state)

        bounds = _clipping_bounds(state["mean"], state["deviation"], sigmas)
        inliers = F.filter(state["kept"], lambda x: x.between(*bounds))
        return when(state["settled"], state).otherwise(let(inliers, update_state))

    # Every pass but the last discards at least one value, so one step per value guarantees convergence.
    all_values = col("values")
    final_state = aggregate(all_values, build_state(all_values, lit(0)), clip)
    return (
        values.groupBy(*SENSOR)
        .agg(collect_list("m2").alias("values"), count("*").alias("total"))
        .withColumn("final", evaluate_once(final_state))
        .select(
            *SENSOR,
            "total",
            size("final.kept").cast("long").alias("kept"),
            "final.passes",
            "final.mean",
            "final.deviation",
        )
    )


def _clip_iteratively(values: DataFrame, sigmas: float) -> DataFrame:
    """Sigma-clip each sensor's values in distributed passes.

    The retained values always form an interval, so a pass only updates one summary row per sensor.
    """

    def compute_stats(retained: DataFrame, total: Column, passes: int) -> DataFrame:
        return retained.groupBy(*SENSOR).agg(
            total.alias("total"),
            count("*").alias("kept"),
            lit(passes).alias("passes"),
            avg("m2").alias("mean"),
            stddev_pop("m2").alias("deviation"),
            F.min("m2").alias("least"),
            F.max("m2").alias("greatest"),
        )

    lower, upper = _clipping_bounds(col("mean"), col("deviation"), sigmas)
    has_outliers = (col("least") < lower) | (col("greatest") > upper)
    is_inlier = col("m2").between(greatest(lower, "least"), least(upper, "greatest"))

    values, passes = materialize(values), 0
    stats = materialize(compute_stats(values, count("*"), passes))
    while not stats.filter(has_outliers).isEmpty():
        passes += 1
        # Safe to broadcast: at most one row per hot key.
        unconverged_stats = broadcast(stats.filter(has_outliers))
        retained = values.join(unconverged_stats, list(SENSOR)).filter(is_inlier)
        updated_stats = compute_stats(retained, F.max("total"), passes)
        stats = materialize(stats.filter(~has_outliers).unionByName(updated_stats))
    return stats


def score_windows(
    log: DataFrame,
    threshold: float = 3.5,
    min_windows: int = 10,
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Score each window's mean m2 by its absolute robust z-score, using the sensor's median and MAD.

    Scores are null for sensors with fewer than ``min_windows`` windows or a near-zero MAD.
    """
    means = materialize(compute_window_means(log, "m2", windows))
    hot_keys = HotKeys.find(means, SENSOR)
    deviations = with_median(means, hot_keys, "mean_m2", "baseline").withColumn(
        "distance", F.abs(col("mean_m2") - col("baseline"))
    )
    with_mad = with_median(
        deviations, hot_keys, "distance", "spread", count_as="windows"
    )
    is_scorable = (col("windows") >= min_windows) & (col("spread") >= ZERO_TOLERANCE)
    score = when(
        is_scorable,
        zero_if_negligible(col("distance") / (_MAD_TO_SIGMA * col("spread"))),
    )
    return with_mad.select(
        *means.columns,
        "baseline",
        score.alias("score"),
        (score > threshold).eqNullSafe(True).alias("is_anomaly"),
    )


def impute_m2(log: DataFrame) -> DataFrame:
    """Impute missing m2 values from m1 using a per-device least-squares linear regression."""
    messages = deduplicate_messages(log)
    has_m2 = col("m2").isNotNull()
    slope = when(F.min("m1") < F.max("m1"), regr_slope("m2", "m1")).otherwise(0.0)
    coefficients = (
        messages.filter(has_m2)
        .groupBy("di")
        .agg(
            slope.alias("slope"),
            (avg("m2") - slope * avg("m1")).alias("intercept"),
            count("*").alias("trained_on"),
        )
    )
    missing_m2 = messages.filter(~has_m2).drop("m2")
    return (
        HotKeys.find(log.filter(~has_m2), ["di"])
        .join(missing_m2, coefficients)
        .select(
            *missing_m2.columns,
            (col("intercept") + col("slope") * col("m1")).alias("estimated_m2"),
            zero_if_null("trained_on").alias("trained_on"),
        )
    )
