"""Analysis of duplicate messages and reused ids in hub arrivals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    unix_millis,
    when,
)

from fleettally.functions.times import FIVE_SECONDS, SECOND_MS, TumblingWindows
from fleettally.functions.values import zero_if_null
from fleettally.operators.messages import deduplicate_arrivals, get_valid_messages
from fleettally.operators.rollup import deduplicate_messages
from fleettally.partitioning.hot_keys import HotKeys
from fleettally.partitioning.running import with_min_before
from fleettally.schemas import PAYLOAD, SENSOR
from fleettally.sources.scratch import materialize


def _deliveries(arrivals: DataFrame) -> DataFrame:
    return deduplicate_arrivals(
        get_valid_messages(arrivals), *PAYLOAD, "enqueued_at"
    ).drop("arrival_id")


def count_copies(arrivals: DataFrame) -> DataFrame:
    """Return the delivery count and the first and last enqueue times for each message."""
    return (
        _deliveries(arrivals)
        .groupBy(*PAYLOAD)
        .agg(
            count("*").alias("copies"),
            F.min("enqueued_at").alias("first_enqueued_at"),
            F.max("enqueued_at").alias("last_enqueued_at"),
        )
    )


def find_conflicting_ids(arrivals: DataFrame) -> DataFrame:
    """Find ids with conflicting payloads. The rollup counts each payload as a separate message."""

    def name_if_conflicting(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(name) != F.max(name)), name)

    return (
        deduplicate_messages(get_valid_messages(arrivals))
        .groupBy("di", "id")
        .agg(
            count("*").alias("versions"),
            concat_ws(",", *map(name_if_conflicting, ("dt", "c", "m1", "m2"))).alias(
                "differing_fields"
            ),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
        .filter(col("versions") > 1)
    )


def sweep_dedup_horizons(
    arrivals: DataFrame,
    horizons_s: Sequence[int] = (0, 5, 60, 600, 3600, 86400),
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Measure the double counting that each deduplication horizon would allow.

    A horizon is how long deduplication state is retained after a message's first delivery.
    """
    deliveries = materialize(_deliveries(arrivals))
    arrived_ms = unix_millis("enqueued_at")
    duplicates = with_min_before(
        deliveries,
        HotKeys.find(deliveries, PAYLOAD),
        ["enqueued_at"],
        "first_ms",
        arrived_ms,
    ).filter(col("first_ms").isNotNull())

    def aggregate_missed_duplicates(horizon: int) -> Column:
        is_expired = arrived_ms - col("first_ms") >= horizon * SECOND_MS
        m1_excess = F.sum(when(is_expired, col("m1")))
        return struct(count_if(is_expired).alias("copies"), m1_excess.alias("m1"))

    per_window = duplicates.groupBy(windows.end_ms("dt"), *SENSOR).agg(
        count("*").alias("duplicates"),
        array(*map(aggregate_missed_duplicates, horizons_s)).alias("leaks"),
    )

    def summarize_horizon(horizon: int, missed_duplicates: Column) -> Column:
        return struct(
            lit(horizon).alias("horizon_seconds"),
            zero_if_null(F.sum("duplicates")).alias("duplicates"),
            zero_if_null(F.sum(missed_duplicates["copies"])).alias("leaked"),
            zero_if_null(F.sum(missed_duplicates["m1"])).alias("m1_excess"),
            count_if(missed_duplicates["copies"] > 0).alias("windows_affected"),
        )

    summaries = [
        summarize_horizon(horizon, col("leaks")[i])
        for i, horizon in enumerate(horizons_s)
    ]
    return per_window.agg(array(summaries).alias("outcomes")).select(inline("outcomes"))
