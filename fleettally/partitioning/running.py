"""Skew-resistant running sums, minimums and maximums per key.

Regular keys use a plain window. Hot-key rows are range-partitioned by the sort order; each range
is aggregated independently and then combined with the aggregate of the preceding ranges.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from fleettally.functions.values import zero_if_null
from fleettally.partitioning.hot_keys import HotKeys
from fleettally.partitioning.joins import null_safe_join
from fleettally.sources.scratch import materialize


def with_max_before(
    rows: DataFrame, hot: HotKeys, order: Sequence[str], name: str, value: Column
) -> DataFrame:
    """Add the maximum ``value`` over the key's preceding rows, or null if there are none."""
    return _with_running_aggregate(rows, hot, order, name, value, F.max, greatest)


def with_min_before(
    rows: DataFrame, hot: HotKeys, order: Sequence[str], name: str, value: Column
) -> DataFrame:
    """Add the minimum ``value`` over the key's preceding rows, or null if there are none."""
    return _with_running_aggregate(rows, hot, order, name, value, F.min, least)


def with_sum_before(
    rows: DataFrame, hot: HotKeys, order: Sequence[str], name: str, value: Column
) -> DataFrame:
    """Add the sum of ``value`` over the key's preceding rows, or 0 if there are none."""
    return _with_running_aggregate(
        rows,
        hot,
        order,
        name,
        value,
        F.sum,
        lambda a, b: zero_if_null(a) + zero_if_null(b),
    ).withColumn(name, zero_if_null(name))


def with_position(
    rows: DataFrame, hot: HotKeys, order: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row number within each key."""
    return with_sum_before(rows, hot, order, name, lit(1))


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_running_aggregate(
    rows: DataFrame,
    hot: HotKeys,
    order: Sequence[str],
    name: str,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add an aggregate over the key's preceding rows. Ties in ``order`` are broken arbitrarily."""
    regular_df, skewed_df = hot.split(rows)
    regular_df = regular_df.withColumn(
        name, aggregate(value).over(_preceding_rows_window(hot.keys, order))
    )
    if not hot:
        return regular_df

    bucketed = _with_range_bucket(skewed_df, [*hot.keys, *order], hot.pieces)
    range_key = [*hot.keys, "_range"]
    prefix_agg = aggregate(col("_total")).over(
        _preceding_rows_window(hot.keys, ["_range"])
    )
    range_prefixes = (
        bucketed.groupBy(range_key)
        .agg(aggregate(value).alias("_total"))
        .select(*range_key, prefix_agg.alias("_carried"))
    )
    local_agg = aggregate(value).over(_preceding_rows_window(range_key, order))
    # Safe to broadcast: ranges follow the key order, so `range_prefixes` has at most
    # len(hot.hashes) + hot.pieces rows.
    skewed_df = (
        null_safe_join(bucketed, broadcast(range_prefixes), range_key)
        .repartitionById(hot.pieces, "_range")
        .withColumn(name, combine(local_agg, col("_carried")))
    )
    return regular_df.unionByName(skewed_df.select(regular_df.columns))


def _with_range_bucket(
    rows: DataFrame, order: Sequence[str], num_partitions: int
) -> DataFrame:
    """Range-partition the rows evenly by ``order`` and add the partition ID as ``_range``.

    A row ID tiebreaker lets even identical rows fall into different ranges. Both the ID and the
    sampled range bounds could change on recomputation, so each step is materialized.
    """
    indexed = materialize(rows.withColumn("_row", monotonically_increasing_id()))
    partitioned = indexed.repartitionByRange(num_partitions, *order, "_row")
    return materialize(
        partitioned.withColumn("_range", spark_partition_id()).drop("_row")
    )
