"""Skew-resistant exact medians per key.

Spark's exact median holds all values of a key in one task. That is fine for regular keys; for
hot keys the distinct values are counted and ranked across tasks instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, median

from fleettally.partitioning.hot_keys import HotKeys
from fleettally.partitioning.joins import null_safe_join
from fleettally.partitioning.running import with_sum_before

_SIZE = "_size"


def compute_medians(
    df: DataFrame, hot: HotKeys, value: str, name: str, lower: bool = False
) -> DataFrame:
    """Return one row per key with the median of a non-null column, as a double.

    An even count gives the mean of the two middle values, or the smaller if ``lower`` is set.
    """
    regular_df, skewed_df = hot.split(df)
    result = regular_df.groupBy(*hot.keys).agg(_median(value, lower).alias(name))
    if not hot:
        return result
    return result.unionByName(
        _compute_medians_by_rank(skewed_df, hot, value, name, lower).drop(_SIZE)
    )


def with_median(
    df: DataFrame,
    hot: HotKeys,
    value: str,
    name: str,
    lower: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Add the per-key median to every row and, if ``count_as`` is set, the per-key row count."""
    regular_df, skewed_df = hot.split(df)
    key_window = Window.partitionBy(*hot.keys)
    result = regular_df.withColumns(
        {
            name: _median(value, lower).over(key_window),
            _SIZE: count("*").over(key_window),
        }
    )
    if hot:
        hot_key_medians = broadcast(
            _compute_medians_by_rank(skewed_df, hot, value, name, lower)
        )
        result = result.unionByName(
            null_safe_join(skewed_df.drop(name), hot_key_medians, hot.keys)
        )
    return result.withColumnRenamed(_SIZE, count_as) if count_as else result.drop(_SIZE)


def _median(value: str, lower: bool) -> Column:
    if lower:
        return expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{value}`)")
    return median(value)


def _compute_medians_by_rank(
    df: DataFrame, hot: HotKeys, value: str, name: str, lower: bool
) -> DataFrame:
    """Compute each key's median from the one or two values whose rank range covers the midpoint."""
    value_counts = df.groupBy(*hot.keys, value).agg(count("*").alias("_count"))
    ranked = with_sum_before(value_counts, hot, [value], "_below", col("_count"))
    key_counts = broadcast(df.groupBy(*hot.keys).agg(count("*").alias(_SIZE)))

    count_below = col("_below")
    low = F.min(value).cast("double")
    high = F.max(value).cast("double")
    return (
        null_safe_join(ranked, key_counts, hot.keys)
        .filter((col(_SIZE) / 2).between(count_below, count_below + col("_count")))
        .groupBy(*hot.keys, _SIZE)
        .agg((low if lower else low / 2 + high / 2).alias(name))
    )
