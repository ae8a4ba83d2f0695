"""Exact quantiles of a non-negative integer column, without a global sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, shiftright

from fleettally.sources.scratch import materialize

_DIGIT_BITS = 14


def compute_exact_quantiles(
    df: DataFrame, column: str, permilles: Sequence[int], upper_bound: int
) -> DataFrame:
    """For each ``permille``, return the smallest ``value`` whose cumulative frequency reaches it.

    ``total`` counts all rows and ``at_most`` those less than or equal to the value. Radix
    selection resolves 14 bits per pass, using a histogram of the values that match the bit prefix
    found so far. Each histogram has at most 16,384 rows, regardless of table size.
    """
    if not all(0 < permille <= 1000 for permille in permilles):
        raise ValueError(
            f"shares must lie between 1 and 1000 permille, got {permilles}"
        )
    value_counts = materialize(df.groupBy(col(column).alias("exact")).count())
    first_shift, *remaining_shifts = reversed(
        range(0, upper_bound.bit_length(), _DIGIT_BITS)
    )

    buckets = _find_quantile_buckets(
        value_counts.groupBy(shiftright("exact", first_shift).alias("value"))
        .agg(F.sum("count").alias("rows"))
        .withColumn("permille", explode(lit(sorted(set(permilles)))))
        .withColumn("total", F.sum("rows").over(Window.partitionBy("permille")))
        .withColumn("below", lit(0))
    )
    for shift in remaining_shifts:
        broadcast_buckets = broadcast(buckets)
        matches_prefix = shiftright("exact", shift + _DIGIT_BITS) == col("value")
        buckets = _find_quantile_buckets(
            value_counts.join(broadcast_buckets, matches_prefix)
            .groupBy(
                "permille", "total", "below", shiftright("exact", shift).alias("value")
            )
            .agg(F.sum("count").alias("rows"))
        )
    return buckets.select("permille", "total", "value", "at_most")


def _find_quantile_buckets(histogram: DataFrame) -> DataFrame:
    """For each quantile, return the bucket where the cumulative count reaches the target rank."""
    cumulative_count = F.sum("rows").over(
        Window.partitionBy("permille").orderBy("value")
    )
    scaled_rank = col("total") * col("permille")
    return (
        histogram.withColumn("at_most", col("below") + cumulative_count)
        .withColumn("below", col("at_most") - col("rows"))
        .filter(
            (col("below") * 1000 < scaled_rank) & (scaled_rank <= col("at_most") * 1000)
        )
    )
