"""Null-safe joins that allow duplicate join keys on both sides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from fleettally.functions.values import null_safe_join_condition
from fleettally.partitioning.hot_keys import SALT, HotKeys


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe inner or left join, keeping the left side's key columns."""
    right_columns = [f"other.{name}" for name in right.columns if name not in keys]
    condition = null_safe_join_condition("anchor", "other", keys)
    joined = left.alias("anchor").join(right.alias("other"), condition, how)
    return joined.select("anchor.*", *right_columns)


def skewed_left_join(
    left: DataFrame, right: DataFrame, hot_left: HotKeys, hot_right: HotKeys
) -> DataFrame:
    """Perform a left ``null_safe_join``, salting each hot key on the side where it is skewed.

    The salt is a hash of the row, so each side should have a column that distinguishes duplicates.
    """
    keys = hot_left.keys
    if not hot_left and not hot_right:
        return null_safe_join(left, right, keys)
    salted_keys = [*keys, SALT]
    right_regular, right_skewed = hot_right.split(right)

    def join_salted_left(df: DataFrame) -> DataFrame:
        return null_safe_join(
            hot_left.salted(df), hot_left.copied(right_regular), salted_keys
        )

    if not hot_right:
        return join_salted_left(left).drop(SALT)

    # Replicating left rows is only safe in an inner join, so first flag those that have a match.
    distinct_hot_keys = right_skewed.select(*keys, lit(True).alias("_heavy")).distinct()
    flagged = null_safe_join(left, broadcast(distinct_hot_keys), keys)
    replicated = hot_right.copied(flagged.filter("_heavy").drop("_heavy"))
    return (
        join_salted_left(flagged.filter(col("_heavy").isNull()).drop("_heavy"))
        .unionByName(
            null_safe_join(
                replicated, hot_right.salted(right_skewed), salted_keys, "inner"
            )
        )
        .drop(SALT)
    )
