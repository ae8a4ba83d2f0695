"""Helpers for null handling and floating-point tolerance."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, transform, when

from fleettally.functions import ColumnOrName, as_column

# Sums of doubles depend on the order of addition; treat smaller differences as rounding error.
ZERO_TOLERANCE = 1e-6


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def zero_if_negligible(value: ColumnOrName) -> Column:
    """Replace a value with 0 if its magnitude is below ``ZERO_TOLERANCE``."""
    value = as_column(value)
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Iterable[str]
) -> Column:
    """Build a null-safe equality join condition between two aliased tables."""
    return reduce(
        and_,
        (
            col(f"{left_alias}.{key}").eqNullSafe(col(f"{right_alias}.{key}"))
            for key in join_keys
        ),
    )


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once however often ``func`` references it."""
    return transform(array(expr), func)[0]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated once per row when selected as a column.

    Spark inlines column expressions into downstream filters unless they come from a generator.
    """
    return explode(array(expr))
