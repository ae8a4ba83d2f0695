"""Deterministic random values and field formatters for generating test data."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, floor, lit, shiftrightunsigned, xxhash64

from fleettally.functions import ColumnOrName, as_column

_DOUBLE_BITS = 53


def uniform(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Return a uniform value in [0, 1) determined only by the seed, salt and key columns.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    digest = xxhash64(lit(seed).cast("long"), lit(salt), *key_cols)
    return shiftrightunsigned(digest, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def scale_to_index(fraction: ColumnOrName, num_choices: int | Column) -> Column:
    """Scale a fraction in [0, 1) to an integer from 0 to ``num_choices`` - 1."""
    return floor(as_column(fraction) * num_choices)


def message_id(device: ColumnOrName, sequence: ColumnOrName) -> Column:
    """Format a message ID as ``<device>-<sequence>``."""
    return concat(device, lit("-"), as_column(sequence).cast("string"))


def category(number: ColumnOrName) -> Column:
    """Format a category name as ``cat-<number>``."""
    return concat(lit("cat-"), as_column(number).cast("string"))
