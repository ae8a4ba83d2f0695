"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from fleettally.session import get_parallelism

HOT_KEY_ROWS_SETTING = "spark.fleettally.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
SALT = "_salt"

_SAMPLES_PER_HOT_KEY = 500
_SPLITS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent values of ``keys``, and the number of splits for their rows.

    This only affects partitioning. Results do not depend on which keys are marked as hot.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    pieces: int = 1

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Estimate, in one pass, which keys have more than ``spark.fleettally.hotKeyRows`` rows.

        The result is capped at four keys per shuffle task. A key excluded by this cap has at
        most a quarter of an average task's rows, so it needs no splitting.
        """
        return cls.find_each(df, keys, [xxhash64(*keys)])[0]

    @classmethod
    def find_each(
        cls, df: DataFrame, keys: Sequence[str], hashes: Sequence[Column]
    ) -> list["HotKeys"]:
        """Like ``find``, but for several views of the same DataFrame in a single pass.

        ``hashes`` has one expression per view: the ``xxhash64`` of a row's keys, or null if the
        row is not in that view.
        """
        spark = df.sparkSession
        threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
        max_splits = _SPLITS_PER_TASK * get_parallelism(spark)
        frequent_keys = (
            df.sample(fraction=fraction, seed=0)
            .select(posexplode(array(*hashes)).alias("view", "hash"))
            .groupBy("view", "hash")
            .agg((count("hash") / fraction).alias("rows"))
            .filter(col("rows") > threshold)
            .orderBy(desc("rows"))
            .take(max_splits * len(hashes))
        )

        def build_hot_keys(view_index: int) -> "HotKeys":
            view_keys = [key for key in frequent_keys if key.view == view_index]
            splits = math.ceil(
                _SPLITS_PER_TASK * sum(key.rows for key in view_keys) / threshold
            )
            return cls(
                tuple(keys),
                tuple(key.hash for key in view_keys),
                max(1, min(max_splits, splits)),
            )

        return list(map(build_hot_keys, range(len(hashes))))

    def __or__(self, other: "HotKeys") -> "HotKeys":
        """Return the keys that are hot in either table, and therefore in their join."""
        hashes = tuple(sorted({*self.hashes, *other.hashes}))
        return HotKeys(self.keys, hashes, max(self.pieces, other.pieces))

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def is_hot(self) -> Column:
        """Return whether a row has a hot key."""
        return xxhash64(*self.keys).isin(*self.hashes) if self else lit(False)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys, in that order."""
        is_hot = self.is_hot()
        return df.filter(~is_hot), df.filter(is_hot)

    def salted(self, df: DataFrame) -> DataFrame:
        """Add a deterministic salt column, derived from the row hash for hot keys, otherwise 0."""
        salt = pmod(xxhash64(*df.columns), lit(self.pieces)).cast("int")
        return df.withColumn(SALT, when(self.is_hot(), salt).otherwise(0))

    def copied(self, df: DataFrame) -> DataFrame:
        """Replicate hot-key rows once per salt value, for the other side of a salted join."""
        if not self:
            return df.withColumn(SALT, lit(0))
        max_salt = when(self.is_hot(), self.pieces - 1).otherwise(0)
        return df.withColumn(SALT, explode(sequence(lit(0), max_salt)))

    def join(self, df: DataFrame, lookup_df: DataFrame, how: str = "left") -> DataFrame:
        """Inner or left join skewed ``df`` to ``lookup_df``, salting any hot keys.

        ``df`` should have distinct rows, and ``lookup_df`` should have few rows per key.
        """
        if not self:
            return df.join(lookup_df, list(self.keys), how)
        return (
            self.salted(df)
            .join(self.copied(lookup_df), [*self.keys, SALT], how)
            .drop(SALT)
        )
