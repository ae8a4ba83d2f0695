"""Window functions with bounded frames over arbitrarily long series."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, floor, sequence

_BLOCK = "_block"


@dataclass(frozen=True)
class OverlappingBlocks:
    """Partitions each series into fixed-size blocks that overlap with adjacent blocks.

    ``position`` is an integer column that is unique within a series, so a window partition has at
    most ``behind + size + ahead`` rows. Call ``spread``, compute over ``window`` while looking at
    most ``behind`` positions back and ``ahead`` positions forward, then call ``gather``.
    """

    keys: Sequence[str]
    position: str
    size: int = 4096
    behind: int = 0
    ahead: int = 0

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by keys and block, ordered by position."""
        return Window.partitionBy(*self.keys, _BLOCK).orderBy(self.position)

    @property
    def offset(self) -> Column:
        """A row's position relative to the start of the block that ``spread`` assigned it to."""
        return col(self.position) - col(_BLOCK) * self.size

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row to its own block and replicate it to every block that overlaps it."""
        block_ids = sequence(self._block(-self.ahead), self._block(self.behind))
        return df.withColumn(_BLOCK, explode(block_ids))

    def gather(self, df: DataFrame) -> DataFrame:
        """Drop the replicas added by ``spread``, keeping each row only in its own block."""
        return df.filter(col(_BLOCK) == self._block(0)).drop(_BLOCK)

    def _block(self, shift: int) -> Column:
        return floor((col(self.position) + shift) / self.size)
