"""A recovery drill: inject a failure between the rollup's write and commit, then let it restart."""

from pyspark.sql import DataFrame, SparkSession

from fleettally.sources.collection import Collection
from fleettally.sources.parquet import Batch


class CrashingCollection(Collection):
    """A collection that fails once, after writing a batch but before the checkpoint commit."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self.has_crashed = False

    def append(
        self, documents: DataFrame, batch: Batch | None = None, few_dates: bool = False
    ) -> None:
        super().append(documents, batch, few_dates)
        if not self.has_crashed and not documents.isEmpty():
            self.has_crashed = True
            raise RuntimeError("planned crash of the recovery drill")
