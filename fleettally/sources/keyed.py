"""Tables with one row per key, where the cost of an upsert is proportional to the batch size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleettally.session import get_parallelism
from fleettally.sources.parquet import Batch, BatchFolder

COMPACT_EVERY = 100
ROWS_PER_TASK = 250_000


class KeyedTable:
    """A merge-on-read table: batches write only changed keys, and reads merge their versions.

    ``resolve`` reduces rows to one per key and must accept its own output as input. External
    readers see one row per key only after ``compact``. If ``key`` columns are given, stored rows
    are repartitioned by key so that task size stays bounded as the table grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        resolve: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
        key: Sequence[str] = (),
    ) -> None:
        self.changes = BatchFolder(spark, location, schema, partition_by)
        self._resolve, self._key = resolve, key

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._resolve_stored(self.changes.read())

    def upsert(self, rows: DataFrame, batch: Batch) -> None:
        """Upsert a batch idempotently, skipping it if it has already been applied."""
        self.changes.append(self._resolve(rows), batch)

    def upsert_from_stream(self, rows: DataFrame, batch: Batch) -> None:
        """Upsert a batch and compact periodically to keep the file count bounded.

        The caller must be the table's only writer. Empty batches never reach this method, so a
        compaction due on one is deferred to the next non-empty batch.
        """
        self.upsert(rows, batch)
        batch_ids = [
            other.number
            for other in self.changes.batches()
            if other.writer == batch.writer
        ]
        previous_id = max(
            (n for n in batch_ids if n < batch.number), default=batch.number
        )
        if (batch.number + 1) // COMPACT_EVERY > (previous_id + 1) // COMPACT_EVERY:
            self.compact()
            self.changes.forget_empty_batches()

    def compact(self) -> None:
        """Rewrite partitions modified by multiple batches, leaving one row per key."""
        self.changes.finish_rewrite()
        self.changes.rewrite(self._resolve_stored, self.changes.fragmented())

    def _resolve_stored(self, stored_df: DataFrame) -> DataFrame:
        """Merge stored versions into one row per key, repartitioning large keyed inputs first.

        Each key has at most one stored row per batch, so repartitioning by key causes no skew.
        """
        num_rows = stored_df.count() if self._key else 0
        if num_rows > ROWS_PER_TASK:
            num_partitions = max(
                get_parallelism(stored_df.sparkSession), 1 + num_rows // ROWS_PER_TASK
            )
            stored_df = stored_df.repartition(num_partitions, *self._key)
        return self._resolve(stored_df)
