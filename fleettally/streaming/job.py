"""A streaming query with an exactly-once sink, run continuously or on a schedule."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from fleettally.session import (
    SHUFFLE_PARTITIONS,
    temporary_settings,
    get_unset_defaults,
)
from fleettally.sources.folder import Folder
from fleettally.sources.parquet import Batch
from fleettally.sources.scratch import cached

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"

_DEFAULTS = {
    # State grows with the message rate, so keep it off the JVM heap.
    STATE_STORE_SETTING: ROCKSDB_STATE_STORE,
    # Merge a hot key's rows into sessions locally before they are shuffled to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Changelog checkpointing makes frequent batches cheap. Scheduled runs don't use it: they end
# before a snapshot is taken, so each run would replay the entire changelog.
_CONTINUOUS_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a mounted filesystem, renames are atomic and Hadoop already writes checksums. Spark's default
# mechanisms for both would spawn about twenty processes per state file there.
_MOUNTED_FOLDER_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_KEEP_ALL_PROGRESS_UPDATES = {
    "spark.sql.streaming.numRecentProgressUpdates": str(2**31 - 1)
}
_POLL_INTERVAL_SECONDS = 5

_log = logging.getLogger(__name__)


class LateDataError(RuntimeError):
    """Raised when a job drops rows that arrived further out of order than their feed allows."""


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query, with a ``read`` callable that returns its output so far.

    Offsets and state are checkpointed under ``progress``. Restarting from the same checkpoint
    resumes the job without data loss or duplicates. A run fails if rows arrive after their window
    has closed, unless ``handles_late_rows`` is set. ``observed`` holds sink metrics by batch ID,
    which are merged into the progress reports that ``run`` returns.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    progress: str
    handles_late_rows: bool = False
    observed: dict[int, dict[str, Row]] = field(default_factory=dict, compare=False)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query without blocking, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        # Streaming shuffle partitions are never coalesced, and each commits state on every batch.
        defaults = _DEFAULTS | {
            SHUFFLE_PARTITIONS: str(self.spark.sparkContext.defaultParallelism)
        }
        if not trigger.get("availableNow"):
            defaults |= _CONTINUOUS_DEFAULTS
        if Folder(self.spark, self.progress).is_mounted:
            defaults |= _MOUNTED_FOLDER_DEFAULTS
        with temporary_settings(self.spark, get_unset_defaults(self.spark, defaults)):
            return self.writer.trigger(**trigger).start(
                checkpointLocation=self.progress
            )

    def run(self, restarts: int = 0) -> list[StreamingQueryProgress]:
        """Process all available data, then stop and return the per-batch progress reports.

        A failed run is resumed from the checkpoint up to ``restarts`` times.
        """
        with temporary_settings(self.spark, _KEEP_ALL_PROGRESS_UPDATES):
            query = self.start(availableNow=True)
            try:
                query.awaitTermination()
                return self._checked(query)
            except StreamingQueryException as exc:
                if not restarts:
                    raise
                _log.warning(
                    "restarting from %s after %s", self.progress, exc.getCondition()
                )
            finally:
                query.stop()
        return self._checked(query) + self.run(restarts - 1)

    def run_every(self, interval: str) -> None:
        """Run indefinitely with a processing-time trigger interval such as ``10 seconds``."""
        query = self.start(processingTime=interval)
        try:
            while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
                self._checked(query)
        finally:
            query.stop()

    def _checked(self, query: StreamingQuery) -> list[StreamingQueryProgress]:
        reports = query.recentProgress
        for report in reports:
            report.observedMetrics.update(self.observed.pop(report.batchId, {}))
        late_batch_ids = [
            r.batchId
            for r in reports
            for s in r.stateOperators
            if s.numRowsDroppedByWatermark
        ]
        if late_batch_ids and not self.handles_late_rows:
            raise LateDataError(
                f"batch {late_batch_ids[0]} of {self.progress} had rows for closed windows"
            )
        return reports


def read_batch_watermark_ms(
    spark: SparkSession, checkpoint_location: str, batch: Batch
) -> int:
    """Return a batch's late-data watermark; the batch cannot update windows closed by that time.

    This is the watermark that Spark recorded in the offset log for the previous batch.
    """
    if not batch.number:
        return 0
    offsets = Folder(spark, checkpoint_location).read_text(
        f"offsets/{batch.number - 1}"
    )
    return json.loads(offsets.splitlines()[1])["batchWatermarkMs"]


def file_sink_job(df: DataFrame, sink: str, checkpoint_location: str) -> StreamJob:
    """Build a job that appends finalized rows to a Parquet folder using Spark's file sink."""
    spark = df.sparkSession
    writer = df.writeStream.format("parquet").option("path", sink)
    reader = spark.read.schema(df.schema.toDDL())
    return StreamJob(spark, writer, lambda: reader.parquet(sink), checkpoint_location)


def to_batches(
    df: DataFrame,
    write_batch: Callable[[DataFrame, Batch], None],
    read: Callable[[], DataFrame],
    checkpoint_location: str,
    output_mode: str = "append",
    row_filter: Callable[[Batch], Column] | None = None,
) -> StreamJob:
    """Build a job that passes each micro-batch and its ``Batch`` ID to ``write_batch``.

    Each batch is cached while it is written. With ``row_filter``, only matching rows are kept,
    and the first batch is written even if none match, so that the outputs exist.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch = Batch(query_id, batch_id)
        with cached(
            batch_df.filter(row_filter(batch)) if row_filter else batch_df
        ) as cached_df:
            # count() evaluates the whole batch, which commits its state even if nothing is written.
            if cached_df.count() or (row_filter and not batch_id):
                write_batch(cached_df, batch)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return StreamJob(df.sparkSession, writer, read, checkpoint_location)
