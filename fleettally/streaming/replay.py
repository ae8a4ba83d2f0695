"""Replay of an archived table through a streaming job, for backfills and dry runs."""

from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming.listener import StreamingQueryProgress

from fleettally.session import (
    SHUFFLE_PARTITIONS,
    temporary_settings,
    get_unset_defaults,
)
from fleettally.sources.scratch import create_scratch_folder
from fleettally.streaming.inbox import Inbox, UnencodedRows, get_batch_parallelism
from fleettally.streaming.job import StreamJob

PERIOD_SETTING = "spark.fleettally.replay.periodMs"

_TRACK_STATE_ROWS_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)


class Replay:
    """A context manager that stages an archive for delivery to a dedicated ``inbox``.

    Rows are delivered in ``time_col`` order, and the inbox splits them into micro-batches. With
    ``period_ms`` or ``PERIOD_SETTING``, the job also stops and resumes after each period. If
    ``bounded`` is false, each period is exactly one batch, regardless of cluster size. ``progress``
    is a new checkpoint location for the job's offsets and state, deleted with the inbox on exit.
    """

    def __init__(
        self,
        rows: DataFrame | UnencodedRows,
        time_col: str,
        period_ms: int | None = None,
        file_format: str = "parquet",
        bounded: bool = True,
    ) -> None:
        spark = rows.sparkSession
        period_ms = period_ms or int(spark.conf.get(PERIOD_SETTING, "0"))
        with ExitStack() as stack:
            scratch_dir = stack.enter_context(create_scratch_folder(spark, "replay"))
            location = scratch_dir / "inbox"
            self.progress = scratch_dir / "progress"
            inbox = Inbox(
                spark, location, rows.schema, time_col, file_format, bounded=bounded
            )
            staged = stack.enter_context(inbox.drafted(rows, period_ms))
            self._made = stack.pop_all()
        self.inbox = replace(inbox, row_bytes=staged.row_bytes)
        self._deliveries = staged.deliveries

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._made.close()

    def play(
        self,
        job: StreamJob,
        *other_replays: "Replay",
        restarts: int = 0,
        count_state: bool = False
    ) -> list[StreamingQueryProgress]:
        """Run a job over this archive, and any others it reads, until all windows have closed.

        The progress reports include state row counts only with ``count_state``, because tracking
        them costs an extra lookup for every row that is stored or removed.
        """
        replays = [self, *other_replays]
        progress_reports = []
        settings = get_unset_defaults(
            job.spark, {_TRACK_STATE_ROWS_SETTING: str(count_state).lower()}
        )
        # Every partition commits state on every batch, so surplus partitions only add overhead.
        # With multiple archives one can run ahead, buffering far more than one batch of rows.
        if self.inbox.bounded and not other_replays:
            settings[SHUFFLE_PARTITIONS] = str(get_batch_parallelism(job.spark))
        with temporary_settings(job.spark, settings):
            while any(
                [next(replay._deliveries, None) is not None for replay in replays]
            ):
                progress_reports += job.run(restarts)
            for replay in replays:
                replay.inbox.close()
            return progress_reports + job.run(restarts)
