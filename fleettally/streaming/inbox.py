"""A folder that producers add files to, read as a stream in micro-batches of bounded size."""

import math
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, xxhash64
from pyspark.sql.types import StructType

from fleettally.operators.messages import encode
from fleettally.schemas import LONG, PAYLOAD, PUBLISHED_MESSAGE, record
from fleettally.session import SHUFFLE_PARTITIONS, get_parallelism
from fleettally.sources.folder import Folder, OwnFolder
from fleettally.streaming.feed import HEARTBEAT, Feed, clock_to_epoch_ms

BATCH_BYTES_SETTING = "spark.fleettally.batchBytes"
# Per-task in-memory aggregation limits. The byte limit is about as many typical rows, compressed.
BATCH_ROWS_PER_TASK = 250_000
BATCH_BYTES_PER_TASK = 8 << 20
# About 16,000 years from the epoch, well beyond any timestamp.
FOREVER_MS = 500_000_000_000_000

_CLOSED = "_closed"
_PROMISES = "_promises"
# Compressed text files are not splittable, so keep them small.
_ROWS_PER_FILE = 50_000
_ROWS_PER_SORT = 500_000
_COMPRESSION = {"json": "gzip", "parquet": "zstd"}


class ClosedInboxError(RuntimeError):
    """Raised when rows are published to a closed inbox."""


@dataclass(frozen=True)
class UnencodedRows:
    """Rows with a row-wise ``encode`` to the inbox schema that preserves their ``clock`` time.

    They are shuffled before encoding, because the encoded form is much larger.
    """

    rows: DataFrame
    clock: str
    encode: Callable[[DataFrame], DataFrame]

    @property
    def sparkSession(self) -> SparkSession:
        """The underlying DataFrame's Spark session."""
        return self.rows.sparkSession

    @property
    def schema(self) -> StructType:
        """The schema of the encoded rows."""
        return self.encode(self.rows).schema


@dataclass(frozen=True)
class StagedFiles:
    """Staged rows: an iterator that delivers them to an inbox, and their mean stored size."""

    deliveries: Iterator[int]
    row_bytes: float | None


@dataclass(frozen=True)
class Inbox(Feed):
    """A file source of ``schema`` rows, consumed in order of file modification time.

    A batch reads up to ``spark.fleettally.batchBytes``, so a backlog never has to fit in a job's
    state. The default is a fixed budget per parallel task, so task memory does not grow with the
    backlog. If ``bounded`` is False, a batch reads all available files.

    Highly compressible rows can fill a task's memory long before reaching the byte limit. Given
    ``row_bytes``, the mean size of a stored row, the default budget also limits the row count.
    """

    spark: SparkSession
    location: str
    schema: StructType
    clock: str
    file_format: str = "parquet"
    disorder_ms: int | None = 0
    bounded: bool = True
    row_bytes: float | None = None

    @cached_property
    def source(self) -> DataFrame:
        """One shared source, so that all branches of a query advance through the same files."""
        self._folder.create()
        # By default Spark would ignore a file that is a week older than the newest.
        options = {"recursiveFileLookup": True, "maxFileAge": "100000d"}
        if self.bounded:
            options["maxBytesPerTrigger"] = _get_max_batch_bytes(
                self.spark, self.row_bytes
            )
        return self.spark.readStream.load(
            self.location, self.file_format, self._stored, **options
        )

    def read(self) -> DataFrame:
        """Read all data rows in the inbox as a static DataFrame."""
        self._folder.create()
        reader = self.spark.read.option("recursiveFileLookup", True)
        df = reader.load(self.location, self.file_format, self._stored)
        return df.filter(col(HEARTBEAT).isNull()).drop(HEARTBEAT)

    def publish(self, rows: DataFrame | UnencodedRows) -> None:
        """Publish rows in ``clock`` order. Any number of producers may publish concurrently."""
        list(self.deliveries(rows))

    def deliveries(
        self, rows: DataFrame | UnencodedRows, period_ms: int | None = None
    ) -> Iterator[int]:
        """Stage rows once, then publish them one epoch-aligned ``clock`` period at a time.

        Yields the start time of the next period after each period except the last.
        """
        with self.drafted(rows, period_ms) as staged:
            yield from staged.deliveries

    @contextmanager
    def drafted(
        self, rows: DataFrame | UnencodedRows, period_ms: int | None = None
    ) -> Iterator[StagedFiles]:
        """Stage rows as hidden files. Undelivered files are removed when the block exits."""
        self._refuse_if_closed()
        clock_ms = clock_to_epoch_ms(self.schema, self.clock)
        partition_cols = {"period": floor(clock_ms / period_ms)} if period_ms else {}
        if isinstance(rows, UnencodedRows):
            count = rows.rows.count()
            partitioned = rows.encode(
                _repartition_by_clock(rows.rows, rows.clock, count)
            ).select(self.schema.names)
        else:
            count = rows.count()
            partitioned = _repartition_by_clock(
                rows.select(self.schema.names), self.clock, count
            )
        with OwnFolder(self.spark, self.location, "_draft") as staging:
            (
                partitioned.withColumns(partition_cols)
                .sortWithinPartitions(*partition_cols, clock_ms)
                .write.options(timeZone="UTC", maxRecordsPerFile=_ROWS_PER_FILE)
                .option(
                    "compression", _COMPRESSION.get(self.file_format, "uncompressed")
                )
                .save(
                    staging.location, self.file_format, "append", list(partition_cols)
                )
            )
            yield StagedFiles(
                self._deliver(staging, period_ms),
                staging.size() / count if count else None,
            )

    def heartbeat(self, timestamp_ms: int) -> None:
        """Signal that no subsequent row will have a ``clock`` value before ``timestamp_ms``."""
        with OwnFolder(self.spark, self.location, "_draft") as staging:
            df = self.spark.range(timestamp_ms, timestamp_ms + 1, numPartitions=1).toDF(
                HEARTBEAT
            )
            df.write.save(staging.location, self.file_format, "append")
            self._folder.move(staging.name, self._folder, f"heartbeat-{uuid4().hex}")
        if timestamp_ms == FOREVER_MS:
            Folder(self.spark, self._folder / _CLOSED).create()

    def close(self) -> None:
        """Signal the end of the stream, which closes all windows and expires all pending state."""
        self.heartbeat(FOREVER_MS)

    def promise(self, producer_id: int, num_producers: int, timestamp_ms: int) -> None:
        """Record a producer's progress. Once all have reported, the slowest sets the heartbeat."""
        markers = Folder(self.spark, self._folder / _PROMISES)
        Folder(self.spark, markers / f"{producer_id}/{timestamp_ms}").create()
        producer_times = [
            list(map(int, markers.names(str(i)))) for i in range(num_producers)
        ]
        if all(producer_times):
            self.heartbeat(min(map(max, producer_times)))

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.location)

    @property
    def _stored(self) -> StructType:
        return record(self.schema, **{HEARTBEAT: LONG})

    def _deliver(self, draft: Folder, period_ms: int | None) -> Iterator[int]:
        if not period_ms:
            self._admit(draft)
            return
        names = [name for name in draft.names() if name.startswith("period=")]
        for index, period in enumerate(
            sorted(int(name.partition("=")[2]) for name in names)
        ):
            if index:
                yield period * period_ms
            self._admit(Folder(self.spark, draft / f"period={period}"))

    def _admit(self, staging: Folder) -> None:
        """Set file modification times in name order, then move the folder into the inbox."""
        self._refuse_if_closed()
        for name in staging.names():
            staging.touch(name, time.time_ns() // 1_000_000)
            time.sleep(0.001)
        staging.move("", self._folder, f"delivery-{uuid4().hex}")

    def _refuse_if_closed(self) -> None:
        if self._folder.has(_CLOSED):
            raise ClosedInboxError(
                f"{self.location} has been closed; reset it to start a new run"
            )


def get_batch_parallelism(spark: SparkSession) -> int:
    """Return the smaller of the core count (read stage) and the number of state partitions."""
    cores = spark.sparkContext.defaultParallelism
    return min(cores, int(spark.conf.get(SHUFFLE_PARTITIONS, str(cores))))


def _get_max_batch_bytes(spark: SparkSession, row_bytes: float | None) -> str:
    task_bytes = min(
        BATCH_BYTES_PER_TASK, BATCH_ROWS_PER_TASK * (row_bytes or math.inf)
    )
    return spark.conf.get(
        BATCH_BYTES_SETTING, str(math.ceil(get_batch_parallelism(spark) * task_bytes))
    )


def _repartition_by_clock(rows: DataFrame, time_col: str, count: int) -> DataFrame:
    """Range-partition rows by time into bounded partitions, splitting hot timestamps by hash."""
    num_partitions = get_parallelism(rows.sparkSession)
    num_partitions *= 1 + count // (num_partitions * _ROWS_PER_SORT)
    return rows.repartitionByRange(
        num_partitions,
        clock_to_epoch_ms(rows.schema, time_col),
        xxhash64(*rows.columns),
    )


def transmissions(log: DataFrame) -> UnencodedRows:
    """Wrap a send log so that its rows are encoded as messages when published."""
    return UnencodedRows(log.select(*PAYLOAD, "st"), "st", encode)


def create_message_inbox(
    spark: SparkSession, location: str, disorder_ms: int | None = 0
) -> Inbox:
    """Create the inbox that senders publish to: gzipped UTF-8 JSON Lines, one message per line."""
    return Inbox(spark, location, PUBLISHED_MESSAGE, "enqueued_at", "json", disorder_ms)
