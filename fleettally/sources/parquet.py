"""Plain Parquet outputs that ``spark.read.parquet`` and other tools can read directly.

Spark writes every change to a hidden staging folder, which is then committed by rename. Replaced
data is never deleted here. It is archived in the hidden ``_retired`` subfolder, which readers skip.
"""

import re
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit
from pyspark.sql.types import StructType

from fleettally.session import temporary_settings
from fleettally.sources.folder import Folder, OwnFolder

RETIRED = "_retired"
SUCCESS_MARKER = "_SUCCESS"
BATCH_PREFIX = "batch="

_BATCH_FOLDER_PATTERN = re.compile(rf"{BATCH_PREFIX}(.+)-(\d+)")
_SINGLE_BATCH_PREFIX = "single-"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STAGING = "_draft"
_REWRITE = "_rewrite"
_REPLACES = "_replaces"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
# Opening a file has a fixed cost regardless of its size, so small writes need all cores too.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}


class Batch(NamedTuple):
    """A batch ID made of a writer and a sequence number, committed at most once per folder."""

    writer: str
    number: int

    @property
    def folder_name(self) -> str:
        """The subfolder that holds this batch."""
        return f"{BATCH_PREFIX}{self.writer}-{self.number:010d}"


class _File(NamedTuple):
    batch: str
    partition: str
    name: str


class UnfinishedRewriteError(RuntimeError):
    """Raised when reading a folder whose rewrite has not been fully committed."""


def load(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema."""
    folder = Folder(spark, location)
    if folder.exists() and folder.has(_REWRITE):
        raise UnfinishedRewriteError(
            f"{location} is half rewritten; run the job that did it again"
        )
    return _read_parquet(spark, schema, location, [location])


def save(df: DataFrame, location: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite a folder with ``df`` and read the result back."""
    with replacing(Folder(df.sparkSession, location), partition_by) as staging:
        _write_parquet(df, staging, partition_by)
    return load(df.sparkSession, location, df.schema)


@contextmanager
def replacing(folder: Folder, partition_by: Sequence[str] = ()) -> Iterator[Folder]:
    """Yield a staging folder whose contents replace the existing output if the block succeeds.

    The old output stays until then. Its ``_SUCCESS`` is removed first; the new one is added last.
    """
    _validate_folder_contents(
        folder, ("part-", *(f"{name}=" for name in partition_by[:1]))
    )
    with OwnFolder(folder.spark, folder.location, _STAGING) as staging:
        yield staging
        _retire_entries(folder)
        for name in sorted(staging.names(), key=lambda name: name == SUCCESS_MARKER):
            staging.move(name, folder)


def clear_folder(folder: Folder, allowed_prefixes: tuple[str, ...]) -> None:
    """Archive a folder's contents, provided all its visible entries have an allowed prefix."""
    _validate_folder_contents(folder, allowed_prefixes)
    folder.create()
    _retire_entries(folder)


def _retire_entries(folder: Folder, names: Iterable[str] | None = None) -> None:
    """Archive the named entries, or by default all except the staging folders of active writers."""
    if names is None:
        names = [
            name for name in folder.names() if not name.startswith((RETIRED, _STAGING))
        ]
    archive_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    for name in filter(folder.has, names):
        parent, _, basename = f"{RETIRED}/{archive_id}/{name}".rpartition("/")
        archive = Folder(folder.spark, folder / parent)
        archive.create()
        folder.move(name, archive, basename)


class BatchFolder:
    """A table appended to in batches: ``location/batch=<writer>-<number>/<partitions>/``.

    Writers share only the parent folder, so any number may append concurrently, even during a
    rewrite. Only one job at a time may rewrite or clear. A missing folder reads as empty.
    Disabling ``rebalance`` skips the shuffle, which suits writes that touch few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        self.spark = spark
        self.location = location
        self.rebalance = rebalance
        self.schema = schema
        self.partition_by = list(partition_by)
        self._folder = Folder(spark, location)

    def read(self) -> DataFrame:
        """Read a snapshot. Later appends are not visible in it, and a rewrite invalidates it."""
        if not self._folder.exists():
            return self.read_batches([])
        return load(self.spark, self.location, self.schema)

    def read_batches(self, batches: Iterable[Batch]) -> DataFrame:
        """Read the rows of the given batches."""
        return self._read_below([batch.folder_name for batch in batches])

    def batches(self) -> list[Batch]:
        """List the committed batches, sorted by writer and number."""
        matches = (
            _BATCH_FOLDER_PATTERN.fullmatch(name) for name in self._folder.names()
        )
        return sorted(Batch(match[1], int(match[2])) for match in matches if match)

    def includes(self, batch: Batch) -> bool:
        """Return whether the batch has been committed."""
        return self._folder.has(batch.folder_name)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows atomically, skipping the write if the batch is already committed."""
        batch = batch or _new_single_batch()
        if not self.includes(batch):
            self._publish(df, batch.folder_name)

    def discard(self, batches: Iterable[Batch]) -> None:
        """Archive the given batches, so they no longer count as committed."""
        _retire_entries(self._folder, [batch.folder_name for batch in batches])

    def clear(self) -> None:
        """Archive all rows, leaving a folder that can be read and appended to."""
        clear_folder(self._folder, (BATCH_PREFIX,))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition paths of ``df``, for use with ``rewrite``."""
        segments = [
            concat(
                lit(f"{name}="),
                coalesce(col(name).cast("string"), lit(_NULL_PARTITION)),
            )
            for name in self.partition_by
        ]
        return {
            path
            for (path,) in df.select(concat_ws("/", *segments)).distinct().collect()
        }

    def fragmented(self) -> set[str]:
        """Return the partitions that contain rows from more than one batch."""
        counts = Counter(
            partition for _, partition in {file[:2] for file in self._files()}
        )
        return {partition for partition, count in counts.items() if count > 1}

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
    ) -> None:
        """Rewrite the given partitions (all by default) by applying ``transform`` to their rows.

        The emptied batch folders are kept so that a replayed batch is still recognised.
        """
        self.finish_rewrite()
        files = [
            f for f in self._files() if partitions is None or f.partition in partitions
        ]
        replaced_paths = sorted(
            {f"{file.batch}/{file.partition or file.name}" for file in files}
        )
        if replaced_paths or partitions:
            self._publish(
                transform(self._read_below(replaced_paths)), _REWRITE, replaced_paths
            )
            self.finish_rewrite()

    def forget_empty_batches(self) -> None:
        """Discard empty batches, except each writer's latest, which may still be replayed."""
        batches = self.batches()
        non_empty = {file.batch for file in self._files()}
        latest = {
            batch.writer: batch
            for batch in batches
            if not batch.writer.startswith(_SINGLE_BATCH_PREFIX)
        }
        self.discard(
            b
            for b in batches
            if b.folder_name not in non_empty and b != latest.get(b.writer)
        )

    def finish_rewrite(self) -> None:
        """Commit any fully staged rewrite, such as one left by an interrupted job."""
        pending = Folder(self.spark, self._folder / _REWRITE)
        if pending.has(_REPLACES):
            _retire_entries(self._folder, pending.read_text(_REPLACES).splitlines())
            self._folder.move(_REWRITE, self._folder, _new_single_batch().folder_name)

    def _files(self) -> list[_File]:
        depth, files = len(self.partition_by), []
        for path in self.read().inputFiles():
            batch, *segments, name = unquote(path).split("/")[-depth - 2 :]
            if not _BATCH_FOLDER_PATTERN.fullmatch(batch):
                raise ValueError(
                    f"{self.location} is not divided by batch and {self.partition_by}"
                )
            files.append(_File(batch, "/".join(segments), name))
        return files

    def _read_below(self, names: Sequence[str]) -> DataFrame:
        return _read_parquet(
            self.spark, self.schema, self.location, [self._folder / n for n in names]
        )

    def _publish(
        self, df: DataFrame, name: str, replaced_paths: list[str] | None = None
    ) -> None:
        df = df.select(
            [col(column.name).cast(column.dataType) for column in self.schema]
        )
        with OwnFolder(self.spark, self.location, _STAGING) as staging:
            _write_parquet(df, staging, self.partition_by, self.rebalance)
            if replaced_paths is not None:
                staging.create_text(_REPLACES, "\n".join(replaced_paths))
            if not self._folder.has(name):
                self._folder.move(staging.name, self._folder, name)


def _new_single_batch() -> Batch:
    """Create a unique batch ID for a one-off write that will not be replayed."""
    return Batch(f"{_SINGLE_BATCH_PREFIX}{uuid4().hex}", 0)


def _write_parquet(
    df: DataFrame, staging: Folder, partition_by: Sequence[str], rebalance: bool = True
) -> None:
    """Write Parquet, optionally rebalancing to avoid small files and split skewed partitions."""
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    codec = staging.spark.conf.get(_CODEC_SETTING, "zstd")
    with temporary_settings(staging.spark, _PARALLEL_WRITE_SETTINGS):
        df.write.parquet(staging.location, "append", list(partition_by), codec)


def _read_parquet(
    spark: SparkSession, schema: StructType, base_path: str, paths: list[str]
) -> DataFrame:
    reader = spark.read.schema(schema)
    if paths and paths != [base_path]:
        reader = reader.option("basePath", base_path)
    # Cap listing parallelism; Spark would otherwise launch one task per folder.
    with temporary_settings(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    ):
        return reader.parquet(*paths).select(schema.names)


def _validate_folder_contents(
    folder: Folder, allowed_prefixes: tuple[str, ...]
) -> None:
    """Raise if the folder contains unrelated data, for example because of a mistyped path."""
    for name in folder.names():
        if not name.startswith(("_", ".", *allowed_prefixes)):
            raise ValueError(f"{folder.location} holds other data, such as {name}")
