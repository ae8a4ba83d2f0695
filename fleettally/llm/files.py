"""Direct binary file I/O from tasks, on storage shared by all executors."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fleettally.llm.frames import materialize
from fleettally.session import get_parallelism
from fleettally.sources.folder import Folder, OwnFolder

FileWriter = Callable[[pa.NativeFile, Iterator[pa.RecordBatch]], int]


def write_files(
    df: DataFrame, location: str, suffix: str, writer: FileWriter, work_dir: Folder
) -> DataFrame:
    """Write rows to files named in row order. The output folder must be empty.

    ``writer`` consumes as many of a task's batches as it needs for one file and returns a size.
    The result, materialized in ``work_dir``, has each file's ``task``, ``name`` and ``size``.

    Tasks write to a staging folder, and a second job commits the files of the attempts that Spark
    accepted. Failed or duplicate attempts leave no output, and no single node handles every file.
    """
    spark = df.sparkSession
    folder = Folder(spark, location).qualified()
    if any(not name.startswith("_drafts") for name in folder.names()):
        raise FileExistsError(f"{location} is not empty")

    with OwnFolder(spark, folder.location, "_drafts") as staging_dir:
        staged_files = materialize(
            _write_temp_files(df, staging_dir.location, suffix, writer), work_dir
        )
        repartitioned = staged_files.repartition(get_parallelism(spark), "name")
        return materialize(_commit_files(repartitioned, folder.location), work_dir)


def move_idempotently(source: str, target: str) -> None:
    """Move a file, unless another attempt of the same task has moved it already."""
    (filesystem, source_path), (_, target_path) = _resolve(source), _resolve(target)
    try:
        filesystem.move(source_path, target_path)
    except OSError:
        if not filesystem.get_file_info(target_path).is_file:
            raise


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads. ``location`` must include the filesystem scheme."""
    filesystem, path = _resolve(location)
    return filesystem.open_input_file(path)


def _write_temp_files(
    df: DataFrame, location: str, suffix: str, writer: FileWriter
) -> DataFrame:
    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        partition_id = TaskContext.get().partitionId()
        for file_index, first_batch in enumerate(batches):
            temp_uri = f"{location}/{uuid4().hex}"
            name = f"part-{partition_id:07d}-{file_index:05d}{suffix}"
            filesystem, path = _resolve(temp_uri)
            with filesystem.open_output_stream(path, buffer_size=1 << 20) as stream:
                size = writer(stream, chain([first_batch], batches))
            yield pa.record_batch(
                dict(task=[partition_id], name=[name], size=[size], draft=[temp_uri])
            )

    return df.mapInArrow(
        write_partition, "task long, name string, size long, draft string"
    )


def _commit_files(staged_files: DataFrame, location: str) -> DataFrame:
    def commit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                move_idempotently(file["draft"], f"{location}/{file['name']}")
            yield batch.drop_columns("draft")

    return staged_files.mapInArrow(
        commit_partition, "task long, name string, size long"
    )


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
