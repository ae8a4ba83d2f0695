"""Tests for writing and committing files directly from Spark tasks."""

import pytest
from pyspark.errors import PythonException

from fleettally.llm.files import move_idempotently, write_files
from fleettally.sources.scratch import create_scratch_folder
from tests.support import rows


def write_ids(spark, location, failing_id=None):
    def write_partition(stream, batches):
        ids = [value for batch in batches for value in batch["id"].to_pylist()]
        stream.write(bytes(ids))
        if failing_id in ids:
            raise OSError("the disk is full")
        return len(ids)

    ids_df = spark.range(30, numPartitions=3)
    scratch_dir = create_scratch_folder(spark, "listing")
    return write_files(ids_df, str(location), ".bin", write_partition, scratch_dir)


def test_failed_write_commits_no_files_and_retry_lists_files_in_order(spark, tmp_path):
    with pytest.raises(PythonException, match="the disk is full"):
        write_ids(spark, tmp_path, failing_id=25)
    assert not list(tmp_path.glob("*.bin"))

    manifest = rows(write_ids(spark, tmp_path), "name", "size")
    files = sorted(tmp_path.glob("*.bin"))
    assert manifest == [(file.name, 10) for file in files]
    assert b"".join(file.read_bytes() for file in files) == bytes(range(30))


def test_move_is_idempotent_but_raises_if_source_and_target_are_missing(tmp_path):
    (tmp_path / "draft").write_text("content")
    for _ in range(2):
        move_idempotently(f"file:{tmp_path}/draft", f"file:{tmp_path}/final")
    assert [(file.name, file.read_text()) for file in tmp_path.iterdir()] == [
        ("final", "content")
    ]
    with pytest.raises(FileNotFoundError):
        move_idempotently(f"file:{tmp_path}/lost", f"file:{tmp_path}/other")
