"""Test that outputs are plain Parquet, recover from crashes and support concurrent appends."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, raise_error, struct

from fleettally.jobs.upkeep import consolidate
from fleettally.schemas import LONG, STRING, record
from fleettally.sources import keyed
from fleettally.sources.folder import Folder
from fleettally.sources.parquet import Batch, BatchFolder, UnfinishedRewriteError, save
from tests.support import rows

SCHEMA = record(value=LONG, day=STRING)


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "an output")


@pytest.fixture
def folder(spark, location):
    return BatchFolder(spark, location, SCHEMA, ["day"])


@pytest.fixture
def some(spark):
    def make_df(*pairs):
        structs = [struct(lit(value), lit(day)).cast(SCHEMA) for value, day in pairs]
        return spark.range(1, numPartitions=1).select(inline(array(structs)))

    return make_df


def with_failing_column(df):
    return df.withColumn("value", raise_error("planned failure").cast(LONG))


def doubled(held):
    return held.withColumn("value", col("value") * 2)


def test_readers_see_only_last_successful_save(spark, location, some):
    save(some((1, "a"), (2, "b")), location, ["day"])
    save(some((3, "b")), location, ["day"])
    with pytest.raises(Exception, match="planned failure"):
        save(with_failing_column(some((4, "c"))), location, ["day"])
    assert (
        rows(spark.read.parquet(location))
        == rows(pq.read_table(location))
        == [(3, "b")]
    )


def test_save_and_clear_reject_folder_with_unrelated_files(spark, tmp_path, some):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="other data"):
        save(some((1, "a")), str(tmp_path))
    with pytest.raises(ValueError, match="other data"):
        BatchFolder(spark, str(tmp_path), SCHEMA).clear()
    assert [entry.name for entry in tmp_path.iterdir()] == ["notes.txt"]


def test_concurrent_appends_are_all_committed(spark, location, folder, some):
    def append(value):
        BatchFolder(spark, location, SCHEMA, ["day"]).append(some((value, "a")))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(append, range(120)))
    assert rows(folder.read(), "value") == [(value,) for value in range(120)]


def test_batch_append_is_idempotent_and_atomic(folder, some):
    assert rows(folder.read()) == []
    with pytest.raises(Exception, match="planned failure"):
        folder.append(with_failing_column(some((1, "a"))), Batch("one", 0))
    for writer in ("one", "one", "two"):
        folder.append(some((1, "a")), Batch(writer, 0))
        folder.rewrite(lambda held: held)
    assert rows(folder.read()) == [(1, "a")] * 2


def test_rewrite_preserves_other_partitions_and_concurrent_appends(
    spark, location, folder, some
):
    folder.append(some((1, "a"), (2, "b"), (3, None)))
    untouched_files = {name for name in folder.read().inputFiles() if "day=b" in name}

    def double_with_concurrent_append(held):
        folder.append(some((5, "a")))
        return doubled(held)

    folder.rewrite(
        double_with_concurrent_append, folder.partitions_of(some((0, "a"), (0, None)))
    )
    assert rows(spark.read.parquet(location), "value") == [(2,), (2,), (5,), (6,)]
    assert untouched_files and untouched_files <= set(folder.read().inputFiles())


def test_interrupted_rewrite_fails_reads_until_recovered(folder, some, monkeypatch):
    folder.append(some((1, "a"), (2, "b")))
    original_move = Folder.move

    def crash_between_partitions(self, name, *args):
        if name.endswith("day=b"):
            raise RuntimeError("planned crash")
        original_move(self, name, *args)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="planned crash"
    ):
        patch.setattr(Folder, "move", crash_between_partitions)
        folder.rewrite(doubled)
    with pytest.raises(UnfinishedRewriteError):
        folder.read()
    folder.finish_rewrite()
    assert rows(folder.read()) == [(2, "a"), (4, "b")]


def test_clear_does_not_delete_data_files(tmp_path, folder, some):
    folder.append(some((1, "a")))
    for _ in range(2):
        folder.clear()
    assert rows(folder.read()) == [] and len(list(tmp_path.rglob("*.parquet"))) == 1


def test_compaction_preserves_rows_and_latest_batch_per_writer(
    spark, location, folder, some
):
    for batch_id in range(4):
        folder.append(some((batch_id, "a"), (batch_id, "b")), Batch("stream", batch_id))
    rows_before = rows(folder.read())
    consolidate(spark, location)
    assert rows(folder.read()) == rows_before and len(folder.read().inputFiles()) == 2
    assert len(folder.batches()) == 2 and folder.includes(Batch("stream", 3))


def test_keyed_table_merges_on_read_and_auto_compacts(
    spark, location, some, monkeypatch
):
    monkeypatch.setattr(keyed, "COMPACT_EVERY", 3)
    table = keyed.KeyedTable(
        spark,
        location,
        SCHEMA,
        lambda df: df.groupBy("day").agg(F.sum("value").alias("value")),
    )
    for batch_id, expected_count in [(0, 1), (1, 2), (2, 1), (2, 1), (3, 2)]:
        table.upsert_from_stream(some((1, "a"), (1, "a")), Batch("stream", batch_id))
        assert rows(table.read()) == [("a", 2 * (batch_id + 1))]
        assert spark.read.parquet(location).count() == expected_count


def test_keyed_table_compacts_despite_empty_batches(spark, location, some, monkeypatch):
    """In scheduled runs, every other batch only advances the watermark and is never stored."""
    monkeypatch.setattr(keyed, "COMPACT_EVERY", 4)
    table = keyed.KeyedTable(spark, location, SCHEMA, lambda df: df.distinct())
    for batch_id, expected_count in [(0, 1), (2, 2), (4, 1), (4, 1), (6, 2), (20, 1)]:
        table.upsert_from_stream(some((1, "a")), Batch("stream", batch_id))
        assert spark.read.parquet(location).count() == expected_count
