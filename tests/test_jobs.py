"""Tests for the stored output and idempotency of the batch jobs."""

import gzip
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fleettally.functions.times import TumblingWindows
from fleettally.jobs import backfill, dumps, repair, upkeep
from fleettally.jobs.inspection import fetch_device, fetch_table
from fleettally.plans import collection as collection_plans
from fleettally.plans import rollups
from fleettally.plans.shared_sql import MESSAGES, rollup_sql
from fleettally.schemas import ARRIVAL, DOCUMENT
from fleettally.sources.collection import Collection
from fleettally.sources.dataset import read_table, get_table_location
from fleettally.sources.parquet import BatchFolder
from tests.datasets import arrival, make_document, create_dataframe, make_transmission
from tests.support import assert_tables_equal, query, collect_records, rows, run_duckdb


@pytest.fixture
def given(odd_data):
    """Provide a function that returns the path of an input table."""
    return lambda name: get_table_location(odd_data, name)


@pytest.fixture
def place(tmp_path):
    """Provide a function that returns an output path in the test's temporary directory."""
    return lambda name: str(tmp_path / name)


@pytest.fixture
def collection(spark, given, place):
    upkeep.load_documents(spark, given("window_docs"), place("collection"))
    return Collection(spark, place("collection"))


def test_backfill_quarantines_rejects_partitions_by_date_and_overwrites(
    spark, odd_data, given, place
):
    locations = given("hub_messages"), place("sums"), place("quarantine")
    backfill.backfill(spark, *locations, TumblingWindows(86_400_000))
    rollup_df = backfill.backfill(spark, *locations)

    assert_tables_equal(rollup_df, run_duckdb(odd_data, rollups.WINDOW_ROLLUP_SQL))
    partition_dirs = {path.split("/")[-2] for path in rollup_df.inputFiles()}
    assert partition_dirs == {
        f"wt_date={wt:%Y-%m-%d}" for (wt,) in rows(rollup_df, "wt")
    }
    rejected_sql = (
        "SELECT DISTINCT arrival_id, body, reason FROM decoded WHERE reason IS NOT NULL"
    )
    quarantined_df = fetch_table(spark, place("quarantine"))
    assert_tables_equal(
        quarantined_df, run_duckdb(odd_data, f"WITH {MESSAGES} {rejected_sql}")
    )


def test_daily_merges_resume_after_a_crash_and_are_idempotent(
    spark, small_data, place, monkeypatch
):
    arrivals_path = get_table_location(small_data, "hub_messages")
    original_append = BatchFolder.append
    writes = []

    def crash_on_second_day(folder, new_rows, batch):
        writes.append((folder.location, batch))
        if len(writes) == 4:
            raise RuntimeError("planned crash between the ledger and the totals")
        original_append(folder, new_rows, batch)

    monkeypatch.setattr(BatchFolder, "append", crash_on_second_day)
    with pytest.raises(RuntimeError, match="planned"):
        backfill.merge_days(spark, arrivals_path, place("rollup"))
    for _ in range(2):
        merged_df = backfill.merge_days(spark, arrivals_path, place("rollup"))
        assert_tables_equal(
            merged_df, run_duckdb(small_data, rollups.INCREMENTAL_ROLLUP_MERGE_SQL)
        )
    assert len(writes) == len(set(writes)) + 1
    assert fetch_table(spark, place("rollup/totals")).count() == merged_df.count()


def test_partially_merged_day_is_completed_on_next_run(spark, place):
    morning = [arrival(n, make_transmission(f"a-{n}", n)) for n in range(3)]
    evening = [
        arrival(10 + n, make_transmission(f"a-{n}", n), 70_000_000) for n in range(5)
    ]
    for batch, expected_count in ((morning, 3), (evening, 5)):
        create_dataframe(spark, ARRIVAL, batch).write.mode("append").parquet(
            place("archive")
        )
        merged_df = backfill.merge_days(spark, place("archive"), place("rollup"))
        assert rows(merged_df, "nbevents") == [(expected_count,)]


def test_clock_skew_does_not_create_many_small_ledger_files(spark, tmp_path, place):
    future_dated = [
        arrival(n, make_transmission(f"a-{n}", n * 86_400_000, 0)) for n in range(40)
    ]
    create_dataframe(spark, ARRIVAL, future_dated).write.parquet(place("archive"))
    merged_df = backfill.merge_days(spark, place("archive"), place("rollup"))
    assert rows(merged_df, "nbevents") == [(1,)] * len(future_dated)
    assert 0 < len(list(tmp_path.glob("rollup/ledger/**/*.parquet"))) <= 8


def test_corrections_prune_date_partitions_and_count_the_earliest_arrival(
    spark, tmp_path, place
):
    doc_collection = Collection(spark, place("collection"))
    docs = [
        make_document(f"d{end}", "downstream", end, 1, nbevents=1) for end in (5, -5)
    ]
    doc_collection.append(create_dataframe(spark, DOCUMENT, docs))
    (previous_day_file,) = tmp_path.rglob("window_date=2025-03-08/*.parquet")
    previous_day_file.write_bytes(b"damaged on purpose, so that reading it fails")

    earliest = arrival(0, make_transmission("a-0", 0, -600_000))
    late = arrival(1, make_transmission("a-1", 1, 900_000))
    create_dataframe(spark, ARRIVAL, [earliest, late]).write.parquet(place("archive"))
    create_dataframe(spark, ARRIVAL, [late]).write.parquet(place("quarantine"))
    corrections_df = repair.correct_late_arrivals(
        spark,
        place("archive"),
        doc_collection.location,
        place("quarantine"),
        place("list"),
    )
    assert rows(corrections_df, "action", "old_nbevents", "new_nbevents") == [
        ("update", 1, 2)
    ]


def test_quarantine_replay_is_idempotent(spark, given, place):
    backfill.decode_archive(
        spark, given("hub_messages"), place("messages"), place("quarantine")
    )
    for _ in range(2):
        outcomes_df = repair.replay_quarantine(
            spark, place("quarantine"), place("messages")
        )
        recovered_ids = rows(outcomes_df.filter("outcome = 'recovered'"), "arrival_id")
        repaired_df = fetch_table(spark, place("messages")).filter("repaired")
        assert recovered_ids and rows(repaired_df, "arrival_id") == recovered_ids


def test_dropped_transmissions_are_written_to_a_separate_table(
    spark, odd_data, given, place
):
    backfill.apply_late_policy(
        spark, given("send_log"), place("sums"), place("dropped")
    )
    expected = run_duckdb(odd_data, "FROM send_log WHERE st - dt > 60000")
    assert_tables_equal(fetch_table(spark, place("dropped")), expected)


def test_compaction_loses_no_documents(spark, odd_data, place, collection):
    original_df = read_table(spark, odd_data, "window_docs")
    latest_ids = sorted(
        (row["doc_id"],) for row in query(odd_data, "SELECT doc_id FROM latest")
    )
    for _ in range(2):
        upkeep.compact(spark, collection.location, place("aside"))
        removed_df = fetch_table(spark, place("aside"))
        assert rows(collection.read(), "doc_id") == latest_ids
        assert_tables_equal(
            collection.read().unionByName(removed_df.drop("problem", "batch")),
            original_df,
        )
    reasons = {reason for (reason,) in rows(removed_df, "problem")}
    assert reasons == {"superseded", "no_kind", "bad_label", "missing_key"}


def test_compaction_keeps_one_document_per_key_with_duplicate_ids(
    spark, given, place, collection
):
    dumps.append_dump(
        spark, given("doc_exports"), collection.location, place("rejected")
    )
    count_before = collection.read().count()
    count_after = upkeep.compact(spark, collection.location, place("aside")).count()
    assert collection.read().count() == count_after
    assert fetch_table(spark, place("aside")).count() == count_before - count_after


def test_expiry_does_not_rewrite_fully_retained_partitions(spark, given, place):
    doc_collection = Collection(spark, place("collection"))
    docs = [make_document(str(day), "downstream", day * 86_400, 1) for day in (0, 9)]
    doc_collection.append(create_dataframe(spark, DOCUMENT, docs))
    recent_files = [
        path for path in doc_collection.read().inputFiles() if "=2025-03-18/" in path
    ]
    upkeep.expire(spark, doc_collection.location, given("device_registry"))
    assert recent_files and doc_collection.read().inputFiles() == recent_files


def test_export_writes_each_document_with_only_its_non_null_fields(spark, data):
    exported_df = collection_plans.export_collection(spark, data)
    assert_tables_equal(
        exported_df.drop("line"), read_table(spark, data, "window_docs")
    )
    for row in collect_records(exported_df):
        fields = {
            name: row[name] for name in DOCUMENT.names[2:] if row[name] is not None
        }
        assert json.loads(row["line"]) | {"_ts": 0} == fields | {
            "id": row["doc_id"],
            "_ts": 0,
        }


def test_restore_rejects_incomplete_export_non_empty_target_and_source_mismatch(
    spark, place, collection
):
    with pytest.raises(ValueError, match="not a finished export"):
        dumps.restore(spark, place("dump"), place("copy"))
    dumps.export(spark, collection.location, place("dump"))
    with pytest.raises(ValueError, match="not empty"):
        dumps.restore(spark, place("dump"), collection.location)
    collection.append(
        create_dataframe(spark, DOCUMENT, [make_document("new", "downstream", 5, 1)])
    )
    with pytest.raises(ValueError, match="differ in 1 documents"):
        dumps.restore(spark, place("dump"), place("copy"), collection.location)


def test_expiry_leaves_retained_documents_unchanged(spark, odd_data, given, collection):
    upkeep.expire(
        spark, collection.location, given("device_registry"), retention_ms=10**12
    )
    retained_sql = f"""{collection_plans.SCAN_COLLECTION_SQL}
                  ANTI JOIN (FROM device_registry WHERE disabled_at IS NOT NULL) USING (di)"""
    assert_tables_equal(collection.read(), run_duckdb(odd_data, retained_sql))


def test_normalize_partitions_by_kind_and_date_and_quarantines_bad_labels(
    spark, given, place
):
    valid_df, invalid_df = upkeep.normalize(
        spark, given("window_docs"), place("typed"), place("bad")
    )
    partition_dirs = {tuple(path.split("/")[-3:-1]) for path in valid_df.inputFiles()}
    keys = rows(valid_df, "kind", "window_end")
    assert partition_dirs == {
        (f"kind={kind}", f"window_date={end:%Y-%m-%d}") for kind, end in keys
    }
    assert ("2025-02-30 00:00:00", "bad_label") in rows(invalid_df, "wt", "problem")


def test_append_dump_preserves_existing_documents_and_raw_rejected_lines(
    spark, odd_data, given, place, collection
):
    rows_before = Counter(rows(collection.read()))
    dumps.append_dump(
        spark, given("doc_exports"), collection.location, place("rejected")
    )
    assert rows_before < Counter(rows(collection.read()))
    rejected_sql = f"""SELECT line_id, line FROM doc_exports
                   JOIN ({collection_plans.SCAN_COLLECTION_EXPORT_SQL}) USING (line_id)
                   WHERE NOT accepted"""
    assert_tables_equal(
        fetch_table(spark, place("rejected")), run_duckdb(odd_data, rejected_sql)
    )


def test_scan_dump_accepts_a_text_file(spark, tmp_path, place):
    # The second line is intentionally truncated.
    (tmp_path / "dump.jsonl").write_text('{"id":"x", "_ts":5, "sm1":0}\n{"id":\n')
    docs_df, rejected_df = dumps.scan_dump(
        spark, place("dump.jsonl"), place("typed"), place("bad")
    )
    assert rows(docs_df, "doc_id", "kind") == [("x", "downstream")]
    assert rows(rejected_df) == [(1, '{"id":')]


def test_merge_dump_is_idempotent(spark, odd_data, given, place):
    dumps.create_merge_target(spark, given("window_docs"), place("target"))
    for _ in range(2):
        merged_df = dumps.merge_dump(
            spark, given("doc_exports"), place("target"), place("bad")
        )
        assert_tables_equal(
            merged_df, run_duckdb(odd_data, collection_plans.UPSERT_DOCUMENTS_SQL)
        )
    reasons = {
        reason for (reason,) in rows(fetch_table(spark, place("bad")), "problem")
    }
    assert reasons == {"rejected", "no_kind", "bad_label", "missing_key"}
