"""Tests that backlogs over the per-task limit are split into micro-batches with the same result."""

import pytest

from fleettally.plans.catalog import QUERIES, get_reference_sql
from fleettally.streaming import inbox
from fleettally.streaming.job import StreamJob
from tests.datasets import arrival, make_transmission, write_dataset
from tests.support import assert_tables_equal, run_duckdb, override_setting

# Synthetic data: one message every 30 minutes, with some lost and some delivered twice.
LOG = [make_transmission(f"device{n % 7}-{n}", n * 1_800_000) for n in range(90)]
ARRIVALS = [
    *(arrival(n, transmission) for n, transmission in enumerate(LOG) if n % 5),
    *(
        arrival(100 + n, transmission, 500_000)
        for n, transmission in enumerate(LOG)
        if n % 2
    ),
]


@pytest.fixture
def batches_of(spark, tmp_path, monkeypatch):
    """Provide a function that verifies a query on the backlog and returns its batch progress reports."""
    data_dir = write_dataset(tmp_path / "data", send_log=LOG, hub_messages=ARRIVALS)
    original_run, progress_reports = StreamJob.run, []

    def run_and_record_progress(job, *args):
        progress_reports.extend(batches := original_run(job, *args))
        return batches

    def check_query(name, partitions=2):
        with override_setting(spark, "spark.sql.shuffle.partitions", str(partitions)):
            assert_tables_equal(
                QUERIES[name](spark, data_dir),
                run_duckdb(data_dir, get_reference_sql(name)),
            )
        return progress_reports

    monkeypatch.setattr(StreamJob, "run", run_and_record_progress)
    monkeypatch.setattr(inbox, "BATCH_BYTES_PER_TASK", 4_000)
    monkeypatch.setattr(inbox, "_ROWS_PER_FILE", 15)
    return check_query


def get_max_input_rows(batches):
    return max(source.numInputRows for batch in batches for source in batch.sources)


def test_delivery_timeouts_split_both_backlogs_into_micro_batches(batches_of):
    assert (
        0 < get_max_input_rows(batches_of("stream_delivery_timeouts")) < 0.7 * len(LOG)
    )


def test_ingest_splits_backlog_into_micro_batches(batches_of):
    assert 0 < get_max_input_rows(batches_of("stream_ingest")) < 0.6 * len(ARRIVALS)


def test_dedup_splits_backlog_into_micro_batches(batches_of):
    assert 0 < get_max_input_rows(batches_of("stream_dedup")) < 0.6 * len(ARRIVALS)


def has_state_rows(batches):
    return any(
        state.numRowsTotal > 0 for batch in batches for state in batch.stateOperators
    )


def test_rollup_upsert_splits_backlog_into_micro_batches(batches_of):
    assert (
        0 < get_max_input_rows(batches_of("stream_rollup_upsert")) < 0.6 * len(ARRIVALS)
    )


def test_daily_restarts_skip_state_row_count_tracking(batches_of):
    batches = batches_of("stream_rollup_restart")
    assert len({batch.runId for batch in batches}) > 2 and not has_state_rows(batches)


def test_rollup_splits_backlog_into_micro_batches(batches_of):
    # Each row is read twice: once for the aggregation and once for the quarantine.
    assert 0 < get_max_input_rows(batches_of("stream_rollup")) / 2 < 0.6 * len(ARRIVALS)


def test_row_limit_splits_backlog_that_fits_byte_limit(batches_of, monkeypatch):
    monkeypatch.setattr(inbox, "BATCH_BYTES_PER_TASK", 8 << 20)
    monkeypatch.setattr(inbox, "BATCH_ROWS_PER_TASK", 20, raising=False)
    assert 0 < get_max_input_rows(batches_of("stream_dedup")) <= 2 * 20 + 15


def test_daily_restarts_use_one_state_store_per_core(spark, batches_of):
    cores = spark.sparkContext.defaultParallelism
    batches = batches_of("stream_rollup_restart", partitions=cores + 1)
    store_counts = {
        sum(s.numStateStoreInstances for s in batch.stateOperators) for batch in batches
    }
    assert max(store_counts) == cores
