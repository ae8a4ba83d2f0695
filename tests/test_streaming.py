"""Test when streaming jobs emit rows and evict state. Each step resumes from the checkpoint."""

import dataclasses
import os

import pyarrow.parquet as pq
import pytest
from fleettally.jobs.inspection import fetch_table
from fleettally.plans import streams
from fleettally.plans.shared_sql import PAYLOAD, window_end
from fleettally.schemas import ARRIVAL, DOCUMENT, SEND_LOG
from fleettally.sources.parquet import Batch, BatchFolder
from fleettally.streaming import messages, ordering
from fleettally.streaming.inbox import BATCH_BYTES_SETTING, Inbox
from fleettally.streaming.job import LateDataError, StreamJob
from tests.datasets import (
    MIDNIGHT_MS,
    arrival,
    to_arrow_table,
    to_naive_utc,
    make_transmission,
)
from tests.support import query, collect_records, rows, override_setting


class FileProducer:
    """Test producer that writes one Parquet file to an ``Inbox`` per ``send`` call."""

    def __init__(self, spark, folder, schema, time_column):
        folder.mkdir()
        self.folder, self.files = folder, 0
        self.inbox = Inbox(spark, str(folder), schema, time_column)

    def send(self, *new_rows):
        self.files += 1
        pq.write_table(
            to_arrow_table(self.inbox.schema, new_rows),
            self.folder / f"{self.files}.parquet",
        )


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with override_setting(spark, "spark.sql.shuffle.partitions", "2"):
        yield


@pytest.fixture
def hub(spark, tmp_path):
    return FileProducer(spark, tmp_path / "hub", ARRIVAL, "enqueued_at")


@pytest.fixture
def log(spark, tmp_path):
    return FileProducer(spark, tmp_path / "log", SEND_LOG, "st")


@pytest.fixture
def sink(tmp_path):
    return str(tmp_path / "sink")


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


def state_rows(batches):
    return sum(operator.numRowsTotal for operator in batches[-1].stateOperators)


def crash_after_next_append(monkeypatch):
    """Make the next append raise an error after its write completes."""
    original_append = BatchFolder.append

    def append_then_crash(*args):
        original_append(*args)
        monkeypatch.setattr(BatchFolder, "append", original_append)
        raise RuntimeError("planned crash")

    monkeypatch.setattr(BatchFolder, "append", append_then_crash)


FIRST = make_transmission("a-0", 1_000, m1=10)
SECOND = make_transmission("a-1", 4_999, m1=5)


def test_job_can_switch_between_continuous_and_scheduled_runs(hub, sink, progress):
    job = messages.dedup_job(hub.inbox, sink, progress)
    hub.send(arrival(1, FIRST))
    streaming_query = job.start(processingTime="100 milliseconds")
    streaming_query.processAllAvailable()
    streaming_query.stop()
    hub.send(arrival(2, FIRST, 5_000), arrival(3, SECOND))
    job.run()
    assert rows(job.read(), "id") == [("a-0",), ("a-1",)]


def test_low_latency_rollup_counts_all_messages_within_watermark(spark, data):
    sql = f"""
    SELECT {window_end("dt")} AS wt, di, c, count(*) FILTER (safe) AS least, count(*) AS most,
           coalesce(sum(m1) FILTER (safe), 0)::BIGINT AS least_m1, sum(m1)::BIGINT AS most_m1
    FROM (SELECT {PAYLOAD}, bool_or(newest - dt < 60000) AS safe
          FROM (SELECT *, max(dt) OVER (ORDER BY st) AS newest FROM send_log) GROUP BY {PAYLOAD})
    GROUP BY 1, 2, 3"""
    output_rows = rows(
        streams.stream_late_data(spark, data), "wt", "di", "c", "nbevents", "sm1"
    )
    totals_by_window = {row[:3]: row[3:] for row in output_rows}
    assert len(totals_by_window) == len(output_rows)
    for window in query(data, sql):
        count, total = totals_by_window.pop(
            (window["wt"], window["di"], window["c"]), (0, 0)
        )
        assert window["least"] <= count <= window["most"]
        assert window["least_m1"] <= total <= window["most_m1"]
    assert not totals_by_window


def test_low_latency_rollup_is_independent_of_partitioning_and_batch_size(
    spark, odd_data
):
    baseline = rows(streams.stream_late_data(spark, odd_data).drop("sm2"))
    with (
        override_setting(spark, "spark.sql.shuffle.partitions", "9"),
        override_setting(spark, BATCH_BYTES_SETTING, "1"),
    ):
        assert rows(streams.stream_late_data(spark, odd_data).drop("sm2")) == baseline


def test_progress_report_accounts_for_every_row(spark, data):
    sql = f"""
    SELECT count(*) AS input_rows, count(reason) AS invalid_rows,
           count(*) FILTER (reason IS NULL AND lag_ms > 600000) AS late_drops,
           count(*) FILTER (reason IS NULL AND lag_ms < -600000) AS early_drops,
           (SELECT count(DISTINCT ({PAYLOAD})) FROM timely) AS messages_counted,
           (SELECT count(DISTINCT (di, c, dt // 5000)) FROM timely) AS closed_windows
    FROM decoded"""
    (totals,) = query(data, sql)
    outcomes = ("invalid_rows", "late_drops", "early_drops", "messages_counted")
    totals["duplicates_removed"] = totals["input_rows"] - sum(
        totals[outcome] for outcome in outcomes
    )

    batches = collect_records(
        streams.stream_progress_report(spark, data).orderBy("batch_id")
    )
    assert {name: sum(batch[name] for batch in batches) for name in totals} == totals
    assert [batch["batch_id"] for batch in batches] == list(range(len(batches)))
    assert all(
        b["result_delay_ms"] > 600_000 for b in batches[:-1] if b["closed_windows"]
    )
    assert (
        batches[-1]["state_rows"]
        == 0
        == sum(batch["watermark_drops"] for batch in batches)
    )


def test_dedup_emits_immediately_and_evicts_expired_state(
    hub, sink, progress, monkeypatch
):
    job = messages.dedup_job(hub.inbox, sink, progress)
    hub.send(arrival(1, FIRST), arrival(2, FIRST))
    crash_after_next_append(monkeypatch)
    assert state_rows(job.run(restarts=1)) == 1 and rows(job.read(), "id") == [("a-0",)]

    hub.send(arrival(3, FIRST, 600_000), arrival(4, SECOND, 599_000))
    assert state_rows(job.run()) == 1 and rows(job.read(), "id") == [("a-0",), ("a-1",)]


def test_ingest_routes_each_arrival_to_exactly_one_table(
    spark, hub, sink, progress, monkeypatch
):
    job = messages.ingest_job(hub.inbox, sink, progress)
    malformed = arrival(3, FIRST, 700_000) | {"body": "not JSON"}
    hub.send(
        arrival(1, make_transmission("a-0", -1, 0)),
        arrival(2, FIRST, 600_001),
        malformed,
    )
    crash_after_next_append(monkeypatch)
    job.run(restarts=1)
    hub.send(malformed)
    job.run()

    landing_zone = messages.LandingZone(spark, sink)
    (accepted_file,) = landing_zone.accepted.read().inputFiles()
    assert "/event_date=2025-03-08/" in accepted_file
    assert rows(landing_zone.invalid.read(), "body") == [("not JSON",)]
    assert rows(job.read(), "arrival_id", "route") == [
        (1, "accepted"),
        (2, "late"),
        (3, "invalid"),
    ]


def test_older_or_resent_reading_does_not_replace_latest(
    hub, sink, progress, monkeypatch
):
    job = messages.latest_reading_job(hub.inbox, sink, progress)
    hub.send(arrival(9, SECOND))
    job.run()
    far_future = make_transmission("a-2", 10**9, 20_000)
    hub.send(
        arrival(1, FIRST, 9_000), arrival(2, SECOND, 9_000), arrival(3, far_future)
    )
    crash_after_next_append(monkeypatch)
    job.run(restarts=1)
    assert rows(job.read(), "id", "arrival_id") == [("a-1", 9)]


def test_session_survives_restarts_and_closes_after_inactivity_gap(hub, sink, progress):
    job = messages.sessions_job(hub.inbox, sink, progress)
    hub.send(
        arrival(1, make_transmission("a-0", 0)),
        arrival(2, make_transmission("b-0", 30_000)),
    )
    job.run()
    assert rows(job.read()) == []

    hub.send(
        arrival(2, make_transmission("b-0", 30_000)),
        arrival(3, make_transmission("a-1", 30_000)),
    )
    hub.send(arrival(4, make_transmission("a-2", 60_001)))
    job.run()
    assert rows(job.read(), "sender", "arrivals") == [("a", 2), ("b", 1)]


def test_timestamp_adjustment_ignores_send_time_ties_across_batches(
    log, sink, progress, monkeypatch
):
    job = ordering.adjust_job(log.inbox, sink, progress)
    log.send(make_transmission("a-0", 20_000, 1), make_transmission("a-1", 90_000, 2))
    job.run()
    log.send(make_transmission("a-2", 0, 2), make_transmission("b-0", 0, 2))
    crash_after_next_append(monkeypatch)
    job.run(restarts=1)
    log.send(make_transmission("a-3", 0, 2), make_transmission("a-4", 0, 3))
    job.run()
    adjusted = [
        adjusted_dt - MIDNIGHT_MS
        for _, adjusted_dt in rows(job.read(), "id", "adjusted_dt")
    ]
    assert adjusted == [20_000, 90_000, 15_000, 15_000, 85_000, 0]


@pytest.mark.parametrize(
    ("action", "windows"),
    [("adjust", [(55, 1), (60, 2), (70, 4), (70, 8)]), ("drop", [(60, 2), (70, 4)])],
)
def test_hosted_ordering_adjusts_or_drops_late_and_out_of_order_events(
    hub, sink, progress, action, windows
):
    settings = ordering.EventOrdering(out_of_order_ms=1_000, action=action)
    job = ordering.hosted_rollup_job(hub.inbox, sink, progress, settings)
    late = make_transmission("a-0", 0, 60_000, m1=1)
    on_boundary = make_transmission("a-1", 60_000, 60_001, m1=2)
    early = make_transmission("b-0", 70_000, 60_002, m1=4)
    out_of_order = make_transmission("a-2", 60_003, m1=8)
    far_future = make_transmission("b-1", 400_000, 60_001, m1=16)
    hub.send(
        *map(arrival, range(5), [late, on_boundary, early, out_of_order, far_future])
    )
    job.run()
    assert rows(job.read(), "wt", "sm1") == [
        (to_naive_utc(MIDNIGHT_MS + s * 1_000), m1) for s, m1 in windows
    ]


def test_dedup_raises_on_rows_behind_watermark(hub, sink, progress):
    job = messages.dedup_job(hub.inbox, sink, progress)
    hub.send(arrival(1, make_transmission("b-0", 3_600_000)))
    job.run()
    hub.send(arrival(2, FIRST))
    with pytest.raises(LateDataError):
        job.run()


def test_job_reports_all_batches_and_processes_old_files(spark, hub, progress):
    for arrival_id in range(105):
        hub.send(arrival(arrival_id, FIRST))
    with override_setting(spark, BATCH_BYTES_SETTING, "1"):
        job = StreamJob(
            spark, hub.inbox.rows().writeStream.format("noop"), None, progress
        )
    assert len(job.run()) == 105
    hub.send(arrival(105, FIRST))
    os.utime(hub.folder / "106.parquet", (0, 86_400))
    assert [batch.numInputRows for batch in job.run()] == [1]


@pytest.mark.parametrize(
    "make_job",
    [
        messages.latest_reading_job,
        ordering.hosted_rollup_job,
        ordering.adjust_job,
    ],
)
def test_write_amplification_is_bounded_regardless_of_table_size(
    hub, log, tmp_path, make_job
):
    def run_and_count_rows(*transmissions):
        if make_job is ordering.adjust_job:
            log.send(*transmissions)
        else:
            hub.send(
                *(
                    arrival(arrival_id, message)
                    for arrival_id, message in enumerate(transmissions)
                )
            )
        job.run()
        return sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("job/**/*.parquet")
        )

    inbox = log.inbox if make_job is ordering.adjust_job else hub.inbox
    job = make_job(inbox, str(tmp_path / "job/sink"), str(tmp_path / "job/progress"))
    initial_count = run_and_count_rows(
        *(make_transmission(f"device{n}-0", n) for n in range(500))
    )
    assert (
        initial_count >= 500
        and 1
        <= run_and_count_rows(make_transmission("device0-1", 60_000)) - initial_count
        <= 3
    )


def test_hosted_ordering_retains_state_only_for_open_windows(
    spark, hub, sink, progress
):
    job = ordering.hosted_rollup_job(hub.inbox, sink, progress)
    for arrival_id, (transmission, transit_ms) in enumerate(
        [(FIRST, 0), (FIRST, 2_000), (SECOND, 60_000)]
    ):
        hub.send(arrival(arrival_id, transmission, transit_ms))
        job.run()
    assert rows(job.read(), "sm1", "nbevents") == [(5, 1), (10, 1)]
    state_df = ordering.OpenWindowMessages(spark, f"{progress}/open").before(
        Batch("next", 3)
    )
    assert rows(state_df, "id") == [("a-1",)]


def test_ingest_state_excludes_message_bodies(spark, hub, sink, progress):
    # Synthetic data: long non-JSON bodies, with two distinct bodies sharing one arrival ID.
    bodies = [
        (1, "x" * 10_000),
        (1, "x" * 10_000),
        (1, "y" * 10_000),
        (2, "x" * 10_000),
    ]
    hub.send(
        *(arrival(arrival_id, FIRST) | {"body": body} for arrival_id, body in bodies)
    )
    messages.ingest_job(hub.inbox, sink, progress).run()
    invalid_df = messages.LandingZone(spark, sink).invalid.read()
    assert rows(invalid_df, "arrival_id", "body") == sorted(set(bodies))
    state_records = spark.read.format("statestore").load(progress).toJSON().collect()
    assert len(state_records) == 3 and max(map(len, state_records)) < 200
