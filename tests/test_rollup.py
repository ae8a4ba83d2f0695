"""Test windowing, aggregation and reconciliation on nine transmissions with known results."""

import pytest

from fleettally.functions.labels import (
    parse_label,
    sender_label,
    stream_label,
    to_sender_format,
)
from fleettally.functions.times import TumblingWindows, utc_date
from fleettally.operators.documents import to_documents
from fleettally.operators.expected import (
    build_expected_documents,
    compute_expected_sums,
)
from fleettally.operators.lateness import LatePolicy, roll_up_with_policy
from fleettally.operators.rollup import roll_up
from fleettally.operators.timeliness import Tolerance
from fleettally.schemas import DOCUMENT, SEND_LOG
from tests.datasets import (
    MIDNIGHT_MS,
    to_naive_utc,
    create_dataframe,
    make_transmission,
)
from tests.support import rows

LOG = [
    make_transmission("a-0", 1_000, m1=10, m2=1.5),
    make_transmission("b-0", 2_000, m1=10, m2=1.5),
    make_transmission("b-1", 2_000, m1=10, m2=1.5),
    make_transmission("a-1", 4_999, m1=20, m2=2.25),
    make_transmission("a-2", 5_000, m1=30, m2=4.0),
    make_transmission("a-0", 1_000, 6_000, m1=10, m2=1.5, pattern="re"),
    make_transmission("a-3", 7_000, c="cat-2", m1=0, m2=0.5),
    make_transmission("a-4", -142_000, 8_000, c="cat-3", m1=40, m2=8.0, pattern="late"),
    make_transmission("a-4", -142_000, 11_000, c="cat-3", m1=40, m2=8.0, pattern="re"),
]
EXPECTED_SUMS = [
    (to_naive_utc(MIDNIGHT_MS - 140_000), "a", "cat-3", 40, 8.0, 1),
    (to_naive_utc(MIDNIGHT_MS + 5_000), "a", "cat-1", 30, 3.75, 2),
    (to_naive_utc(MIDNIGHT_MS + 5_000), "b", "cat-1", 20, 3.0, 2),
    (to_naive_utc(MIDNIGHT_MS + 10_000), "a", "cat-1", 30, 4.0, 1),
    (to_naive_utc(MIDNIGHT_MS + 10_000), "a", "cat-2", 0, 0.5, 1),
]


@pytest.fixture
def log(spark):
    return create_dataframe(spark, SEND_LOG, LOG)


def test_rollup_deduplicates_and_windows_by_device_time(log):
    assert rows(roll_up(log)) == EXPECTED_SUMS
    assert rows(roll_up(log.union(log).repartition(5))) == EXPECTED_SUMS


def test_reused_id_with_different_payload_is_not_a_duplicate(spark):
    log = create_dataframe(
        spark,
        SEND_LOG,
        [make_transmission("a-0", 0, m1=m1, m2=None) for m1 in (1, 2, 2)],
    )
    assert rows(roll_up(log), "sm1", "sm2", "nbevents") == [(3, None, 2)]


def test_expected_sums_by_device_time_and_send_time(log):
    assert rows(compute_expected_sums(log, "devicetime")) == [
        row[:-1] for row in EXPECTED_SUMS
    ]
    late_df = compute_expected_sums(log, "sendtime").filter("c = 'cat-3'")
    assert rows(late_df) == [
        (to_naive_utc(MIDNIGHT_MS + 10_000), "a", "cat-3", 40, 8.0)
    ]


def test_clamp_policy_counts_resend_in_separate_window(log):
    clamped_df = roll_up_with_policy(log, LatePolicy("clamp")).filter("moved_in > 0")
    assert rows(clamped_df, "wt", "sm1") == [
        (to_naive_utc(MIDNIGHT_MS - 50_000), 40),
        (to_naive_utc(MIDNIGHT_MS - 45_000), 40),
    ]


def test_windows_of_any_length_are_aligned_to_the_epoch(spark):
    readings = [
        make_transmission(f"a-{dt}", dt - MIDNIGHT_MS) for dt in (0, 62_999, 63_000)
    ]
    log = create_dataframe(spark, SEND_LOG, readings)
    assert rows(roll_up(log, TumblingWindows(7_000)), "wt") == [
        (to_naive_utc(7_000),),
        (to_naive_utc(63_000),),
        (to_naive_utc(70_000),),
    ]
    assert rows(roll_up(log, TumblingWindows(7_000, "right")), "wt") == [
        (to_naive_utc(0),),
        (to_naive_utc(63_000),),
    ]


def test_labels_use_utc_during_session_timezone_dst_gap(spark):
    timestamp_df = create_dataframe(
        spark, DOCUMENT, [{"stored_at": to_naive_utc(MIDNIGHT_MS + 9_005_000)}]
    )
    labels = timestamp_df.select(
        sender_label("stored_at").alias("sender"),
        stream_label("stored_at").alias("stream"),
        to_sender_format(stream_label("stored_at")).alias("respelled"),
        utc_date("stored_at").cast("string").alias("date"),
    )
    assert rows(labels) == [
        (
            "2025-03-09 02:30:05",
            "2025-03-09T02:30:05Z",
            "2025-03-09 02:30:05",
            "2025-03-09",
        )
    ]


def test_parse_label_accepts_only_valid_window_ends(spark):
    valid = [
        "2025-03-09 02:30:05",
        "2025-03-09T02:30:05",
        "2025-03-09 02:30:05.0000000000Z",
    ]
    invalid = [
        "2025-03-09 02:30:06",
        "2025-03-09 02:30:60",
        "2025-02-29 00:00:00",
        "2025-3-9 02:30:05",
    ]
    invalid += [
        "2025-03-09 02:30:05.",
        "2025-03-09t02:30:05z",
        "2025-03-09 02:30:05+00:00",
    ]
    invalid += ["NaT", None]
    labels = create_dataframe(
        spark, DOCUMENT, [{"wt": label} for label in valid + invalid]
    )
    parsed = dict(rows(labels.select("wt", parse_label("wt").alias("end"))))
    assert parsed == dict.fromkeys(
        valid, to_naive_utc(MIDNIGHT_MS + 9_005_000)
    ) | dict.fromkeys(invalid)


@pytest.mark.parametrize(
    "make",
    [
        lambda: TumblingWindows(0),
        lambda: TumblingWindows(closed="both"),
        lambda: LatePolicy("ignore"),
        lambda: LatePolicy("drop", -1),
        lambda: Tolerance(late_ms=-1),
    ],
)
def test_invalid_settings_are_rejected(make):
    with pytest.raises(ValueError):
        make()
