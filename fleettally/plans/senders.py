"""Query plans for the send log and the expected sums derived from it."""

from pyspark.sql import DataFrame, SparkSession

from fleettally.jobs.senders import inject
from fleettally.operators import expected
from fleettally.operators.documents import SUM_FIELDS, document_kind
from fleettally.operators.lateness import build_delivery_profiles
from fleettally.plans import shared_sql as sql
from fleettally.sources.collection import Collection
from fleettally.sources.dataset import read_table, get_table_location
from fleettally.sources.scratch import create_scratch_folder


def exclude_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out send log rows that are tagged as resends."""
    return expected.filter_originals(read_table(spark, data_dir, "send_log"))


EXCLUDE_RESENDS_SQL = "SELECT * FROM send_log WHERE pattern IS DISTINCT FROM 're'"


def expected_by_devicetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected sums per device-time window."""
    return expected.compute_expected_sums(
        read_table(spark, data_dir, "send_log"), "devicetime"
    )


EXPECTED_BY_DEVICETIME_SQL = f"""
SELECT {sql.window_end("dt")} AS wt, di, c, sum(m1)::BIGINT AS sm1, sum(m2) AS sm2
FROM ({EXCLUDE_RESENDS_SQL}) GROUP BY 1, 2, 3"""


def expected_by_sendtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected sums per send-time window, counting late readings when they were sent."""
    return expected.compute_expected_sums(
        read_table(spark, data_dir, "send_log"), "sendtime"
    )


EXPECTED_BY_SENDTIME_SQL = f"""
SELECT {sql.window_end("st")} AS wt, di, c, sum(m1)::BIGINT AS sm1, sum(m2) AS sm2
FROM ({EXCLUDE_RESENDS_SQL}) GROUP BY 1, 2, 3"""


def shape_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build expected-sum documents, with separate field names for device time and send time."""
    return expected.build_expected_documents(read_table(spark, data_dir, "send_log"))


SHAPE_DOCUMENTS_SQL = f"""
SELECT {sql.sender_label("wt")} AS wt, di, c,
       sm1 AS sm1_inject_devicetime, sm2 AS sm2_inject_devicetime
FROM ({EXPECTED_BY_DEVICETIME_SQL})
UNION ALL BY NAME
SELECT {sql.sender_label("wt")} AS wt, di, c, sm1 AS sm1_inject_sendtime, sm2 AS sm2_inject_sendtime
FROM ({EXPECTED_BY_SENDTIME_SQL})"""


def inject_send_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inject job against an empty collection and return the documents it writes."""
    work_dir = create_scratch_folder(spark, "inject")
    inject(
        spark,
        get_table_location(data_dir, "send_log"),
        work_dir / "messages",
        work_dir / "collection",
    )
    sum_cols = [field for clock in expected.CLOCKS for field in SUM_FIELDS[clock]]
    documents_df = Collection(spark, work_dir / "collection").read()
    return documents_df.select(
        document_kind().alias("clock"), "wt", "di", "c", *sum_cols
    )


INJECT_SEND_LOG_SQL = f"""
SELECT CASE WHEN sm1_inject_devicetime IS NULL THEN 'sendtime' ELSE 'devicetime' END AS clock, *
FROM ({SHAPE_DOCUMENTS_SQL})"""


def send_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transmission's lag from device time to send time, in seconds and windows."""
    return expected.compute_send_lags(read_table(spark, data_dir, "send_log"))


SEND_LAG_SQL = f"""
SELECT id, di, st, pattern, (st - dt) / 1000 AS lag_seconds,
       {sql.sender_label(sql.window_end("dt"))} AS device_window,
       {sql.sender_label(sql.window_end("st"))} AS send_window,
       st // 5000 - dt // 5000 AS windows_shifted
FROM send_log"""


def device_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each device's message volume, resends, lateness and out-of-order events."""
    return build_delivery_profiles(read_table(spark, data_dir, "send_log"))


DEVICE_DELIVERY_PROFILE_SQL = """
WITH tagged AS (
    SELECT *, CASE WHEN pattern IS DISTINCT FROM 're' THEN dt END AS original_dt FROM send_log),
marked AS (
    SELECT *, max(original_dt) OVER (
        PARTITION BY di ORDER BY st RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - original_dt AS disorder
    FROM tagged)
SELECT di, count(*) AS transmissions, count(*) FILTER (pattern = 're') AS resends,
       count(*) FILTER (pattern = 'late') AS late,
       avg(st - original_dt) AS mean_lag_ms, max(st - original_dt) AS max_lag_ms,
       count(*) FILTER (disorder > 0) AS out_of_order,
       greatest(max(disorder), 0) AS max_disorder_ms
FROM marked GROUP BY di"""
