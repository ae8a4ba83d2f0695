"""Query plans for the standard reconciliation report, as individual steps and end-to-end jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleettally.functions.labels import to_sender_format
from fleettally.jobs import scenario
from fleettally.jobs.report import write_report
from fleettally.jobs.upkeep import load_documents
from fleettally.operators import compare
from fleettally.plans import shared_sql as sql
from fleettally.plans.rollups import LATE_POLICY_DROP_SQL
from fleettally.plans.senders import SHAPE_DOCUMENTS_SQL
from fleettally.sources.dataset import read_table, get_table_location
from fleettally.sources.scratch import create_scratch_folder

_RESPELLED = r"regexp_replace(replace(replace(wt, 'T', ' '), 'Z', ''), '\.0+$', '')"
_SAME_WINDOW = " AND ".join(
    f"a.{key} IS NOT DISTINCT FROM b.{key}" for key in compare.REPORT_KEY
)


def normalize_window_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each downstream document's window label, raw and normalized to the sender format."""
    downstream_df = read_table(spark, data_dir, "window_docs").filter(
        col("sm1").isNotNull()
    )
    return downstream_df.select(
        "doc_id", "wt", to_sender_format("wt").alias("window_time")
    )


NORMALIZE_WINDOW_LABEL_SQL = f"""
SELECT doc_id, wt, {_RESPELLED} AS window_time FROM window_docs WHERE sm1 IS NOT NULL"""


def view_devicetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the senders' device-time documents using the report's column names."""
    return compare.view(read_table(spark, data_dir, "window_docs"), "devicetime")


VIEW_DEVICETIME_SQL = """
SELECT wt AS window_time, di AS device_id, c AS category,
       sm1_inject_devicetime AS m1_sum_inject_devicetime,
       sm2_inject_devicetime AS m2_sum_inject_devicetime
FROM window_docs WHERE sm1_inject_devicetime IS NOT NULL"""


def view_sendtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the senders' send-time documents using the report's column names."""
    return compare.view(read_table(spark, data_dir, "window_docs"), "sendtime")


VIEW_SENDTIME_SQL = VIEW_DEVICETIME_SQL.replace("devicetime", "sendtime")


def view_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select downstream documents using the report's column names and sender-format labels."""
    return compare.view(read_table(spark, data_dir, "window_docs"), "downstream")


VIEW_DOWNSTREAM_SQL = f"""
SELECT {_RESPELLED} AS window_time, di AS device_id, c AS category,
       sm1 AS m1_sum_downstream, sm2 AS m2_sum_downstream, nbevents AS nbevents_downstream
FROM window_docs WHERE sm1 IS NOT NULL"""


def join_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join device-time documents to send-time documents on the report key."""
    return compare.line_up(
        read_table(spark, data_dir, "window_docs"), ["devicetime", "sendtime"]
    )


JOIN_CLOCKS_SQL = f"""
SELECT a.*, b.* EXCLUDE (window_time, device_id, category)
FROM ({VIEW_DEVICETIME_SQL}) a LEFT JOIN ({VIEW_SENDTIME_SQL}) b ON {_SAME_WINDOW}"""


def join_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join device-time documents to send-time and downstream documents on the report key."""
    return compare.line_up(read_table(spark, data_dir, "window_docs"))


JOIN_DOWNSTREAM_SQL = f"""
SELECT a.*, b.* EXCLUDE (window_time, device_id, category)
FROM ({JOIN_CLOCKS_SQL}) a LEFT JOIN ({VIEW_DOWNSTREAM_SQL}) b ON {_SAME_WINDOW}"""


def measure_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each measure's delta (expected sum minus downstream sum) to the joined documents."""
    return compare.with_deltas(join_downstream(spark, data_dir))


MEASURE_DELTAS_SQL = f"""
SELECT *, m1_sum_inject_devicetime - m1_sum_downstream AS {compare.M1_DELTA},
       m2_sum_inject_devicetime - m2_sum_downstream AS {compare.M2_DELTA}
FROM ({JOIN_DOWNSTREAM_SQL})"""


def report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the twelve report columns in order, without sorting the rows."""
    return compare.report(read_table(spark, data_dir, "window_docs"))


REPORT_COLUMNS_SQL = (
    f"SELECT {', '.join(compare.REPORT_COLUMNS)} FROM ({MEASURE_DELTAS_SQL})"
)


def sorted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report sorted by device, category and window, without writing it."""
    return compare.report(read_table(spark, data_dir, "window_docs"), ordered=True)


SORTED_REPORT_SQL = f"{REPORT_COLUMNS_SQL} ORDER BY device_id, category, window_time"


def compare_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job and return the expected sums, actual sums and deltas it writes."""
    output_path = create_scratch_folder(spark, "compare") / "report"
    return write_report(
        spark, get_table_location(data_dir, "window_docs"), output_path
    ).rows


COMPARE_COLLECTION_SQL = REPORT_COLUMNS_SQL


def exception_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows whose downstream m1 sum is mismatched or missing."""
    return compare.exceptions(report_columns(spark, data_dir))


EXCEPTION_ROWS_SQL = f"""
SELECT {", ".join(compare.EXCEPTION_COLUMNS)} FROM ({MEASURE_DELTAS_SQL})
WHERE {compare.M1_DELTA} IS DISTINCT FROM 0"""


def exception_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's exception count and total row count."""
    return compare.verdict(read_table(spark, data_dir, "window_docs"))


EXCEPTION_SUMMARY_SQL = f"""
SELECT count(*) FILTER ({compare.M1_DELTA} IS DISTINCT FROM 0) AS exceptions, count(*) AS total
FROM ({MEASURE_DELTAS_SQL})"""


def run_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a populated collection, inject and stream the send log, and return the report."""
    work_dir = create_scratch_folder(spark, "scenario")
    load_documents(
        spark, get_table_location(data_dir, "window_docs"), work_dir / "collection"
    )
    log_path = get_table_location(data_dir, "send_log")
    return scenario.run_scenario(
        spark, log_path, work_dir / "collection", work_dir / "report"
    ).rows


RUN_SCENARIO_SQL = f"""
WITH window_docs AS (
    {SHAPE_DOCUMENTS_SQL}
    UNION ALL BY NAME
    SELECT * REPLACE ({sql.stream_label("wt")} AS wt) FROM ({LATE_POLICY_DROP_SQL}))
SELECT * REPLACE (
    CASE WHEN abs({compare.M2_DELTA}) < 1e-6 THEN 0 ELSE {compare.M2_DELTA} END
    AS {compare.M2_DELTA})
FROM ({REPORT_COLUMNS_SQL})"""
