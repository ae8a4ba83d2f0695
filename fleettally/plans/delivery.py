"""Query plans for auditing message delivery from the senders to the hub."""

from pyspark.sql import DataFrame, SparkSession

from fleettally.operators import delivery, sketches
from fleettally.plans import shared_sql as sql
from fleettally.sources.dataset import read_table


def _read_log_and_arrivals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "send_log"), read_table(
        spark, data_dir, "hub_messages"
    )


def reconcile_log_to_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the send log against all messages received by the hub, per window."""
    return delivery.reconcile_windows(*_read_log_and_arrivals(spark, data_dir))


RECONCILE_LOG_TO_HUB_SQL = f"""
WITH {sql.MESSAGES},
logged AS (
    SELECT {sql.window_end("dt")} AS wt, di, c, {sql.SUMS}
    FROM send_log WHERE pattern IS DISTINCT FROM 're' GROUP BY 1, 2, 3)
SELECT wt, di, c, coalesce(e.nbevents, 0) AS expected_events,
       coalesce(r.nbevents, 0) AS received_events, e.sm1 AS expected_m1, r.sm1 AS received_m1,
       e.sm1 - r.sm1 AS delta_m1, e.sm1 - r.sm1 IS DISTINCT FROM 0 AS is_exception
FROM logged e FULL JOIN ({sql.rollup_sql("valid")}) r USING (wt, di, c)"""


def exception_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each window's delta to lost, untimely, unlogged or repeatedly logged messages."""
    return delivery.attribute_differences(*_read_log_and_arrivals(spark, data_dir))


EXCEPTION_CAUSES_SQL = f"""
WITH {sql.MESSAGES},
logged AS (
    SELECT struct_pack({sql.PAYLOAD}) AS m, count(*) FILTER (pattern IS DISTINCT FROM 're') AS n
    FROM send_log GROUP BY 1),
received AS (
    SELECT struct_pack({sql.PAYLOAD}) AS m, bool_or(abs(lag_ms) <= 600000) AS in_time
    FROM valid GROUP BY 1),
counts AS (
    SELECT m.di, m.dt, m.c, m.m1, coalesce(n, 0) AS e, coalesce(in_time::INT, 0) AS a, in_time
    FROM logged FULL JOIN received USING (m))
SELECT {sql.window_end("dt")} AS wt, di, c,
       CASE WHEN e = 0 THEN 'unlogged' WHEN a = 1 THEN 'logged_repeatedly'
            WHEN in_time IS NOT NULL THEN 'untimely' ELSE 'not_received' END AS cause,
       count(*) AS messages, sum((e - a) * coalesce(m1, 0))::BIGINT AS m1_effect
FROM counts WHERE e <> a GROUP BY 1, 2, 3, 4"""


def message_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sent count, received count and delivery status for each message ID."""
    return delivery.audit_messages(*_read_log_and_arrivals(spark, data_dir))


MESSAGE_DELIVERY_AUDIT_SQL = f"""
WITH {sql.MESSAGES},
logged AS (SELECT di, id, count(*) AS n, min(st) AS first_sent_ms FROM send_log GROUP BY 1, 2),
arrived AS (
    SELECT di, id, count(*) AS n, min(enqueued_at) AS first_enqueued_at FROM valid GROUP BY 1, 2),
strange AS (
    SELECT DISTINCT di, id, true AS is_strange
    FROM (SELECT {sql.PAYLOAD} FROM valid EXCEPT SELECT {sql.PAYLOAD} FROM send_log))
SELECT di, id, coalesce(l.n, 0) AS sent, coalesce(a.n, 0) AS received, first_sent_ms,
       first_enqueued_at,
       CASE WHEN a.n IS NULL THEN 'lost' WHEN l.n IS NULL THEN 'unlogged'
            WHEN is_strange THEN 'altered' ELSE 'delivered' END AS status
FROM logged l FULL JOIN arrived a USING (di, id) LEFT JOIN strange USING (di, id)"""


def transit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arrival's latency from the latest matching transmission at or before it."""
    return delivery.compute_transit_times(*_read_log_and_arrivals(spark, data_dir))


TRANSIT_LATENCY_SQL = f"""
WITH {sql.MESSAGES},
matched AS (
    SELECT arrival_id, di, id, epoch_ms(enqueued_at) AS arrived_ms, count(st) AS candidates,
           max(st) FILTER (st <= epoch_ms(enqueued_at)) AS matched_st
    FROM valid LEFT JOIN send_log USING (di, id, dt) GROUP BY 1, 2, 3, 4)
SELECT arrival_id, di, id, matched_st, arrived_ms - matched_st AS transit_ms,
       CASE WHEN matched_st IS NOT NULL THEN 'matched' WHEN candidates > 0 THEN 'clock_ahead'
            ELSE 'unlogged' END AS status
FROM matched"""


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each device's sequence numbers to detect message loss without the send log."""
    return delivery.find_sequence_gaps(read_table(spark, data_dir, "hub_messages"))


SEQUENCE_GAPS_SQL = f"""
WITH {sql.MESSAGES},
numbers AS (
    SELECT DISTINCT di, try_cast(digits AS BIGINT) AS n
    FROM (SELECT di, id[length(di) + 2:] AS digits FROM valid WHERE starts_with(id, di || '-'))
    WHERE regexp_full_match(digits, '[0-9]{{1,18}}'))
SELECT di, previous + 1 AS first_missing, n - 1 AS last_missing, n - previous - 1 AS missing
FROM (SELECT *, lag(n, 1, -1) OVER (PARTITION BY di ORDER BY n) AS previous FROM numbers)
WHERE n > previous + 1"""


def approx_lost_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged message IDs that are absent from a Bloom filter of the received IDs."""
    return sketches.find_lost_messages(*_read_log_and_arrivals(spark, data_dir))
