"""Hub traffic metrics, computed exactly or estimated from sketches."""

from pyspark.sql import DataFrame, SparkSession

from fleettally.jobs.report import write_traffic_sketches
from fleettally.operators import sketches, traffic
from fleettally.plans import shared_sql as sql
from fleettally.sources.dataset import read_table, get_table_location
from fleettally.sources.scratch import create_scratch_folder


def hub_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput, skew and the top sender per hub partition and minute."""
    return traffic.compute_partition_load(read_table(spark, data_dir, "hub_messages"))


HUB_PARTITION_LOAD_SQL = """
WITH deliveries AS (
    SELECT DISTINCT arrival_id, hub_partition, sender, epoch_ms(enqueued_at) // 1000 AS sec,
           date_trunc('minute', epoch_ms(epoch_ms(enqueued_at))) AS minute_start,
           coalesce(strlen(body), 0) AS bytes
    FROM hub_messages),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY hub_partition, sec) AS of_second,
           count(*) OVER (PARTITION BY hub_partition, minute_start, sender) AS of_sender,
           count(*) OVER (PARTITION BY minute_start) AS of_minute
    FROM deliveries)
SELECT hub_partition, minute_start, count(*) AS arrivals, sum(bytes)::BIGINT AS body_bytes,
       max(of_second) AS peak_per_second, count(DISTINCT sender) AS senders,
       first(sender ORDER BY of_sender DESC, sender) AS top_sender,
       max(of_sender) / count(*) AS top_sender_share, count(*) / max(of_minute) AS hub_share
FROM counted GROUP BY 1, 2"""


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that devices send each day to detect schema drift."""
    return traffic.profile_fields(read_table(spark, data_dir, "hub_messages"))


MESSAGE_FIELD_PROFILE_SQL = f"""
WITH {sql.MESSAGES},
listed AS (
    SELECT arrival_id, enqueued_at::DATE AS arrival_date, sender,
           unnest(json_keys(j)) AS field_name, unnest(json_type(j, '$.*')) AS found
    FROM bodies WHERE j IS NOT NULL),
entries AS (
    SELECT DISTINCT ON (arrival_id, field_name) arrival_date, sender, field_name,
           CASE WHEN found = 'VARCHAR' THEN 'string'
                WHEN found IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(found)
                ELSE 'number' END AS json_type
    FROM listed)
SELECT arrival_date, field_name, json_type, count(*) AS arrivals,
       count(DISTINCT sender) AS senders, field_name IN ('id', 'di', 'dt', 'c', 'm1', 'm2') AS known
FROM entries GROUP BY 1, 2, 3"""


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit hub traffic against the registry for unknown, silent, disabled and spoofing devices."""
    return traffic.audit_registry(
        read_table(spark, data_dir, "hub_messages"),
        read_table(spark, data_dir, "device_registry"),
    )


REGISTRY_AUDIT_SQL = f"""
WITH {sql.MESSAGES},
deliveries AS (
    SELECT DISTINCT arrival_id, sender, enqueued_at, reason IS NULL AND di <> sender AS posing
    FROM decoded)
SELECT coalesce(sender, r.di) AS di,
       CASE WHEN count(r.di) = 0 THEN 'unregistered' WHEN count(sender) = 0 THEN 'silent'
            ELSE 'active' END AS status,
       count(sender) AS arrivals, max(enqueued_at) AS last_seen,
       count(*) FILTER (enqueued_at < {sql.utc("registered_at")}) AS before_registration,
       count(*) FILTER (enqueued_at >= {sql.utc("disabled_at")}) AS after_disabling,
       count(*) FILTER (posing) AS foreign_identity
FROM deliveries FULL JOIN device_registry r ON sender = r.di GROUP BY 1"""


def approx_distinct_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct device and message ID counts per hour, per day and overall."""
    output_path = create_scratch_folder(spark, "sketches") / "hourly"
    return write_traffic_sketches(
        spark, get_table_location(data_dir, "hub_messages"), output_path
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag from device time to arrival, per day and category."""
    return sketches.estimate_lag_quantiles(read_table(spark, data_dir, "hub_messages"))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders that account for at least 1% of a day's rows, with estimated counts."""
    return sketches.find_heavy_senders(read_table(spark, data_dir, "hub_messages"))
