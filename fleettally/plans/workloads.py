"""Send logs for load tests, built from the device registry or from recorded random draws."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleettally.operators import workload
from fleettally.schemas import SEND_LOG
from fleettally.sources.dataset import read_table
from fleettally.sources.parquet import save
from fleettally.sources.scratch import create_scratch_folder


def generate_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic, fault-free send log with 300 messages per registered device."""
    return workload.generate_clean_log(read_table(spark, data_dir, "device_registry"))


def build_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the message ID and category name for each draw."""
    log_df = workload.to_send_log(read_table(spark, data_dir, "reading_draws"))
    return log_df.select("draw_id", "id", "c")


BUILD_IDENTIFIERS_SQL = """
SELECT draw_id, di || '-' || msgid AS id, 'cat-' || catr AS c FROM reading_draws"""


def scale_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each draw's random fractions to its m2 value and the delay applied if it is late."""
    log_df = workload.to_send_log(
        read_table(spark, data_dir, "reading_draws"), late_rate=1.0
    )
    return log_df.select("draw_id", "m2", (col("st") - col("dt")).alias("delay_ms"))


SCALE_VALUES_SQL = """
SELECT draw_id, m2r * 500 AS m2, 120000 + floor(r2 * 1000 * 300)::BIGINT AS delay_ms
FROM reading_draws"""


def epoch_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each draw's send time to epoch milliseconds."""
    return workload.to_send_log(read_table(spark, data_dir, "reading_draws")).select(
        "draw_id", "st"
    )


EPOCH_MILLIS_SQL = "SELECT draw_id, epoch_ms(sent_at) AS st FROM reading_draws"


def inject_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a send log from the draws, backdating about 1% of the readings."""
    return workload.build_log_with_late_readings(
        read_table(spark, data_dir, "reading_draws")
    )


INJECT_LATE_SQL = f"""
SELECT draw_id, id, di, CASE WHEN r1 < 0.01::DOUBLE THEN st - delay_ms ELSE st END AS dt, st, c,
       measure1 AS m1, m2, CASE WHEN r1 < 0.01::DOUBLE THEN 'late' ELSE '' END AS pattern
FROM reading_draws JOIN ({BUILD_IDENTIFIERS_SQL}) USING (draw_id)
JOIN ({SCALE_VALUES_SQL}) USING (draw_id) JOIN ({EPOCH_MILLIS_SQL}) USING (draw_id)"""


def inject_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add about 5% resends to the ``inject_late`` log, then write it and read it back."""
    log_df = workload.build_log_with_resends(
        read_table(spark, data_dir, "reading_draws")
    )
    return save(log_df, create_scratch_folder(spark, "resends") / "send_log")


INJECT_RESENDS_SQL = f"""
WITH readings AS ({INJECT_LATE_SQL}),
numbered AS (
    SELECT readings.*, r1, r2,
           row_number() OVER (PARTITION BY d.di ORDER BY msgid, draw_id) - 1 AS i
    FROM readings JOIN reading_draws d USING (draw_id))
FROM readings
UNION ALL
SELECT cause.draw_id, o.id, o.di, o.dt, cause.st, o.c, o.m1, o.m2, 're'
FROM numbered cause JOIN numbered o ON o.di = cause.di AND o.i = floor(cause.i * cause.r1)
WHERE cause.r2 < 0.05::DOUBLE"""


def union_transmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the real send log with the load-test readings and resends, keeping duplicates."""
    load_test_df = workload.build_log_with_resends(
        read_table(spark, data_dir, "reading_draws")
    )
    return read_table(spark, data_dir, "send_log").unionByName(
        load_test_df.select(SEND_LOG.names)
    )


UNION_TRANSMISSIONS_SQL = f"""
FROM send_log UNION ALL BY NAME SELECT * EXCLUDE (draw_id) FROM ({INJECT_RESENDS_SQL})"""
