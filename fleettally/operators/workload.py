"""Generate send logs for load tests: seeded fleet readings, plus late and resent messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_millis,
    unix_millis,
    when,
    xxhash64,
)

from fleettally.functions.draws import category, message_id, scale_to_index, uniform
from fleettally.functions.times import SECOND_MS
from fleettally.functions.values import zero_if_null
from fleettally.operators.expected import LATE, RESEND
from fleettally.partitioning.hot_keys import HotKeys
from fleettally.partitioning.running import with_position
from fleettally.schemas import PAYLOAD, SEND_LOG
from fleettally.session import get_parallelism
from fleettally.sources.scratch import materialize

# Default workload parameters per device.
SEED = 34
MESSAGES_PER_DEVICE = 300
CATEGORIES = 4
M1_LIMIT = 100
M2_LIMIT = 500
GAP_LIMIT_MS = 100
LATE_RATE = 0.01
MIN_DELAY_MS = 120_000
EXTRA_DELAY_S = 300
RESEND_RATE = 0.05

_FAULTY_LOG_COLUMNS = ("draw_id", *SEND_LOG.names)


def generate_reading_draws(
    devices: DataFrame, messages: int = MESSAGES_PER_DEVICE, seed: int = SEED
) -> DataFrame:
    """Generate random draws for ``messages`` readings per device, starting at ``registered_at``.

    Draws are deterministic: each is a hash of the seed, device ID and sequence number.
    """
    if messages < 1:
        raise ValueError(f"each device must send at least one message, got {messages}")

    def draw_uniform(purpose: str) -> Column:
        return uniform(seed, purpose, "di", "msgid")

    preceding = (
        Window.partitionBy("di")
        .orderBy("msgid")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    elapsed_ms = zero_if_null(
        F.sum(scale_to_index(draw_uniform("gap"), GAP_LIMIT_MS)).over(preceding)
    )
    # Repartition by device before exploding, so the window does not have to shuffle the readings.
    return (
        devices.repartition(get_parallelism(devices.sparkSession), "di")
        .withColumn("msgid", explode(sequence(lit(0).cast("long"), lit(messages - 1))))
        .select(
            xxhash64("di", "msgid").alias("draw_id"),
            "di",
            "msgid",
            timestamp_millis(unix_millis("registered_at") + elapsed_ms).alias(
                "sent_at"
            ),
            scale_to_index(draw_uniform("m1"), M1_LIMIT).alias("measure1"),
            (scale_to_index(draw_uniform("category"), CATEGORIES) + 1)
            .cast("int")
            .alias("catr"),
            *(draw_uniform(name).alias(name) for name in ("m2r", "r1", "r2")),
        )
    )


def to_send_log(draws: DataFrame, late_rate: float = 0.0) -> DataFrame:
    """Add the send-log columns to draws, backdating those whose ``r1`` is below ``late_rate``.

    ``r2`` determines a late reading's delay, which is at least two and less than seven minutes.
    """
    sent_ms = unix_millis("sent_at")
    is_late = col("r1") < late_rate
    delay_ms = MIN_DELAY_MS + scale_to_index(col("r2") * SECOND_MS, EXTRA_DELAY_S)
    return draws.withColumns(
        {
            "id": message_id("di", "msgid"),
            "dt": when(is_late, sent_ms - delay_ms).otherwise(sent_ms),
            "st": sent_ms,
            "c": category("catr"),
            "m1": col("measure1"),
            "m2": col("m2r") * M2_LIMIT,
            "pattern": when(is_late, LATE).otherwise(""),
        }
    )


def generate_clean_log(
    devices: DataFrame, messages: int = MESSAGES_PER_DEVICE, seed: int = SEED
) -> DataFrame:
    """Generate a fault-free send log with a per-device sequence number ``n``."""
    log = to_send_log(
        generate_reading_draws(devices, messages, seed)
    ).withColumnRenamed("msgid", "n")
    return log.select("di", "n", *(name for name in SEND_LOG.names if name != "di"))


def build_log_with_late_readings(
    draws: DataFrame, late_rate: float = LATE_RATE
) -> DataFrame:
    """Build a send log with one row per draw, injecting late readings at ``late_rate``."""
    return to_send_log(draws, late_rate).select(*_FAULTY_LOG_COLUMNS)


def build_log_with_resends(
    draws: DataFrame, resend_rate: float = RESEND_RATE, late_rate: float = LATE_RATE
) -> DataFrame:
    """Build the same log as ``build_log_with_late_readings``, with resends added.

    Each reading whose ``r2`` is below ``resend_rate`` triggers a resend, and its ``r1`` selects
    which of the device's readings so far is resent. The resend has the payload of the selected
    reading, and the ``draw_id`` and send time of the triggering reading.
    """
    readings = to_send_log(draws, late_rate).select(
        *_FAULTY_LOG_COLUMNS, "msgid", "r1", "r2"
    )
    log = materialize(
        with_position(
            readings, HotKeys.find(draws, ["di"]), ["msgid", "draw_id"], "position"
        )
    )
    triggers = log.filter(col("r2") < resend_rate).select(
        "di", scale_to_index("r1", col("position")).alias("position"), "draw_id", "st"
    )
    resends = HotKeys.find(triggers, ["di", "position"]).join(
        triggers, log.select("position", *PAYLOAD), "inner"
    )
    return log.select(*_FAULTY_LOG_COLUMNS).unionByName(
        resends.withColumn("pattern", lit(RESEND)).select(*_FAULTY_LOG_COLUMNS)
    )
