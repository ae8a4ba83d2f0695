"""Batch equivalents of the streaming jobs: decode and aggregate archives, in full or by day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis, when

from fleettally.functions.times import FIVE_SECONDS, TumblingWindows, utc_date
from fleettally.operators.lateness import (
    LatePolicy,
    get_dropped_transmissions,
    roll_up_with_policy,
)
from fleettally.operators.messages import (
    decode,
    is_valid,
    deduplicate_arrivals,
    get_valid_messages,
)
from fleettally.operators.rollup import roll_up
from fleettally.schemas import (
    ARRIVAL,
    BOOLEAN,
    LONG,
    MESSAGE,
    PAYLOAD,
    SEND_LOG,
    STRING,
    TIMESTAMP,
    WINDOW_SUMS,
    record,
)
from fleettally.session import temporary_settings
from fleettally.sources.dataset import load_for_parsing
from fleettally.sources.folder import Folder
from fleettally.sources.parquet import Batch, BatchFolder, load, save
from fleettally.sources.scratch import cached, create_scratch_folder
from fleettally.sources.totals import RunningRollup

DEFAULT_LATE_POLICY = LatePolicy("drop")
DECODED_MESSAGE = record(
    record(arrival_id=LONG), MESSAGE, event_time=TIMESTAMP, repaired=BOOLEAN
)
REJECTED_ARRIVAL = record(
    arrival_id=LONG, enqueued_at=TIMESTAMP, sender=STRING, body=STRING, reason=STRING
)

_QUARANTINE_COLUMNS = ("arrival_id", "body", "reason")
# A task falls back to sorting only if it writes more day partitions than this.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# Each row group is read by one task, so keep them small enough to decode a day on all cores.
_DAY_WRITE_OPTIONS = {"parquet.block.size": 2 << 20, "compression": "zstd"}


def _columns_if_rejected(*names: str) -> list[Column]:
    """Return the named columns of a decoded arrival, set to null for valid rows."""
    return [when(~is_valid(), col(name)).alias(name) for name in names]


def message_table(spark: SparkSession, location: str) -> BatchFolder:
    """Return the decoded message table, to which repaired messages can be appended later."""
    return BatchFolder(spark, location, DECODED_MESSAGE)


def decode_archive(
    spark: SparkSession, arrivals: str, output: str, quarantine: str
) -> tuple[DataFrame, DataFrame]:
    """Decode and deduplicate arrivals, quarantining invalid ones with their body and reason."""
    decoded_df = decode(load_for_parsing(spark, arrivals, ARRIVAL))
    table = message_table(spark, output)
    quarantine_cols = _columns_if_rejected(*REJECTED_ARRIVAL.names[1:])
    with cached(
        deduplicate_arrivals(decoded_df, *PAYLOAD, *quarantine_cols)
    ) as deduped_df:
        derived_cols = {"event_time": timestamp_millis("dt"), "repaired": lit(False)}
        table.clear()
        table.append(deduped_df.filter(is_valid()).withColumns(derived_cols))
        rejected_df = deduped_df.filter(~is_valid()).select(REJECTED_ARRIVAL.names)
        return table.read(), save(rejected_df, quarantine)


def backfill(
    spark: SparkSession,
    arrivals: str,
    output: str,
    quarantine: str,
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Aggregate all archived messages by window, including late data, and overwrite the output.

    Rejected arrivals pass through the aggregation as separate groups, so the archive is read and
    decoded once for both outputs and only the aggregated rows are cached.
    """
    decoded_df = decode(load_for_parsing(spark, arrivals, ARRIVAL))
    projected_df = decoded_df.select(
        *PAYLOAD, *_columns_if_rejected(*_QUARANTINE_COLUMNS)
    )
    with cached(
        roll_up(projected_df, windows, also_by=_QUARANTINE_COLUMNS)
    ) as rollup_df:
        save(rollup_df.filter(~is_valid()).select(*_QUARANTINE_COLUMNS), quarantine)
        sums_df = rollup_df.filter(is_valid()).select(
            *WINDOW_SUMS.names, utc_date("wt").alias("wt_date")
        )
        return save(sums_df, output, ["wt_date"]).drop("wt_date")


def apply_late_policy(
    spark: SparkSession,
    send_log: str,
    output: str,
    dropped: str,
    policy: LatePolicy = DEFAULT_LATE_POLICY,
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Apply a late-data policy and write the resulting window sums and dropped transmissions."""
    log_df = load(spark, send_log, SEND_LOG)
    save(get_dropped_transmissions(log_df, policy), dropped)
    return save(roll_up_with_policy(log_df, policy, windows), output)


def merge_days(
    spark: SparkSession,
    arrivals: str,
    output: str,
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Incrementally merge unprocessed UTC days of arrivals into a running rollup, oldest first.

    Each batch is recorded with its day's row count. A day that has gained rows is merged again, and
    only its new messages are counted.
    """
    rollup = RunningRollup(spark, output)
    archive_df = load(spark, arrivals, ARRIVAL).withColumn(
        "day", utc_date("enqueued_at")
    )
    batches = sorted(
        Batch(str(day), row_count)
        for day, row_count in archive_df.groupBy("day").count().collect()
    )
    pending = {batch.writer: batch for batch in batches if not rollup.includes(batch)}
    with create_scratch_folder(spark, "days") as staging_folder:
        _write_partitioned_by_day(
            archive_df.filter(col("day").cast(STRING).isin(list(pending))),
            staging_folder,
        )
        for day, batch in pending.items():
            messages_df = get_valid_messages(
                load_for_parsing(spark, staging_folder / f"day={day}", ARRIVAL)
            )
            rollup.merge(messages_df.withColumn("wt", windows.end("dt")), batch)
    rollup.settle()
    totals_df = rollup.totals.read()
    return totals_df.withColumn("last_changed", utc_date("settled_at")).drop(
        "settled_at"
    )


def _write_partitioned_by_day(arrivals: DataFrame, folder: Folder) -> None:
    """Write arrivals partitioned by ``day``, without a shuffle."""
    with temporary_settings(folder.spark, _CONCURRENT_WRITERS_CONF):
        arrivals.write.options(**_DAY_WRITE_OPTIONS).parquet(
            folder.location, "append", "day"
        )
