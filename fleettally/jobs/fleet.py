"""Run multiple senders and the streaming rollup concurrently on a shared inbox and collection."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from fleettally.functions.times import FIVE_SECONDS, HOUR_MS, TumblingWindows
from fleettally.jobs.senders import store_expected
from fleettally.operators.accounts import summarize_devices
from fleettally.operators.timeliness import DEFAULT_TOLERANCE, Tolerance
from fleettally.schemas import PUBLISHED_MESSAGE, SEND_LOG
from fleettally.sources.collection import Collection
from fleettally.sources.parquet import BatchFolder, load
from fleettally.streaming.inbox import FOREVER_MS, create_message_inbox, transmissions
from fleettally.streaming.rollup import rollup_job


def run_fleet(
    spark: SparkSession,
    send_log: str,
    messages: str,
    collection: str,
    quarantine: str,
    progress: str,
    senders: int = 4,
    period_ms: int = HOUR_MS,
    windows: TumblingWindows = FIVE_SECONDS,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Shard a log by device across concurrent senders, stream the rollup, and summarize by device.

    Each sender publishes a watermark after every ``period_ms`` of send time. A window closes only
    once all senders have passed it, so their relative speed does not affect the result.
    """
    log_df = load(spark, send_log, SEND_LOG)
    output_collection = Collection(spark, collection)
    inbox = create_message_inbox(spark, messages, disorder_ms=None)

    def run_sender(sender_id: int) -> None:
        shard_df = log_df.filter(pmod(xxhash64("di"), lit(senders)) == sender_id)
        for watermark_ms in inbox.deliveries(transmissions(shard_df), period_ms):
            inbox.promise(sender_id, senders, watermark_ms)
        inbox.promise(sender_id, senders, FOREVER_MS)
        store_expected(shard_df, output_collection, windows)

    job = rollup_job(inbox, output_collection, quarantine, progress, windows, tolerance)
    query = job.start(processingTime="1 second")
    try:
        with ThreadPoolExecutor(senders) as pool:
            list(pool.map(run_sender, range(senders)))
        query.processAllAvailable()
    finally:
        query.stop()
    rejected_df = BatchFolder(spark, quarantine, PUBLISHED_MESSAGE).read()
    return summarize_devices(
        inbox.read(), rejected_df, output_collection.read(), windows
    )
