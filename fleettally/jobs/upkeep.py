"""Collection maintenance jobs: loading, truncation, compaction, expiry and migration."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fleettally.functions.times import DAY_MS, FIVE_SECONDS, TumblingWindows, utc_date
from fleettally.operators import documents as docs
from fleettally.operators import retention
from fleettally.schemas import DOCUMENT, REGISTERED_DEVICE, STRING, record
from fleettally.sources.collection import Collection, get_partition_values
from fleettally.sources.parquet import Batch, BatchFolder, load, save
from fleettally.sources.scratch import cached, materialize


def load_documents(spark: SparkSession, documents: str, collection: str) -> None:
    """Append a Parquet table of documents to a collection."""
    Collection(spark, collection).append(load(spark, documents, DOCUMENT))


def truncate(spark: SparkSession, collection: str) -> None:
    """Empty a collection, leaving it ready for readers and writers."""
    Collection(spark, collection).truncate()


def consolidate(spark: SparkSession, location: str) -> None:
    """Compact a batch folder into a few large files. Run this after many small appends."""
    BatchFolder(spark, location, record()).finish_rewrite()
    existing = spark.read.parquet(location)
    if "batch" not in existing.columns:
        raise ValueError(f"there are no batches at {location}")
    partition_by = existing.columns[existing.columns.index("batch") + 1 :]
    folder = BatchFolder(spark, location, existing.drop("batch").schema, partition_by)
    folder.rewrite(lambda df: df.hint("rebalance"))
    folder.forget_empty_batches()


def compact(
    spark: SparkSession,
    collection: str,
    set_aside: str,
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Keep the latest document per kind and window, and archive the rest to ``set_aside``.

    Labels must match the given windows. Only partitions with superseded or unusable documents are
    rewritten. Returns the current documents with their version counts before compaction.
    """
    store = Collection.for_upkeep(spark, collection)
    archive = BatchFolder(spark, set_aside, record(DOCUMENT, problem=STRING))
    current = materialize(docs.get_current_documents(store.read(), windows=windows))
    partitions_to_dedupe = current.filter("versions > 1").select(
        "kind", utc_date("window_end")
    )
    unusable = docs.with_typed_fields(store.read(), windows).filter(~docs.is_usable())

    def keep_latest(existing: DataFrame) -> DataFrame:
        latest = materialize(retention.get_latest_versions(existing, windows))
        # Identify the batch by its input files so that retries are idempotent.
        input_hash = hashlib.sha256(
            "".join(sorted(existing.inputFiles())).encode()
        ).hexdigest()
        archive.append(
            retention.find_obsolete_documents(existing, latest, windows),
            Batch(input_hash, 0),
        )
        return latest

    store.rewrite(
        get_partition_values(unusable).union(partitions_to_dedupe), keep_latest
    )
    return current


def expire(
    spark: SparkSession,
    collection: str,
    registry: str,
    retention_ms: int = 7 * DAY_MS,
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Delete documents that are past the retention period or belong to disabled devices.

    Only partitions with such documents are rewritten. Returns document and device counts per kind
    and outcome; retained documents are counted after the deletion.
    """
    store = Collection.for_upkeep(spark, collection)
    devices = load(spark, registry, REGISTERED_DEVICE)
    cutoff_ms = retention.compute_expiry_cutoff_ms(store.read(), retention_ms)
    is_kept = col("outcome") == retention.KEPT
    group_cols = [docs.document_kind().alias("kind")]

    def with_outcome(documents: DataFrame) -> DataFrame:
        return retention.with_expiry_outcome(documents, devices, cutoff_ms, windows)

    with cached(with_outcome(store.read()).filter(~is_kept)) as to_delete:
        deleted_counts = materialize(
            docs.count_documents_and_devices(to_delete, *group_cols, "outcome")
        )
        store.rewrite(
            get_partition_values(to_delete), lambda df: with_outcome(df).filter(is_kept)
        )
    return deleted_counts.union(
        docs.count_documents_and_devices(store.read(), *group_cols, lit(retention.KEPT))
    )


def normalize(
    spark: SparkSession,
    collection: str,
    output: str,
    quarantine: str,
    windows: TumblingWindows = FIVE_SECONDS,
) -> tuple[DataFrame, DataFrame]:
    """Migrate usable documents to a typed table partitioned by kind and date; quarantine others."""
    typed = docs.with_typed_fields(load(spark, collection, DOCUMENT), windows)
    usable = typed.filter(docs.is_usable()).select(
        *docs.DOCUMENT_KEY,
        *docs.DOCUMENT_VALUES,
        utc_date("window_end").alias("window_date"),
    )
    return (
        save(usable, output, ["kind", "window_date"]),
        save(typed.filter(~docs.is_usable()), quarantine),
    )
