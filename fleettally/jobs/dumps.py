"""Export collections as JSON Lines dumps, and import dumps by appending or upserting.

An input dump is either text at a path ending in ``.jsonl`` or ``.jsonl.gz``, or a table
of numbered lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when

from fleettally.functions.times import FIVE_SECONDS, TumblingWindows, utc_date
from fleettally.operators import documents as docs
from fleettally.operators.dumps import (
    from_lines,
    upsert_if_newer,
    get_latest_per_key,
    parse_dump,
    to_lines,
)
from fleettally.schemas import (
    DATE,
    DOCUMENT,
    DOUBLE,
    DUMP_LINE,
    LONG,
    STRING,
    TIMESTAMP,
    record,
)
from fleettally.sources.collection import Collection
from fleettally.sources.dataset import load_for_parsing
from fleettally.sources.folder import Folder
from fleettally.sources.parquet import (
    SUCCESS_MARKER,
    BatchFolder,
    load,
    replacing,
    save,
)
from fleettally.sources.scratch import cached

# One current document per kind and window; `action` records the merge action that produced the row.
KEYED_DOCUMENT = record(
    kind=STRING,
    window_end=TIMESTAMP,
    di=STRING,
    c=STRING,
    doc_id=STRING,
    stored_at=TIMESTAMP,
    m1_sum=LONG,
    m2_sum=DOUBLE,
    nbevents=LONG,
    action=STRING,
    window_date=DATE,
)


def _read_parsed_dump(spark: SparkSession, dump: str) -> DataFrame:
    if dump.endswith((".jsonl", ".jsonl.gz")):
        lines_df = spark.read.text(dump).select(monotonically_increasing_id(), "value")
        return parse_dump(lines_df.toDF(*DUMP_LINE.names))
    return parse_dump(load_for_parsing(spark, dump, DUMP_LINE))


def _get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(~col("accepted")).select(DUMP_LINE.names)


def export(spark: SparkSession, collection: str, dump: str) -> DataFrame:
    """Export a collection as JSON Lines, preserving each document's schema, and read it back."""
    with replacing(Folder(spark, dump)) as staging_folder:
        to_lines(load(spark, collection, DOCUMENT)).write.mode("append").text(
            staging_folder.location
        )
    return _read_exported_dump(spark, dump)


def restore(
    spark: SparkSession, dump: str, collection: str, source: str | None = None
) -> None:
    """Restore a completed export to an empty collection; verify it against ``source`` if given."""
    restored = Collection(spark, collection)
    if not restored.read().isEmpty():
        raise ValueError(f"{collection} is not empty")
    restored.append(_read_exported_dump(spark, dump))
    if source is not None:
        source_df = to_lines(load(spark, source, DOCUMENT)).withColumn("sign", lit(1))
        combined_df = source_df.union(
            to_lines(restored.read()).withColumn("sign", lit(-1))
        )
        count_diff_df = combined_df.groupBy("line").agg(F.sum("sign").alias("net"))
        if mismatch_count := count_diff_df.filter("net != 0").count():
            raise ValueError(
                f"{collection} and {source} differ in {mismatch_count} documents"
            )


def _read_exported_dump(spark: SparkSession, dump: str) -> DataFrame:
    if not Folder(spark, dump).has(SUCCESS_MARKER):
        raise ValueError(f"{dump} is not a finished export")
    return from_lines(spark.read.text(dump).toDF("line"))


def scan_dump(
    spark: SparkSession, dump: str, output: str, quarantine: str
) -> tuple[DataFrame, DataFrame]:
    """Write a dump's documents to a typed table and quarantine invalid lines."""
    with cached(_read_parsed_dump(spark, dump)) as parsed_df:
        documents_df = parsed_df.filter("accepted").select(
            "line_id", "kind", *DOCUMENT.names
        )
        return save(documents_df, output), save(
            _get_rejected_lines(parsed_df), quarantine
        )


def append_dump(
    spark: SparkSession, dump: str, collection: str, quarantine: str
) -> None:
    """Append a dump's documents to a collection without overwriting; quarantine invalid lines."""
    with cached(_read_parsed_dump(spark, dump)) as parsed_df:
        save(_get_rejected_lines(parsed_df), quarantine)
        Collection(spark, collection).append(parsed_df.filter("accepted"))


def _keyed_table(spark: SparkSession, location: str) -> BatchFolder:
    return BatchFolder(spark, location, KEYED_DOCUMENT, ["window_date"])


def _with_window_date(documents_df: DataFrame) -> DataFrame:
    return documents_df.withColumn("window_date", utc_date("window_end"))


def create_merge_target(
    spark: SparkSession,
    collection: str,
    target: str,
    windows: TumblingWindows = FIVE_SECONDS,
) -> None:
    """Create the keyed target table for dump merges from a collection's current documents."""
    current_df = docs.get_current_documents(
        load(spark, collection, DOCUMENT), windows=windows
    )
    table = _keyed_table(spark, target)
    table.clear()
    table.append(_with_window_date(current_df).withColumn("action", lit("kept")))


def merge_dump(
    spark: SparkSession,
    dump: str,
    target: str,
    quarantine: str,
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Upsert a dump into a keyed table: insert new windows and replace older documents.

    Only the affected date partitions are rewritten. The merge is idempotent.
    """
    table = _keyed_table(spark, target)
    with cached(
        docs.with_typed_fields(_read_parsed_dump(spark, dump), windows)
    ) as parsed_df:
        rejection_reason = (
            when(col("accepted"), col("problem")).otherwise("rejected").alias("problem")
        )
        save(
            parsed_df.filter(~docs.is_usable()).select(
                *DUMP_LINE.names, rejection_reason
            ),
            quarantine,
        )
        valid_df = parsed_df.filter(docs.is_usable())
        updates_df = get_latest_per_key(valid_df).withColumn("action", lit("inserted"))
        partitions = table.partitions_of(_with_window_date(valid_df))
        table.rewrite(
            lambda target_df: _with_window_date(upsert_if_newer(target_df, updates_df)),
            partitions,
        )
    return table.read().drop("window_date")
