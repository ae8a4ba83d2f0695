"""Repair jobs for stream output and quarantined data. All are safe to rerun, even after a crash."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from fleettally.functions.labels import parse_label
from fleettally.functions.times import FIVE_SECONDS, TumblingWindows, utc_date
from fleettally.jobs.backfill import REJECTED_ARRIVAL, message_table
from fleettally.jobs.report import write_report
from fleettally.operators.documents import (
    get_current_documents,
    to_documents,
    union_by_name,
)
from fleettally.operators.messages import get_valid_messages
from fleettally.operators.readmission import RECOVERED, classify_rejected_arrivals
from fleettally.operators.rollup import roll_up
from fleettally.operators.timeliness import (
    DEFAULT_TOLERANCE,
    Tolerance,
    roll_up_with_late_messages,
)
from fleettally.schemas import ARRIVAL, WINDOW_KEY
from fleettally.sources.collection import (
    Collection,
    to_stored_schema,
    get_partition_values,
)
from fleettally.sources.dataset import load_for_parsing
from fleettally.sources.parquet import BatchFolder, load, save
from fleettally.sources.scratch import materialize, create_scratch_folder

_KEY_COLUMNS = list(WINDOW_KEY)
_SUM_COLUMNS = ("sm1", "sm2", "nbevents")


def correct_late_arrivals(
    spark: SparkSession,
    arrivals: str,
    collection: str,
    quarantine: str,
    corrections: str,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Merge quarantined late messages into the stream's documents and return the correction log.

    Only the affected windows are recomputed from the archived arrivals. They are rebuilt in full,
    so the job is idempotent. Messages that arrived after their window closed are also included.
    """
    store = Collection.for_upkeep(spark, collection)
    late_messages = get_valid_messages(load(spark, quarantine, ARRIVAL)).filter(
        ~tolerance.is_early()
    )
    affected = _materialize_distinct_windows(
        late_messages.withColumn("wt", windows.end("dt"))
    )
    archive = load_for_parsing(spark, arrivals, ARRIVAL)
    recent_arrivals = archive.filter(
        _arrival_pruning_predicate(affected, tolerance, windows)
    )
    changed = materialize(
        roll_up_with_late_messages(
            _read_archived_messages(affected, recent_arrivals, windows),
            tolerance,
            windows,
        )
        .join(
            _get_latest_stream_sums(
                _read_stream_documents(affected, store, windows), "old", windows
            ),
            _KEY_COLUMNS,
            "left",
        )
        .filter(col("nbevents") > coalesce("old_nbevents", lit(0)))
    )
    entries = changed.select(
        *WINDOW_KEY,
        when(col("old_nbevents").isNull(), "insert")
        .otherwise("update")
        .alias("action"),
        "recovered",
        *(f"old_{name}" for name in _SUM_COLUMNS),
        *(col(name).alias(f"new_{name}") for name in _SUM_COLUMNS),
    )
    # Write the log first: correcting the sums overwrites their old values.
    correction_log = BatchFolder(spark, corrections, entries.schema.toNullable())
    correction_log.append(
        entries.join(correction_log.read(), [*WINDOW_KEY, "new_nbevents"], "anti")
    )
    _replace_stream_documents(store, changed, windows)
    return correction_log.read()


def reprocess_exceptions(
    spark: SparkSession,
    collection: str,
    arrivals: str,
    output: str,
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Recompute mismatched or missing windows from all archived messages and write a new report.

    Returns each former exception with the stream's sums before and after, and its ``outcome``.
    """
    store = Collection.for_upkeep(spark, collection)
    expected = get_current_documents(store.read(), ["devicetime"], windows).select(
        col("window_end").alias("wt"), "di", "c", col("m1_sum").alias("expected_m1")
    )
    before = expected.join(
        _get_latest_stream_sums(store.read(), "old", windows), _KEY_COLUMNS, "left"
    )
    exceptions = materialize(
        before.filter("NOT expected_m1 <=> old_sm1").drop("old_sm2")
    )

    affected = _materialize_distinct_windows(exceptions)
    archive = load_for_parsing(spark, arrivals, ARRIVAL)
    recomputed = roll_up(_read_archived_messages(affected, archive, windows), windows)
    is_unchanged = expr(
        "sm1 <=> old_sm1 AND nbevents <=> old_nbevents AND old_versions <=> 1"
    )
    changed = recomputed.join(exceptions, _KEY_COLUMNS).filter(~is_unchanged)
    _replace_stream_documents(store, materialize(changed), windows)
    write_report(spark, collection, output)

    outcome = (
        when(col("new_versions").isNull(), "no_messages")
        .when(col("new_sm1") == col("expected_m1"), "resolved")
        .when(col("new_nbevents") == col("old_nbevents"), "unchanged")
        .otherwise("still_differs")
    )
    new_sums = _get_latest_stream_sums(
        _read_stream_documents(affected, store, windows), "new", windows
    )
    after = exceptions.join(new_sums, _KEY_COLUMNS, "left")
    outcomes = after.withColumn("outcome", outcome).drop("old_versions", "new_versions")
    return save(outcomes, f"{output}/reprocessed")


def replay_quarantine(spark: SparkSession, quarantine: str, messages: str) -> DataFrame:
    """Repair the arrivals that ``decode`` rejected and append those not already ingested.

    Returns every rejected arrival with its ``outcome``. The quarantine keeps all raw bodies.
    """
    table = message_table(spark, messages)
    existing = table.read()
    rejected = load(spark, quarantine, REJECTED_ARRIVAL).filter(
        col("reason").isNotNull()
    )
    outcomes = materialize(
        classify_rejected_arrivals(rejected, existing.filter("NOT repaired"))
    )
    recovered = outcomes.filter(col("outcome") == RECOVERED)
    new_messages = recovered.join(existing.filter("repaired"), ["di", "id"], "anti")
    table.append(
        new_messages.withColumns(
            {"event_time": timestamp_millis("dt"), "repaired": lit(True)}
        )
    )
    return outcomes


def _materialize_distinct_windows(df: DataFrame) -> DataFrame:
    """Write the distinct window keys to a scratch table and return it.

    This gives Spark their size, so it can avoid shuffling the archive or the collection when there
    are few windows.
    """
    location = create_scratch_folder(df.sparkSession, "repair") / "windows"
    return save(df.select(_KEY_COLUMNS).distinct(), location)


def _arrival_pruning_predicate(
    affected: DataFrame, tolerance: Tolerance, windows: TumblingWindows
) -> Column:
    """Build a predicate that lets the scan skip arrivals too early for every affected window."""
    first_end_ms = affected.agg(F.min(unix_millis("wt"))).first()[0]
    if first_end_ms is None or tolerance.early_ms is None:
        return lit(first_end_ms is not None)
    earliest_ms = first_end_ms - windows.length_ms - tolerance.early_ms
    return col("enqueued_at") >= timestamp_millis(lit(earliest_ms))


def _read_archived_messages(
    affected: DataFrame, archive: DataFrame, windows: TumblingWindows
) -> DataFrame:
    """Return the valid archived messages in the affected windows."""
    return (
        get_valid_messages(archive)
        .withColumn("wt", windows.end("dt"))
        .join(affected, _KEY_COLUMNS, "semi")
    )


def _read_stream_documents(
    affected: DataFrame, store: Collection, windows: TumblingWindows
) -> DataFrame:
    """Read the stream's documents for the affected windows, scanning only their date partitions."""
    dates = [date for (date,) in affected.select(utc_date("wt")).distinct().collect()]
    return _filter_by_window(store.read_dates(dates), affected, windows, "semi")


def _filter_by_window(
    documents: DataFrame, affected: DataFrame, windows: TumblingWindows, how: str
) -> DataFrame:
    """Select (``semi``) or exclude (``anti``) the stream's documents for the affected windows."""
    join_condition = [
        parse_label("wt", windows) == col("end"),
        col("di") == col("device"),
        col("c") == col("category"),
        _is_from_stream(),
    ]
    return documents.join(
        affected.select(_KEY_COLUMNS).toDF("end", "device", "category"),
        join_condition,
        how,
    )


def _is_from_stream() -> Column:
    """Check whether the stream wrote a document. Its m1 sum is null if no message had an m1."""
    sender_sum = coalesce("sm1_inject_devicetime", "sm1_inject_sendtime")
    return sender_sum.isNull() & coalesce("sm1", "nbevents").isNotNull()


def _get_latest_stream_sums(
    documents: DataFrame, prefix: str, windows: TumblingWindows
) -> DataFrame:
    """Return the latest stream document's sums and the number of ``versions`` for each window."""
    latest = F.max(struct("stored_at", "doc_id", *_SUM_COLUMNS))
    return (
        documents.filter(_is_from_stream())
        .groupBy(parse_label("wt", windows).alias("wt"), "di", "c")
        .agg(
            *(latest[name].alias(f"{prefix}_{name}") for name in _SUM_COLUMNS),
            count("*").alias(f"{prefix}_versions"),
        )
    )


def _replace_stream_documents(
    store: Collection, sums: DataFrame, windows: TumblingWindows
) -> None:
    """Upsert the sums, replacing all existing stream documents for their windows."""
    new_docs = to_documents(sums, "downstream")

    def upsert(existing: DataFrame) -> DataFrame:
        return union_by_name(
            _filter_by_window(existing, sums, windows, "anti"),
            to_stored_schema(new_docs),
        )

    store.rewrite(
        get_partition_values(new_docs).union(
            get_partition_values(_read_stream_documents(sums, store, windows))
        ),
        upsert,
    )
