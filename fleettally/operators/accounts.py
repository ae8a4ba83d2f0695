"""Run summaries: per-device message counts and reconciliation results over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, lag, lit, unix_millis, when

from fleettally.functions.times import FIVE_SECONDS, MINUTE_MS, TumblingWindows
from fleettally.functions.values import zero_if_null
from fleettally.operators.documents import (
    KINDS,
    DOCUMENT_WINDOW_KEY,
    get_current_windows,
    document_kind,
    union_by_name,
    get_usable_documents,
    version,
)

_COMPARED_KINDS = ("devicetime", "downstream")


def summarize_devices(
    published: DataFrame,
    quarantined: DataFrame,
    documents: DataFrame,
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Count each device's published messages by outcome, documents by kind, and exceptions."""
    one = lit(1)
    exceptions = get_current_windows(documents, _COMPARED_KINDS, windows).filter(
        "m1_devicetime IS NOT NULL AND NOT m1_devicetime <=> m1_downstream"
    )
    kind_indicators = {
        f"{kind}_docs": when(document_kind() == kind, 1) for kind in KINDS
    }
    combined = union_by_name(
        published.select(col("sender").alias("di"), one.alias("published")),
        quarantined.select(col("sender").alias("di"), one.alias("quarantined")),
        documents.withColumns(kind_indicators).select(
            "di", col("nbevents").alias("counted"), *kind_indicators
        ),
        exceptions.select("di", one.alias("exceptions")),
    )
    totals = {
        name: zero_if_null(F.sum(name)).alias(name) for name in combined.columns[1:]
    }
    published, quarantined, counted, *other_totals = totals.values()
    duplicates = (published - quarantined - counted).alias("duplicates")
    return combined.groupBy("di").agg(
        published, quarantined, duplicates, counted, *other_totals
    )


def compare_over_time(
    documents: DataFrame,
    step_ms: int = MINUTE_MS,
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Compute reconciliation counts as of the end of each ``step_ms`` interval that had a write.

    ``transient`` counts the exceptions resolved by later documents. Each window contributes only
    its status changes, which avoids evaluating every window at every interval. Both running
    aggregates are over intervals, whose number does not grow with fleet size.
    """
    as_of = TumblingWindows(step_ms).end(unix_millis("stored_at")).alias("as_of")
    latest_per_interval = (
        get_usable_documents(documents, _COMPARED_KINDS, windows)
        .groupBy(*DOCUMENT_WINDOW_KEY, as_of)
        .agg(
            *(
                F.max(when(col("kind") == kind, version())).alias(kind)
                for kind in _COMPARED_KINDS
            )
        )
    )
    unbounded_spec = Window.partitionBy(*DOCUMENT_WINDOW_KEY)
    running_spec = unbounded_spec.orderBy("as_of")
    expected, actual = (
        F.max(kind).over(running_spec)["m1_sum"] for kind in _COMPARED_KINDS
    )
    final_sums = (
        F.max(kind).over(unbounded_spec)["m1_sum"] for kind in _COMPARED_KINDS
    )
    is_exception = expected.isNotNull() & ~expected.eqNullSafe(actual)
    flags = {
        "windows": expected.isNotNull(),
        "exceptions": is_exception,
        "missing": expected.isNotNull() & actual.isNull(),
        "transient": is_exception & equal_null(*final_sums),
    }

    def flag_delta(name: str) -> Column:
        return (col(name) - lag(name, default=0).over(running_spec)).alias(name)

    return (
        latest_per_interval.withColumns(
            {name: flag.cast("int") for name, flag in flags.items()}
        )
        .select("as_of", *map(flag_delta, flags))
        .groupBy("as_of")
        .agg(*(F.sum(name).alias(name) for name in flags))
        .select(
            "as_of",
            *(F.sum(name).over(Window.orderBy("as_of")).alias(name) for name in flags),
        )
    )
