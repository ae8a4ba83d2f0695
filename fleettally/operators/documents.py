"""Schemas, validation and version resolution for the three kinds of window-sum documents."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from fleettally.functions.labels import parse_label, sender_label, stream_label
from fleettally.functions.times import FIVE_SECONDS, TumblingWindows
from fleettally.functions.values import evaluate_once


class SumFields(NamedTuple):
    """Names of the fields that hold the m1 and m2 sums for a document kind."""

    m1: str
    m2: str


SUM_FIELDS = {
    "devicetime": SumFields("sm1_inject_devicetime", "sm2_inject_devicetime"),
    "sendtime": SumFields("sm1_inject_sendtime", "sm2_inject_sendtime"),
    "downstream": SumFields("sm1", "sm2"),
}
KINDS = tuple(SUM_FIELDS)
UNKNOWN_KIND = "other"

DOCUMENT_WINDOW_KEY = ("window_end", "di", "c")
DOCUMENT_KEY = ("kind", *DOCUMENT_WINDOW_KEY)
DOCUMENT_VALUES = ("doc_id", "stored_at", "m1_sum", "m2_sum", "nbevents")


def has_sums_of(kind: str) -> Column:
    """Check whether a document has a non-null m1 sum for this kind. Zero counts as present."""
    return col(SUM_FIELDS[kind].m1).isNotNull()


def document_kind() -> Column:
    """Return the first kind for which a document has an m1 sum, or ``other``."""
    return coalesce(
        *(when(has_sums_of(kind), kind) for kind in KINDS), lit(UNKNOWN_KIND)
    )


def _m1_sum() -> Column:
    return coalesce(*(fields.m1 for fields in SUM_FIELDS.values()))


def to_documents(sums: DataFrame, kind: str) -> DataFrame:
    """Convert window sums to documents, using the given kind's label format and field names."""
    m1_field, m2_field = SUM_FIELDS[kind]
    is_downstream = kind == "downstream"
    return sums.select(
        (stream_label if is_downstream else sender_label)("wt").alias("wt"),
        "di",
        "c",
        col("sm1").alias(m1_field),
        col("sm2").alias(m2_field),
        *(["nbevents"] if is_downstream else []),
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def with_typed_fields(
    documents: DataFrame, windows: TumblingWindows = FIVE_SECONDS
) -> DataFrame:
    """Add ``kind``, ``window_end``, the kind's ``m1_sum`` and ``m2_sum``, and ``problem``.

    ``problem`` is ``no_kind``, ``bad_label`` or ``missing_key``, or null for a usable document.
    A label is valid only if it parses to the end of one of the ``windows``.
    """
    m2_sums = [when(col("kind") == kind, col(SUM_FIELDS[kind].m2)) for kind in KINDS]
    validation_error = (
        when(col("kind") == UNKNOWN_KIND, "no_kind")
        .when(col("window_end").isNull(), "bad_label")
        .when(col("di").isNull() | col("c").isNull(), "missing_key")
    )
    return (
        documents.withColumn("window_end", evaluate_once(parse_label("wt", windows)))
        .withColumn("kind", document_kind())
        .withColumns(
            {
                "m1_sum": _m1_sum(),
                "m2_sum": coalesce(*m2_sums),
                "problem": validation_error,
            }
        )
    )


def is_usable() -> Column:
    """Check whether a typed document has a kind, a valid window end, a device and a category."""
    return col("problem").isNull()


def get_usable_documents(
    documents: DataFrame,
    kinds: Sequence[str] = KINDS,
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Return the usable documents of the given kinds, with their typed fields."""
    # Redundant with the `kind` filter, but this form supports Parquet predicate pushdown.
    has_sums = reduce(or_, map(has_sums_of, kinds))
    typed = with_typed_fields(documents.filter(has_sums), windows)
    return typed.filter(is_usable() & col("kind").isin(*kinds))


def version() -> Column:
    """Return a struct of document values whose maximum per key is the current version."""
    return struct("stored_at", "doc_id", "m1_sum", "m2_sum", "nbevents")


def get_current_documents(
    documents: DataFrame,
    kinds: Sequence[str] = KINDS,
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Return the last stored usable document for each kind and window, breaking ties by highest id.

    ``versions`` counts the documents per key and ``conflicting`` flags keys whose m1 sums differ.
    """
    value_cols = [f"current.{name}" for name in DOCUMENT_VALUES]
    return (
        get_usable_documents(documents, kinds, windows)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.max(version()).alias("current"),
            count("*").alias("versions"),
            (F.min("m1_sum") != F.max("m1_sum")).alias("conflicting"),
        )
        .select(*DOCUMENT_KEY, *value_cols, "versions", "conflicting")
    )


def get_current_windows(
    documents: DataFrame,
    kinds: Sequence[str] = KINDS,
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Pivot each window's current documents into ``m1_<kind>``, ``m2_<kind>`` and ``stored_<kind>``.

    A single aggregation selects the latest versions and pivots by kind, so no join is needed.
    """
    latest_versions = [
        F.max(when(col("kind") == kind, version())).alias(kind) for kind in kinds
    ]
    value_cols = [
        col(kind)[field].alias(f"{prefix}_{kind}")
        for prefix, field in (
            ("m1", "m1_sum"),
            ("m2", "m2_sum"),
            ("stored", "stored_at"),
        )
        for kind in kinds
    ]
    usable = get_usable_documents(documents, kinds, windows)
    return (
        usable.groupBy(*DOCUMENT_WINDOW_KEY)
        .agg(*latest_versions)
        .select(*DOCUMENT_WINDOW_KEY, *value_cols)
    )


def filter_by_device(documents: DataFrame, device: str | None) -> DataFrame:
    """Return the documents whose device id equals ``device``. ``None`` matches no rows."""
    return documents.filter(col("di") == lit(device))


def get_busiest_device(documents: DataFrame) -> str | None:
    """Return the device with the most documents, breaking ties by lowest device id."""
    counts = documents.filter(col("di").isNotNull()).groupBy("di").count()
    top_row = counts.orderBy(desc("count"), "di").first()
    return top_row.di if top_row else None


def get_earliest_document(documents: DataFrame) -> DataFrame:
    """Return the earliest stored document, if any. Each task keeps one candidate, avoiding a full sort."""
    return documents.orderBy("stored_at", "doc_id").limit(1)


def count_documents_and_devices(
    documents: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Count ``documents`` and distinct ``devices``, overall or per group."""
    return documents.groupBy(*group_cols).agg(
        count("*").alias("documents"), count_distinct("di").alias("devices")
    )


def compare_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return both snapshots' document counts and the m1 total of ``after``, per kind and device."""
    snapshots = union_by_name(before, after.withColumn("later", lit(True)))
    is_after = col("later").isNotNull()
    return snapshots.groupBy(document_kind().alias("kind"), "di").agg(
        count_if(~is_after).alias("documents_before"),
        count_if(is_after).alias("documents_after"),
        F.sum(when(is_after, _m1_sum())).alias("m1_total"),
    )
