"""Retention rules for identifying expired and obsolete documents in a collection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct, unix_millis, when

from fleettally.functions.labels import parse_label
from fleettally.functions.times import FIVE_SECONDS, TumblingWindows
from fleettally.operators.documents import (
    DOCUMENT_KEY,
    get_usable_documents,
    version,
    with_typed_fields,
)
from fleettally.partitioning.hot_keys import HotKeys

KEPT = "kept"


def compute_expiry_cutoff_ms(documents: DataFrame, retention_ms: int) -> int:
    """Compute the cutoff relative to the latest write, so an idle collection is not emptied."""
    return (
        documents.agg(unix_millis(F.max("stored_at"))).first()[0] or 0
    ) - retention_ms


def with_expiry_outcome(
    documents: DataFrame,
    registry: DataFrame,
    cutoff_ms: int,
    windows: TumblingWindows = FIVE_SECONDS,
) -> DataFrame:
    """Add ``outcome``: ``disabled_device``, ``expired`` or ``kept``.

    Expiry falls back to the write time if a document's window label cannot be parsed.
    """
    document_time_ms = unix_millis(coalesce(parse_label("wt", windows), "stored_at"))
    disabled_devices = registry.filter(col("disabled_at").isNotNull()).select(
        "di", "disabled_at"
    )
    outcome = (
        when(col("disabled_at").isNotNull(), "disabled_device")
        .when(document_time_ms < cutoff_ms, "expired")
        .otherwise(KEPT)
    )
    joined = HotKeys.find(documents, ["di"]).join(documents, disabled_devices)
    return joined.select(*documents.columns, outcome.alias("outcome"))


def get_latest_versions(
    documents: DataFrame, windows: TumblingWindows = FIVE_SECONDS
) -> DataFrame:
    """Return the latest full document per kind and window, exactly one even with duplicate ids."""
    latest = max_by(struct(documents.columns), version()).alias("winner")
    usable = get_usable_documents(documents, windows=windows)
    return usable.groupBy(*DOCUMENT_KEY).agg(latest).select("winner.*")


def find_obsolete_documents(
    documents: DataFrame, latest: DataFrame, windows: TumblingWindows = FIVE_SECONDS
) -> DataFrame:
    """Return the documents not in ``latest``, with ``problem`` defaulting to ``superseded``."""
    typed = with_typed_fields(documents.exceptAll(latest), windows)
    return typed.select(*documents.columns, "problem").fillna({"problem": "superseded"})
