"""The document collection in which senders and the stream store their window sums."""

from collections.abc import Callable
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    concat,
    date_trunc,
    lit,
    monotonically_increasing_id,
    now,
)

from fleettally.functions import ColumnOrName
from fleettally.functions.labels import parse_label
from fleettally.functions.times import SECOND_MS, TumblingWindows, utc_date
from fleettally.operators.documents import document_kind
from fleettally.schemas import DATE, DOCUMENT, STRING, record
from fleettally.sources.parquet import Batch, BatchFolder

_STORED_SCHEMA = record(DOCUMENT, kind=STRING, window_date=DATE)
_PARTITION_COLUMNS = ("kind", "window_date")
_FEW_DATES_THRESHOLD = 10


class Collection:
    """A Parquet folder that stores documents of all kinds and supports concurrent appends.

    It is partitioned by kind and window date, so maintenance rewrites only affected partitions.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._folder = BatchFolder(spark, location, _STORED_SCHEMA, _PARTITION_COLUMNS)
        self._unshuffled = BatchFolder(
            spark, location, _STORED_SCHEMA, _PARTITION_COLUMNS, rebalance=False
        )

    @classmethod
    def for_upkeep(cls, spark: SparkSession, location: str) -> "Collection":
        """Open the collection for maintenance, completing any interrupted rewrite.

        Only one job may rewrite the collection.
        """
        collection = cls(spark, location)
        collection._folder.finish_rewrite()
        return collection

    def read(self) -> DataFrame:
        """Read all stored documents; fields that do not apply to a document's kind are null."""
        return self._folder.read().drop(*_PARTITION_COLUMNS)

    def read_dates(self, dates: list[date]) -> DataFrame:
        """Read the documents for the given dates, pruning all other partitions."""
        return (
            self._folder.read()
            .filter(col("window_date").isin(dates))
            .drop(*_PARTITION_COLUMNS)
        )

    def append(
        self, documents: DataFrame, batch: Batch | None = None, few_dates: bool = False
    ) -> None:
        """Append documents of any kind without replacing existing ones.

        ``few_dates`` skips the shuffle, since such input produces few files anyway. Each task then
        sorts its rows by device to improve compression, both on disk and in downstream shuffles.
        """
        if few_dates:
            sorted_df = to_stored_schema(documents).sortWithinPartitions(
                *_PARTITION_COLUMNS, "di", "c", "wt"
            )
            self._unshuffled.append(
                sorted_df.withColumns(_generate_id_if_missing(documents)), batch
            )
        else:
            self._folder.append(to_stored_schema(documents), batch)

    def rewrite(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite each affected (``kind``, ``window_date``) partition by applying ``transform``."""
        self._folder.rewrite(
            lambda stored_df: to_stored_schema(
                transform(stored_df.drop(*_PARTITION_COLUMNS))
            ),
            self._folder.partitions_of(affected_df),
        )

    def truncate(self) -> None:
        """Delete all documents; the collection remains readable and writable."""
        self._folder.clear()


def has_few_dates(df: DataFrame, time_col: ColumnOrName) -> bool:
    """Check whether the rows span few enough UTC dates for each task to write a file per date."""
    return (
        df.agg(approx_count_distinct(utc_date(time_col), 0.2)).first()[0]
        <= _FEW_DATES_THRESHOLD
    )


def get_partition_values(documents: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``window_date`` partition values of each document."""
    return to_stored_schema(documents).select(*_PARTITION_COLUMNS)


def to_stored_schema(documents: DataFrame) -> DataFrame:
    """Conform documents to the storage schema, adding ID and write time columns if missing.

    If a window label cannot be parsed, the partition date falls back to the write time.
    """
    defaults = _generate_id_if_missing(documents) | {
        "stored_at": date_trunc("second", now())
    }
    columns = defaults | {name: col(name) for name in documents.columns}
    conformed_df = documents.select(
        [
            columns.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in DOCUMENT
        ]
    )
    timestamp = coalesce(parse_label("wt", TumblingWindows(SECOND_MS)), "stored_at")
    return conformed_df.withColumns(
        {"kind": document_kind(), "window_date": utc_date(timestamp)}
    )


def _generate_id_if_missing(documents: DataFrame) -> dict[str, Column]:
    """Generate a unique ``doc_id`` column if missing. IDs share a random prefix to save space."""
    doc_id = concat(lit(f"{uuid4().hex}-"), monotonically_increasing_id().cast(STRING))
    return {} if "doc_id" in documents.columns else {"doc_id": doc_id}
