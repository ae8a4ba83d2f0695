"""Token totals by source, language and tokenizer version, updated incrementally from deltas.

Totals are additive, so an update never needs to read the stored totals: an insert adds a document's
count, a delete subtracts its previous count, and a revision does both. Each batch is aggregated to
one row per affected group, so its cost is independent of the corpus size.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from fleettally.llm.frames import make_batch_udf, sanitize_text
from fleettally.llm.tokenizer import BatchTokenizer
from fleettally.schemas import LONG, STRING, record
from fleettally.sources.parquet import Batch, BatchFolder

GROUP_COLUMNS = ("source", "lang", "tokenizer")
TOKEN_TOTAL = record(
    source=STRING, lang=STRING, tokenizer=STRING, n_docs=LONG, n_tokens=LONG
)


def count_tokens(docs: DataFrame, tokenizer: BatchTokenizer) -> DataFrame:
    """Add the columns ``n_tokens`` (0 for null text) and ``tokenizer`` (the tokenizer version)."""

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(tokenizer.encode(texts)[1]))

    n_tokens = make_batch_udf(count_batch, "long")(sanitize_text())
    return docs.withColumns({"tokenizer": lit(tokenizer.version), "n_tokens": n_tokens})


class TokenTotals:
    """Corpus token totals, stored as a Parquet folder with the net delta of each committed batch.

    Inputs have one row per document, with ``source``, ``lang``, ``tokenizer`` and ``n_tokens``.
    Duplicate rows are each counted. Null keys form their own groups, and null counts are treated
    as 0.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._changes = BatchFolder(spark, location, TOKEN_TOTAL)

    def commit(
        self,
        batch: Batch,
        inserted: DataFrame | None = None,
        deleted: DataFrame | None = None,
        revised: tuple[DataFrame, DataFrame] | None = None,
    ) -> bool:
        """Apply a batch atomically. If it was already committed, do nothing and return False.

        ``deleted`` holds the previously committed counts, and ``revised`` is a (before, after) pair
        of counts. A revision may move a document to another group. Batches may arrive in any order.
        """
        if self._changes.includes(batch):
            return False
        before, after = revised or (None, None)
        signed_counts = [(inserted, 1), (deleted, -1), (before, -1), (after, 1)]
        changes = [
            _to_signed_deltas(counts, sign)
            for counts, sign in signed_counts
            if counts is not None
        ]
        if not changes:
            raise ValueError("a batch needs inserted, deleted or revised counts")
        self._changes.append(_aggregate_deltas(reduce(DataFrame.union, changes)), batch)
        return True

    def read(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` for each non-empty group.

        A negative total indicates a delete without a matching insert.
        """
        return _aggregate_deltas(self._changes.read())

    def compact(self) -> None:
        """Merge all batches into one to speed up reads. Replayed batches are still detected."""
        self._changes.rewrite(_aggregate_deltas)


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    n_tokens = sign * coalesce(col("n_tokens").cast("long"), lit(0))
    return counts.select(
        *GROUP_COLUMNS, lit(sign).alias("n_docs"), n_tokens.alias("n_tokens")
    )


def _aggregate_deltas(changes: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_docs", "n_tokens"))
    return (
        changes.groupBy(*GROUP_COLUMNS)
        .agg(*sums)
        .filter("n_docs != 0 OR n_tokens != 0")
    )
