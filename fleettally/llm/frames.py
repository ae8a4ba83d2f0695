"""DataFrame helpers for corpus operators: size-bounded Arrow batches and materialization."""

from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from fleettally.llm.arrays import chunk_by_size, value_lengths
from fleettally.session import temporary_settings
from fleettally.sources.folder import Folder

SLICE_SIZE = 1 << 21

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting nulls to empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key() -> Column:
    """Build a join key that sorts by id and disambiguates null or duplicate ids by text hash."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64("text").alias("content"),
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns of the same name."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``limit`` bytes or list elements in ``column``."""
    for batch in batches:
        yield from (
            batch[chunk] for chunk in chunk_by_size(value_lengths(batch[column]), limit)
        )


def group_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive batches, flushing each group once it reaches ``limit`` bytes."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= limit:
            yield buffer
            buffer, n_bytes = [], 0
    if buffer:
        yield buffer


def make_batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = SLICE_SIZE
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on about ``limit`` bytes or elements at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield from (
                func(values[chunk])
                for chunk in chunk_by_size(value_lengths(values), limit)
            )

    return arrow_udf(apply, return_type)


def materialize(df: DataFrame, folder: Folder) -> DataFrame:
    """Write a DataFrame to a shared folder as Parquet and read it back.

    This truncates lineage in a way that survives executor loss, gives the planner accurate size
    statistics, and lets Spark clean up upstream shuffle files immediately.
    """
    spark = df.sparkSession
    location = folder / uuid4().hex
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.option("parquet.block.size", 16 << 20).parquet(location)
    return spark.read.schema(df.schema).parquet(location)
