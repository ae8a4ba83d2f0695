"""Exact substring deduplication of a corpus using a distributed suffix sort.

The suffixes of all texts are assigned to initial buckets by their minimizer: the q-gram with the
smallest hash in their first ``window`` bytes. Adjacent suffixes usually share a minimizer and are
shuffled together as one short text segment. A suffix in a singleton bucket is known to be unique,
so its text is not shuffled. The other buckets are refined within tasks (see ``suffixes``) by
comparing the actual bytes, so hash collisions cannot affect the result. Buckets too large for a
task are first split using longer q-grams.

Tasks emit the unique windows. Each of these belongs to exactly one document, so identical segments
can be deduplicated beforehand, regardless of how many copies there are.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    lit,
    size,
    struct,
    transform,
    when,
)

from fleettally.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_run_indices,
    concat_ranges,
    run_start_mask,
    value_lengths,
)
from fleettally.llm.frames import (
    make_batch_udf,
    document_key,
    slice_batches,
    materialize,
    temp_column_name,
)
from fleettally.llm.suffixes import bucket_pointers, window_runs
from fleettally.partitioning.hot_keys import HotKeys
from fleettally.session import get_parallelism
from fleettally.sources.folder import Folder
from fleettally.sources.scratch import create_scratch_folder

BUCKET_SEGMENTS = 512

_SLICE_BYTES = 1 << 17
_SEGMENT_COLUMNS = ["bucket", "segment", "copies", "key", "first"]


def remove_repeats(
    docs: DataFrame, window: int = 200, max_bucket_size: int = BUCKET_SEGMENTS
) -> DataFrame:
    """Add the columns ``removed`` (duplicated byte ranges) and ``kept`` (the remaining bytes).

    A byte is removed if it falls in a ``window``-byte substring of the UTF-8 text that also occurs
    at any other position, in any row. All occurrences are removed, including those in duplicate
    rows. ``removed`` lists maximal ranges as ``start`` and exclusive ``end``. ``kept`` is binary
    because a range may split a multi-byte character. Null text is treated as empty. Buckets with
    more than ``max_bucket_size`` segments are split before being loaded into memory.
    """
    if window < 1 or max_bucket_size < 1:
        raise ValueError("window and bucket_segments must be positive")
    spark = docs.sparkSession
    gram_sizes = sorted({max(1, window * percent // 100) for percent in (16, 88, 100)})
    texts = docs.select(document_key().alias("key"), _text_as_bytes().alias("bytes"))
    with create_scratch_folder(spark, "suffix-buckets") as scratch:
        candidates = _find_candidate_runs(
            texts, window, gram_sizes[0], max_bucket_size, scratch
        )
        segments = materialize(_extract_segments(texts, candidates, window), scratch)
        unique_runs = _find_unique_windows(
            segments, window, gram_sizes[1:], max_bucket_size, scratch
        )
        repeated = materialize(
            _find_repeated_ranges(candidates, unique_runs, window),
            create_scratch_folder(spark, "repeats"),
        )

    key_col = temp_column_name()
    spans_col = temp_column_name()
    return (
        docs.withColumn(key_col, document_key())
        .join(repeated.toDF(key_col, spans_col), key_col, "left")
        .withColumn("removed", coalesce(spans_col, array()))
        .withColumn("kept", _remove_spans(_text_as_bytes(), col("removed")))
        .drop(key_col, spans_col)
    )


def _text_as_bytes() -> Column:
    return coalesce(col("text").cast("binary"), lit(b""))


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove the given byte ranges from ``data``. Only texts with spans are sent to Python."""

    def strip_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        (content, offsets), rows = (
            flatten_bytes(texts),
            pc.list_parent_indices(span_lists).to_numpy(),
        )
        starts, ends = (
            offsets[rows] + field.to_numpy() for field in span_lists.flatten().flatten()
        )
        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), offsets[-1:]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        removed_before = lengths_to_offsets(ends - starts)[
            lengths_to_offsets(value_lengths(span_lists))
        ]
        return to_binary_array(content[keep_mask], offsets - removed_before)

    has_spans = size(spans) > 0
    remainder = arrow_udf(strip_spans, "binary")(when(has_spans, data), spans)
    return when(has_spans, remainder).otherwise(data)


def _find_candidate_runs(
    texts: DataFrame, window: int, gram_size: int, max_bucket_size: int, folder: Folder
) -> DataFrame:
    """Return each document's ``runs`` of windows whose initial bucket may contain duplicates."""

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "bytes", _SLICE_BYTES):
            runs = window_runs(*flatten_bytes(batch["bytes"]), window, gram_size)
            yield pa.record_batch({"key": batch["key"].take(runs.pop("text")), **runs})

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, bucket long, first int, count int, echoed boolean"
    with create_scratch_folder(texts.sparkSession, "window-runs") as scratch:
        runs = materialize(texts.mapInArrow(assign_buckets, schema), scratch)
        candidate_buckets = (
            runs.groupBy("bucket")
            .agg(F.count("*").alias("size"), F.max("echoed").alias("echoed"))
            .filter("size > 1 OR echoed")
            .select("bucket", (col("size") > max_bucket_size).alias("crowded"))
        )
        candidates = (
            HotKeys.find(runs, ["bucket"])
            .join(runs, candidate_buckets, "inner")
            .groupBy("key")
            .agg(
                collect_set(struct("bucket", "first", "count", "crowded")).alias("runs")
            )
        )
        return materialize(candidates, folder)


def _extract_segments(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Extract the bytes covered by each candidate run, once per row that contains it."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "bytes"):
            runs, rows = pc.list_flatten(batch["runs"]), pc.list_parent_indices(
                batch["runs"]
            )
            starts = runs.field("first").to_numpy()
            counts = runs.field("count").to_numpy()
            segments = _substrings(
                batch["bytes"], rows.to_numpy(), starts, counts + window - 1
            )
            fields = {name: runs.field(name) for name in ("bucket", "first", "crowded")}
            yield pa.record_batch(
                {"key": batch["key"].take(rows), "segment": segments, **fields}
            )

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, segment binary, bucket long, first int, crowded boolean"
    joined = texts.join(candidates, "key")
    return joined.mapInArrow(extract, schema).withColumn("copies", lit(1).cast("long"))


def _substrings(
    values: pa.Array, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    data, offsets = flatten_bytes(values)
    data, starts = data.tobytes(), offsets[rows] + starts
    spans = map(slice, starts.tolist(), (starts + lengths).tolist())
    return pa.array([data[span] for span in spans], pa.binary())


def _find_unique_windows(
    segments: DataFrame,
    window: int,
    gram_sizes: list[int],
    max_bucket_size: int,
    folder: Folder,
) -> DataFrame:
    """Return ``key``, ``first`` and ``count`` for runs of candidate windows that occur once."""
    small_parts, oversized = [segments.filter("NOT crowded")], _deduplicate_segments(
        segments.filter("crowded")
    )
    for gram_size in gram_sizes:
        rebucketed = materialize(
            _deduplicate_segments(_rebucket_segments(oversized, window, gram_size)),
            folder,
        )
        large_buckets = (
            rebucketed.groupBy("bucket").count().filter(col("count") > max_bucket_size)
        )
        large_buckets = materialize(large_buckets, folder)
        if large_buckets.isEmpty():
            oversized = rebucketed
            break
        small_parts.append(rebucketed.join(large_buckets, "bucket", "anti"))
        oversized = rebucketed.join(large_buckets, "bucket", "semi")

    def refine_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_find_unique_runs(batch, window) for batch in _batch_by_bucket(batches))

    key_type = segments.schema["key"].dataType.simpleString()
    return (
        reduce(
            DataFrame.union,
            (part.select(_SEGMENT_COLUMNS) for part in [*small_parts, oversized]),
        )
        .repartition(get_parallelism(segments.sparkSession), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(refine_buckets, f"key {key_type}, first int, count int")
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Merge identical segments. ``key`` and ``first`` only matter when ``copies`` is 1."""
    return segments.groupBy("bucket", "segment").agg(
        F.sum("copies").alias("copies"),
        *(F.first(name).alias(name) for name in ("key", "first")),
    )


def _rebucket_segments(segments: DataFrame, window: int, gram_size: int) -> DataFrame:
    """Reassign the segments' windows to buckets using a longer q-gram."""

    def rebucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "segment", _SLICE_BYTES):
            runs = window_runs(*flatten_bytes(batch["segment"]), window, gram_size)
            rows = runs["text"]
            lengths = runs["count"] + window - 1
            columns = [
                runs["bucket"],
                _substrings(batch["segment"], rows, runs["first"], lengths),
                batch["copies"].take(rows),
                batch["key"].take(rows),
                batch["first"].to_numpy()[rows] + runs["first"],
            ]
            yield pa.record_batch(columns, names=_SEGMENT_COLUMNS)

    segments = segments.select(_SEGMENT_COLUMNS)
    return segments.mapInArrow(rebucket, segments.schema)


def _batch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup segments already sorted by bucket into small batches that never split a bucket."""
    pending = []
    for batch in slice_batches(batches, "segment", _SLICE_BYTES):
        buckets = batch["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        if (
            last_bucket_start
            or pending
            and pending[-1]["bucket"][-1].as_py() != buckets[-1]
        ):
            yield pa.concat_batches([*pending, batch[:last_bucket_start]])
            pending = []
        pending.append(batch[last_bucket_start:])
    if pending:
        yield pa.concat_batches(pending)


def _find_unique_runs(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the runs of windows that occur exactly once in a batch of complete buckets."""
    codes = segments["segment"].dictionary_encode().indices.to_numpy()
    rows = np.unique(codes, return_index=True)[1]
    is_single_copy = np.bincount(codes, segments["copies"].to_numpy()) == 1
    buckets = np.cumsum(run_start_mask(segments["bucket"].to_numpy()[rows]))
    needs_refinement = np.isin(buckets, buckets[is_single_copy])
    segments = segments.take(rows[needs_refinement])
    is_single_copy = is_single_copy[needs_refinement]

    data, offsets = flatten_bytes(segments["segment"])
    labels = np.repeat(buckets[needs_refinement].astype(np.uint8), np.diff(offsets))
    counts = np.diff(offsets) - window + 1
    window_starts = concat_ranges(offsets[:-1], counts)
    pointers = bucket_pointers(data, labels, window)[window_starts]
    is_unique = np.zeros(len(data) + 1, bool)
    is_unique[window_starts] = (np.bincount(pointers)[pointers] == 1) & np.repeat(
        is_single_copy, counts
    )

    bounds = np.union1d(np.flatnonzero(run_start_mask(is_unique)), offsets)
    run_starts = bounds[:-1][is_unique[bounds[:-1]]]
    lengths = np.diff(bounds)[is_unique[bounds[:-1]]]
    segment_indices = np.searchsorted(offsets, run_starts, side="right") - 1
    run_starts += (
        segments["first"].to_numpy()[segment_indices] - offsets[segment_indices]
    )
    columns = [
        segments["key"].take(segment_indices),
        run_starts.astype(np.int32),
        lengths.astype(np.int32),
    ]
    return pa.record_batch(columns, names=["key", "first", "count"])


def _find_repeated_ranges(
    candidates: DataFrame, unique_runs: DataFrame, window: int
) -> DataFrame:
    """Return the byte ranges covered by non-unique windows in each candidate document."""

    def merge_intervals(deltas: pa.Array) -> pa.Array:
        runs = pc.list_flatten(deltas)
        rows = offsets_to_run_indices(lengths_to_offsets(value_lengths(deltas)))
        first, count, sign = (field.to_numpy() for field in runs.flatten())
        first = rows.astype(np.int64) << 32 | first
        bounds, inverse = np.unique(
            np.concatenate([first, first + count]), return_inverse=True
        )
        repeated = np.flatnonzero(
            np.bincount(inverse, np.concatenate([sign, -sign])).cumsum() > 0
        )
        starts = bounds[repeated]
        ends = bounds[repeated + 1] + window - 1
        is_span_start = starts > np.append(-1, ends)[:-1]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        spans = to_struct_array(
            start=starts.astype(np.int32), end=ends.astype(np.int32)
        )
        return to_list_array(
            spans, lengths_to_offsets(np.bincount(starts >> 32, minlength=len(deltas)))
        )

    def with_sign(runs: Column, sign: int) -> Column:
        delta_type = "struct<first: int, count: int, sign: int>"
        return transform(
            runs, lambda r: struct(r.first, r["count"], lit(sign)).cast(delta_type)
        )

    unique_by_doc = unique_runs.groupBy("key").agg(
        collect_list(struct("first", "count")).alias("unique")
    )
    deltas = concat(
        with_sign(col("runs"), 1), coalesce(with_sign(col("unique"), -1), array())
    )
    spans = make_batch_udf(
        merge_intervals, "array<struct<start: int, end: int>>", _SLICE_BYTES
    )(deltas)
    return candidates.join(unique_by_doc, "key", "left").select(
        "key", spans.alias("spans")
    )
