"""Benchmark contamination detection, to keep evaluation items out of the training data.

A window can only reach the similarity threshold if it contains one of the item's highest-weighted
shingles, called anchors. Every document shingle is looked up in an anchor index and all windows
around a hit are scored, so there are no false negatives. The search scans the documents once and
never shuffles them. Benchmark items are written to the shared folder in size-bounded blocks, and
each task matches its texts against one block at a time.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from fleettally.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    chunk_by_size,
    flatten_bytes,
    concat_ranges,
    run_start_mask,
)
from fleettally.llm.files import open_file
from fleettally.llm.frames import (
    make_batch_udf,
    document_key,
    group_batches,
    slice_batches,
    materialize,
    temp_column_name,
    sanitize_text,
)
from fleettally.llm.words import Words, shingle_hashes, split_words
from fleettally.partitioning.hot_keys import HotKeys
from fleettally.sources.folder import Folder
from fleettally.sources.scratch import create_scratch_folder

_SLICE_BYTES = 1 << 18
# Bytes of text to buffer and match against one block before indexing the next.
_HELD_BYTES = 1 << 25
_WINDOWS_AT_ONCE = 1 << 17
_FILTER_MASK = (1 << 22) - 1
_ROUNDING = 1e-12
_LEAST_ITEM_WORDS = 40
_LEAK = pa.struct(
    {"item_id": pa.int64(), "similarity": pa.float64(), "start_word": pa.int64()}
)
_WORD_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching a document window to a benchmark item.

    Words are case-insensitive runs of letters and digits. Similarity is weighted containment: the
    weight of the item's distinct shingles found in the window, divided by their total weight. A
    shingle that occurs in n items has weight 1 / n, which discounts prompts shared by many items.
    A window spans the item's length plus ``slack`` at each end, and any window that reaches
    ``min_similarity`` is a match. The search is exact, so ``radius`` has no effect; it is kept for
    backward compatibility.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 8

    def __post_init__(self) -> None:
        if self.shingle_words < 2 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "shingles need two words, and the similarity must be in (0, 1]"
            )

    def slack(self, n_words: int) -> int:
        """Return the approximate number of word insertions or deletions a match may have."""
        return int(
            (1 - self.min_similarity) * (n_words - self.shingle_words + 1) + 1e-9
        )

    def window_words(self, n_words: int) -> int:
        """Return the window size, in words, for an item of ``n_words`` words."""
        return n_words + 2 * self.slack(n_words)


def flag_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_words: int = 100_000,
) -> DataFrame:
    """Add ``leaks``: the ``item_id``, ``similarity`` and ``start_word`` of each matched item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Null texts and items shorter than one
    shingle never match. Items are deduplicated, while duplicate documents each get their own list.
    Each task indexes about ``block_words`` words of the benchmark at a time.
    """
    key_col = temp_column_name()
    leaks_col = temp_column_name()
    leaks_df = _find_leaks(docs, benchmark, config, block_words).toDF(
        key_col, leaks_col
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(leaks_df, key_col, "left")
        .withColumn("leaks", coalesce(leaks_col, array()))
        .drop(key_col, leaks_col)
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_words: int = 100_000,
) -> DataFrame:
    """Drop the rows that ``flag_leaks`` would flag and return the rest unchanged."""
    key_col = temp_column_name()
    leaks_df = _find_leaks(docs, benchmark, config, block_words).select(
        col("key").alias(key_col)
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(leaks_df, key_col, "anti")
        .drop(key_col)
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Tokenize texts into case-folded runs of letters and digits."""
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pN\pM]+", " ")
    )
    data = np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8)
    words = split_words(to_binary_array(data, offsets).view(pa.string()))
    folded = pc.replace_substring(
        pc.utf8_lower(pc.utf8_upper(words.vocabulary)), "ß", "ss"
    )
    return words._replace(vocabulary=folded)


class _BenchmarkItem(NamedTuple):
    """A benchmark item, with its distinct shingle hashes sorted as signed integers."""

    item_id: int | None
    words: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, block_words: int
) -> DataFrame:
    """Return ``key`` and ``leaks`` for each document with at least one match."""
    folder = create_scratch_folder(docs.sparkSession, "leaks")
    texts = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    items = materialize(_build_weighted_items(benchmark, config, folder), folder)
    matches_df = _scan_for_leaks(
        texts, _write_blocks(items, block_words, folder), config
    )
    leaks = sort_array(collect_set("leak")).alias("leaks")
    return materialize(matches_df.groupBy("key").agg(leaks), folder)


def _build_weighted_items(
    benchmark: DataFrame, config: MatchConfig, folder: Folder
) -> DataFrame:
    """Return each item's word hashes, its distinct shingles and the item count of each shingle."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        words = split_normalized_words(texts)
        hashes = words.hashes()
        shingles = [
            np.unique(shingle_hashes(item_hashes, config.shingle_words).view(np.int64))
            for item_hashes in np.split(hashes, words.offsets[1:-1])
        ]
        return to_struct_array(
            words=to_list_array(hashes.view(np.int64), words.offsets), shingles=shingles
        )

    content = make_batch_udf(hash_texts, "words array<long>, shingles array<long>")(
        "text"
    )
    items = (
        benchmark.select(col("item_id").cast("long"), sanitize_text().alias("text"))
        .distinct()
        .select(
            struct("item_id", xxhash64("text")).alias("item"), content.alias("content")
        )
    )
    items = materialize(items, folder)
    shingles = items.select("item", explode("content.shingles").alias("shingle"))
    shingle_counts_df = (
        HotKeys.find(shingles, ["shingle"])
        .join(
            shingles,
            shingles.groupBy("shingle").agg(count("*").alias("holders")),
            "inner",
        )
        .groupBy("item")
        .agg(sort_array(collect_list(struct("shingle", "holders"))).alias("own"))
    )
    return items.join(shingle_counts_df, "item").select(
        "item.item_id", "content.words", "own.shingle", "own.holders"
    )


def _write_blocks(items: DataFrame, block_words: int, folder: Folder) -> list[str]:
    """Partition items into Parquet files of about ``block_words`` words and return the paths."""
    item_size = greatest(size("words"), lit(_LEAST_ITEM_WORDS))
    n_items, total_words = items.agg(count("*"), F.sum(item_size)).first()
    if not n_items:
        return []
    blocks_df = items.repartition(
        min(ceil(total_words / block_words), n_items), "item_id", "words"
    )
    return [unquote(path) for path in materialize(blocks_df, folder).inputFiles()]


def _read_block(path: str) -> list[_BenchmarkItem]:
    with open_file(path) as file:
        columns = pq.ParquetFile(file).read(use_threads=False).to_pydict()

    def to_uint64(hashes: list[int]) -> np.ndarray:
        return np.array(hashes).view(np.uint64)

    return [
        _BenchmarkItem(
            item_id, to_uint64(words), to_uint64(shingles), 1 / np.array(item_counts)
        )
        for item_id, words, shingles, item_counts in zip(*columns.values())
    ]


def _scan_for_leaks(
    texts: DataFrame, block_paths: list[str], config: MatchConfig
) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        words = split_normalized_words(batch["text"])
        return batch["key"], words.hashes(), words.offsets

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_path = None
        matcher = None
        scan_order = block_paths
        for buffered in group_batches(
            slice_batches(batches, "text", _SLICE_BYTES), _HELD_BYTES
        ):
            hashed_batches = list(map(hash_batch, buffered))
            # Alternate the scan direction so each group of batches reuses the last block's index.
            scan_order = scan_order[::-1]
            for path in scan_order:
                if path != indexed_path:
                    indexed_path = path
                    matcher = _Matcher(_read_block(path), config)
                for keys, hashes, offsets in hashed_batches:
                    if matches := matcher.best_matches(hashes, offsets):
                        rows = [row for row, _ in matches]
                        leaks = pa.array(matches.values(), _LEAK)
                        yield pa.record_batch({"key": keys.take(rows), "leak": leaks})
            del buffered, hashed_batches

    key_type = texts.schema["key"].dataType.simpleString()
    leak_type = "struct<item_id: long, similarity: double, start_word: long>"
    return texts.mapInArrow(scan_partition, f"key {key_type}, leak {leak_type}")


def _anchors(item: _BenchmarkItem, config: MatchConfig) -> np.ndarray:
    """Return enough of the item's highest-weighted shingles that any match must contain one."""
    order = np.argsort(item.weights, kind="stable")
    cum_weights = np.cumsum(item.weights[order])
    return item.shingles[
        order[cum_weights / cum_weights[-1] >= config.min_similarity - 1e-9]
    ]


def _find_best_window(
    item: _BenchmarkItem, shingles: np.ndarray, span: int
) -> tuple[float, int]:
    """Return the similarity and first match position of the best window of ``span`` shingles.

    Ties go to the earliest window.
    """
    item_shingles = item.shingles.view(np.int64)
    shingles = shingles.view(np.int64)
    shingle_ids = item_shingles.searchsorted(shingles)
    positions = np.flatnonzero(item_shingles.take(shingle_ids, mode="clip") == shingles)
    positions = positions[np.argsort(shingle_ids[positions], kind="stable")]
    shingle_ids = shingle_ids[positions]
    # Only the first occurrence of a shingle within a window contributes to that window's score.
    prev_positions = np.where(run_start_mask(shingle_ids), -1, np.roll(positions, 1))
    weights = item.weights[shingle_ids]
    n_bins = len(shingles) + 1
    increments = np.bincount(
        np.maximum(prev_positions, positions - span) + 1, weights, n_bins
    )
    scores = np.cumsum(increments - np.bincount(positions + 1, weights, n_bins))
    start = np.argmax(scores >= scores.max() * (1 - _ROUNDING))
    in_window = (start <= positions) & (positions < start + span)
    return (
        item.weights[np.unique(shingle_ids[in_window])].sum() / item.weights.sum(),
        positions[in_window].min(),
    )


class _Matcher:
    """Matches texts against one block of benchmark items using an inverted index of anchors."""

    def __init__(self, items: list[_BenchmarkItem], config: MatchConfig) -> None:
        self._items, self._matching = items, config
        self._widths = np.array(
            [config.window_words(len(item.words)) for item in items], int
        )
        item_anchors = [_anchors(item, config) for item in items]
        anchors = np.concatenate([np.empty(0, np.uint64), *item_anchors])
        order = np.argsort(anchors)
        self._anchors = anchors[order]
        self._numbers = np.repeat(np.arange(len(items)), list(map(len, item_anchors)))[
            order
        ]
        # Prefilter on the low hash bits to skip the binary search for nearly all shingles.
        self._listed = np.zeros(_FILTER_MASK + 1, bool)
        self._listed[anchors & _FILTER_MASK] = True

    def best_matches(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], tuple]:
        """Return the most similar match per (text index, item index); ties go to the earliest."""
        shingle_words = self._matching.shingle_words
        threshold = self._matching.min_similarity
        best = {}
        for row, item_idx, start, end in self._candidates(hashes, offsets):
            item = self._items[item_idx]
            best_similarity = best.get((row, item_idx), (None, 0.0))[1]
            if best_similarity == 1:
                continue
            shingles = shingle_hashes(hashes[start:end], shingle_words)
            similarity, position = _find_best_window(
                item, shingles, self._widths[item_idx] - shingle_words + 1
            )
            if (
                similarity > best_similarity + _ROUNDING
                and similarity >= threshold - _ROUNDING
            ):
                best[row, item_idx] = (
                    item.item_id,
                    similarity,
                    start + position - offsets[row],
                )
        return best

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield text index, item index, start and end for the merged windows around anchor hits."""
        shingle_words = self._matching.shingle_words
        for positions, item_indices in self._hits(hashes):
            rows = offsets.searchsorted(positions, side="right") - 1
            in_bounds = np.flatnonzero(positions + shingle_words <= offsets[rows + 1])
            order = in_bounds[np.argsort(item_indices[in_bounds], kind="stable")]
            rows = rows[order]
            item_indices = item_indices[order]
            positions = positions[order]
            starts = np.maximum(
                positions + shingle_words - self._widths[item_indices], offsets[rows]
            )
            ends = np.minimum(positions + self._widths[item_indices], offsets[rows + 1])
            is_start = run_start_mask(item_indices) | (starts >= np.roll(ends, 1))
            ranges = [
                rows[is_start],
                item_indices[is_start],
                starts[is_start],
                ends[np.roll(is_start, -1)],
            ]
            yield from np.column_stack(ranges).tolist()

    def _hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word positions of anchor hits, in order, with their item indices.

        Hits are yielded in bounded chunks because texts can be long and many items can share an
        anchor.
        """
        shingle_words = self._matching.shingle_words
        for start in range(0, len(hashes), _WINDOWS_AT_ONCE):
            shingles = shingle_hashes(
                hashes[start : start + _WINDOWS_AT_ONCE + shingle_words - 1],
                shingle_words,
            )
            positions = np.flatnonzero(
                self._listed.take((shingles & _FILTER_MASK).view(np.int64))
            )
            lower_bounds = self._anchors.searchsorted(shingles[positions])
            counts = (
                self._anchors.searchsorted(shingles[positions], side="right")
                - lower_bounds
            )
            for chunk in chunk_by_size(counts, _WINDOWS_AT_ONCE):
                item_indices = self._numbers[
                    concat_ranges(lower_bounds[chunk], counts[chunk])
                ]
                yield np.repeat(start + positions[chunk], counts[chunk]), item_indices
