"""Find identical byte windows within a single task using bucket-pointer refinement.

Based on Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2007).
Sorting stops at the window length, and all unresolved buckets are refined at once.
"""

import numpy as np

from fleettally.llm.arrays import (
    mix_hashes,
    is_duplicated,
    concat_ranges,
    run_start_mask,
)

INITIAL_DEPTH = 7
MAX_RUN_LENGTH = 256


def bucket_pointers(data: np.ndarray, labels: np.ndarray, depth: int) -> np.ndarray:
    """Return the start of each suffix's bucket in the suffix array sorted to ``depth`` bytes.

    Among suffixes whose bytes all have the same label, pointers are equal if and only if the first
    ``depth`` bytes match. Labels are only used to keep the initial buckets small.
    """
    sorted_depth = min(INITIAL_DEPTH, depth)
    prefix_keys = (
        _uint64_prefixes(data) >> (64 - 8 * sorted_depth)
        | labels.astype(np.uint64) << 56
    )
    suffixes = np.argsort(prefix_keys)
    ranks = np.arange(len(data))
    is_bucket_start = run_start_mask(prefix_keys[suffixes])
    pointers = np.full(len(data) + depth, -1)
    pointers[suffixes] = np.maximum.accumulate(ranks * is_bucket_start)
    while sorted_depth < depth:
        unresolved = np.flatnonzero(
            ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        )
        suffixes = suffixes[unresolved]
        ranks = ranks[unresolved]
        is_bucket_start = is_bucket_start[unresolved]
        offset = min(sorted_depth, depth - sorted_depth)
        next_pointers = pointers[suffixes + offset]
        to_split = _members_of_mixed_buckets(is_bucket_start, next_pointers)
        keys = pointers[suffixes[to_split]] << 32 | next_pointers[to_split] + 1
        order = np.argsort(keys, kind="stable")
        suffixes[to_split], is_bucket_start[to_split] = suffixes[
            to_split[order]
        ], run_start_mask(keys[order])
        pointers[suffixes[to_split]] = np.maximum.accumulate(
            ranks[to_split] * is_bucket_start[to_split]
        )
        sorted_depth += offset
    return pointers[: len(data)]


def window_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, gram_size: int
) -> dict[str, np.ndarray]:
    """Split each text's windows into runs that share a minimizer (the smallest q-gram hash).

    Identical windows get the same ``bucket`` regardless of position. Each run also has its ``text``
    index, the offset of its ``first`` window, its window ``count``, and an ``echoed`` flag that is
    set if its minimizer is selected at more than one position in ``data``.
    """
    width = window - gram_size + 1
    hashes = _gram_hashes(data, gram_size)
    minimizers = _sliding_extreme(np.minimum, hashes, width)
    ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    bounds = np.unique(
        np.concatenate([np.flatnonzero(run_start_mask(minimizers)), offsets, ends])
    )
    n_chunks = -(-np.diff(bounds) // MAX_RUN_LENGTH)
    starts = np.repeat(bounds[:-1], n_chunks) + MAX_RUN_LENGTH * concat_ranges(
        0, n_chunks
    )
    counts = np.diff(starts, append=len(data))
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts < ends[text_indices]
    starts = starts[in_bounds]
    counts = counts[in_bounds]
    text_indices = text_indices[in_bounds]

    selected = hashes[:0]
    if len(minimizers):
        selected = hashes[
            hashes == _sliding_extreme(np.maximum, np.pad(minimizers, width - 1), width)
        ]
    return {
        "text": text_indices,
        "bucket": minimizers[starts].view(np.int64),
        "first": (starts - offsets[text_indices]).astype(np.int32),
        "count": counts.astype(np.int32),
        "echoed": np.isin(minimizers[starts], selected[is_duplicated(selected)]),
    }


def _members_of_mixed_buckets(
    is_bucket_start: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return the indices of all elements in buckets with more than one distinct key."""
    bounds = np.append(np.flatnonzero(is_bucket_start), len(is_bucket_start))
    mixed = (
        np.searchsorted(bounds, np.flatnonzero(run_start_mask(keys) & ~is_bucket_start))
        - 1
    )
    mixed = mixed[run_start_mask(mixed)]
    return concat_ranges(bounds[mixed], bounds[mixed + 1] - bounds[mixed])


def _uint64_prefixes(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian uint64, zero-padded past the end."""
    return np.ndarray(len(data), ">u8", np.pad(data, (0, 8)), strides=1).astype(
        np.uint64
    )


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    length = min(gram_size, 8)
    hashes = mix_hashes(_uint64_prefixes(data) >> (64 - 8 * length))
    while length < gram_size:
        step = min(length, gram_size - length)
        hashes = (
            hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * length) + hashes[step:]
        )
        length += step
    return hashes[: max(len(data) - gram_size + 1, 0)]


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values
