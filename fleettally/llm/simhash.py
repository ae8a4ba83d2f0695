"""SimHash fingerprints of sliding windows, and an index for searching them by Hamming distance."""

from itertools import combinations

import numpy as np

from fleettally.llm.arrays import concat_ranges

BLOCKS = 3
BLOCK_BITS = 21
MAX_WINDOW_LENGTH = 255


class BitCounts:
    """Prefix sums for each of the 64 bit positions over a sequence of feature hashes.

    Eight counters are packed into each 64-bit word. Carries between them cancel when two rows are
    subtracted, so counts are exact for windows of at most ``MAX_WINDOW_LENGTH`` features.
    """

    def __init__(self, features: np.ndarray) -> None:
        bits = np.unpackbits(features.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        self._sums = np.zeros((len(features) + 1, 8), np.uint64)
        np.cumsum(bits, axis=0, out=self._sums[1:])

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the SimHash (bitwise majority) of every window of ``window_size`` features."""
        counts = (self._sums[window_size:] - self._sums[:-window_size]).view(np.uint8)
        return np.packbits(counts > window_size // 2).view(np.uint64)


class HammingIndex:
    """Hamming distance index using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints within distance ``radius`` differ by at most ``radius // BLOCKS`` bits in at least
    one block. Each block's table stores all such variants, so one lookup per block finds every
    match.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        bits = [1 << bit for bit in range(BLOCK_BITS)]
        flip_masks = [
            sum(combo)
            for n in range(radius // BLOCKS + 1)
            for combo in combinations(bits, n)
        ]
        for block in range(BLOCKS):
            keys = (
                (_block(fingerprints, block)[:, None] ^ flip_masks)
                .ravel()
                .astype(np.int32)
            )
            order = np.argsort(keys).astype(np.int32)
            has_key = np.zeros(1 << BLOCK_BITS, bool)
            has_key[keys] = True
            self._tables.append((has_key, keys[order], order // len(flip_masks)))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all pairs within the radius."""
        pairs = []
        for block, (has_key, keys, fingerprint_indices) in enumerate(self._tables):
            query_keys = _block(queries, block)
            hits = np.flatnonzero(has_key.take(query_keys))
            query_keys = query_keys[hits].astype(np.int32)
            starts = keys.searchsorted(query_keys)
            counts = keys.searchsorted(query_keys, side="right") - starts
            hits = np.repeat(hits, counts)
            candidates = fingerprint_indices[concat_ranges(starts, counts)]
            is_match = (
                np.bitwise_count(queries[hits] ^ self._fingerprints[candidates])
                <= self._radius
            )
            pairs.append(
                hits[is_match] * len(self._fingerprints) + candidates[is_match]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), len(self._fingerprints))


def _block(fingerprints: np.ndarray, block_index: int) -> np.ndarray:
    return (fingerprints >> BLOCK_BITS * block_index & (1 << BLOCK_BITS) - 1).view(
        np.int64
    )
