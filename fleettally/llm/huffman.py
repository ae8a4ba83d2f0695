"""Length-limited canonical Huffman coding, vectorized over arrays of token ids."""

from functools import cached_property

import numpy as np

from fleettally.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask

MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_bits`` using package-merge. Unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(f"cannot code {len(used_ids)} ids in at most {max_bits} bits")
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_ids) < 2:
        lengths[used_ids] = 1
        return lengths

    packages, leaves_by_level = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        leaves_by_level.append(order < len(used_ids))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    n_selected = 2 * len(used_ids) - 2
    for is_leaf in reversed(leaves_by_level):
        n_leaves = is_leaf[:n_selected].sum()
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given code lengths, ordered by length and then by id.

    Each sequence is byte-aligned and split into blocks of ``block_tokens`` ids. A block can be
    decoded independently from its checkpoint, the offset of its first bit.
    """

    def __init__(self, lengths: np.ndarray, block_tokens: int) -> None:
        self.lengths = lengths
        self.block_tokens = block_tokens
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._spans = 1 << (self._width - lengths[self._ids].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        span_starts = lengths_to_offsets(self._spans)[:-1].astype(np.uint64)
        self._left_aligned[self._ids] = span_starts << (64 - self._width)

    def block_counts(self, n_tokens: np.ndarray) -> np.ndarray:
        """Return the number of blocks in each sequence."""
        return -(-n_tokens // self.block_tokens)

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return encoded bytes, sequence byte offsets and sequence-relative block checkpoints."""
        n_tokens = np.diff(offsets)
        bit_offsets = lengths_to_offsets(self.lengths.take(ids))
        byte_offsets = lengths_to_offsets((np.diff(bit_offsets[offsets]) + 7) // 8)
        seq_indices, block_starts, _ = self._blocks(n_tokens)
        checkpoints = bit_offsets[block_starts] - bit_offsets[offsets[seq_indices]]

        code_starts = bit_offsets[:-1] + np.repeat(
            (8 * byte_offsets - bit_offsets[offsets])[:-1], n_tokens
        )
        shifted = self._left_aligned.take(ids) >> (code_starts & 31).view(np.uint64)
        # A code plus padding is under 32 bits, so a code starts in every word except the last.
        word_pairs = np.add.reduceat(
            shifted, np.flatnonzero(run_start_mask(code_starts >> 5))
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            checkpoints,
        )

    def decode(
        self, data: np.ndarray, checkpoints: np.ndarray, n_tokens: np.ndarray
    ) -> np.ndarray:
        """Decode token ids from the blocks starting at the bit offsets in ``checkpoints``.

        ``data`` must have 3 trailing padding bytes. All blocks are decoded in lockstep, with one
        table lookup per id.
        """
        _, block_starts, block_sizes = self._blocks(n_tokens)
        order = np.argsort(-block_sizes, kind="stable")
        positions = checkpoints[order].astype(np.int64)
        block_starts = block_starts[order]
        active_counts = np.searchsorted(
            -block_sizes[order], -np.arange(block_sizes.max(initial=0))
        )
        lookahead = np.ndarray(len(data) - 3, ">u4", data, strides=1)
        ids = np.empty(n_tokens.sum(), "<u4")
        for step, n_active in enumerate(active_counts):
            cursors = positions[:n_active]
            next_bits = lookahead[cursors >> 3] << (cursors & 7) & 0xFFFFFFFF
            entries = self._table.take(next_bits >> 32 - self._width)
            ids[block_starts[:n_active] + step] = entries >> 5
            cursors += entries & 31
        return ids

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table mapping each bit pattern to ``id << 5 | length`` for its leading code."""
        return np.repeat(
            (self._ids << 5 | self.lengths[self._ids]).astype(np.uint32), self._spans
        )

    def _blocks(
        self, n_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each block's sequence index, start offset in the flat id array and token count."""
        counts = self.block_counts(n_tokens)
        offsets = lengths_to_offsets(n_tokens)
        seq_indices = np.repeat(np.arange(len(n_tokens)), counts)
        block_starts = offsets[seq_indices] + self.block_tokens * concat_ranges(
            0, counts
        )
        return seq_indices, block_starts, np.diff(block_starts, append=offsets[-1])
