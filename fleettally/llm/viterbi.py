"""Vectorised Viterbi segmentation of words into vocabulary pieces.

For a unigram model, the best path maximises the sum of scores. For a byte-pair encoding (BPE)
model, the scores are merge ranks instead. The BPE segmentation is the only one in which no merge
would cross the boundary between any two adjacent pieces, so the same lattice finds it when all
other transitions are disallowed.
"""

from collections.abc import Iterator, Mapping
from functools import cached_property

import numpy as np

from fleettally.llm.arrays import flatten_code_points, run_start_mask

# Longer words are too rare to amortise the cost of a vectorised step.
MAX_BATCHED_LENGTH = 64

_HASH_BASE = 0x9E3779B97F4A7C15
_DIRECTORY_BITS = 19
_CHUNK_SIZE = 1 << 14
_PAIR_CACHE_SIZE = 1 << 18
_NUM_CODE_POINTS = 0x110000
_NO_MERGE_RANK = np.iinfo(np.int32).max


class Lattice:
    """Segmentation lattice over sorted piece hashes. Id ``len(scores)`` means "no piece"."""

    def __init__(
        self, piece_to_id: Mapping[str, int], scores: np.ndarray, by_merges: bool
    ) -> None:
        self.none = vocab_size = len(scores)
        self._by_merges, self._known_pairs = by_merges, {}
        ids = np.array(list(piece_to_id.values()))
        self._lengths = np.ones(vocab_size + 1, np.intp)
        self._hashes = np.zeros(vocab_size + 1, np.uint64)
        self._lengths[ids], self._hashes[ids] = list(map(len, piece_to_id)), list(
            map(_hash_piece, piece_to_id)
        )
        self._longest = int(self._lengths.max())
        self._powers = np.array(
            [_HASH_BASE**n % 2**64 for n in range(self._longest + 1)], np.uint64
        )

        self._key_ids = np.append(ids[np.argsort(self._hashes[ids])], vocab_size)
        self._keys = np.append(self._hashes[self._key_ids[:-1]], np.uint64(2**64 - 1))
        self._scores = np.full(vocab_size + 1, -np.inf, np.float32)
        self._scores[ids] = 0 if by_merges else scores[ids]

        code_points, offsets = flatten_code_points(list(piece_to_id))
        if not set(map(chr, np.unique(code_points))) <= piece_to_id.keys():
            raise ValueError("every character of a piece must be a piece itself")
        bigrams = np.stack([code_points[:-1], code_points[1:]])
        self._neighbours = np.unique(
            np.delete(bigrams, offsets[1:-1] - 1, axis=1), axis=1
        )
        if by_merges:
            self._learn_merges(piece_to_id, scores)

    def may_join(self, code_points: np.ndarray) -> np.ndarray:
        """Return whether each pair of adjacent code points occurs in any piece."""
        char_ids, bigram_table = self._neighbour_table
        char_ids = char_ids.take(code_points)
        return bigram_table.take(char_ids[:-1] * len(bigram_table) + char_ids[1:])

    def segment(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Segment a batch of words, returning the id of the piece ending at each code point, or -1.

        Words must be split wherever ``may_join`` is false. Unknown characters get the id ``none``.
        """
        ids_by_end = np.full(len(code_points), -1)
        lengths = np.diff(offsets)
        order = np.argsort(lengths, kind="stable")
        for group in np.split(order, np.flatnonzero(run_start_mask(lengths[order])))[
            1:
        ]:
            positions = offsets[group] + np.arange(lengths[group[0]])[:, None]
            if len(positions) <= MAX_BATCHED_LENGTH:
                backpointers = self._best_last_pieces(code_points[positions])
            else:
                backpointers = np.column_stack(
                    [self._walk_alone(word) for word in code_points[positions].T]
                )
            active_words = np.arange(len(group))
            cursors = np.full(len(group), len(positions))
            while len(active_words):
                piece_ids = backpointers[cursors, active_words]
                ids_by_end[positions[cursors - 1, active_words]] = piece_ids
                cursors = cursors - self._lengths[piece_ids]
                active_words = active_words[cursors > 0]
                cursors = cursors[cursors > 0]
        return ids_by_end

    def _best_last_pieces(self, code_points: np.ndarray) -> np.ndarray:
        """Return backpointers (each prefix's last piece) for equal-length words, one per column."""
        word_length, num_words = code_points.shape
        prefix_hashes = np.zeros((word_length + 1, num_words), np.uint64)
        best_scores = np.zeros((word_length + 1, num_words), np.float32)
        backpointers = np.full((word_length + 1, num_words), self.none)
        for end in range(1, word_length + 1):
            prefix_hashes[end] = (
                prefix_hashes[end - 1] + code_points[end - 1] + 1
            ) * np.uint64(_HASH_BASE)
            starts = slice(max(end - self._longest, 0), end)
            shifts = self._powers[end - starts.start : 0 : -1, None]
            piece_ids = self._probe(
                (prefix_hashes[end] - prefix_hashes[starts] * shifts).ravel()
            )
            path_scores = best_scores[starts].ravel() + self._scores.take(piece_ids)
            if self._by_merges:
                previous_ids = backpointers[starts].ravel()
                transitions = np.flatnonzero(
                    (path_scores > -np.inf) & (previous_ids != self.none)
                )
                path_scores[
                    transitions[
                        self._would_merge(
                            previous_ids[transitions], piece_ids[transitions]
                        )
                    ]
                ] = -np.inf
            best_indices = path_scores.reshape(-1, num_words).argmax(
                axis=0
            ) * num_words + np.arange(num_words)
            best_scores[end], backpointers[end] = (
                path_scores[best_indices],
                piece_ids[best_indices],
            )
        return backpointers

    def _walk_alone(self, code_points: np.ndarray) -> list[int]:
        """Return backpointers for one long word, using a scalar loop over its matching pieces."""
        best_scores = [0.0] + [-np.inf] * len(code_points)
        backpointers = [self.none] * (len(code_points) + 1)
        for start, end, piece_id, score in self._occurrences(code_points):
            if (path_score := best_scores[start] + score) > best_scores[end]:
                if not (
                    self._by_merges
                    and start
                    and self._pair_would_merge(backpointers[start], piece_id)
                ):
                    best_scores[end], backpointers[end] = path_score, piece_id
        return backpointers

    def _occurrences(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield ``(start, end, id, score)`` for every piece found in a word, ordered by start."""
        for chunk_start in range(0, len(code_points), _CHUNK_SIZE):
            chunk_size = min(_CHUNK_SIZE, len(code_points) - chunk_start)
            hashes = np.zeros(chunk_size, np.uint64)
            piece_ids = np.full((chunk_size, self._longest), self.none)
            for step in range(self._longest):
                next_chars = code_points[
                    chunk_start + step : chunk_start + step + chunk_size
                ]
                hashes = (hashes[: len(next_chars)] + next_chars + 1) * np.uint64(
                    _HASH_BASE
                )
                piece_ids[: len(hashes), step] = self._probe(hashes)
            starts, steps = np.nonzero(self._scores[piece_ids] > -np.inf)
            matched_ids = piece_ids[starts, steps]
            columns = (
                chunk_start + starts,
                chunk_start + starts + steps + 1,
                matched_ids,
                self._scores[matched_ids],
            )
            yield from zip(*(column.tolist() for column in columns))

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        """Look up piece ids by hash. The top bits select the first sorted key to check."""
        positions = self._directory.take(
            (hashes >> 64 - _DIRECTORY_BITS).view(np.int64)
        )
        probed_keys = self._keys.take(positions)
        unresolved = np.flatnonzero(probed_keys < hashes)
        positions[unresolved] = self._keys.searchsorted(hashes[unresolved])
        probed_keys[unresolved] = self._keys[positions[unresolved]]
        return np.where(probed_keys == hashes, self._key_ids.take(positions), self.none)

    def _would_merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether a BPE merge would cross the boundary between each pair of pieces.

        Both pieces' merges are undone in reverse order. The two parts at the boundary would have
        merged if their merge ranks before the one just undone; ties go to the leftmost merge.
        """
        would_merge = np.zeros(len(left), bool)
        pending_pairs = np.arange(len(left))
        rank_limit = np.full(len(left), _NO_MERGE_RANK)
        while len(pending_pairs):
            merged_hashes = (
                self._hashes[left] * self._powers[self._lengths[right]]
                + self._hashes[right]
            )
            crosses_boundary = self._ranks[self._probe(merged_hashes)] < rank_limit
            would_merge[pending_pairs[crosses_boundary]] = True
            rank_limit = np.maximum(self._ranks[left], self._ranks[right] + 1)
            remaining = np.flatnonzero(~crosses_boundary & (rank_limit > 0))
            pending_pairs = pending_pairs[remaining]
            rank_limit = rank_limit[remaining]
            left, right = left[remaining], right[remaining]
            undo_left = self._ranks[left] > self._ranks[right]
            left = np.where(undo_left, self._halves[1][left], left)
            right = np.where(undo_left, right, self._halves[0][right])
        return would_merge

    def _pair_would_merge(self, left: int, right: int) -> bool:
        if (left, right) not in self._known_pairs:
            if len(self._known_pairs) >= _PAIR_CACHE_SIZE:
                self._known_pairs.clear()
            (self._known_pairs[left, right],) = self._would_merge(
                *np.array([[left], [right]])
            )
        return self._known_pairs[left, right]

    def _learn_merges(self, piece_to_id: Mapping[str, int], scores: np.ndarray) -> None:
        """Derive each piece's rank and the pair it is merged from. Single characters rank first."""
        ranks = np.unique(-scores, return_inverse=True)[1] + 1
        self._ranks = np.append(
            np.where(self._lengths[:-1] > 1, ranks, -1), _NO_MERGE_RANK
        )
        self._halves = np.tile(np.arange(self.none), (2, 1))
        piece_to_rank = dict(
            zip(piece_to_id, ranks[list(piece_to_id.values())].tolist())
        )
        for piece, piece_id in piece_to_id.items():
            parts = _find_final_merge_parts(piece, piece_to_rank)
            if len(parts) == 2:
                self._halves[:, piece_id] = piece_to_id[parts[0]], piece_to_id[parts[1]]
            elif len(parts) > 2:
                self._scores[piece_id] = -np.inf
        if (self._ranks[self._halves] > self._ranks[:-1]).any():
            raise ValueError(
                "a piece ranks before one of the pieces that it is merged from"
            )

    @cached_property
    def _directory(self) -> np.ndarray:
        bucket_starts = (
            np.arange(1 << _DIRECTORY_BITS, dtype=np.uint64) << 64 - _DIRECTORY_BITS
        )
        return self._keys.searchsorted(bucket_starts).astype(
            np.min_scalar_type(len(self._keys))
        )

    @cached_property
    def _neighbour_table(self) -> tuple[np.ndarray, np.ndarray]:
        alphabet = np.unique(self._neighbours)
        char_ids = np.zeros(_NUM_CODE_POINTS, np.int32)
        char_ids[alphabet] = np.arange(1, len(alphabet) + 1)
        bigram_table = np.zeros((len(alphabet) + 1,) * 2, bool)
        bigram_table[*char_ids[self._neighbours]] = True
        return char_ids, bigram_table


def _hash_piece(piece: str) -> int:
    hash_value = 0
    for character in piece:
        hash_value = (hash_value + ord(character) + 1) * _HASH_BASE % 2**64
    return hash_value


def _find_final_merge_parts(piece: str, piece_to_rank: Mapping[str, int]) -> list[str]:
    """Apply BPE merges to a piece's characters until two parts remain or no merge applies."""
    parts = list(piece)
    while len(parts) > 2:
        ranks = [
            piece_to_rank.get(left + right, _NO_MERGE_RANK)
            for left, right in zip(parts, parts[1:])
        ]
        if (min_rank := min(ranks)) == _NO_MERGE_RANK:
            break
        index = ranks.index(min_rank)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts
