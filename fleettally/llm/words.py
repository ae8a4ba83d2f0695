"""Split batches of texts into words and hash their shingles."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleettally.llm.arrays import mix_hashes, lengths_to_offsets, value_lengths


class Words(NamedTuple):
    """A batch's words in order, encoded as ``codes`` into ``vocabulary``, with per-text offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        distinct_words = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            self.codes
        ]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text produces no words."""
    return nonempty_parts(pc.ascii_split_whitespace(texts))


def nonempty_parts(parts: pa.ListArray) -> Words:
    """Dictionary-encode the parts of split texts, dropping empty and whitespace-only parts."""
    encoded = pc.list_flatten(parts).dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_nonblank = (value_lengths(pc.ascii_trim_whitespace(encoded.dictionary)) > 0)[
        codes
    ]
    return Words(
        encoded.dictionary,
        codes[is_nonblank],
        lengths_to_offsets(is_nonblank)[lengths_to_offsets(value_lengths(parts))],
    )


def shingle_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash every complete sliding window of ``shingle_size`` words."""
    num_shingles = max(len(word_hashes) - shingle_size + 1, 0)
    hashes = word_hashes[:num_shingles]
    for step in range(1, shingle_size):
        hashes = mix_hashes(hashes) + word_hashes[step : step + num_shingles]
    return hashes
