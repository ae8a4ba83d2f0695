"""Batch tokenization with the ``tokenizers`` library, caching the token ids of distinct words."""

import hashlib
import json
import os
import string
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleettally.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets

MAX_CACHE_BYTES = 32 << 20

_WORDS_PER_CALL = 256
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class BatchTokenizer:
    """Batch encoder whose output matches ``tokenizers`` with ``add_special_tokens=False``.

    A byte-level tokenizer always starts a token at a space that precedes a word, and at punctuation
    that follows a letter. Texts are split at these boundaries, and each task caches the token ids
    of the words it has encoded. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, path: str | Path) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        digest = hashlib.sha256(self._definition.encode()).hexdigest()
        self.version = f"{Path(path).stem}@{digest[:8]}"

        config = json.loads(self._definition)
        added_id_bounds = [token["id"] + 1 for token in config["added_tokens"]]
        vocab_size = max([len(config["model"]["vocab"]), *added_id_bounds])
        self.id_type = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
        self._by_words = _splits_on_word_boundaries(config)
        added_bytes = "".join(
            token["content"] for token in config["added_tokens"]
        ).encode()
        added_lead_bytes = b"".join(
            token["content"].encode()[:1] for token in config["added_tokens"]
        )
        self._is_letter = _byte_set(string.ascii_letters.encode())
        self._is_stop = _byte_set(b".,;:!?") & ~_byte_set(added_bytes)
        self._opens_word = ~_byte_set(
            bytes(range(33)) + _UNICODE_SPACE_LEAD_BYTES + added_lead_bytes
        )
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null text yields no tokens."""
        if not self._by_words:
            return self._by_library(texts.fill_null("").to_pylist())
        data, offsets = flatten_bytes(texts)
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[:-2] = (data[:-1] == ord(" ")) & self._opens_word.take(data[1:])
        before_punct = np.flatnonzero(self._is_stop.take(data[1:]))
        boundaries[before_punct[self._is_letter[data[before_punct]]] + 1] = True
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)

        words = to_binary_array(data, boundaries).dictionary_encode()
        packed_ids, byte_offsets = flatten_bytes(
            self._recall(words.dictionary).take(words.indices)
        )
        return (
            packed_ids.view(self.id_type),
            byte_offsets[boundaries.searchsorted(offsets)] // self.id_type.itemsize,
        )

    @cached_property
    def _library(self) -> Tokenizer:
        # Disable tokenizer threads by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._library.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    def _by_library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._library.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        ids = pa.array(ids, pa.list_(pa.from_numpy_dtype(self.id_type)))
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the packed token ids of distinct words, encoding and caching any misses."""
        if self._known_words.nbytes + self._known_ids.nbytes > MAX_CACHE_BYTES:
            self._known_words = self._known_ids = pa.array([], pa.binary())
        word_indices = (
            pc.index_in(self._known_words, words).fill_null(len(words)).to_numpy()
        )
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[word_indices] = np.arange(len(word_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(word_indices) + np.arange(len(misses))
        self._known_words = pa.concat_arrays([self._known_words, words.take(misses)])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._learn(words.take(misses))]
        )
        return self._known_ids.take(cache_indices[:-1])

    def _learn(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the ids per word by token byte length."""
        data, offsets = flatten_bytes(words)
        starts = offsets[:-1]
        padded = np.pad(data, (0, 1))
        can_concat = (padded[starts] == ord(" ")) & self._opens_word[padded[starts + 1]]
        can_concat &= np.diff(offsets) > 1
        can_concat[::_WORDS_PER_CALL] = False
        chunks = to_binary_array(data, np.append(starts[~can_concat], len(data))).cast(
            pa.string()
        )
        ids, _ = self._by_library(chunks.to_pylist())
        return to_binary_array(
            ids, lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        )


def _byte_set(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


def _splits_on_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens_are_simple = all(
        token["content"].isascii()
        and " " not in token["content"]
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and added_tokens_are_simple
    )
