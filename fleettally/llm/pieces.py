"""SentencePiece encoding and decoding of whole texts, for unigram and BPE models.

The ``sentencepiece`` library is used only to load the model and normalise text. Each batch is split
into words, and its distinct words are segmented together by ``viterbi``. User-defined symbols are
extracted beforehand as single tokens, using leftmost-longest matching.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from fleettally.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    flatten_bytes,
    flatten_code_points,
    lengths_to_offsets,
    value_lengths,
)
from fleettally.llm.frames import make_batch_udf, sanitize_text, with_fields
from fleettally.llm.viterbi import Lattice

SPACE_MARKER = "▁"

_SLICE_BYTES = 1 << 20
_PieceType = ModelProto.SentencePiece.Type


@dataclass(frozen=True, eq=False)
class PieceModel:
    """A model that encodes and decodes batches on executors. Create with ``load_piece_model``.

    ``surfaces`` holds the decoded bytes of every piece twice: first all the mid-text forms, then
    all the start-of-text forms.
    """

    content: bytes
    lattice: Lattice
    surfaces: pa.Array
    unknown: int
    byte_ids: np.ndarray | None
    symbols: Mapping[str, int]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        normalized = [
            self._normalizer.normalize(text or "") for text in texts.to_pylist()
        ]
        code_points, offsets = flatten_code_points(normalized)
        boundaries = np.ones(len(code_points) + 1, bool)
        boundaries[1:-1] = ~self.lattice.may_join(code_points)
        boundaries[offsets] = True
        for start, end in self._symbol_spans(normalized, offsets):
            boundaries[start:end] = False
            boundaries[[start, end]] = True
        boundaries = np.flatnonzero(boundaries)

        words = to_binary_array(code_points, boundaries).dictionary_encode()
        packed_ids, byte_offsets = flatten_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        ids = packed_ids.view(np.int32)
        offsets = byte_offsets[boundaries.searchsorted(offsets)] // 4
        if self.byte_ids is None:
            ids, offsets = self._merge_unknown_runs(ids, offsets)
        return to_list_array(ids, offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids, treating null and out-of-range ids as the unknown piece."""
        vocab_size = len(self.surfaces) // 2
        offsets = lengths_to_offsets(value_lengths(id_lists))
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids >= vocab_size), self.unknown, ids)
        non_empty = np.append(
            np.flatnonzero((value_lengths(self.surfaces) > 0)[ids]), len(ids)
        )
        first_non_empty = non_empty[non_empty.searchsorted(offsets[:-1])]
        ids[first_non_empty[first_non_empty < offsets[1:]]] += vocab_size
        data, byte_offsets = flatten_bytes(self.surfaces.take(ids))
        return pa.array(
            map(_decode_utf8, to_binary_array(data, byte_offsets[offsets]).to_pylist()),
            pa.string(),
        )

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    def _symbol_spans(
        self, texts: list[str], offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if not self.symbols:
            return
        pattern = re.compile(
            "|".join(map(re.escape, sorted(self.symbols, key=len, reverse=True)))
        )
        for text, offset in zip(texts, offsets.tolist()):
            for match in pattern.finditer(text):
                yield offset + match.start(), offset + match.end()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, given as packed code points, into packed piece ids."""
        packed_symbols = pa.array(
            [symbol.encode("utf-32-le") for symbol in self.symbols], pa.binary()
        )
        ids = pa.array(
            [np.int32(piece_id).tobytes() for piece_id in self.symbols.values()],
            pa.binary(),
        )
        encoded = ids.take(pc.index_in(words, packed_symbols))
        needs_segmentation = encoded.is_null()
        return pc.replace_with_mask(
            encoded, needs_segmentation, self._segment(words.filter(needs_segmentation))
        )

    def _segment(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        code_points = data.view(np.uint32)
        offsets = offsets // 4
        end_ids = self.lattice.segment(code_points, offsets)
        counts = (end_ids >= 0).astype(int)
        is_unknown = end_ids == self.lattice.none
        fallback_ids = self.unknown
        if self.byte_ids is not None:
            utf8_bytes, byte_offsets = flatten_bytes(
                pa.array(map(chr, code_points[is_unknown]), pa.string())
            )
            counts[is_unknown], fallback_ids = (
                np.diff(byte_offsets),
                self.byte_ids[utf8_bytes],
            )
        ids = np.repeat(end_ids, counts).astype(np.int32)
        ids[ids == self.lattice.none] = fallback_ids
        return to_binary_array(ids, lengths_to_offsets(counts)[offsets])

    def _merge_unknown_runs(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keep = np.ones(len(ids) + 1, bool)
        keep[1:-1] = (ids[1:] != self.unknown) | (ids[:-1] != self.unknown)
        keep[offsets] = True
        return ids[keep[:-1]], lengths_to_offsets(keep[:-1])[offsets]


def load_piece_model(path: str | Path) -> PieceModel:
    """Read a SentencePiece model file."""
    content = Path(path).read_bytes()
    model = ModelProto.FromString(content)
    model_type = model.trainer_spec.model_type
    normalizer_spec = model.normalizer_spec
    if model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and byte-pair models are supported")

    def get_piece_ids(piece_type: int) -> dict[str, int]:
        return {
            p.piece: piece_id
            for piece_id, p in enumerate(model.pieces)
            if p.type == piece_type
        }

    if get_piece_ids(_PieceType.UNUSED):
        raise ValueError("pieces that are marked as unused are not supported")
    scores = np.array([piece.score for piece in model.pieces], np.float32)
    byte_pieces = get_piece_ids(_PieceType.BYTE)
    dummy_prefix = (
        SPACE_MARKER
        if normalizer_spec.add_dummy_prefix or normalizer_spec.remove_extra_whitespaces
        else ""
    )
    unk_surface = model.trainer_spec.unk_surface
    return PieceModel(
        content=content,
        lattice=Lattice(
            get_piece_ids(_PieceType.NORMAL),
            scores,
            by_merges=model_type == TrainerSpec.BPE,
        ),
        surfaces=pa.array(
            _get_surface_bytes(p, unk_surface, prefix)
            for prefix in ("", dummy_prefix)
            for p in model.pieces
        ),
        unknown=min(get_piece_ids(_PieceType.UNKNOWN).values()),
        byte_ids=(
            np.array([byte_pieces[f"<0x{byte:02X}>"] for byte in range(256)])
            if byte_pieces
            else None
        ),
        symbols=get_piece_ids(_PieceType.USER_DEFINED),
    )


def encode_pieces(
    docs: DataFrame, model: PieceModel, output_col: str = "piece_ids"
) -> DataFrame:
    """Add the piece ids of each ``text``, matching ``sentencepiece``. Null gives an empty list."""
    encode_udf = make_batch_udf(model.encode, "array<int>", _SLICE_BYTES)
    return docs.withColumn(output_col, encode_udf(sanitize_text()))


def encode_and_verify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and ``round_trip`` (whether the ids decode to the input).

    Equivalent to ``encode_pieces`` followed by ``decode_pieces``, but uses one Python worker
    instead of two.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        counts = value_lengths(ids).astype(np.int64)
        round_trip = pc.equal(model.decode(ids), texts)
        return to_struct_array(piece_ids=ids, n_pieces=counts, round_trip=round_trip)

    schema = "piece_ids array<int>, n_pieces long, round_trip boolean"
    return with_fields(
        docs, make_batch_udf(encode_batch, schema, _SLICE_BYTES)(sanitize_text())
    )


def decode_pieces(
    df: DataFrame,
    model: PieceModel,
    ids_col: str = "piece_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add the decoded text of each list of ids. A null list decodes to an empty string.

    Decoding reverses encoding, except that the model's normalisation is not undone and ``▁``
    decodes to a space.
    """
    decode_udf = make_batch_udf(model.decode, "string")
    return df.withColumn(output_col, decode_udf(col(ids_col).cast("array<int>")))


def _get_surface_bytes(
    piece: ModelProto.SentencePiece, unk_surface: str, strip_prefix: str
) -> bytes:
    if piece.type == _PieceType.BYTE:
        return bytes.fromhex(piece.piece[3:5])
    if piece.type in (_PieceType.NORMAL, _PieceType.USER_DEFINED):
        return (
            piece.piece.removeprefix(strip_prefix).replace(SPACE_MARKER, " ").encode()
        )
    return unk_surface.encode() if piece.type == _PieceType.UNKNOWN else b""


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
