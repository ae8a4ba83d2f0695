"""Tests that compare SentencePiece encoding and decoding with the reference library."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from fleettally.llm.pieces import decode_pieces, encode_pieces, load_piece_model
from fleettally.llm.queries import PIECE_MODEL
from fleettally.llm.tokenizer import tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import rows

TEXTS_STRATEGY = st.lists(st.text() | st.text("abet .-=\n") | st.text(" a"), min_size=1)


@pytest.fixture(scope="module")
def model():
    return load_piece_model(tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.content)


@settings(deadline=None)
@given(texts=TEXTS_STRATEGY)
def test_encode_matches_library_for_arbitrary_text(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encode_matches_library_for_concatenated_pieces(model, library):
    rng = random.Random(9)
    pieces = library.id_to_piece(list(range(259, len(library))))
    texts = pieces + [
        "".join(rng.choices(pieces, k=3)).replace("▁", "") for _ in range(20_000)
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encode_matches_library_for_long_words(model, library):
    rng = random.Random(24)
    texts = [
        "".join(rng.choices(alphabet, k=k))
        for alphabet in ("aeinrst", " a", "-=")
        for k in (70, 3000)
    ]
    texts += [character * 40_001 for character in "a =."]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None)
@given(
    lists=st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999)), min_size=1)
)
def test_decode_matches_library_for_arbitrary_ids(model, library, lists):
    decoded = model.decode(pa.array(lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in lists]


def test_unigram_model_selects_highest_scoring_path(model, tmp_path):
    """Use a synthetic model with the same pieces, random scores and no byte fallback."""
    rng = random.Random(10)
    unigram_proto = ModelProto.FromString(model.content)
    unigram_proto.trainer_spec.model_type, unigram_proto.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        False,
    )
    del unigram_proto.pieces[3:259]
    for piece in unigram_proto.pieces[3:]:
        piece.score = -rng.randrange(1, 4096) / 256
    (tmp_path / "unigram.model").write_bytes(unigram_proto.SerializeToString())

    texts = [*EDGE_CASE_TEXTS[1:], *(generate_prose(rng, 30, "fr") for _ in range(200))]
    library = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    encoded = load_piece_model(tmp_path / "unigram.model").encode(pa.array(texts))
    assert encoded.to_pylist() == library.encode(texts)


def test_user_defined_symbols_match_library(model, tmp_path):
    """Use a synthetic model with the same pieces plus overlapping and nested symbols."""
    rng = random.Random(32)
    extended_proto = ModelProto.FromString(model.content)
    symbols = ["<turn>", "<turn>.<end>", "d>.<t", "\n\n", "\n\n\n", "▁<mask>", "🜁"]
    for symbol in symbols:
        extended_proto.pieces.add(piece=symbol, type="USER_DEFINED")
    (tmp_path / "extended.model").write_bytes(extended_proto.SerializeToString())

    fragments = [*symbols, "<end>", "<mask>", ".", "\n", " ", "the", "re", "<", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    library = SentencePieceProcessor(model_file=str(tmp_path / "extended.model"))
    extended_model = load_piece_model(tmp_path / "extended.model")
    encoded = extended_model.encode(pa.array(texts))
    assert encoded.to_pylist() == library.encode(texts)
    assert extended_model.decode(encoded).to_pylist() == [
        library.decode(ids) for ids in encoded.to_pylist()
    ]


def test_documents_round_trip_without_truncation(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(random.Random(11), 400_000),
        "ab" * 200_000,
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts))
    result_df = decode_pieces(encode_pieces(docs_df, model), model)
    expected = [
        (library.encode(text or ""), (text or "").replace("▁", " ")) for text in texts
    ]
    assert [
        row[1:] for row in rows(result_df, "doc_id", "piece_ids", "decoded")
    ] == expected
    assert rows(encode_pieces(create_documents_df(spark, []), model)) == []


def test_null_and_out_of_range_ids_decode_as_unknown(spark, model):
    ids_df = spark.createDataFrame(
        [(None,), ([264, None, -1, 32_000],)], "piece_ids array<long>"
    )
    assert rows(decode_pieces(ids_df, model), "decoded") == [("",), ("a ⁇  ⁇  ⁇ ",)]
