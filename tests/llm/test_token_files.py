"""Tests for tokenising by distinct words, Huffman coding, and token shard round trips."""

import heapq
import random
from itertools import accumulate, batched, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from fleettally.llm.huffman import HuffmanCode, code_lengths
from fleettally.llm.queries import BYTE_TOKENIZER
from fleettally.llm.token_files import MANIFEST, read_token_files, write_token_files
from fleettally.llm.tokenizer import BatchTokenizer, tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import rows

FRAGMENTS = [*"a Z1.,!'\n\té<|\x1c\x85\xa0  　", "  ", "'s", "the", "<|endoftext|>"]
TEXTS_STRATEGY = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, "word_bpe_49k.json"])
def any_tokenizers(request):
    path = tokenizer_file(request.param)
    return BatchTokenizer(path), Tokenizer.from_file(str(path))


@pytest.fixture
def tokenizer():
    return BatchTokenizer(tokenizer_file(BYTE_TOKENIZER))


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS_STRATEGY)
def test_token_ids_match_reference_tokenizer(any_tokenizers, texts):
    batch_tokenizer, reference = any_tokenizers
    ids, offsets = batch_tokenizer.encode(pa.array(texts))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=20))
def test_loose_length_limit_matches_unconstrained_huffman_cost(counts):
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert code_lengths(np.array(counts), 20) @ np.array(counts) == cost


@given(st.lists(st.sampled_from([1, 2, 5, 40, 900, 10**5]), min_size=2, max_size=7))
def test_code_is_optimal_under_tight_length_limit(counts):
    codes = [
        candidate
        for candidate in product((1, 2, 3), repeat=len(counts))
        if sum(8 >> n for n in candidate) <= 8
    ]
    lengths = code_lengths(np.array(counts), 3)
    assert (
        tuple(lengths) in codes
        and np.dot(lengths, counts) == np.dot(codes, counts).min()
    )


def test_codes_are_canonical_and_too_many_ids_are_rejected():
    code = HuffmanCode(np.array([2, 1, 0, 3, 3], np.uint8), block_tokens=2)
    data, _, checkpoints = code.encode(np.array([0, 1, 3, 4]), np.array([0, 4]))
    assert data.tolist() == [0b10_0_110_11, 0b1_0000000] and checkpoints.tolist() == [
        0,
        3,
    ]
    with pytest.raises(ValueError, match="5 ids"):
        code_lengths(np.ones(5, int), 2)


@given(
    st.lists(st.lists(st.integers(0, 29), max_size=40), min_size=1), st.integers(1, 9)
)
def test_sequences_and_single_blocks_round_trip(sequences, block_tokens):
    code = HuffmanCode(code_lengths(2 ** np.arange(30), 12), block_tokens)
    ids = np.array(sum(sequences, []), int)
    sizes = np.array([len(seq) for seq in sequences])
    data, starts, checkpoints = code.encode(ids, np.cumsum([0, *sizes]))
    checkpoints += np.repeat(8 * starts[:-1], code.block_counts(sizes))
    data = np.pad(data, (0, 3))
    assert code.decode(data, checkpoints, sizes).tolist() == ids.tolist()

    blocks = [list(block) for seq in sequences for block in batched(seq, block_tokens)]
    for checkpoint, block in zip(checkpoints, blocks, strict=True):
        assert (
            code.decode(data, np.array([checkpoint]), np.array([len(block)])).tolist()
            == block
        )


def test_shards_contain_all_documents_in_id_order(spark, tokenizer, tmp_path):
    rng = random.Random(16)
    location = str(tmp_path / "token shards")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 300_000),
        *(generate_prose(rng, 300) for _ in range(100)),
    ]
    texts += ["same"] * 60
    ids = [None, *rng.sample(range(-(2**61), 2**61), len(texts) - 61)] + [7] * 60
    docs_df = with_conflicting_columns(create_documents_df(spark, texts, ids))
    write_token_files(docs_df, location, tokenizer, shard_bytes=40_000)

    reference = Tokenizer.from_file(str(tokenizer_file(BYTE_TOKENIZER)))
    sorted_docs = sorted(zip(ids, texts), key=lambda doc: (doc[0] is not None, doc[0]))
    tokens = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in sorted_docs
    ]
    expected = [
        (start, doc_id, len(doc_tokens), np.array(doc_tokens, "<u4").tobytes())
        for start, (doc_id, _), doc_tokens in zip(
            accumulate(map(len, tokens), initial=0), sorted_docs, tokens
        )
    ]
    assert (
        rows(read_token_files(spark, location), "start", "doc_id", "n_tokens", "ids")
        == expected
    )

    names, sizes, starts = zip(*rows(spark.read.parquet(f"{location}/{MANIFEST}")))
    assert list(names) == sorted(shard.name for shard in tmp_path.glob("*/*.tokens"))
    assert len(names) > 8 and starts == (0, *accumulate(sizes[:-1]))


def test_rejects_overwrites_and_corrupt_shards(spark, tokenizer, tmp_path):
    docs_df = create_documents_df(spark, ["only one"])
    write_token_files(docs_df, str(tmp_path), tokenizer)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), tokenizer)
    (shard,) = tmp_path.glob("*.tokens")
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="not an intact token shard"):
        read_token_files(spark, str(tmp_path)).collect()


def test_rejects_incomplete_manifest(spark, tmp_path):
    (tmp_path / MANIFEST).mkdir()
    with pytest.raises(FileNotFoundError, match="no complete set"):
        read_token_files(spark, str(tmp_path))


def test_empty_table_round_trips(spark, tokenizer, tmp_path):
    write_token_files(create_documents_df(spark, []), str(tmp_path), tokenizer)
    assert rows(read_token_files(spark, str(tmp_path))) == []
