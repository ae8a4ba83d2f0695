"""Test named queries on a realistic corpus against brute-force results and tokenizer libraries."""

import base64
import hashlib
import zlib
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleettally.llm import queries
from fleettally.llm.tokenizer import tokenizer_file
from tests.llm import brute_force
from tests.support import rows


def read_column(data_dir, table_name, column_name):
    """Return a column's values sorted by the table's IDs, which are sequential from 0."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])[column_name].to_pylist()


@pytest.fixture(scope="module")
def texts(medium_data):
    return read_column(medium_data, "documents", "text")


def test_sentence_pieces(spark, medium_data, texts):
    library = SentencePieceProcessor(
        model_file=str(tokenizer_file(queries.PIECE_MODEL))
    )
    expected = [
        (doc_id, len(ids), ids, True)
        for doc_id, ids in enumerate(library.encode(texts))
    ]
    assert rows(queries.sentence_pieces(spark, medium_data)) == expected


def test_personal_data(spark, medium_data, texts):
    actual = rows(queries.personal_data(spark, medium_data))
    for (_, *counts, digest, reported_spans), text in zip(actual, texts, strict=True):
        spans = brute_force.find_pii(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(s[0] == kind for s in spans) for kind in brute_force.PII_RULES
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert [
            span for span in reported_spans.split(",") if span in serialized_spans
        ] == serialized_spans


def test_token_file_round_trip(spark, medium_data, texts):
    library = Tokenizer.from_file(str(tokenizer_file(queries.BYTE_TOKENIZER)))
    tokens = [np.array([*library.encode(text).ids, 0], "<u4") for text in texts]
    offsets = accumulate(map(len, tokens), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for doc_id, (ids, offset) in enumerate(zip(tokens, offsets))
    ]
    assert rows(queries.token_file_round_trip(spark, medium_data)) == expected


def test_similar_documents(spark, medium_data, texts):
    expected = brute_force.cluster_similar_texts(texts, 3, Fraction(9, 10))
    assert rows(queries.similar_documents(spark, medium_data)) == expected


def test_benchmark_leaks(spark, medium_data, texts):
    items = [item.casefold() for item in read_column(medium_data, "benchmark", "text")]
    actual = rows(queries.benchmark_leaks(spark, medium_data))
    exact_matches = [
        {item_id for item_id, item in enumerate(items) if item in text.casefold()}
        for text in texts
    ]
    assert all(
        item_ids <= set(row[2])
        for row, item_ids in zip(actual, exact_matches, strict=True)
    )
    assert 0 < sum(row[1] for row in actual) <= 1.1 * sum(map(bool, exact_matches))


def test_repeated_passages(spark, small_data):
    texts = read_column(small_data, "documents", "text")
    expected = []
    for doc_id, (spans, retained_bytes) in enumerate(
        brute_force.remove_repeated_spans(texts, 200)
    ):
        n_bytes = len(texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert rows(queries.repeated_passages(spark, small_data)) == expected


def test_web_archive_round_trip(spark, medium_data):
    payloads = [html.encode() for html in read_column(medium_data, "pages", "html")]
    result_df = queries.web_archive_round_trip(spark, medium_data)
    assert rows(result_df, "page_id", "payload_bytes", "payload_digest") == [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        for page_id, payload in enumerate(payloads)
    ]


def test_document_quality_agrees_with_held_out_labels(spark, medium_data, texts):
    actual = rows(queries.document_quality(spark, medium_data))
    assert [row[1:7] for row in actual] == list(map(brute_force.quality_counts, texts))
    labels = zip(
        *(read_column(medium_data, "labels", name) for name in ("doc_id", "quality"))
    )
    labeled_predictions = [
        (actual[doc_id][7], is_good)
        for doc_id, is_good in labels
        if not actual[doc_id][6]
    ]
    assert (
        np.mean([is_kept for is_kept, is_good in labeled_predictions if is_good]) > 0.99
    )
    assert (
        np.mean([is_kept for is_kept, is_good in labeled_predictions if not is_good])
        < 0.1
    )
