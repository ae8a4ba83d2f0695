"""Tests that compare incrementally updated token totals with a full recount of the corpus."""

import random
from collections import Counter

import pytest

from fleettally.llm.queries import BYTE_TOKENIZER
from fleettally.llm.token_counts import TokenTotals, count_tokens
from fleettally.llm.tokenizer import BatchTokenizer, tokenizer_file
from fleettally.sources.parquet import Batch
from tests.llm.corpora import create_documents_df, with_conflicting_columns
from tests.support import rows


@pytest.fixture
def totals(spark, tmp_path):
    return TokenTotals(spark, str(tmp_path / "totals"))


@pytest.fixture
def counts(spark):
    schema = "source string, lang string, tokenizer string, n_tokens long"
    return lambda records: with_conflicting_columns(
        spark.createDataFrame(records, schema)
    )


def test_incremental_totals_match_recount_and_ignore_replayed_batches(totals, counts):
    rng, corpus = random.Random(17), []

    def generate_rows(n_rows):
        column_values = (
            ["hot", "hot", "a/b=c", "", None],
            ["en", None],
            ["v1", "v2"],
            [None, 0, 5, 2**40],
        )
        return [tuple(map(rng.choice, column_values)) for _ in range(n_rows)]

    for batch_id in range(4):
        rng.shuffle(corpus)
        deleted = corpus[:10]
        before_update = corpus[10:25]
        inserted = generate_rows(40)
        after_update = generate_rows(len(before_update))
        corpus = corpus[25:] + inserted + after_update
        changes = (
            counts(inserted),
            counts(deleted),
            (counts(before_update), counts(after_update)),
        )
        assert totals.commit(Batch("crawl", batch_id), *changes)
        if batch_id == 2:
            totals.compact()
        assert not any(
            totals.commit(Batch("crawl", replayed_id), *changes)
            for replayed_id in range(batch_id + 1)
        )

    doc_counts = Counter(row[:3] for row in corpus)
    token_counts = {
        group: sum(row[3] or 0 for row in corpus if row[:3] == group)
        for group in doc_counts
    }
    assert set(rows(totals.read())) == {
        (*group, n, token_counts[group]) for group, n in doc_counts.items()
    }


def test_failed_batch_is_not_committed_and_empty_groups_are_dropped(totals, counts):
    single_row_df = counts([("web", "en", "v1", 3)])
    failing_df = single_row_df.selectExpr(
        "source", "lang", "tokenizer", "raise_error('planned') AS n_tokens"
    )
    with pytest.raises(Exception, match="planned"):
        totals.commit(Batch("crawl", 0), inserted=failing_df)
    assert rows(totals.read()) == []

    assert totals.commit(Batch("crawl", 1), deleted=single_row_df, inserted=counts([]))
    assert rows(totals.read()) == [("web", "en", "v1", -1, -3)]
    assert totals.commit(Batch("crawl", 0), inserted=single_row_df)
    assert rows(totals.read()) == []


def test_counts_tokens_without_truncation_and_records_tokenizer_version(spark):
    tokenizer = BatchTokenizer(tokenizer_file(BYTE_TOKENIZER))
    counts_df = count_tokens(
        create_documents_df(spark, [None, "", "Hello world.", " the" * 10**6]),
        tokenizer,
    )
    assert rows(counts_df, "doc_id", "n_tokens") == [(0, 0), (1, 0), (2, 3), (3, 10**6)]
    assert set(rows(counts_df, "tokenizer")) == {(tokenizer.version,)}
