"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from fleettally.llm.queries import PIECE_MODEL
from fleettally.llm.tokenizer import tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import rows


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(docs_df, items):
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        benchmark_df = spark.createDataFrame(
            list(enumerate(items)), "item_id long, text string"
        )
        benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
        return corpus_pipeline.run(spark, str(tmp_path))

    return run_pipeline


def test_applies_every_stage_and_preserves_clean_documents(spark, run):
    rng = random.Random(23)
    clean_texts = [generate_prose(rng, size) for size in [300] * 30 + [100_000]]
    item = generate_prose(rng, 30)
    pii_text = f"{generate_prose(rng, 100)} ann@example.com {generate_prose(rng, 100)}"
    rejected_texts = [
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 2),
        generate_prose(rng, 300).upper(),
        "spam " * 300,
    ]
    rejected_texts += [
        f"{generate_prose(rng, 100)} {item} {generate_prose(rng, 100)}",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*clean_texts, pii_text, *rejected_texts])
    )

    result_df = run(docs_df.union(docs_df.filter("doc_id = 5")), [item])
    library = SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL)))
    expected_texts = [*clean_texts, pii_text.replace("ann@example.com", "[EMAIL]")]
    assert result_df.columns == [
        *docs_df.columns,
        "piece_ids",
        "n_pieces",
        "round_trip",
    ]
    assert rows(result_df, "doc_id", "text", "n_chars", "piece_ids", "round_trip") == [
        (doc_id, text, len(text), library.encode(text), True)
        for doc_id, text in enumerate(expected_texts)
    ]


def test_empty_corpus_returns_no_rows(spark, run):
    assert rows(run(create_documents_df(spark, []), [])) == []
