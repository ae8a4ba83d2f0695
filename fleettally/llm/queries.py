"""Named queries that apply the corpus operators to the tables in a dataset directory."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from fleettally.llm import (
    jaccard,
    leaks,
    pieces,
    pii,
    quality,
    repeats,
    token_files,
    warc,
)
from fleettally.llm.pii_examples import corpus_examples
from fleettally.llm.pii_patterns import KINDS
from fleettally.llm.tokenizer import BatchTokenizer, tokenizer_file
from fleettally.sources.scratch import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, repartitioning by ID (its first column) if it has fewer partitions than cores."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, df[0])
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode to the original text."""
    model = pieces.load_piece_model(tokenizer_file(PIECE_MODEL))
    encoded_df = pieces.encode_and_verify(
        read_corpus_table(spark, data_dir, "documents"), model
    )
    return encoded_df.select("doc_id", "n_pieces", "piece_ids", "round_trip")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its pattern spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pii_df = pii.find_personal_data(docs, pii.train_tagger(corpus_examples(docs)))
    pattern_spans = F.filter("pii", lambda span: span.by_pattern)

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    def count_pattern_spans(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    return pii_df.select(
        "doc_id",
        *(count_pattern_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Huffman-coded token shards and read back each document's offset, length and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    location = create_scratch_folder(spark, "tokens") / "shards"
    token_files.write_token_files(
        docs, location, BatchTokenizer(tokenizer_file(BYTE_TOKENIZER))
    )
    tokens_df = token_files.read_token_files(spark, location)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a 0.9 Jaccard threshold on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard.find_similar_groups(docs, jaccard.Similarity(3, Fraction(9, 10)))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and the highest similarity among them."""
    benchmark_df = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    flagged_df = leaks.flag_leaks(
        read_corpus_table(spark, data_dir, "documents"), benchmark_df
    )
    return flagged_df.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        array_distinct("leaks.item_id").alias("item_ids"),
        array_max("leaks.similarity").alias("similarity"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document counts and a result digest."""
    deduplicated_df = repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), window=200
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return deduplicated_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files with deduplicated payloads and read back each page's record."""
    location = create_scratch_folder(spark, "archives") / "warc"
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), location, min_revisit_bytes=0
    )
    records_df = warc.read_archives(spark, location)
    metadata_df = records_df.withColumn(
        "payload_bytes", length("payload").cast("long")
    ).drop("payload")
    payload_cols = ["payload_bytes", "payload_digest"]
    resolved_df = warc.resolve_revisits(metadata_df, payload_cols)
    return resolved_df.select("page_id", *payload_cols, "record_type", "refers_to")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, language profile distances and ``kept`` flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    distance_cols = "reference_lang", "char_distance", "word_distance"
    quality_df = quality.assess_quality(docs, quality.fit_language_profiles(docs))
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", *distance_cols
    )
