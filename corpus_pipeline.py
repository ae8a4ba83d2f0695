"""Corpus preprocessing: filter, deduplicate, decontaminate, mask PII and encode with SentencePiece.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage takes the Spark
session, the previous stage's output, and that directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from fleettally.llm import jaccard, leaks, pieces, pii, quality
from fleettally.llm.frames import materialize, temp_column_name
from fleettally.llm.pii_examples import corpus_examples
from fleettally.llm.queries import PIECE_MODEL, read_corpus_table
from fleettally.llm.tokenizer import tokenizer_file
from fleettally.session import build_session
from fleettally.sources.scratch import create_scratch_folder


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are too short, are repetitive, or match no corpus language profile."""
    return quality.filter_by_quality(docs, quality.fit_language_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% overlap of five-word shingles)."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return leaks.drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and adjust ``n_chars`` to match."""
    tagger = pii.train_tagger(corpus_examples(docs))
    length_col = temp_column_name()
    masked_df = pii.mask_personal_data(
        docs.withColumn(length_col, length("text")), tagger
    )
    length_delta = coalesce(length("text") - col(length_col), lit(0))
    return masked_df.withColumn("n_chars", col("n_chars") + length_delta).drop(
        length_col
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``piece_ids``, the token count, and whether the ids round-trip to the original text."""
    return pieces.encode_and_verify(
        docs, pieces.load_piece_model(tokenizer_file(PIECE_MODEL))
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages in order, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, data_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        docs = materialize(stage(spark, docs, data_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
