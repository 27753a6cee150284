"""Corpus pipeline: quality filtering, deduplication, decontamination, PII redaction, tokenization.

Each stage takes the Spark session, the previous stage's output, and the data directory.
The first stage drops null and empty texts; later stages pass them through if they receive any.
Texts are never truncated, duplicate rows are removed by the near-duplicate stage, and empty input
produces empty output. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tidytill.llm.decontamination import drop_contaminated
from tidytill.llm.inputs import read_documents, piece_model_path, read_table
from tidytill.llm.near_duplicates import drop_near_duplicates
from tidytill.llm.pii import redact_pii
from tidytill.llm.quality import drop_low_quality
from tidytill.llm.tokenization import tokenize_documents
from tidytill.scale.scratch import IterationCheckpoint


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or the label-calibrated isolation forest."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars`."""
    return redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token IDs, with a digest of the decoded text."""
    return tokenize_documents(docs, piece_model_path())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result to Parquet."""
    docs = read_documents(spark, sf_dir)
    checkpoint = IterationCheckpoint("corpus")
    for _, stage in STAGES:
        docs = checkpoint.advance(stage, spark, docs, sf_dir)
    return docs
