"""Queries that run each text operator on a full table in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    concat_ws,
    get,
    lit,
    sha2,
    size,
    transform,
)

from tidytill.llm.decontamination import find_leaks
from tidytill.llm.extraction import extract_main_text
from tidytill.llm.inputs import read_documents, read_pages, piece_model_path, read_table
from tidytill.llm.licenses import scan_licenses
from tidytill.llm.near_duplicates import near_duplicate_groups
from tidytill.llm.pii import find_pii
from tidytill.llm.pii_patterns import BASE_KINDS
from tidytill.llm.quality import evaluate_quality
from tidytill.llm.repeats import remove_repeated_passages
from tidytill.llm.tokenization import tokenize_documents
from tidytill.llm.url_filters import ALLOW, BLOCK, classify_urls

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site templates and other boilerplate."""
    return extract_main_text(read_pages(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the rules and forest model."""
    quality_df = evaluate_quality(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using :data:`URL_RULES`, falling back to host reputation."""
    return classify_urls(read_pages(spark, data_dir), URL_RULES)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base pattern matches."""

    def serialize_spans(spans_col: str) -> Column:
        entries = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    pii_df = find_pii(read_documents(spark, data_dir))
    return pii_df.withColumn(
        "base", F.filter("spans", lambda span: span["is_base"])
    ).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words repeated from earlier documents and hash the remaining text."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the highest-coverage item."""
    leaks_df = find_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    max_coverage = array_max("leaks.coverage")
    top_leak = get(F.filter("leaks", lambda leak: leak["coverage"] == max_coverage), 0)
    return leaks_df.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        top_leak["item_id"].alias("item_id"),
        coalesce(max_coverage, lit(0.0)).alias("coverage"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared license, if any, and a comma-separated list of all found."""
    licenses_df = scan_licenses(read_documents(spark, data_dir))
    return licenses_df.withColumn("licenses", array_join("licenses", ","))


def piece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of the ids and decoded text."""
    path = model_path or piece_model_path()
    return tokenize_documents(read_documents(spark, data_dir), path, with_ids=False)
