"""Read text tables from a data directory and locate the default tokenizer."""

import os

from pyspark.sql import DataFrame, SparkSession

from tidytill.scale.sizes import repartition_if_small
from tidytill.sources.inputs import table_path

TEXT_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir`` with its schema from :data:`TEXT_SCHEMAS`."""
    return spark.read.schema(TEXT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs so that all cores are used."""
    return repartition_if_small(read_table(spark, data_dir, "documents"), by="doc_id")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of crawled pages."""
    return read_table(spark, data_dir, "pages")


def piece_model_path(model_dir: str | None = None) -> str:
    """Return the SentencePiece model path in ``model_dir``, defaulting to ``$TOKENIZER_DIR``."""
    model_dir = model_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILE}"
        )
    return os.path.join(model_dir, PIECE_MODEL_FILE)
