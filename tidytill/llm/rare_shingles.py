"""Exact candidate bucketing for documents that collide because they share a template.

Implements the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). Each document's shingles are ranked by descending document frequency,
so the overlap of two documents is bounded by the rank of their rarest shared shingle in either one.
Only shingles far enough down the ranking can yield a match, which prunes template shingles.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, desc, greatest, lit

from tidytill.llm.batches import map_chunks
from tidytill.llm.minhash import MinHash
from tidytill.scale.skew import join_lookup


def build_rare_shingle_buckets(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``doc_id`` and ``bucket`` rows such that any two near duplicates share a bucket."""
    shingles_df = map_chunks(
        docs.select("doc_id", F.hash("text").alias("version"), "text"),
        partial(_explode_shingles, minhash),
        "doc_id long, version int, size long, bucket long",
    )
    shared_shingles_df = (
        shingles_df.groupBy("bucket")
        .agg(count("*").alias("holders"), F.min("size").alias("least_size"))
        .filter(col("holders") > 1)
    )
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        desc("holders"), "bucket"
    )
    max_overlap = col("most_overlap")
    min_union = col("size") + greatest(col("least_size") - max_overlap, lit(0))
    return (
        join_lookup(shingles_df, shared_shingles_df, ["bucket"], is_final=True)
        .filter(col("holders").isNotNull())
        .withColumn("most_overlap", dense_rank().over(frequency_window).cast("long"))
        .filter(100 * max_overlap >= minhash.percent * min_union)
        .select("doc_id", "bucket")
    )


def _explode_shingles(minhash: MinHash, docs: pa.RecordBatch) -> tuple:
    shingle_sets = minhash.shingle_sets(docs["text"])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    doc_idx = np.repeat(np.arange(len(shingle_sets)), sizes)
    shingles = np.concatenate(shingle_sets).view(np.int64)
    return (
        docs["doc_id"].take(doc_idx),
        docs["version"].take(doc_idx),
        sizes[doc_idx],
        shingles,
    )
