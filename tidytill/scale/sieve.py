"""Bloom filters that reduce the number of rows sent through a shuffle.

A :class:`Sieve` is a Bloom filter over key hashes. It has no false negatives but some false
positives, so it is only suitable as a prefilter ahead of an exact step. Its size is capped: above
capacity it still matches every inserted key, but its false positive rate rises.
"""

from collections.abc import Sequence
from random import Random
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    split,
    struct,
    xxhash64,
)

from tidytill.scale.scratch import materialize
from tidytill.scale.sizes import short_tasks, get_shuffle_partitions

# At most 32 MB. Four keys per word, at four bits each, give a false positive rate of about 1%.
MOST_WORDS = 2**22
_KEYS_PER_WORD = 4
_PATTERNS = [
    sum(1 << bit for bit in Random(seed).sample(range(63), 4)) for seed in range(1024)
]
_WORDS_PER_STRETCH = 2**12

_LISTS_PER_PARTITION = 64


def _word_index(key_hash: Column, size: int) -> Column:
    return pmod(shiftright(key_hash, 32), lit(size)).cast("int")


def _bit_mask(key_hash: Column) -> Column:
    """Look up a precomputed bit mask, since a filter would recompute the hash for each bit."""
    masks = split(lit(",".join(map(str, _PATTERNS))), ",").cast("array<bigint>")
    return get(masks, pmod(key_hash, lit(len(_PATTERNS))).cast("int"))


class Sieve(NamedTuple):
    """A materialized Bloom filter of ``size`` words. ``is_crowded`` means it is over capacity."""

    words: DataFrame
    size: int
    is_crowded: bool

    @classmethod
    def of(cls, hashes: DataFrame) -> "Sieve":
        """Build a filter from a single column of distinct 64-bit hashes, which is read twice."""
        hashes = hashes.toDF("hash")
        num_chunks = hashes.count() // (_KEYS_PER_WORD * _WORDS_PER_STRETCH) + 1
        size = min(num_chunks * _WORDS_PER_STRETCH, MOST_WORDS)

        def collect_sorted_bits(order_col: str) -> Column:
            return sort_array(collect_list(struct(order_col, "bits")))["bits"]

        words_df = (
            hashes.select(
                _word_index(hashes.hash, size).alias("word"),
                _bit_mask(hashes.hash).alias("bits"),
            )
            .union(hashes.sparkSession.range(size).selectExpr("int(id)", "0L"))
            .withColumn("stretch", floor(col("word") / _WORDS_PER_STRETCH))
            .repartition("stretch")
            .groupBy("stretch", "word")
            .agg(bit_or("bits").alias("bits"))
            .groupBy("stretch")
            .agg(collect_sorted_bits("word").alias("bits"))
            .agg(flatten(collect_sorted_bits("stretch")).alias("words"))
        )
        return cls(
            materialize(words_df, "sieve"), size, num_chunks * _WORDS_PER_STRETCH > size
        )

    def passes(self, key_hash: Column) -> Column:
        """Test whether the filter might contain the hash. The result is never null."""
        word = get(self.words.scalar(), _word_index(key_hash, self.size))
        return _bit_mask(key_hash).bitwiseAND(bitwise_not(word)).eqNullSafe(0)


def build_bloom_filter(keys_df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a null-safe predicate matching all keys in ``keys_df``, with a few false positives."""
    key_hash = xxhash64(*keys)
    return Sieve.of(
        materialize(keys_df.select(key_hash.alias("hash")).distinct())
    ).passes(key_hash)


def build_duplicate_bloom_filter(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching all rows with duplicate keys, with a few false positives.

    Only a four-byte fingerprint of each row is shuffled, bucketed by a second hash. Exclude hot
    keys first, since all rows of a key go to the same bucket.
    """
    num_buckets = _LISTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    bucket = pmod(xxhash64(*keys), lit(num_buckets))
    fingerprint = F.hash(*keys)
    duplicate_fingerprints = F.filter("marks", lambda x, i: x == get("marks", i - 1))
    duplicates_df = (
        rows.select(bucket.alias("list"), fingerprint.alias("mark"))
        .groupBy("list")
        .agg(sort_array(collect_list("mark")).alias("marks"))
        .select("list", explode(array_distinct(duplicate_fingerprints)).alias("mark"))
    )
    with short_tasks(rows.sparkSession):
        hashes = materialize(
            duplicates_df.select(xxhash64("list", "mark").alias("hash"))
        )
    return Sieve.of(hashes).passes(xxhash64(bucket, fingerprint))
