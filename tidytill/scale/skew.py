"""Joins and window aggregations for skewed keys.

A single product, anonymous customer or heavily duplicated line can make up a third of a table.
These hot keys are detected from a sample and spread over many tasks. The sample only affects
partitioning: every row is processed, and the results do not depend on it. Sampling and its extra
pass are skipped where adaptive query execution (AQE) is guaranteed to split hot keys itself.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from tidytill.scale.scratch import materialize, materialize_if_large, materialize_lines
from tidytill.scale.sieve import Sieve
from tidytill.scale.sizes import (
    is_broadcastable,
    get_shuffle_partitions,
    splits_skewed_joins,
)
from tidytill.schemas import ID_COLUMNS

# The config key for the sample fraction, and its default.
SAMPLE_SETTING = "spark.tidytill.sampleFraction"
_SAMPLE_FRACTION = "0.01"
# A key with fewer sampled rows than this is too small to cause a straggler task.
_MIN_SAMPLED_ROWS = 20
# A salt bucket holds at most an average shuffle partition's rows divided by this number.
_SALT_BUCKETS_PER_PARTITION = 2

Keys = Sequence[str]
Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, stored as hashes grouped by salt bucket count."""

    keys: Keys
    hashes_by_pieces: dict[int, list[int]]

    @classmethod
    def find(cls, rows: DataFrame, keys: Keys) -> "HotKeys":
        """Detect hot keys by sampling the rows."""
        return cls.in_sample(sample_for_skew(rows.select(*keys)), keys)

    @classmethod
    def in_sample(cls, sample_df: DataFrame, keys: Keys) -> "HotKeys":
        """Detect hot keys in a :func:`sample_for_skew` result.

        The number of hot keys cannot exceed the total number of salt buckets.
        """
        total_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
            sample_df.sparkSession
        )
        counts = (
            sample_df.selectExpr(f"{_key_hash(keys)} AS hash")
            .rollup("hash")
            .count()
            .filter(col("count") >= _MIN_SAMPLED_ROWS)
            .orderBy(desc("count"), asc_nulls_first("hash"))
            .take(total_buckets + 1)
        )
        # The first row is the rollup's grand total.
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, count in counts[1:]:
            num_buckets = total_buckets * count / counts[0]["count"]
            if num_buckets > 1:
                hashes_by_bucket_count[2 ** math.ceil(math.log2(num_buckets))].append(
                    key_hash
                )
        return cls(keys, dict(hashes_by_bucket_count))

    def __bool__(self) -> bool:
        return bool(self.hashes_by_pieces)

    def pieces(self) -> Column:
        """Return the number of salt buckets for a row's key: 1 unless the key is hot."""
        num_buckets = lit(1)
        for count, hashes in self.hashes_by_pieces.items():
            hash_matches = expr(
                f"{_key_hash(self.keys)} IN ({', '.join(map(str, hashes))})"
            )
            num_buckets = when(hash_matches, count).otherwise(num_buckets)
        return num_buckets

    def own_piece(self, rows: DataFrame) -> Column:
        """Return a row's salt, hashed from its id or else its content to be stable on retries."""
        id_columns = [
            name
            for name in ID_COLUMNS
            if name in rows.columns and name not in self.keys
        ]
        salt = pmod(F.hash(*id_columns or [rows["*"]]), self.pieces())
        return when(self.pieces() > 1, salt).otherwise(0)

    def every_piece(self) -> Column:
        """Explode a row into one copy per salt value of its key."""
        return explode(sequence(lit(0), self.pieces() - 1))


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Sample the rows for hot key detection."""
    return rows.sample(
        float(rows.sparkSession.conf.get(SAMPLE_SETTING, _SAMPLE_FRACTION)), seed=1
    )


def _key_hash(keys: Keys) -> str:
    """Return the key hash as SQL, where thousands of literals build far faster than as Columns."""
    return "xxhash64({})".format(", ".join(f"`{key}`" for key in keys))


def _left_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Keys,
    nulls_match: bool,
    where: Column | None = None,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    where = lit(True) if where is None else where

    def build_condition(key: str) -> Column:
        left_key = col(key)
        right_key = col(aliases[key])
        # Spark skips the lookup entirely for rows with a null join key.
        return (
            left_key.eqNullSafe(right_key) & where
            if nulls_match
            else when(where, left_key) == right_key
        )

    joined_df = rows.join(
        lookup.withColumnsRenamed(aliases), list(map(build_condition, keys)), "left"
    )
    return joined_df.drop(*aliases.values())


def _salted_left_join(
    rows: DataFrame, lookup: DataFrame, keys: Keys, nulls_match: bool
) -> DataFrame:
    hot_keys = HotKeys.find(rows, keys)
    if not hot_keys:
        return _left_join(rows, lookup, keys, nulls_match)
    salted_df = rows.withColumn("_piece", hot_keys.own_piece(rows))
    replicated_df = lookup.withColumn("_piece", hot_keys.every_piece())
    return _left_join(salted_df, replicated_df, [*keys, "_piece"], nulls_match).drop(
        "_piece"
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Keys,
    where: Column | None = None,
    nulls_match: bool = False,
    is_final: bool = False,
) -> DataFrame:
    """Left join ``rows``, which must be distinct, to a ``lookup`` with one row per key.

    Rows that are unmatched or do not satisfy ``where`` get nulls. A lookup within the session's
    broadcast threshold is broadcast; one derived from large tables is materialized first to
    measure its size. Above the threshold, only rows satisfying ``where`` are shuffled, and hot
    keys are split. Set ``is_final`` if no downstream step joins or groups by these keys, since
    such a step could prevent AQE from splitting skewed partitions.
    """
    lookup = materialize_if_large(lookup, "lookup")
    if is_broadcastable(lookup):
        return _left_join(rows, broadcast(lookup), keys, nulls_match, where)
    aqe_handles_skew = (is_final or where is not None) and splits_skewed_joins(
        rows.sparkSession
    )
    join_fn = _left_join if aqe_handles_skew else _salted_left_join
    if where is None:
        return join_fn(rows, lookup, keys, nulls_match)
    joined_df = materialize_lines(
        join_fn(rows.filter(where), lookup, keys, nulls_match)
    )
    passthrough_df = rows.filter(~where.eqNullSafe(True))
    return joined_df.unionByName(passthrough_df, allowMissingColumns=True)


def prefilter_by_key_hash(rows: DataFrame, keys_df: DataFrame, keys: Keys) -> DataFrame:
    """Filter distinct rows to those whose keys occur in ``keys_df``, using null-safe matching.

    Keys are compared by hash, which is much smaller and faster to join. No matching row is lost,
    but hash collisions can cause false positives, so use this only ahead of an exact step.
    """
    return _filter_by_hashes(rows, _distinct_key_hashes(keys_df, keys), keys)


def prefilter_with_bloom(rows: DataFrame, keys_df: DataFrame, keys: Keys) -> DataFrame:
    """Filter like :func:`prefilter_by_key_hash`, but with about 1% false positives per key.

    In return, a key set too large to broadcast uses a Bloom filter to avoid shuffling the rows.
    """
    hashes = materialize_if_large(_distinct_key_hashes(keys_df, keys), "lookup")
    if not is_broadcastable(hashes):
        bloom_filter = Sieve.of(hashes.select("_hash"))
        rows = rows.filter(bloom_filter.passes(expr(_key_hash(keys))))
        if not bloom_filter.is_crowded:
            return rows
    return _filter_by_hashes(rows, hashes, keys)


def _distinct_key_hashes(keys_df: DataFrame, keys: Keys) -> DataFrame:
    return keys_df.selectExpr(
        f"{_key_hash(keys)} AS _hash", "true AS _wanted"
    ).distinct()


def _filter_by_hashes(rows: DataFrame, hashes: DataFrame, keys: Keys) -> DataFrame:
    hashed_df = rows.withColumn("_hash", expr(_key_hash(keys)))
    flagged_df = join_lookup(hashed_df, hashes, ["_hash"], is_final=True)
    return flagged_df.filter("_wanted").drop("_hash", "_wanted")


def salted_inner_join(
    left: DataFrame, right: DataFrame, keys: Keys, num_partitions: int | None = None
) -> DataFrame:
    """Inner equi-join two DataFrames, salting keys that are hot on either or both sides.

    Each side has its own number of salt buckets, and each pair of buckets is joined in one task.
    Pass ``num_partitions`` to size the join for its output, which Spark cannot estimate.
    """
    left_hot_keys = HotKeys.find(left, keys)
    right_hot_keys = HotKeys.find(right, keys)
    if not (left_hot_keys or right_hot_keys):
        return (
            left.repartition(num_partitions, *keys) if num_partitions else left
        ).join(right, list(keys))
    left = left.withColumn("_left_piece", left_hot_keys.own_piece(left))
    right = right.withColumn("_right_piece", right_hot_keys.own_piece(right))
    left = left.withColumn("_right_piece", right_hot_keys.every_piece())
    right = right.withColumn("_left_piece", left_hot_keys.every_piece())
    salted_keys = [*keys, "_left_piece", "_right_piece"]
    # A fixed partition count stops AQE from coalescing partitions whose join output is large.
    left = left.repartition(
        num_partitions or get_shuffle_partitions(left.sparkSession), *salted_keys
    )
    return left.join(right, salted_keys).drop("_left_piece", "_right_piece")


def with_group_aggregates(
    rows: DataFrame, keys: Keys, hot_keys: HotKeys | None = None, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregate columns to each row, treating null keys as equal.

    Regular groups use one shuffle and a window. Hot groups use map-side aggregation instead, so
    their rows are not shuffled. Pass ``hot_keys`` if already detected for ``keys`` or a subset.
    """
    window = Window.partitionBy(*keys)
    window_columns = {
        name: aggregate.over(window) for name, aggregate in aggregates.items()
    }
    hot_keys = HotKeys.find(rows, keys) if hot_keys is None else hot_keys
    if not hot_keys:
        return rows.withColumns(window_columns)
    hot_df = rows.filter(hot_keys.pieces() > 1)
    aggregated_df = hot_df.groupBy(*keys).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    regular_df = rows.filter(hot_keys.pieces() == 1).withColumns(window_columns)
    return regular_df.unionByName(
        join_lookup(hot_df, aggregated_df, keys, nulls_match=True)
    )


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Keys,
    order: Sequence[Column | str],
    **aggregates: tuple[Aggregate, Column],
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    Each aggregate is a pair of ``F.sum``, ``F.min`` or ``F.max`` and the value to aggregate, and
    is null for a group's first row. ``order`` must be unique within a group. Hot groups are range
    partitioned, and each partition starts with a seed row that aggregates the earlier partitions.
    """

    def build_window_columns(
        *partition_keys: str, by: Sequence[Column | str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_keys).orderBy(*by)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()
        }

    hot_keys = HotKeys.find(rows, keys)
    rows = rows.withColumns({name: value for name, (_, value) in aggregates.items()})
    if not hot_keys:
        return rows.withColumns(build_window_columns(*keys, by=order))

    # Materialize, because range boundaries are sampled and could differ between two evaluations.
    partitioned_df = materialize(
        rows.filter(hot_keys.pieces() > 1)
        .repartitionByRange(get_shuffle_partitions(rows.sparkSession), *keys, *order)
        .withColumn("_slice", spark_partition_id()),
        "slices",
    )
    seed_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
        .withColumns(
            {**build_window_columns(*keys, by=["_slice"]), "_opener": lit(True)}
        )
    )
    hot_df = (
        partitioned_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumns(
            build_window_columns(
                *keys, "_slice", by=[asc_nulls_last("_opener"), *order]
            )
        )
        .filter(col("_opener").isNull())
        .drop("_slice", "_opener")
    )
    regular_df = rows.filter(hot_keys.pieces() == 1).withColumns(
        build_window_columns(*keys, by=order)
    )
    return regular_df.unionByName(hot_df)
