"""Test that helpers for large, skewed tables match native Spark results and balance partitions."""

from decimal import Decimal
from collections import Counter
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nullif, spark_partition_id, when

from tests.support import by_hand
from tests.support.frames import rows
from tests.support.sessions import CLUSTER_LIKE_CONF, physical_plan, new_session
from tidytill.scale import skew
from tidytill.scale.components import find_connected_components
from tidytill.scale.concurrency import run_concurrently
from tidytill.scale.quantiles import compute_percentiles
from tidytill.scale.scratch import IterationCheckpoint, materialize, shared_root
from tidytill.scale.sizes import compact_for_write

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def skewed(spark):
    """A skewed DataFrame where a third of the rows have key 0 and another third a null key."""
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 500)
    session = new_session(spark, CLUSTER_LIKE_CONF | no_coalesce_conf)
    return session.range(NUM_ROWS).select(row_id.alias("row_id"), key.alias("key"))


def largest_partition_share(df):
    sizes = [size for _, size in rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("restricted", [False, True])
def test_join_lookup_has_left_join_semantics(any_session, nulls_match, restricted):
    key = nullif(col("id") % 4, lit(3)).alias("key")
    df = any_session.range(200).select("id", key)
    lookup = any_session.range(1, 4).select(key, col("id").alias("found"))
    condition = when(col("id") < 100, col("id") % 8 < 4) if restricted else None

    def get_expected_value(row_id):
        is_eligible = not restricted or (row_id < 100 and row_id % 8 < 4)
        return (
            row_id % 4
            if is_eligible and row_id % 4 in (1, 2, 3)[: 2 + nulls_match]
            else None
        )

    joined = skew.join_lookup(df, lookup, ["key"], condition, nulls_match)
    assert rows(joined, "id", "found") == [
        (row_id, get_expected_value(row_id)) for row_id in range(200)
    ]


def test_join_lookup_distributes_hot_keys_across_partitions(skewed):
    lookup = skewed.sparkSession.range(500).select(
        col("id").alias("key"), lit(1).alias("one")
    )
    assert largest_partition_share(skewed.join(lookup, "key", "left")) > 1 / 3
    assert largest_partition_share(skew.join_lookup(skewed, lookup, ["key"])) < 1 / 6


@pytest.mark.parametrize("adaptive", [True, False])
def test_final_join_is_salted_only_when_aqe_skew_join_is_disabled(skewed, adaptive):
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.enabled": str(adaptive).lower(),
    }
    session = new_session(skewed.sparkSession, CLUSTER_LIKE_CONF | settings)
    df = session.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup = session.range(500).selectExpr("id AS key", "1 AS one")
    joined = skew.join_lookup(df, lookup, ["key"], is_final=True)
    assert ("_piece" in physical_plan(joined)) != adaptive
    # Keep the id column: Spark measures skew in bytes, and identical keys alone compress too well.
    partition_sizes = Counter(
        pid for _, pid in joined.select("id", spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 6


@pytest.mark.parametrize("keys, broadcast", [(10, True), (50_000, False)])
def test_lookup_is_broadcast_only_when_actual_size_is_below_threshold(
    spark, keys, broadcast
):
    session = new_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"})
    df = materialize(session.range(50_000).withColumn("key", col("id") % keys))
    joined = skew.join_lookup(df, df.groupBy("key").count(), ["key"])
    assert ("BroadcastHashJoin" in physical_plan(joined)) == broadcast


def test_prefilter_keeps_each_matching_row_once(skewed):
    condition = col("key").isNull() | (col("key") < 5)
    filtered = skew.prefilter_by_key_hash(skewed, skewed.filter(condition), ["key"])
    assert rows(filtered) == rows(skewed.filter(condition))


def test_salted_inner_join_distributes_key_skewed_on_both_sides(skewed):
    small_df = skewed.filter(col("row_id") < 120).toDF("other", "key")
    joined = skew.salted_inner_join(skewed, small_df, ["key"])
    assert rows(joined, "row_id", "other") == rows(
        skewed.join(small_df, "key"), "row_id", "other"
    )
    assert largest_partition_share(joined) < 1 / 6


def test_group_aggregates_match_window_aggregates(skewed):
    actual = skew.with_group_aggregates(skewed, ["key"], first=F.min("row_id"))
    expected = skewed.withColumn(
        "first", F.min("row_id").over(Window.partitionBy("key"))
    )
    assert rows(actual) == rows(expected)
    assert largest_partition_share(actual) < 1 / 6


def test_preceding_aggregates_match_running_window_aggregates(skewed):
    order = [desc(col("row_id") % 7), "row_id"]
    value = nullif(col("row_id") % 5, lit(0))
    window = (
        Window.partitionBy("key")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual = skew.with_preceding_aggregates(
        skewed, ["key"], order, total=(F.sum, value), top=(F.max, value)
    )
    expected = skewed.select("*", F.sum(value).over(window), F.max(value).over(window))
    assert rows(actual) == rows(expected)
    assert largest_partition_share(actual) < 1 / 6


def test_percentiles_are_exact_beyond_double_precision(spark):
    rng = Random(1)
    groups = {
        "one": [5],
        "signed": [rng.randint(-50_000, 50_000) for _ in range(300)],
        "repeats": [rng.randrange(4) for _ in range(300)],
        None: [10**18 - rng.randint(1, 500) for _ in range(300)],
    }
    groups = {
        key: [Decimal(n).scaleb(-4) for n in unscaled]
        for key, unscaled in groups.items()
    }
    records = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    fractions = {"least": 0, "median": 0.5, "high": 0.99, "most": 1}

    df = spark.createDataFrame(records, "key string, value decimal(18,4)")
    for key, *actual in rows(compute_percentiles(df, ["key"], "value", fractions)):
        assert actual == [
            by_hand.percentile(groups[key], p) for p in fractions.values()
        ]


def test_connected_components_handle_long_chains_and_large_stars(spark):
    members = Random(1).sample(range(1000, 1300), 300)
    chain = [(members[link + offset], link) for link in range(299) for offset in (0, 1)]
    star = [(member, -1) for member in range(10, 510)]
    edges = spark.createDataFrame([*chain, *star, (1, -2)], "member int, link int")
    components = (
        find_connected_components(edges).groupBy("leader", "group_size").count()
    )
    assert rows(components) == [(1, 1, 1), (10, 500, 500), (1000, 300, 300)]


def test_sparse_partitions_are_compacted_into_one_file(cluster_like):
    sparse_df = cluster_like.range(6400, numPartitions=64).filter("id % 100 = 0")
    materialized = materialize(compact_for_write(sparse_df))
    assert (materialized.count(), len(materialized.inputFiles())) == (64, 1)


def test_checkpoint_keeps_only_latest_iteration_in_shared_root(spark):
    def get_data_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    checkpoint = IterationCheckpoint("count")
    first = checkpoint.store(spark.range(1))
    first_dir = get_data_dir(first)
    second = checkpoint.store(first.select((col("id") + 1).alias("id")))

    assert rows(second) == [(1,)]
    assert not first_dir.exists()
    assert get_data_dir(second).is_relative_to(urlparse(shared_root(spark)).path)


def test_concurrent_job_failure_is_raised_after_other_jobs_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
