"""Size tasks, files and broadcasts from source statistics, without running a job.

PySpark has no public API for source sizes or settings in bytes, so this module queries the JVM.
"""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

_MIN_TASK_BYTES = 128 * 1024
# Invoice lines take about 30 times more space in a sort than on disk.
SHORT_TASK_BYTES = 8 * 1024 * 1024

# Parquet options for full invoice line tables. A row group fits one small input split, and its
# dictionaries fit a large catalogue, whose descriptions would otherwise be plain-encoded per row.
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(SHORT_TASK_BYTES),
    "parquet.dictionary.page.size": str(2 * SHORT_TASK_BYTES),
}

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_split_lock = Lock()
_active_split_overrides: Counter[SparkSession] = Counter()
_original_split_sizes: dict[SparkSession, str | None] = {}


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()


def _estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables. The result is huge if any size is unknown."""
    sizes = {}
    leaves = df._jdf.queryExecution().analyzed().collectLeaves().iterator()
    while leaves.hasNext():
        leaf = leaves.next()
        sizes[leaf.semanticHash()] = leaf.stats().sizeInBytes()
    return sum(sizes.values())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total source size is within the session's broadcast threshold."""
    return (
        _estimate_source_bytes(df)
        <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def is_plain_file_scan(df: DataFrame) -> bool:
    """Return whether the plan is a file scan with no join, aggregate, filter or dropped column."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project":
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation" or not df.inputFiles():
        return False
    return plan.relation().dataSchema().size() == len(df.columns)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(
        _get_sql_conf(spark).numShufflePartitions(),
        spark.sparkContext.defaultParallelism,
    )


def splits_skewed_joins(spark: SparkSession) -> bool:
    """Return whether AQE skew join handling is on and has accurate enough shuffle block sizes."""
    sql_conf = _get_sql_conf(spark)
    spark_conf = spark.sparkContext.getConf()
    compression_threshold = int(
        spark_conf.get("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    tracks_skewed_blocks = (
        float(spark_conf.get("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )
    return (
        sql_conf.adaptiveExecutionEnabled()
        and spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        and (
            tracks_skewed_blocks
            or sql_conf.numShufflePartitions() <= compression_threshold
        )
    )


@contextmanager
def short_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that each task can sort or aggregate in memory.

    The session's original setting is restored when its last active context exits, in any thread.
    """
    with _split_lock:
        if not _active_split_overrides[spark]:
            _original_split_sizes[spark] = spark.conf.get(_SPLIT_SETTING, None)
            split_bytes = min(
                _get_sql_conf(spark).filesMaxPartitionBytes(), SHORT_TASK_BYTES
            )
            spark.conf.set(_SPLIT_SETTING, split_bytes)
        _active_split_overrides[spark] += 1
    try:
        yield
    finally:
        with _split_lock:
            _active_split_overrides[spark] -= 1
            if not _active_split_overrides[spark]:
                del _active_split_overrides[spark]
                if original_size := _original_split_sizes.pop(spark):
                    spark.conf.set(_SPLIT_SETTING, original_size)
                else:
                    spark.conf.unset(_SPLIT_SETTING)


def repartition_if_small(df: DataFrame, by: str = "source_row_id") -> DataFrame:
    """Repartition a source across the cores if it is too small for Spark to split on its own.

    Call this before expensive per-row work. A source larger than a few megabytes per core is
    returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    source_bytes = _estimate_source_bytes(df)
    min_split_bytes = _get_sql_conf(spark).filesOpenCostInBytes()
    num_partitions = min(
        spark.sparkContext.defaultParallelism, source_bytes // _MIN_TASK_BYTES
    )
    if (
        num_partitions <= 1
        or num_partitions * min_split_bytes <= 2 * source_bytes
        or num_partitions <= 2 * len(df.inputFiles())
    ):
        return df
    return df.repartition(num_partitions, by)


def compact_for_write(df: DataFrame) -> DataFrame:
    """Rebalance a heavily filtered DataFrame to avoid writing one small file per input task."""
    return df if is_broadcastable(df) else df.hint("rebalance")
