"""Spark session setup with recommended settings, none of which affect job results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Lets AQE detect skewed blocks in shuffles with more than 2,000 partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Keeps streaming aggregation state on disk instead of on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # JVM case mappings upper-case the same way and avoid slow ICU startup on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds a JAR, and a class loader per session slows down compiling generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # One cleaning run compiles more than the 100 classes cached by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("tidytill")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
