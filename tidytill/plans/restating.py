"""Restate stored daily metrics after corrections to the underlying lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tidytill.operators.reports import GRAIN
from tidytill.scale.scratch import materialize
from tidytill.sources.keyed import KeyedTable

_METRICS = ("net_revenue", "net_quantity")
_OLD_COLUMNS = {metric: f"old_{metric}" for metric in _METRICS}
_NEW_COLUMNS = {metric: f"new_{metric}" for metric in _METRICS}


def compute_restatements(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff net sales by product and day, labelling changes ``INSERT``, ``UPDATE`` or ``DELETE``."""
    metric_columns = [*_OLD_COLUMNS.values(), *_NEW_COLUMNS.values()]
    change_kind = (
        when(col("old_net_quantity").isNull(), "INSERT")
        .when(col("new_net_quantity").isNull(), "DELETE")
        .when(
            struct(*_OLD_COLUMNS.values()) != struct(*_NEW_COLUMNS.values()), "UPDATE"
        )
    )
    # The new aggregates are already partitioned by product and day. Repartitioning the old ones on
    # the same keys lets Spark compare the two without shuffling the new ones again.
    return (
        old.repartition(*GRAIN)
        .withColumnsRenamed(_OLD_COLUMNS)
        .unionByName(new.withColumnsRenamed(_NEW_COLUMNS), allowMissingColumns=True)
        .groupBy(*GRAIN)
        .agg(*(F.max(name).alias(name) for name in metric_columns))
        .select(*GRAIN, change_kind.alias("change_kind"), *metric_columns)
        .filter(col("change_kind").isNotNull())
    )


def refresh_net_sales(target: KeyedTable, current: DataFrame) -> DataFrame:
    """Sync the stored daily net sales with ``current`` and return the restatements applied.

    ``current`` must come from cleaning the entire corrected table, since one correction can
    change the descriptions, matches and imputed prices of other lines. Only the differences are
    written.
    """
    changes = materialize(compute_restatements(target.read(), current), "restatements")
    metrics = [
        col(new_column).alias(metric) for metric, new_column in _NEW_COLUMNS.items()
    ]
    target.merge(
        changes.select(*GRAIN, *metrics), delete_where=col("net_quantity").isNull()
    )
    return changes
