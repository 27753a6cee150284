"""Exact ranks and percentiles without collecting a group's values in a single task.

Rows are first counted per distinct value. The values are then assigned to narrow logarithmic
buckets, so a value's position is the row count of all lower buckets plus the rows below it in its
own bucket. One cumulative sum runs over a group's buckets and the other over a bucket's distinct
values, so neither grows with the number of rows.
"""

import operator
from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    log1p,
    signum,
    struct,
    when,
)

# A relative bucket width of 0.1% gives under 200,000 buckets across all 38-digit decimals.
_BUCKETS_PER_LOG_UNIT = 1000


def _log_bucket(value_col: str) -> Column:
    value = col(value_col).cast("double")
    return floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)


def compute_value_positions(
    df: DataFrame, keys: Sequence[str], value_col: str, predicate: Column | None = None
) -> DataFrame:
    """Compute the sorted position of each distinct non-null value within its group.

    Return the keys, the value, its ``occurrences``, the row count ``below`` it and the group's
    ``total``. Null keys form a group. ``predicate`` filters positions on those three counts; it
    is applied to whole buckets first, so only the relevant buckets are sorted.
    """
    predicate = lit(True) if predicate is None else predicate
    histogram = (
        df.groupBy(*keys, value_col)
        .agg(count(value_col).alias("occurrences"))
        .filter(col("occurrences") > 0)
        .withColumn("_band", _log_bucket(value_col))
    )
    # A struct key makes the join null-safe. Build it only for the join, as it doubles the row size.
    join_key = struct(*keys, "_band")

    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy("_band").rowsBetween(
        Window.unboundedPreceding, 0
    )
    buckets = (
        histogram.groupBy(*keys, "_band")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumns(
            {
                "below": F.sum("occurrences").over(cumulative_window)
                - col("occurrences"),
                "total": F.sum("occurrences").over(group_window),
            }
        )
        .filter(predicate)
        .select(join_key.alias("_band"), "below", "total")
    )
    histogram = histogram.withColumn("_band", join_key)

    bucket_window = (
        Window.partitionBy("_band")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rows_below = (
        col("below") + F.sum("occurrences").over(bucket_window) - col("occurrences")
    )
    return (
        histogram.join(buckets, "_band")
        .withColumn("below", rows_below)
        .filter(predicate)
        .drop("_band")
    )


def _contains_position(position: Column) -> Column:
    return (col("below") <= position) & (position < col("below") + col("occurrences"))


def compute_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    count_as: str | None = None,
) -> DataFrame:
    """Compute exact percentiles per group, with one column for each name in ``fractions``.

    Percentile p interpolates linearly at position ``p * (n - 1)`` of the n sorted non-null values.
    Integers and decimals are interpolated in decimal arithmetic, so that a result can be rounded
    or truncated without floating-point error. Without keys, the result always has exactly one row.
    ``count_as`` names an optional output column for n.
    """
    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError(f"percentiles lie between 0 and 1: {dict(fractions)}")
    positions = {
        name: (col("total") - 1) * lit(Decimal(str(fraction)))
        for name, fraction in fractions.items()
    }
    predicate = reduce(
        operator.or_,
        (
            _contains_position(floor(pos)) | _contains_position(ceil(pos))
            for pos in positions.values()
        ),
    )

    def interpolate(pos: Column) -> Column:
        lower = F.max(when(_contains_position(floor(pos)), col(value_col)))
        upper = F.max(when(_contains_position(ceil(pos)), col(value_col)))
        return lower + (upper - lower) * F.max(pos - floor(pos)).cast("decimal(10,9)")

    agg_exprs = [interpolate(pos).alias(name) for name, pos in positions.items()]
    if count_as:
        agg_exprs.append(F.max("total").alias(count_as))
    return (
        compute_value_positions(df, keys, value_col, predicate)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
