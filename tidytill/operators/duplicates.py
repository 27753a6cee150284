"""Deduplication of invoice lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tidytill.operators.audit import Deletion, audited_delete
from tidytill.scale.sieve import build_duplicate_bloom_filter
from tidytill.scale.sizes import is_broadcastable
from tidytill.scale.skew import HotKeys, with_group_aggregates

# Rows that match on these columns are duplicates, even if description or country differ.
DUPLICATE_KEYS = (
    "invoice_no",
    "stock_code",
    "quantity",
    "unit_price",
    "invoice_date",
    "customer_id",
)


def deduplicate(
    lines: DataFrame,
    keys: Sequence[str] = DUPLICATE_KEYS,
    hot_keys: HotKeys | None = None,
) -> Deletion:
    """Deduplicate on ``keys`` using null-safe equality, keeping the lowest ``row_id`` per group.

    On deleted rows, ``copy_of`` holds the ID of the retained row. ``removed_copies`` is the number
    of rows deleted from the group. A single shuffle produces both retained and deleted rows. For
    large tables, only candidate duplicates are shuffled.
    """
    hot_keys = HotKeys.find(lines, keys) if hot_keys is None else hot_keys

    def with_group_stats(df: DataFrame) -> DataFrame:
        return with_group_aggregates(
            df, keys, hot_keys, _first=F.min("row_id"), _size=count("*")
        )

    if is_broadcastable(lines):
        stats_df = with_group_stats(lines)
    else:
        is_hot_key = hot_keys.pieces() > 1
        is_candidate = is_hot_key | build_duplicate_bloom_filter(
            lines.filter(~is_hot_key), keys
        )
        unique_df = lines.filter(~is_candidate).withColumns(
            {"_first": col("row_id"), "_size": lit(1)}
        )
        stats_df = with_group_stats(lines.filter(is_candidate)).unionByName(unique_df)
    is_duplicate = col("row_id") != col("_first")
    annotated_df = stats_df.withColumns(
        {
            "copy_of": when(is_duplicate, col("_first")),
            "removed_copies": col("_size") - 1,
        }
    )
    return audited_delete(annotated_df, is_duplicate, helpers=["_first", "_size"])
