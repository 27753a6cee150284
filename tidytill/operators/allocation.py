"""Allocate returned units to sales in FIFO order, so that no sold unit is credited twice.

To avoid looping over returns, the sold units of each key are indexed in time order. The sales in a
return's match window then form one contiguous index range, and both bounds are non-decreasing from
one return to the next. Each return therefore consumes one interval, and the allocation is the
overlap between the return intervals and the sale intervals.

Only the start offset of each *day's* returns is computed sequentially, and that uses daily totals.
All line-level work is a running sum or a sorted merge.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_element_at,
    unix_date,
    when,
)

from tidytill.functions.lines import is_transaction_type, abs_quantity
from tidytill.functions.totals import sum_where
from tidytill.operators.returns import (
    KEYS_AND_DAY,
    MATCH_DAYS,
    MATCH_KEYS,
    select_matchable_lines,
    prune_unmatchable_sales,
)
from tidytill.scale.scratch import materialize
from tidytill.scale.skew import join_lookup, with_preceding_aggregates
from tidytill.schemas import RETURN, SALE


def _coalesce_zero(units: Column | str) -> Column:
    return coalesce(units, lit(0))


def _build_daily_intervals(lines: DataFrame, max_days: int) -> DataFrame:
    """Build the index interval ``[day_start, day_end)`` per key, day and transaction type.

    Sale intervals cover the units sold that day; return intervals cover the units allocated to that
    day's returns. Days with no line of the other type within the match window are dropped.
    """
    day_window = Window.partitionBy(*MATCH_KEYS).orderBy(unix_date("match_day"))

    def sum_sold_through(day_offset: int) -> Column:
        return _coalesce_zero(
            F.sum("sold").over(
                day_window.rangeBetween(Window.unboundedPreceding, day_offset)
            )
        )

    daily_totals = (
        lines.groupBy(*KEYS_AND_DAY)
        .agg(
            sum_where(is_transaction_type(SALE), "units").alias("sold"),
            sum_where(is_transaction_type(RETURN), "units").alias("wanted"),
        )
        .withColumns(
            {
                "sold_before": sum_sold_through(-1),
                "reach_start": sum_sold_through(-max_days - 1),
                "reach_end": sum_sold_through(max_days),
                "wanted_nearby": F.sum("wanted").over(
                    day_window.rangeBetween(-max_days, max_days)
                ),
            }
        )
        .filter((col("wanted_nearby") > 0) & (col("reach_end") > col("reach_start")))
    )
    day_struct = struct(
        "match_day", "sold", "wanted", "sold_before", "reach_start", "reach_end"
    )
    # Each key's array has at most one entry per calendar day, regardless of its line count.
    days_by_key = daily_totals.groupBy(*MATCH_KEYS).agg(
        array_sort(collect_list(day_struct)).alias("days")
    )

    def append_return_interval(acc: Column, day: Column) -> Column:
        start = greatest(try_element_at(acc, lit(-1))["end"], day["reach_start"])
        end = least(start + day["wanted"], day["reach_end"])
        return array_append(acc, struct(start.alias("start"), end.alias("end")))

    def build_interval(transaction_type: str, start: Column, end: Column) -> Column:
        return struct(
            lit(transaction_type).alias("transaction_type"),
            start.alias("day_start"),
            end.alias("day_end"),
        )

    return_intervals = aggregate(
        "days",
        array().cast("array<struct<start:bigint,end:bigint>>"),
        append_return_interval,
    )
    sold_before = col("days.sold_before")
    intervals = array(
        build_interval(SALE, sold_before, sold_before + col("days.sold")),
        build_interval(RETURN, col("taken.start"), col("taken.end")),
    )
    return (
        days_by_key.select(
            *MATCH_KEYS, inline(arrays_zip("days", return_intervals.alias("taken")))
        )
        .select(*MATCH_KEYS, "days.match_day", inline(intervals))
        .filter(col("day_start") < col("day_end"))
    )


def _build_line_intervals(lines: DataFrame, daily_intervals: DataFrame) -> DataFrame:
    """Split each daily interval among its lines in time order, as ``[start, end)``."""
    keys = [*KEYS_AND_DAY, "transaction_type"]
    matched_lines = join_lookup(lines, daily_intervals, keys).filter(
        col("day_start").isNotNull()
    )
    lines_with_offsets = with_preceding_aggregates(
        materialize(matched_lines, "involved"),
        keys,
        order=["invoice_date", "row_id"],
        ahead=(F.sum, col("units")),
    )
    start = col("day_start") + _coalesce_zero("ahead")
    end = least(start + col("units"), "day_end")
    return lines_with_offsets.filter(start < end).select(
        *MATCH_KEYS,
        "transaction_type",
        "row_id",
        start.alias("start"),
        end.alias("end")
    )


def _match_overlapping_intervals(line_intervals: DataFrame) -> DataFrame:
    """Match return intervals to the sale intervals they overlap.

    Intervals of the same type are disjoint, so every overlap begins at the start of one of its two
    intervals, inside the latest interval of the other type.
    """
    current_interval = struct("end", "row_id")
    merged = with_preceding_aggregates(
        materialize(line_intervals, "runs"),
        MATCH_KEYS,
        order=["start", "transaction_type"],
        last_sale=(F.max, when(is_transaction_type(SALE), current_interval)),
        last_return=(F.max, when(is_transaction_type(RETURN), current_interval)),
    )
    sale_interval = when(is_transaction_type(SALE), current_interval).otherwise(
        col("last_sale")
    )
    return_interval = when(is_transaction_type(RETURN), current_interval).otherwise(
        col("last_return")
    )
    return merged.filter(
        (sale_interval["end"] > col("start")) & (return_interval["end"] > col("start"))
    ).select(
        return_interval["row_id"].alias("return_row"),
        sale_interval["row_id"].alias("sale_row"),
        (least(sale_interval["end"], return_interval["end"]) - col("start")).alias(
            "units"
        ),
    )


def allocate_returns(
    labelled_lines: DataFrame, max_days: int = MATCH_DAYS
) -> DataFrame:
    """Compute the ``units`` of each return allocated to each of its candidate sales.

    Returns are processed by time and then id, and consume their candidates in the same order.
    Unallocated units are reported with a null ``sale_row``.
    """
    nonzero_lines = labelled_lines.filter(col("quantity") != 0)
    lines = materialize(
        prune_unmatchable_sales(select_matchable_lines(nonzero_lines), max_days),
        "near-returns",
    )
    lines = lines.withColumn("units", abs_quantity())
    allocated = _match_overlapping_intervals(
        _build_line_intervals(lines, _build_daily_intervals(lines, max_days))
    )

    returned_units = nonzero_lines.filter(is_transaction_type(RETURN)).select(
        col("row_id").alias("return_row"), abs_quantity().alias("units")
    )
    unallocated = (
        returned_units.unionByName(
            allocated.select("return_row", (-col("units")).alias("units"))
        )
        .groupBy("return_row")
        .agg(F.sum("units").alias("units"))
        .filter(col("units") > 0)
    )
    return allocated.unionByName(unallocated, allowMissingColumns=True)
