"""Distinguish valid returns from stock adjustments by matching them to sales.

A return's candidates are the sales with the same product, customer and price within a window of
calendar days before or after it. Null keys never match. The functions here expect lines from
:func:`label_transactions`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    inline,
    last,
    least,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from tidytill.functions.lines import (
    CREDIT_PREFIX,
    invoice_day,
    is_return,
    is_transaction_type,
    line_amount,
    abs_quantity,
)
from tidytill.functions.totals import sum_where
from tidytill.scale.scratch import materialize
from tidytill.scale.sizes import is_broadcastable
from tidytill.scale.skew import (
    HotKeys,
    join_lookup,
    salted_inner_join,
    prefilter_by_key_hash,
    prefilter_with_bloom,
)
from tidytill.schemas import RETURN, SALE, STOCK_ADJUSTMENT, TOTAL_TYPE, UNKNOWN

MATCH_KEYS = ("stock_code", "customer_id", "unit_price")
KEYS_AND_DAY = (*MATCH_KEYS, "match_day")
MATCH_COLUMNS = ("row_id", "transaction_type", "quantity", "invoice_date", *MATCH_KEYS)
# Maximum number of calendar days between a return and a matching sale, in either direction.
MATCH_DAYS = 2

_NEAREST_SALE = ("sale_row", "sale_qty", "sale_day", "day_gap")
# Date bucket width in multiples of max_days; must be at least 2. Wider buckets give the
# prefilter fewer keys but make it less selective.
_REACHES_PER_PERIOD = 8


def label_transactions(lines: DataFrame, prefix: str = CREDIT_PREFIX) -> DataFrame:
    """Add an initial ``transaction_type``: ``RETURN`` if credit or negative, else ``SALE``."""
    return lines.withColumn(
        "transaction_type", when(is_return(prefix), RETURN).otherwise(SALE)
    )


def select_matchable_lines(labelled: DataFrame) -> DataFrame:
    """Select the columns used for matching, add ``match_day`` and drop lines with null keys."""
    lines = labelled.select(*MATCH_COLUMNS, invoice_day().alias("match_day"))
    return lines.dropna(subset=list(MATCH_KEYS))


def get_first_daily_sales(labelled: DataFrame) -> DataFrame:
    """Return the sale with the lowest id per key and day, the only one that can be nearest."""
    sales = select_matchable_lines(labelled.filter(is_transaction_type(SALE))).groupBy(
        *KEYS_AND_DAY
    )
    return sales.agg(min_by(struct(*MATCH_COLUMNS), "row_id").alias("sale")).select(
        "sale.*"
    )


def explode_day_window(day: Column | str, max_days: int) -> Column:
    """Explode each row into one row per date within ``max_days`` of ``day``."""
    offsets = range(-max_days, max_days + 1)
    return explode(array(*(date_add(day, offset) for offset in offsets)))


def prune_unmatchable_sales(lines: DataFrame, max_days: int) -> DataFrame:
    """Filter out most sales that cannot match any return, using a Bloom filter.

    Expects lines from :func:`select_matchable_lines`. Dates are bucketed so that a return's
    match window overlaps at most two buckets.
    """

    def date_bucket(offset_days: int = 0) -> Column:
        day = unix_date("match_day") + offset_days
        return floor(day / (_REACHES_PER_PERIOD * max_days + 1))

    return_keys = lines.filter(is_transaction_type(RETURN)).select(
        *MATCH_KEYS,
        explode(array(date_bucket(-max_days), date_bucket(max_days))).alias("_period"),
    )
    bucketed = lines.withColumn("_period", date_bucket())
    return prefilter_with_bloom(bucketed, return_keys, [*MATCH_KEYS, "_period"]).drop(
        "_period"
    )


def find_return_candidates(
    labelled: DataFrame, max_days: int = MATCH_DAYS
) -> DataFrame:
    """Pair each return with all of its candidate sales.

    The day is part of the join key, so the join produces no pairs that need filtering out. To
    classify returns use :func:`with_nearest_sale`, which avoids generating pairs.
    """
    lines = materialize(
        prune_unmatchable_sales(select_matchable_lines(labelled), max_days),
        "near-returns",
    )
    returns = lines.filter(is_transaction_type(RETURN)).select(
        *MATCH_KEYS,
        col("row_id").alias("return_row"),
        abs_quantity().alias("return_qty"),
        col("match_day").alias("return_day"),
        explode_day_window("match_day", max_days).alias("match_day"),
    )
    sales = lines.filter(is_transaction_type(SALE)).select(
        *KEYS_AND_DAY,
        col("row_id").alias("sale_row"),
        col("quantity").alias("sale_qty"),
    )
    day_gap = F.abs(datediff("return_day", "match_day"))
    return salted_inner_join(returns, sales, KEYS_AND_DAY).select(
        "return_row", "sale_row", "return_qty", "sale_qty", day_gap.alias("day_gap")
    )


def _aggregate_by_key_and_day(lines: DataFrame) -> DataFrame:
    """Aggregate matchable lines to the first sale and a ``has_return`` flag per key and day.

    All days for a key end up in one partition. Only hot keys need a second shuffle.
    """

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return df.groupBy(*KEYS_AND_DAY).agg(
            F.min("sale_row").alias("sale_row"),
            min_by("sale_qty", "sale_row").alias("sale_qty"),
            bool_or("has_return").alias("has_return"),
        )

    entries = lines.select(
        *KEYS_AND_DAY,
        when(is_transaction_type(SALE), col("row_id")).alias("sale_row"),
        when(is_transaction_type(SALE), col("quantity")).alias("sale_qty"),
        is_transaction_type(RETURN).alias("has_return"),
    )
    if is_broadcastable(lines):
        return aggregate_daily(entries)
    if hot_keys := HotKeys.find(entries, MATCH_KEYS):
        pre_aggregated = aggregate_daily(entries.filter(hot_keys.pieces() > 1))
        entries = entries.filter(hot_keys.pieces() == 1).unionByName(pre_aggregated)
    return aggregate_daily(entries.repartition(*MATCH_KEYS))


def nearest_sales(
    labelled: DataFrame, max_days: int | None = MATCH_DAYS, known_only: bool = False
) -> DataFrame:
    """Find the nearest sale by date for each key and day with a return, breaking ties by lowest id.

    All returns for a key and day share the same nearest sale, and only a day's first sale can be
    selected. Lines are therefore pre-aggregated to one row per key and day, which bounds even a
    hot key's row count by the number of calendar days.

    Unless ``known_only`` is set, all lines with the placeholder customer can match each other.
    If ``max_days`` is ``None``, the match window is unbounded.
    """
    if known_only:
        labelled = labelled.filter(col("customer_id") != UNKNOWN)
    lines = select_matchable_lines(labelled)
    if max_days is None:
        lines = prefilter_by_key_hash(
            lines, lines.filter(is_transaction_type(RETURN)), MATCH_KEYS
        )
    else:
        lines = prune_unmatchable_sales(lines, max_days)
    daily = _aggregate_by_key_and_day(lines)
    sale = struct("sale_row", "sale_qty", col("match_day").alias("sale_day"))
    key_window = Window.partitionBy(*MATCH_KEYS).orderBy("match_day")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    adjacent_sales = daily.withColumn(
        "sale", when(col("sale_row").isNotNull(), sale)
    ).withColumns(
        {
            "before": last("sale", ignorenulls=True).over(running_window),
            "after": expr("lead(sale) IGNORE NULLS").over(key_window),
        }
    )

    def build_candidate(sale_column: str) -> Column:
        gap = F.abs(datediff(f"{sale_column}.sale_day", "match_day"))
        in_match_window = gap.isNotNull() if max_days is None else gap <= max_days
        return when(in_match_window, struct(gap.alias("day_gap"), f"{sale_column}.*"))

    return (
        adjacent_sales.withColumn(
            "nearest", least(build_candidate("before"), build_candidate("after"))
        )
        .filter(col("has_return") & col("nearest").isNotNull())
        .select(*KEYS_AND_DAY, "nearest.*")
    )


def with_nearest_sale(lines: DataFrame, sale_lookup: DataFrame) -> DataFrame:
    """Add ``sale_row``, ``sale_qty``, ``sale_day`` and ``day_gap`` to each matched return."""
    keyed = lines.withColumn("match_day", invoice_day())
    return join_lookup(
        keyed, sale_lookup, KEYS_AND_DAY, where=is_transaction_type(RETURN)
    ).drop("match_day")


def _return_type_expr() -> Column:
    return when(abs_quantity() <= col("sale_qty"), RETURN).otherwise(STOCK_ADJUSTMENT)


def _match_returns(labelled: DataFrame, max_days: int) -> DataFrame:
    returns = labelled.filter(is_transaction_type(RETURN)).select(*MATCH_COLUMNS)
    return with_nearest_sale(returns, nearest_sales(labelled, max_days))


def compute_return_verdicts(
    labelled: DataFrame, max_days: int = MATCH_DAYS
) -> DataFrame:
    """Classify every return, giving its nearest sale, if any, and its ``new_type``.

    A line stays a ``RETURN`` if that sale's quantity is at least the returned quantity. Only the
    nearest sale is checked, and one sale may match multiple returns.
    """
    return _match_returns(labelled, max_days).select(
        col("row_id").alias("return_row"),
        "sale_row",
        "day_gap",
        _return_type_expr().alias("new_type"),
    )


def classify_returns(labelled: DataFrame, max_days: int = MATCH_DAYS) -> DataFrame:
    """Classify only the returns that have a candidate sale."""
    return compute_return_verdicts(labelled, max_days).filter(
        col("sale_row").isNotNull()
    )


def settle_returns(
    labelled: DataFrame, sale_lookup: DataFrame | None = None
) -> DataFrame:
    """Relabel returns as ``STOCK_ADJUSTMENT`` if unmatched or larger than their nearest sale.

    ``sale_lookup`` defaults to the :func:`nearest_sales` of ``labelled``.
    """
    matched = with_nearest_sale(
        labelled, nearest_sales(labelled) if sale_lookup is None else sale_lookup
    )
    final_type = when(is_transaction_type(RETURN), _return_type_expr()).otherwise(
        col("transaction_type")
    )
    return matched.withColumn("transaction_type", final_type).drop(*_NEAREST_SALE)


def _with_new_type(labelled: DataFrame, classifications: DataFrame) -> DataFrame:
    type_lookup = classifications.select(col("return_row").alias("row_id"), "new_type")
    return join_lookup(
        labelled, type_lookup, ["row_id"], where=is_transaction_type(RETURN)
    )


def apply_return_class(labelled: DataFrame, classifications: DataFrame) -> DataFrame:
    """Apply each return's ``new_type``, whether from matching, a model or manual review."""
    updated_type = coalesce("new_type", "transaction_type")
    joined = _with_new_type(labelled, classifications)
    return joined.withColumn("transaction_type", updated_type).drop("new_type")


def relabel_unmatched_returns(
    labelled: DataFrame, classifications: DataFrame
) -> DataFrame:
    """Relabel returns that have no classification as ``STOCK_ADJUSTMENT``."""
    is_unmatched = is_transaction_type(RETURN) & col("new_type").isNull()
    updated_type = when(is_unmatched, STOCK_ADJUSTMENT).otherwise(
        col("transaction_type")
    )
    joined = _with_new_type(labelled, classifications)
    return joined.withColumn("transaction_type", updated_type).drop("new_type")


def count_by_transaction_type(lines: DataFrame) -> DataFrame:
    """Count the lines of each transaction type."""
    return lines.groupBy("transaction_type").agg(count("*").alias("total_rows"))


def count_returns_and_adjustments(classified: DataFrame) -> DataFrame:
    """Return a single row with the counts of valid returns and stock adjustments."""
    return classified.agg(
        sum_where(is_transaction_type(RETURN)).alias("valid_return"),
        sum_where(is_transaction_type(STOCK_ADJUSTMENT)).alias("adjustments"),
    )


def find_over_returned_sales(
    labelled: DataFrame, max_days: int = MATCH_DAYS
) -> DataFrame:
    """Find sales whose valid returns add up to more units than were sold."""
    excess_qty = col("returned_qty") - col("sale_qty")
    return (
        _match_returns(labelled, max_days)
        .filter(_return_type_expr() == RETURN)
        .groupBy("sale_row", *MATCH_KEYS, "sale_qty")
        .agg(
            count("*").alias("return_count"),
            F.sum(abs_quantity()).alias("returned_qty"),
        )
        .filter(excess_qty > 0)
        .withColumn("excess_amount", (excess_qty * col("unit_price")).cast(TOTAL_TYPE))
        .drop("unit_price")
    )


def compute_return_window_sensitivity(
    labelled: DataFrame, day_limits: Sequence[int] = (0, 1, 2, 3, 7, 14, 30)
) -> DataFrame:
    """Summarize how returns would be classified for each match window in ``day_limits``.

    The nearest sale does not depend on the limit, so matching runs once with the widest window.
    """

    def build_metrics(max_days: int) -> Column:
        is_matched = (col("day_gap") <= max_days).eqNullSafe(True)
        is_valid = is_matched & (_return_type_expr() == RETURN)
        amount = coalesce(sum_where(is_valid, line_amount()), lit(0))
        return struct(
            lit(max_days).alias("max_days"),
            count_if(is_valid).alias("valid_returns"),
            count_if(is_matched & ~is_valid).alias("too_large"),
            count_if(~is_matched).alias("unmatched"),
            amount.cast(TOTAL_TYPE).alias("valid_amount"),
        )

    metrics = array(*map(build_metrics, day_limits)).alias("outcomes")
    return (
        _match_returns(labelled, max(day_limits))
        .agg(metrics)
        .select(inline("outcomes"))
    )
