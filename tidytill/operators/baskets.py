"""Market basket analysis: support, confidence and lift of product pairs over invoices."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    col,
    collect_set,
    count,
    desc,
    lit,
    nullif,
    size,
    sort_array,
    try_divide,
)

from tidytill.functions.lines import is_transaction_type
from tidytill.functions.text import is_blank
from tidytill.scale.concurrency import run_concurrently
from tidytill.scale.scratch import materialize
from tidytill.scale.sizes import short_tasks, get_shuffle_partitions
from tidytill.scale.skew import join_lookup, salted_inner_join
from tidytill.schemas import SALE

LEAST_BASKETS = 3
# Pairs far outnumber lines, so the tasks that generate and count them are sized by pair count.
PAIRS_PER_TASK = 1_500_000


def find_frequent_product_pairs(
    lines: DataFrame, min_baskets: int = LEAST_BASKETS
) -> DataFrame:
    """Return both orderings of each product pair sold together on at least ``min_baskets`` invoices.

    Counts are exact, but two optimizations prune pairs that cannot be in the result. First,
    infrequent products are filtered out. Second, a frequent pair must occur in at least one basket
    outside the ``min_baskets - 1`` largest, so those are excluded from the self-join and each product
    only records which of them contain it. A placeholder invoice with a third of all lines therefore
    has only linear cost.
    """
    if min_baskets < 1:
        raise ValueError("least_baskets must be positive")
    is_sale = is_transaction_type(SALE) & (col("quantity") > 0)
    has_keys = ~is_blank("invoice_no") & ~is_blank("stock_code")
    items = (
        lines.filter(is_sale & has_keys).select("invoice_no", "stock_code").distinct()
    )
    with short_tasks(lines.sparkSession):
        items = materialize(items, "basket-items")
        basket_sizes = materialize(items.groupBy("invoice_no").count(), "baskets")

    basket_sizes = basket_sizes.withColumn(
        "pairs", col("count") / 2 * (col("count") + 1)
    )
    (total_baskets, total_pairs), largest_baskets = run_concurrently(
        lines.sparkSession,
        basket_sizes.agg(count("*"), F.sum("pairs")).first,
        lambda: basket_sizes.orderBy(desc("count"), "invoice_no").take(min_baskets - 1),
    )
    estimated_pairs = (total_pairs or 0) - sum(
        basket["pairs"] for basket in largest_baskets
    )
    num_partitions = max(
        get_shuffle_partitions(lines.sparkSession),
        math.ceil(estimated_pairs / PAIRS_PER_TASK),
    )
    largest_baskets = lit([basket["invoice_no"] for basket in largest_baskets]).cast(
        "array<string>"
    )
    size_rank = nullif(array_position(largest_baskets, col("invoice_no")), lit(0))
    products = items.groupBy("stock_code").agg(
        count("*").alias("own_baskets"),
        sort_array(collect_set(size_rank)).alias("own_largest"),
    )
    frequent_products = materialize(
        products.filter(col("own_baskets") >= min_baskets), "products"
    )
    left_items = join_lookup(
        items.filter(size_rank.isNull()), frequent_products, ["stock_code"]
    ).dropna()
    left_items = materialize(left_items.drop("own_baskets"), "frequent-items")
    right_items = left_items.toDF("invoice_no", "other_code", "other_largest")

    count_in_largest = size(array_intersect("own_largest", "other_largest"))
    pairs = (
        salted_inner_join(left_items, right_items, ["invoice_no"], num_partitions)
        .filter(col("stock_code") < col("other_code"))
        .select("stock_code", "other_code", count_in_largest.alias("in_largest"))
        .repartition(num_partitions, "stock_code", "other_code")
        .groupBy("stock_code", "other_code")
        .agg((count("*") + F.max("in_largest")).alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
    pairs = materialize(pairs, "pairs")
    support_counts = frequent_products.select("stock_code", "own_baskets")
    for lookup in (support_counts, support_counts.toDF("other_code", "other_baskets")):
        pairs = join_lookup(pairs, lookup, lookup.columns[:1], is_final=True)
    directed_pairs = pairs.selectExpr(
        "stack(2, stock_code, other_code, own_baskets, other_code, stock_code, other_baskets)"
        " AS (stock_code, other_code, holding)",
        "baskets",
        "double(own_baskets) * other_baskets AS by_chance",
    )
    basket_count = col("baskets").cast("double")
    return directed_pairs.select(
        "stock_code",
        "other_code",
        "baskets",
        try_divide(basket_count, lit(total_baskets)).alias("support"),
        (basket_count / col("holding")).alias("confidence"),
        (basket_count * total_baskets / col("by_chance")).alias("lift"),
    )
