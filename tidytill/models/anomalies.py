"""Anomaly scoring of line item quantities and prices against product and customer baselines.

Both measures are compared on a log scale, where a misplaced decimal point or an extra zero causes
the same shift for every product. The expected value is the product median plus the customer's
typical offset, and the deviation from it is scaled by the product's spread. Medians and quartiles
are used throughout so that outliers do not distort the baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    percentile,
    rint,
    struct,
    trim,
    when,
)

from tidytill.functions.lines import abs_quantity, has_known_customer
from tidytill.functions.text import normalize_text
from tidytill.scale.scratch import materialize
from tidytill.scale.skew import join_lookup

# Lines scoring above this threshold are flagged for review.
ANOMALY_THRESHOLD = 4.0

# Lower bound on a product's spread. Without it, ordinary discounts or larger orders would be
# flagged for products sold at a single price or in a single pack size.
_MIN_SPREAD = {"quantity": 1.0, "price": 0.2}
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Shrinkage prior: a customer's offset gets 50% weight when estimated from this many lines.
_CUSTOMER_PRIOR_LINES = 10
_BINS_PER_LOG_UNIT = 100
_MEASURES = tuple(_MIN_SPREAD)


def _compute_robust_stats(
    lines_df: DataFrame, key: str, log_cols: dict[str, Column]
) -> DataFrame:
    """Compute a struct of median, spread and count for each log-scale measure, grouped by key."""

    def summarize(log_col: Column) -> Column:
        # Rounding limits each key to a few thousand distinct values, regardless of its row count.
        quartiles = percentile(rint(log_col * _BINS_PER_LOG_UNIT), [0.25, 0.5, 0.75])
        q1, median, q3 = (quartiles[i] / _BINS_PER_LOG_UNIT for i in range(3))
        spread = (q3 - q1) / _NORMAL_IQR
        return struct(
            median.alias("median"),
            spread.alias("spread"),
            count(log_col).alias("lines"),
        )

    summaries = [
        summarize(log_col).alias(f"{key}_{measure}")
        for measure, log_col in log_cols.items()
    ]
    return materialize(
        lines_df.dropna(subset=key).groupBy(key).agg(*summaries), f"{key}-quartiles"
    )


def score_line_anomalies(lines_df: DataFrame) -> DataFrame:
    """Return the expected quantity, expected price and anomaly scores for each typed line.

    ``quantity_score`` and ``price_score`` are signed robust z-scores. ``anomaly_score`` is the
    larger of their absolute values. If it exceeds :data:`ANOMALY_THRESHOLD`, ``suspect`` names
    the corresponding measure.

    Zero quantities and non-positive prices are caught by fixed rules. They score 0 so that they do
    not mask subtler errors, and are flagged as ``zero_quantity`` or ``unpriced``.
    """
    log_df = lines_df.select(
        "row_id",
        "stock_code",
        "customer_id",
        "quantity",
        "unit_price",
        coalesce(normalize_text("stock_code"), lit("")).alias("product"),
        when(has_known_customer(), trim("customer_id")).alias("account"),
        log(abs_quantity()).alias("log_quantity"),
        log("unit_price").alias("log_price"),
    )
    log_cols = {measure: col(f"log_{measure}") for measure in _MEASURES}
    with_product_stats_df = join_lookup(
        log_df, _compute_robust_stats(log_df, "product", log_cols), ["product"]
    )
    offsets = {
        measure: log_cols[measure] - col(f"product_{measure}.median")
        for measure in _MEASURES
    }
    enriched_df = join_lookup(
        with_product_stats_df,
        _compute_robust_stats(with_product_stats_df, "account", offsets),
        ["account"],
    )

    columns = {}
    for measure in _MEASURES:
        product = col(f"product_{measure}")
        account = col(f"account_{measure}")
        customer_offset = (
            account["median"]
            * account["lines"]
            / (account["lines"] + _CUSTOMER_PRIOR_LINES)
        )
        expected = product["median"] + coalesce(customer_offset, lit(0.0))
        spread = greatest(product["spread"], lit(_MIN_SPREAD[measure]))
        columns[f"expected_{measure}"] = exp(expected)
        columns[f"{measure}_score"] = coalesce(
            (log_cols[measure] - expected) / spread, lit(0.0)
        )

    score = greatest(F.abs("quantity_score"), F.abs("price_score"))
    suspect_measure = when(score == F.abs("price_score"), "PRICE").otherwise("QUANTITY")
    return enriched_df.withColumns(columns).select(
        "row_id",
        "stock_code",
        "customer_id",
        "quantity",
        "unit_price",
        *columns,
        score.alias("anomaly_score"),
        when(score > ANOMALY_THRESHOLD, suspect_measure).alias("suspect"),
        (col("quantity") == 0).alias("zero_quantity"),
        (col("unit_price") <= 0).alias("unpriced"),
    )
