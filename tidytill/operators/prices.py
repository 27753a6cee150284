"""Detect zero prices and impute them with the product's median price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    log10,
    percentile_approx,
    rint,
    when,
)

from tidytill.functions.lines import is_transaction_type
from tidytill.operators.audit import Update, audited_update
from tidytill.operators.reports import sort_by_defect_count
from tidytill.scale.quantiles import compute_percentiles
from tidytill.scale.skew import join_lookup
from tidytill.schemas import PRICE, SALE

# Values of the flag_zero_price column.
PRICED = 0
STILL_ZERO = 1
IMPUTED = 2

_DOUBLE_PRECISION_LIMIT = 10**11


def _filter_positive_prices(lines: DataFrame) -> DataFrame:
    return lines.filter(col("unit_price") > 0)


def median_price(lines: DataFrame) -> DataFrame:
    """Compute each product's exact, unrounded median positive price, weighting rows equally."""
    return compute_percentiles(
        _filter_positive_prices(lines),
        ["stock_code"],
        "unit_price",
        {"median_price": 0.5},
    )


def approx_median_price(lines: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each product's median price with a quantile sketch sized by ``rank_error``.

    The estimate is one of the product's observed prices.
    """
    price_as_double = col("unit_price").cast("double")
    estimates_df = (
        _filter_positive_prices(lines)
        .groupBy("stock_code")
        .agg(
            count("*").alias("price_count"),
            percentile_approx(price_as_double, 0.5, round(1 / rank_error)).alias(
                "estimate"
            ),
        )
    )
    # The sketch stores doubles, so look up the exact value of prices that exceed double precision.
    exact_price_lookup = (
        lines.filter(col("unit_price") >= _DOUBLE_PRECISION_LIMIT)
        .groupBy("stock_code", price_as_double.alias("estimate"))
        .agg(F.min("unit_price").alias("price"))
    )
    price = coalesce("price", col("estimate").try_cast(PRICE))
    return join_lookup(
        estimates_df, exact_price_lookup, ["stock_code", "estimate"], nulls_match=True
    ).select("stock_code", "price_count", price.alias("median_estimate"))


def with_median_price(lines: DataFrame) -> DataFrame:
    """Compare each positive price with its product's median to reveal misplaced decimal points."""
    medians_df = median_price(lines).withColumn(
        "median_price", col("median_price").cast("double")
    )
    priced_df = _filter_positive_prices(lines).select(
        "row_id", "stock_code", "unit_price"
    )
    return join_lookup(
        priced_df, medians_df, ["stock_code"], nulls_match=True
    ).withColumn("price_ratio", col("unit_price").cast("double") / col("median_price"))


def find_misplaced_decimal_prices(
    lines: DataFrame, min_rows: int = 5, tolerance: float = 0.15
) -> DataFrame:
    """Find prices off from the product's median by about a power of ten and suggest corrections.

    This catches decimal commas as well as typos, since ``2,55`` parses as 255. ``places`` is how
    far the decimal point was shifted right, and ``tolerance`` is on a log10 scale. A product needs
    at least ``min_rows`` rows with a positive price for its median to be considered reliable.
    """
    priced_df = _filter_positive_prices(lines).select(
        "row_id", "stock_code", "unit_price"
    )
    medians_df = (
        compute_percentiles(
            priced_df,
            ["stock_code"],
            "unit_price",
            {"median_price": 0.5},
            count_as="lines",
        )
        .filter(col("lines") >= min_rows)
        .select("stock_code", col("median_price").cast("double"))
    )
    log_ratio = log10(col("unit_price") / col("median_price"))
    corrected_price = concat_ws("E", "unit_price", -col("places")).try_cast(PRICE)
    return (
        join_lookup(priced_df, medians_df, ["stock_code"])
        .withColumn("places", rint(log_ratio).cast("int"))
        .filter((col("places") != 0) & (F.abs(log_ratio - col("places")) <= tolerance))
        .withColumn("likely_price", corrected_price)
    )


def flag_zero_price(lines: DataFrame, flag_priced: bool = False) -> DataFrame:
    """Add ``flag_zero_price``: 1 for a zero price, otherwise null (0 if ``flag_priced`` is set)."""
    flag = when(col("unit_price") == 0, STILL_ZERO).otherwise(
        PRICED if flag_priced else None
    )
    return lines.withColumn("flag_zero_price", flag.cast("tinyint"))


def zero_price_by_product(lines: DataFrame) -> DataFrame:
    """Count zero-priced rows per product, ordered by imputation impact (zero-priced sales)."""
    counts = (
        lines.filter(col("unit_price") == 0)
        .groupBy("stock_code")
        .agg(
            count("*").alias("zero_count"),
            count_if(col("quantity") > 0).alias("zero_sales_count"),
        )
    )
    return sort_by_defect_count(counts, "zero_sales_count")


def impute_zero_price(flagged_df: DataFrame, medians_df: DataFrame) -> Update:
    """Impute the product's median price for zero-priced sales with a positive quantity.

    Takes typed, flagged rows and the result of :func:`median_price`. The median is rounded
    half up to four decimal places, and updated rows are flagged ``IMPUTED``. Products without a
    median keep their zero prices.
    """
    is_zero_price_sale = (
        is_transaction_type(SALE) & (col("unit_price") == 0) & (col("quantity") > 0)
    )
    is_imputed = col("median_price").isNotNull()
    flag = when(is_imputed, lit(IMPUTED).cast("tinyint")).otherwise(
        col("flag_zero_price")
    )
    joined_df = join_lookup(
        flagged_df, medians_df, ["stock_code"], where=is_zero_price_sale
    )
    return audited_update(
        joined_df.withColumn("flag_zero_price", flag),
        "unit_price",
        col("median_price").cast(PRICE),
        is_imputed,
        helpers=["median_price"],
    )
