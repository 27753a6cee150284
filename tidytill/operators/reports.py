"""Reporting columns and analyst-facing views built on the clean table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    grouping_id,
    month,
    row_number,
    trunc,
    try_divide,
    when,
    year,
)

from tidytill.functions.lines import (
    customer_type,
    invoice_day,
    is_transaction_type,
    line_amount,
    abs_quantity,
)
from tidytill.functions.totals import sum_where
from tidytill.scale.quantiles import compute_value_positions
from tidytill.scale.scratch import materialize
from tidytill.scale.skew import join_lookup
from tidytill.schemas import KNOWN, RETURN, SALE, STOCK_ADJUSTMENT

# Each daily view has one row per product, description and day.
GRAIN = ("stock_code", "description", "invoice_day")

View = Callable[[DataFrame], DataFrame]


def sort_by_defect_count(report: DataFrame, count_column: str) -> DataFrame:
    """Sort a report by a defect count in descending order, then by its first column."""
    return report.orderBy(desc(count_column), report.columns[0])


def date_parts() -> dict[str, Column]:
    """Return the date part expressions for ``invoice_date``, keyed by column name."""
    day = invoice_day()
    return {"invoice_day": day, "invoice_year": year(day), "invoice_month": month(day)}


def derive_report_columns(lines: DataFrame) -> DataFrame:
    """Add ``line_amount``, the date parts and ``customer_type``."""
    return lines.withColumns(
        {"line_amount": line_amount(), **date_parts(), "customer_type": customer_type()}
    )


def _build_net_aggregates() -> tuple[Column, Column]:
    return F.sum("line_amount").alias("net_revenue"), F.sum("quantity").alias(
        "net_quantity"
    )


def net_sales(clean: DataFrame) -> DataFrame:
    """Aggregate daily net revenue and quantity per product. Returns count on the return date."""
    return (
        clean.filter(is_transaction_type(SALE, RETURN))
        .groupBy(*GRAIN)
        .agg(*_build_net_aggregates())
    )


def sales_return(clean: DataFrame) -> DataFrame:
    """Aggregate daily sales, returns and net totals per product. Returns keep their sign."""
    net_revenue, net_quantity = _build_net_aggregates()
    return (
        clean.filter(is_transaction_type(SALE, RETURN))
        .groupBy(*GRAIN)
        .agg(
            sum_where(is_transaction_type(SALE), "line_amount").alias("sale_revenue"),
            sum_where(is_transaction_type(RETURN), "line_amount").alias(
                "return_revenue"
            ),
            net_revenue,
            sum_where(is_transaction_type(SALE), "quantity").alias("sale_quantity"),
            sum_where(is_transaction_type(RETURN), "quantity").alias("return_quantity"),
            net_quantity,
        )
    )


def stock_adjustments(clean: DataFrame) -> DataFrame:
    """Aggregate the daily amount and quantity of stock adjustments per product."""
    return (
        clean.filter(is_transaction_type(STOCK_ADJUSTMENT))
        .groupBy(*GRAIN)
        .agg(
            F.sum("line_amount").alias("adj_amount"), F.sum("quantity").alias("adj_qty")
        )
    )


def analysis_view(clean: DataFrame) -> DataFrame:
    """Return a flat view of all clean lines with the derived columns recomputed."""
    return derive_report_columns(clean).select(
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "unit_price",
        "line_amount",
        "invoice_date",
        *date_parts(),
        "customer_id",
        "customer_type",
        "country",
        "transaction_type",
    )


def register_view(view_fn: View, clean: DataFrame) -> DataFrame:
    """Create or replace a temp view named after ``view_fn`` and return it as a DataFrame."""
    view_fn(clean).createOrReplaceTempView(view_fn.__name__)
    return clean.sparkSession.table(view_fn.__name__)


def register_views(clean: DataFrame) -> None:
    """Create or replace all four views of the clean table."""
    for view_fn in (net_sales, sales_return, stock_adjustments, analysis_view):
        register_view(view_fn, clean)


def get_top_returns(daily_totals: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the :func:`sales_return` rows with the most revenue lost to returns, ranked from 1."""
    sort_columns = ["return_revenue", *GRAIN]
    rank = row_number().over(Window.orderBy(*sort_columns))
    return (
        daily_totals.orderBy(*sort_columns)
        .limit(top_n)
        .select(rank.alias("return_rank"), "*")
    )


def compute_monthly_sales_subtotals(clean: DataFrame) -> DataFrame:
    """Roll up net sales by month, country and customer type; ``depth`` is the rollup level."""
    levels = ["sales_month", "country", "customer_type"]
    # Pre-aggregate per invoice so that the rollup expands invoice rows rather than every line.
    invoices = (
        clean.filter(is_transaction_type(SALE, RETURN))
        .withColumn("sales_month", trunc("invoice_day", "month"))
        .groupBy(*levels, "invoice_no")
        .agg(count("*").alias("total_rows"), *_build_net_aggregates())
    )
    metrics = {
        "total_rows": F.sum("total_rows"),
        "invoices": count_distinct("invoice_no"),
        "net_revenue": F.sum("net_revenue"),
        "net_quantity": F.sum("net_quantity"),
    }
    depth = len(levels) - bit_count(grouping_id())
    return (
        invoices.rollup(*levels)
        .agg(
            depth.alias("depth"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("depth", *levels, *metrics)
    )


def compute_product_return_rates(clean: DataFrame) -> DataFrame:
    """Compute each product's return and stock adjustment rates as a share of units sold."""
    totals = clean.groupBy("stock_code").agg(
        sum_where(is_transaction_type(SALE), abs_quantity()).alias("sold_qty"),
        sum_where(is_transaction_type(RETURN), abs_quantity()).alias("returned_qty"),
        sum_where(is_transaction_type(STOCK_ADJUSTMENT), abs_quantity()).alias(
            "adjusted_qty"
        ),
        sum_where(is_transaction_type(SALE, RETURN), "line_amount").alias(
            "net_revenue"
        ),
    )
    return totals.withColumns(
        {
            "return_rate": try_divide("returned_qty", "sold_qty"),
            "adjustment_rate": try_divide("adjusted_qty", "sold_qty"),
        }
    )


def compute_customer_value(clean: DataFrame) -> DataFrame:
    """Compute recency, frequency, net revenue (RFM) and revenue rank for each known buyer.

    Recency is measured from the latest sale across all customers. Revenue ties share a rank.
    """
    is_sale = is_transaction_type(SALE)
    buyers = (
        clean.filter(is_transaction_type(SALE, RETURN))
        .groupBy("customer_id")
        .agg(
            F.max(when(is_sale, col("invoice_day"))).alias("last_sale_day"),
            count_distinct(when(is_sale, col("invoice_no"))).alias("invoices"),
            F.sum("line_amount").alias("net_revenue"),
        )
        .filter(col("last_sale_day").isNotNull())
    )
    buyers = materialize(buyers, "buyers")
    latest_sale_day = buyers.agg(F.max("last_sale_day")).scalar()
    known_buyers = buyers.filter(customer_type() == KNOWN)

    higher_revenue_count = col("total") - col("below") - col("occurrences")
    ranks = compute_value_positions(known_buyers, [], "net_revenue").select(
        "net_revenue", (higher_revenue_count + 1).alias("revenue_rank")
    )
    return join_lookup(known_buyers, ranks, ["net_revenue"]).select(
        "customer_id",
        "last_sale_day",
        datediff(latest_sale_day, "last_sale_day").alias("recency_days"),
        "invoices",
        "net_revenue",
        "revenue_rank",
    )
