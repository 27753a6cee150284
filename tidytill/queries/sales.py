"""Sales reports computed by running the raw lines through the cleaning pipeline."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tidytill.operators import baskets, reports, returns
from tidytill.operators.loading import parse_typed
from tidytill.plans.cleaning import LABEL_COLUMNS, Cleaning
from tidytill.queries import sql_parts as sql
from tidytill.scale.sizes import repartition_if_small
from tidytill.sources.inputs import raw_lines


def _get_clean_lines(
    spark: SparkSession, data_dir: str, unused: Collection[str] = ()
) -> DataFrame:
    return Cleaning(raw_lines(spark, data_dir), unused=unused).clean


def _register_daily_view(
    spark: SparkSession, data_dir: str, view: reports.View
) -> DataFrame:
    return reports.register_view(
        view, _get_clean_lines(spark, data_dir, unused=["country"])
    )


def net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of daily net revenue and quantity per product."""
    return _register_daily_view(spark, data_dir, reports.net_sales)


NET_SALES_SQL = f"{sql.CLEANING_CTES} {sql.NET_SALES}"


def sales_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of daily sales, returns and net totals per product."""
    return _register_daily_view(spark, data_dir, reports.sales_return)


SALES_RETURN_SQL = f"""{sql.CLEANING_CTES}
    SELECT stock_code, description, invoice_day,
        coalesce(sum(line_amount) FILTER (sale), 0) AS sale_revenue,
        coalesce(sum(line_amount) FILTER (NOT sale), 0) AS return_revenue,
        sale_revenue + return_revenue AS net_revenue,
        coalesce(sum(quantity) FILTER (sale), 0)::BIGINT AS sale_quantity,
        coalesce(sum(quantity) FILTER (NOT sale), 0)::BIGINT AS return_quantity,
        sale_quantity + return_quantity AS net_quantity
    FROM (SELECT *, transaction_type = 'SALE' AS sale FROM clean)
    WHERE transaction_type <> 'STOCK_ADJUSTMENT' GROUP BY 1, 2, 3"""


def stock_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of daily stock adjustments per product."""
    return _register_daily_view(spark, data_dir, reports.stock_adjustments)


STOCK_ADJUSTMENTS_SQL = f"""{sql.CLEANING_CTES}
    SELECT stock_code, description, invoice_day,
        sum(line_amount) AS adj_amount, sum(quantity)::BIGINT AS adj_qty
    FROM clean WHERE transaction_type = 'STOCK_ADJUSTMENT' GROUP BY ALL"""


def analysis_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the flat view of all clean lines for analysts and reporting tools."""
    return reports.register_view(
        reports.analysis_view, _get_clean_lines(spark, data_dir)
    )


ANALYSIS_VIEW_SQL = f"""{sql.CLEANING_CTES}
    SELECT invoice_no, stock_code, description, quantity, unit_price, line_amount, invoice_date,
        invoice_day, invoice_year, invoice_month, customer_id, customer_type, country,
        transaction_type
    FROM clean"""


def top_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 (product, day) pairs by revenue lost to returns."""
    return reports.get_top_returns(sales_return(spark, data_dir))


TOP_RETURNS_SQL = f"""
    SELECT row_number() OVER (
        ORDER BY return_revenue, stock_code NULLS FIRST, description NULLS FIRST, invoice_day
    )::INT AS return_rank, *
    FROM ({SALES_RETURN_SQL}) QUALIFY return_rank <= 20"""


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales, returns and stock adjustments that a run produces."""
    return returns.count_by_transaction_type(
        Cleaning(raw_lines(spark, data_dir), unused=LABEL_COLUMNS).settled.kept()
    )


TYPE_COUNTS_SQL = f"""{sql.CLEANING_CTES}
    SELECT transaction_type, count(*) AS total_rows FROM clean GROUP BY ALL"""


def monthly_sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up net sales by month, country and customer type, with subtotals."""
    return reports.compute_monthly_sales_subtotals(
        _get_clean_lines(spark, data_dir, unused=["description"])
    )


MONTHLY_SALES_SUBTOTALS_SQL = f"""{sql.CLEANING_CTES}
    SELECT (3 - grouping(sales_month) - grouping(country) - grouping(customer_type))::INT AS depth,
        sales_month, country, customer_type,
        count(*) AS total_rows, count(DISTINCT invoice_no) AS invoices,
        sum(line_amount) AS net_revenue, sum(quantity)::BIGINT AS net_quantity
    FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS sales_month FROM clean)
    WHERE transaction_type <> 'STOCK_ADJUSTMENT'
    GROUP BY ROLLUP (sales_month, country, customer_type) HAVING count(*) > 0"""


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return and stock adjustment rates relative to units sold."""
    return reports.compute_product_return_rates(
        _get_clean_lines(spark, data_dir, unused=LABEL_COLUMNS)
    )


PRODUCT_RETURN_RATES_SQL = f"""{sql.CLEANING_CTES}
    SELECT stock_code,
        sum(if(transaction_type = 'SALE', {sql.ABS_QUANTITY}, 0))::BIGINT AS sold_qty,
        sum(if(transaction_type = 'RETURN', {sql.ABS_QUANTITY}, 0))::BIGINT AS returned_qty,
        sum(if(transaction_type = 'STOCK_ADJUSTMENT', {sql.ABS_QUANTITY}, 0))::BIGINT AS adjusted_qty,
        sum(if(transaction_type = 'STOCK_ADJUSTMENT', 0, line_amount)) AS net_revenue,
        returned_qty / nullif(sold_qty, 0) AS return_rate,
        adjusted_qty / nullif(sold_qty, 0) AS adjustment_rate
    FROM clean GROUP BY stock_code"""


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per known customer, ranked by net spend."""
    return reports.compute_customer_value(
        _get_clean_lines(spark, data_dir, unused=LABEL_COLUMNS)
    )


CUSTOMER_VALUE_SQL = f"""{sql.CLEANING_CTES}
    SELECT *, rank() OVER (ORDER BY net_revenue DESC) AS revenue_rank
    FROM (
        SELECT customer_id, max(invoice_day) FILTER (transaction_type = 'SALE') AS last_sale_day,
            ((SELECT max(invoice_day) FROM clean WHERE transaction_type = 'SALE')
                - last_sale_day)::INT AS recency_days,
            count(DISTINCT invoice_no) FILTER (transaction_type = 'SALE') AS invoices,
            sum(line_amount) FILTER (transaction_type <> 'STOCK_ADJUSTMENT') AS net_revenue
        FROM clean WHERE customer_type = 'KNOWN' GROUP BY customer_id
    ) WHERE last_sale_day IS NOT NULL"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that share at least three invoices, with support, confidence and lift."""
    # Parsing is sufficient here: later steps don't change a line's invoice, product or sale
    # status, and the only positive-quantity sales they drop are duplicates of retained lines.
    sales_df = returns.label_transactions(
        parse_typed(repartition_if_small(raw_lines(spark, data_dir)))
    )
    return baskets.find_frequent_product_pairs(sales_df)


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""{sql.CLEANING_CTES},
    items AS (
        SELECT *, count(*) OVER (PARTITION BY stock_code) AS holding,
            count(DISTINCT invoice_no) OVER () AS total
        FROM (
            SELECT DISTINCT invoice_no, stock_code FROM clean
            WHERE transaction_type = 'SALE' AND quantity > 0
              AND NOT {sql.is_blank_sql("invoice_no")} AND NOT {sql.is_blank_sql("stock_code")}))
    SELECT a.stock_code, b.stock_code AS other_code, count(*) AS baskets,
        baskets / a.total AS support, baskets / a.holding AS confidence,
        baskets * a.total / (a.holding * b.holding) AS lift
    FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
    GROUP BY a.stock_code, b.stock_code, a.holding, b.holding, a.total HAVING baskets >= 3"""
