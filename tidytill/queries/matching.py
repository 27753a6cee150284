"""Match returns to their original sales in the typed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidytill.operators import allocation, extremes, returns
from tidytill.queries import sql_parts as sql
from tidytill.sources.inputs import typed_lines

_NEAREST = sql.nearest_sale_sql("typed_invoice_lines")
_SETTLED = sql.settled("typed_invoice_lines")
_FIRST_TYPE = f"if({sql.IS_RETURN}, 'RETURN', 'SALE')"


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.label_transactions(typed_lines(spark, data_dir))


def label_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each line's initial type from its invoice number and the sign of its quantity."""
    return _labelled(spark, data_dir).select("row_id", "transaction_type")


LABEL_TRANSACTIONS_SQL = f"""
    SELECT row_id, {_FIRST_TYPE} AS transaction_type FROM typed_invoice_lines"""


def return_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each return with all of its candidate sales."""
    return returns.find_return_candidates(_labelled(spark, data_dir))


RETURN_CANDIDATES_SQL = sql.return_candidates_sql("typed_invoice_lines")


def classify_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each matched return as valid or a stock adjustment, based on its nearest sale."""
    return returns.classify_returns(_labelled(spark, data_dir))


CLASSIFY_RETURNS_SQL = (
    f"SELECT return_row, sale_row, day_gap, new_type FROM ({_NEAREST})"
)


def apply_return_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each line's type after classifying matched returns; unmatched ones are unchanged."""
    labelled = _labelled(spark, data_dir)
    relabelled = returns.apply_return_class(
        labelled, returns.classify_returns(labelled)
    )
    return relabelled.select("row_id", "transaction_type")


APPLY_RETURN_CLASS_SQL = f"""
    SELECT row_id, coalesce(new_type, {_FIRST_TYPE}) AS transaction_type
    FROM typed_invoice_lines LEFT JOIN ({_NEAREST}) ON row_id = return_row"""


def relabel_unmatched_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each line's type after relabelling only unmatched returns as stock adjustments."""
    labelled = _labelled(spark, data_dir)
    relabelled = returns.relabel_unmatched_returns(
        labelled, returns.classify_returns(labelled)
    )
    return relabelled.select("row_id", "transaction_type")


RELABEL_UNMATCHED_RETURNS_SQL = f"""
    SELECT row_id, CASE WHEN NOT {sql.IS_RETURN} THEN 'SALE'
        WHEN sale_row IS NULL THEN 'STOCK_ADJUSTMENT' ELSE 'RETURN' END AS transaction_type
    FROM typed_invoice_lines LEFT JOIN ({_NEAREST}) ON row_id = return_row"""


def transaction_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every line as a sale, a valid return or a stock adjustment."""
    labelled = _labelled(spark, data_dir).withColumn(
        "first_type", col("transaction_type")
    )
    return returns.settle_returns(labelled).select(
        "row_id", "first_type", "transaction_type"
    )


TRANSACTION_TYPES_SQL = f"""
    SELECT row_id, {_FIRST_TYPE} AS first_type, transaction_type FROM ({_SETTLED})"""


def return_vs_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid returns and stock adjustments as a sanity check on the matching."""
    return returns.count_returns_and_adjustments(
        returns.settle_returns(_labelled(spark, data_dir))
    )


RETURN_VS_ADJUSTMENT_SQL = f"""
    SELECT sum((transaction_type = 'RETURN')::INT)::BIGINT AS valid_return,
        sum((transaction_type = 'STOCK_ADJUSTMENT')::INT)::BIGINT AS adjustments
    FROM ({_SETTLED})"""


def over_returned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales credited for more units than were sold because multiple returns match them."""
    return returns.find_over_returned_sales(_labelled(spark, data_dir))


OVER_RETURNED_SALES_SQL = f"""
    SELECT sale_row, stock_code, customer_id, sale_qty, return_count, returned_qty,
        ((returned_qty - sale_qty) * unit_price::DECIMAL(38, 4)) AS excess_amount
    FROM (
        SELECT sale_row, sale_qty, count(*) AS return_count, sum(return_qty)::BIGINT AS returned_qty
        FROM ({_NEAREST}) WHERE new_type = 'RETURN' GROUP BY ALL
    ) JOIN typed_invoice_lines ON row_id = sale_row WHERE returned_qty > sale_qty"""


def return_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how varying the two-day matching window affects the return/adjustment split."""
    return returns.compute_return_window_sensitivity(_labelled(spark, data_dir))


RETURN_WINDOW_SENSITIVITY_SQL = " UNION ALL ".join(f"""
    SELECT {max_days} AS max_days, count(*) FILTER (new_type = 'RETURN') AS valid_returns,
        count(*) FILTER (new_type <> 'RETURN') AS too_large,
        count(*) - count(new_type) AS unmatched,
        coalesce(sum({sql.LINE_AMOUNT}) FILTER (new_type = 'RETURN'), 0) AS valid_amount
    FROM typed_invoice_lines
    LEFT JOIN ({sql.nearest_sale_sql("typed_invoice_lines", max_days)}) ON row_id = return_row
    WHERE {sql.IS_RETURN}""" for max_days in (0, 1, 2, 3, 7, 14, 30))


def late_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extreme sales that remain in revenue because cleaning deletes their later reversal."""
    return extremes.find_late_reversals(typed_lines(spark, data_dir))


LATE_REVERSALS_SQL = f"""
    SELECT reversal_row, sale_row, delay // 1000000 AS delay_seconds, sale_amount
    FROM (
        SELECT DISTINCT ON (r.row_id) r.row_id AS reversal_row, s.row_id AS sale_row, sale_amount,
            epoch_us(r.invoice_date) - epoch_us(s.invoice_date) AS delay
        FROM typed_invoice_lines r
        JOIN (SELECT *, {sql.LINE_AMOUNT} AS sale_amount FROM typed_invoice_lines) s
        USING (customer_id, stock_code, unit_price)
        WHERE r.quantity < -1000 AND s.quantity = -r.quantity::BIGINT
          AND r.invoice_date BETWEEN s.invoice_date AND s.invoice_date + INTERVAL 168 HOUR
        ORDER BY r.row_id, delay, s.row_id
    ) WHERE delay > 0"""


def allocate_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate returned units to sales in FIFO order, so that no sold unit is credited twice."""
    return allocation.allocate_returns(_labelled(spark, data_dir))
