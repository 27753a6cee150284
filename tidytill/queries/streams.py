"""Streaming job backfills that replay a full input table in several batches."""

from pyspark.sql import DataFrame, SparkSession

from tidytill.operators.duplicates import DUPLICATE_KEYS
from tidytill.queries import sql_parts as sql
from tidytill.queries.outputs import resolve_output_folder
from tidytill.queries.storage import MERGE_CORRECTIONS_SQL
from tidytill.schemas import LINE_COLUMNS
from tidytill.sources.inputs import raw_lines, read_input, typed_lines
from tidytill.streaming import loading, returns, totals
from tidytill.streaming.arrivals import split_by_key_hash, split_by_load_date, replay


def stream_parse_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route each incoming raw line to the working table or the quarantine table."""
    job = loading.ParseAndQuarantine(spark, resolve_output_folder(spark, output))
    return replay(job, split_by_key_hash(raw_lines(spark, data_dir), "source_row_id"))


STREAM_PARSE_QUARANTINE_SQL = f"""
    SELECT source_row_id, if(row_id IS NULL, 'QUARANTINE', 'WORKING') AS destination, {sql.LINE_COLUMNS_SQL}
    FROM (SELECT source_row_id FROM raw_invoice_lines)
    LEFT JOIN ({sql.parsed_lines_sql(f"({sql.RAW_VALUES})")}) ON row_id = source_row_id"""


def stream_deduplicate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate incoming typed lines, even when a duplicate arrives weeks later."""
    job = loading.Deduplicate(spark, resolve_output_folder(spark, output))
    deduplicated = replay(job, split_by_load_date(typed_lines(spark, data_dir)))
    return deduplicated.select(
        *(name for name in LINE_COLUMNS if name in DUPLICATE_KEYS), "row_id"
    )


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update provisional daily sales and returns per product as typed lines arrive."""
    job = totals.DailySales(spark, resolve_output_folder(spark, output))
    return replay(job, split_by_load_date(typed_lines(spark, data_dir)))


STREAM_DAILY_SALES_SQL = f"""
    SELECT stock_code, invoice_date::DATE AS invoice_day,
        sum(if({sql.IS_RETURN}, 0, {sql.LINE_AMOUNT})) AS sale_revenue,
        sum(if({sql.IS_RETURN}, {sql.LINE_AMOUNT}, 0)) AS return_revenue,
        sum({sql.LINE_AMOUNT}) AS net_revenue, sum(quantity)::BIGINT AS net_quantity
    FROM typed_invoice_lines GROUP BY ALL"""


def stream_load_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update data quality issue counts per load day as typed lines arrive."""
    job = totals.LoadQuality(spark, resolve_output_folder(spark, output))
    return replay(job, split_by_load_date(typed_lines(spark, data_dir)))


STREAM_LOAD_QUALITY_SQL = f"""
    SELECT load_date::DATE AS load_day, count(*) AS total_rows,
        count(*) FILTER (NOT {sql.IS_KNOWN_CUSTOMER}) AS missing_customer,
        count(*) FILTER ({sql.is_blank_sql("description")}) AS missing_description,
        count(*) FILTER (unit_price = 0) AS zero_price,
        count(*) FILTER (quantity < 0) AS negative_qty,
        count(*) FILTER (load_date::DATE - invoice_date::DATE > 2) AS late_rows
    FROM typed_invoice_lines GROUP BY ALL"""


def stream_classify_returns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match returns to sales as both arrive, reclassifying when a nearer sale arrives late."""
    job = returns.ClassifyReturns(spark, resolve_output_folder(spark, output))
    return replay(job, split_by_load_date(typed_lines(spark, data_dir))).drop("day_gap")


STREAM_CLASSIFY_RETURNS_SQL = f"""
    SELECT row_id AS return_row, sale_row, coalesce(new_type, 'STOCK_ADJUSTMENT') AS new_type
    FROM typed_invoice_lines LEFT JOIN ({sql.nearest_sale_sql("typed_invoice_lines")}) ON row_id = return_row
    WHERE {sql.IS_RETURN}"""


def stream_product_master(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each product's most frequent description as typed lines arrive."""
    job = totals.ProductMaster(spark, resolve_output_folder(spark, output))
    return replay(job, split_by_load_date(typed_lines(spark, data_dir)))


STREAM_PRODUCT_MASTER_SQL = f"""
    SELECT stock_code, arg_min(description, rn) AS top_desc, max(cnt) AS top_votes,
        sum(cnt)::BIGINT AS total_votes
    FROM ({sql.description_ranks_sql("typed_invoice_lines")}) GROUP BY ALL"""


def stream_impute_from_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing descriptions and zero prices in incoming raw lines from the typed lines."""
    job = loading.ImputeFromHistory(
        spark,
        resolve_output_folder(spark, output),
        history=typed_lines(spark, data_dir),
    )
    imputed = replay(
        job, split_by_key_hash(raw_lines(spark, data_dir), "source_row_id")
    )
    return imputed.select(
        "row_id", "stock_code", "description", "unit_price", "flag_zero_price"
    )


STREAM_IMPUTE_FROM_HISTORY_SQL = f"""
    SELECT row_id, stock_code, coalesce({sql.normalize_text_sql("description")}, top_desc) AS description,
        {sql.IMPUTED_PRICE}
    FROM ({sql.parsed_lines_sql(f"({sql.RAW_VALUES})")})
    LEFT JOIN ({sql.master("typed_invoice_lines")}) USING (stock_code)
    LEFT JOIN ({sql.medians("typed_invoice_lines")}) USING (stock_code)"""


def stream_merge_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw table and merge a stream of out-of-order corrections into it."""
    job = loading.MergeCorrections(
        spark, resolve_output_folder(spark, output), raw_lines(spark, data_dir)
    )
    corrections = read_input(spark, data_dir, "line_corrections")
    return replay(job, split_by_key_hash(corrections, "correction_id"))


STREAM_MERGE_CORRECTIONS_SQL = MERGE_CORRECTIONS_SQL
