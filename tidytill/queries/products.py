"""Queries for product descriptions, prices and entity resolution on the typed invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidytill.functions.text import is_blank
from tidytill.operators import descriptions, linking, prices, returns
from tidytill.queries import sql_parts as sql
from tidytill.queries.outputs import make_table_factory
from tidytill.sources.inputs import typed_lines

_MASTER = sql.master("typed_invoice_lines")
_MEDIANS = sql.medians("typed_invoice_lines")


def description_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each product's descriptions by frequency."""
    return descriptions.rank_descriptions(typed_lines(spark, data_dir))


DESCRIPTION_RANKS_SQL = sql.description_ranks_sql("typed_invoice_lines")


def product_master(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the product master table with each product's most frequent description."""
    master_table = make_table_factory(spark, output)("product_master")
    return master_table.replace(
        descriptions.product_master(typed_lines(spark, data_dir))
    )


PRODUCT_MASTER_SQL = _MASTER


def standardize_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase each line's description."""
    update = descriptions.standardize_description(typed_lines(spark, data_dir))
    return update.lines().select("row_id", "description")


STANDARDIZE_DESCRIPTION_SQL = f"""
    SELECT row_id, {sql.normalize_text_sql("description")} AS description FROM typed_invoice_lines"""


def impute_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing descriptions from the product master, then standardize all descriptions."""
    lines_df = typed_lines(spark, data_dir).withColumn(
        "was_missing", is_blank("description")
    )
    imputed_df = descriptions.impute_description(
        lines_df, descriptions.product_master(lines_df)
    ).lines()
    is_imputed = col("was_missing") & col("description").isNotNull()
    return (
        descriptions.standardize_description(imputed_df)
        .lines()
        .select("row_id", "stock_code", "description", is_imputed.alias("imputed"))
    )


IMPUTE_DESCRIPTION_SQL = f"""
    SELECT row_id, stock_code, coalesce(own, top_desc) AS description,
        own IS NULL AND top_desc IS NOT NULL AS imputed
    FROM (SELECT *, {sql.normalize_text_sql("description")} AS own FROM typed_invoice_lines)
    LEFT JOIN ({_MASTER}) USING (stock_code)"""


def description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find description variants that split a product in the daily views and flag likely typos."""
    return descriptions.find_description_variants(typed_lines(spark, data_dir))


def median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each product's positive prices."""
    medians_df = prices.median_price(typed_lines(spark, data_dir))
    return medians_df.withColumn("median_price", col("median_price").cast("double"))


MEDIAN_PRICE_SQL = (
    f"SELECT stock_code, median_price::DOUBLE AS median_price FROM ({_MEDIANS})"
)


def approx_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median of each product's positive prices with a single shuffle."""
    return prices.approx_median_price(typed_lines(spark, data_dir))


def median_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the product's median price to each positive-price line to help detect mistyped prices."""
    return prices.with_median_price(typed_lines(spark, data_dir))


MEDIAN_PRICE_ROWS_SQL = f"""
    SELECT row_id, line.stock_code, unit_price, median_price,
        unit_price::DOUBLE / median_price AS price_ratio
    FROM typed_invoice_lines line
    JOIN ({MEDIAN_PRICE_SQL}) product ON line.stock_code IS NOT DISTINCT FROM product.stock_code
    WHERE unit_price > 0"""


def misplaced_decimal_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose price is off by a power of ten and suggest a corrected price."""
    return prices.find_misplaced_decimal_prices(typed_lines(spark, data_dir))


MISPLACED_DECIMAL_PRICES_SQL = f"""
    SELECT row_id, stock_code, unit_price, median_price, places,
        try_cast(unit_price || 'e' || -places AS DECIMAL(18, 4)) AS likely_price
    FROM (
        SELECT *, round(log10(price_ratio))::INT AS places FROM ({MEDIAN_PRICE_ROWS_SQL})
        QUALIFY count(stock_code) OVER (PARTITION BY stock_code) >= 5
    ) WHERE places <> 0 AND abs(log10(price_ratio) - places) <= 0.15"""


def flag_zero_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's price with a flag set to 1 when the price is zero."""
    flagged_df = prices.flag_zero_price(typed_lines(spark, data_dir))
    return flagged_df.select("row_id", "unit_price", "flag_zero_price")


FLAG_ZERO_PRICE_SQL = """
    SELECT row_id, unit_price, if(unit_price = 0, 1, NULL)::TINYINT AS flag_zero_price
    FROM typed_invoice_lines"""


def zero_price_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero-price lines per product, ranked to show where imputation matters most."""
    return prices.zero_price_by_product(typed_lines(spark, data_dir))


ZERO_PRICE_BY_PRODUCT_SQL = """
    SELECT stock_code, count(*) AS zero_count, count(*) FILTER (quantity > 0) AS zero_sales_count
    FROM typed_invoice_lines WHERE unit_price = 0 GROUP BY ALL ORDER BY zero_sales_count DESC"""


def impute_zero_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute zero-price sales with the product median and return each line's old and new price."""
    lines_df = typed_lines(spark, data_dir).withColumn(
        "old_unit_price", col("unit_price")
    )
    flagged_df = prices.flag_zero_price(returns.label_transactions(lines_df))
    imputed_df = prices.impute_zero_price(
        flagged_df, prices.median_price(lines_df)
    ).lines()
    return imputed_df.select(
        "row_id", "stock_code", "old_unit_price", "unit_price", "flag_zero_price"
    )


IMPUTE_ZERO_PRICE_SQL = f"""
    SELECT row_id, stock_code, unit_price AS old_unit_price, {sql.IMPUTED_PRICE}
    FROM typed_invoice_lines LEFT JOIN ({_MEDIANS}) USING (stock_code)"""


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case or padding variants of stock codes and countries, which split report groups."""
    return linking.find_spelling_variants(typed_lines(spark, data_dir))


SPELLING_VARIANTS_SQL = f"""
    SELECT column_name, spelling, first(spelling) OVER (
        PARTITION BY column_name, {sql.normalize_text_sql("spelling")} ORDER BY total_rows DESC, spelling
    ) AS usual_spelling, total_rows
    FROM (
        SELECT column_name, spelling, count(*) AS total_rows
        FROM typed_invoice_lines UNPIVOT (spelling FOR column_name IN (stock_code, country))
        WHERE NOT {sql.is_blank_sql("spelling")} GROUP BY ALL
    ) QUALIFY spelling <> usual_spelling"""


def _build_connected_components_sql(links_sql: str, leader: str, columns: str) -> str:
    return f"""
    WITH RECURSIVE links AS (SELECT DISTINCT * FROM ({links_sql}) WHERE member <> '' AND link <> ''),
    neighbours AS (
        SELECT DISTINCT a.member, b.member AS next FROM links a JOIN links b USING (link)),
    reached(member, other) AS (
        FROM neighbours
        UNION SELECT reached.member, next FROM reached JOIN neighbours ON other = neighbours.member)
    FROM (SELECT member, {leader}(other), count(*) FROM reached GROUP BY ALL) AS found({columns})"""


def product_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes by shared descriptions to find products whose code changed."""
    return linking.group_related_product_codes(typed_lines(spark, data_dir))


PRODUCT_CODE_FAMILIES_SQL = _build_connected_components_sql(
    f"""SELECT {sql.normalize_text_sql("stock_code")} AS member, {sql.normalize_text_sql("description")} AS link
    FROM typed_invoice_lines WHERE quantity > 0 AND unit_price > 0""",
    leader="min",
    columns="stock_code, family_code, family_size",
)


def customer_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs by shared invoices, since an invoice should have only one customer."""
    return linking.group_customer_aliases(typed_lines(spark, data_dir))


CUSTOMER_ALIAS_GROUPS_SQL = _build_connected_components_sql(
    """SELECT trim(customer_id, ' ') AS member, trim(invoice_no, ' ') AS link
    FROM typed_invoice_lines WHERE upper(member) <> 'UNKNOWN'""",
    leader="max",
    columns="customer_id, group_customer_id, group_size",
)
