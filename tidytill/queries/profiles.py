"""Profiling queries that measure the data quality of the input tables before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from tidytill.functions.lines import abs_quantity
from tidytill.operators import customers, extremes, loading, profiling, quality
from tidytill.queries import sql_parts as sql
from tidytill.schemas import TEXT_WIDTHS
from tidytill.sources.inputs import raw_lines, read_input, typed_lines
from tidytill.sources.runs import RunStore


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and suspect values in the unmodified raw table."""
    return profiling.profile_quality(raw_lines(spark, data_dir))


QUALITY_PROFILE_SQL = f"""
    SELECT count(*) AS total_rows, sum(COLUMNS(*)::INT)::BIGINT
    FROM (
        SELECT customer_id IS NULL AS null_customer, description IS NULL AS null_description,
            (q < 1) IS TRUE AS negative_quantity, quantity IS NULL AS null_quantity,
            unit_price IS NULL AS null_price, (p = 0) IS TRUE AS zero_unit_price,
            country IS NULL AS null_country, stock_code IS NULL AS null_stock_code,
            invoice_no IS NULL AS null_invoice, invoice_date IS NULL AS null_date
        FROM ({sql.RAW_VALUES}))"""


def anonymous_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw invoices where every line has a null customer ID."""
    return profiling.anonymous_invoices(raw_lines(spark, data_dir))


ANONYMOUS_INVOICES_SQL = """
    SELECT invoice_no, count(*) AS rows_per_invoice
    FROM raw_invoice_lines GROUP BY ALL HAVING bool_and(customer_id IS NULL)"""


def missing_customer_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by the number of raw lines with a null customer ID to prioritize fixes."""
    return profiling.count_missing_customers_by_country(raw_lines(spark, data_dir))


MISSING_CUSTOMER_BY_COUNTRY_SQL = """
    SELECT country, count(*) AS total_rows, count(*) - count(customer_id) AS null_cust
    FROM raw_invoice_lines GROUP BY ALL ORDER BY null_cust DESC"""


def value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns of raw values to show which ones fail to parse."""
    return profiling.profile_value_patterns(raw_lines(spark, data_dir))


VALUE_PATTERNS_SQL = rf"""
    SELECT column_name,
        regexp_replace(regexp_replace(text, '[0-9]+', '9', 'g'), '\pL+', 'A', 'g') AS pattern,
        count(*) AS total_rows, count(*) FILTER (fails) AS unreadable_rows, min(text) AS example
    FROM (
        SELECT unnest(['quantity', 'invoice_date', 'unit_price']) AS column_name,
            unnest([quantity, invoice_date, unit_price]) AS text,
            unnest([q IS NULL, t IS NULL, p IS NULL]) AS fails
        FROM ({sql.RAW_VALUES})
    ) GROUP BY ALL"""


def distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min, max and upper percentiles of the raw quantities and prices."""
    return profiling.profile_distribution(raw_lines(spark, data_dir))


_UPPER_PERCENTILES = ", ".join(
    f"{sql.percentile_sql(column, percentile, 'measures')}::DOUBLE AS p{percentile}_{suffix}"
    for suffix, column in (("abs_qty", "abs_qty"), ("price", "unit_price"))
    for percentile in (95, 99)
)

DISTRIBUTION_PROFILE_SQL = f"""
    WITH measures AS (SELECT abs(q::BIGINT) AS abs_qty, p AS unit_price FROM ({sql.RAW_VALUES}))
    SELECT min(abs_qty) AS min_qty, max(abs_qty) AS max_qty,
        min(unit_price) AS min_price, max(unit_price) AS max_price, {_UPPER_PERCENTILES}
    FROM measures"""


def approx_distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the raw quantities and prices in a single scan."""
    return profiling.approx_distribution_profile(raw_lines(spark, data_dir))


def with_global_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each typed line's absolute quantity and price with the global upper percentiles."""
    lines_df = typed_lines(spark, data_dir)
    measures_df = lines_df.select(
        "row_id", "quantity", abs_quantity().alias("abs_qty"), "unit_price"
    )
    return profiling.with_global_percentiles(measures_df).drop("quantity")


WITH_GLOBAL_PERCENTILES_SQL = f"""
    WITH measures AS (SELECT row_id, {sql.ABS_QUANTITY} AS abs_qty, unit_price FROM typed_invoice_lines)
    SELECT *, {_UPPER_PERCENTILES} FROM measures"""


def quantity_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum parsable raw quantities."""
    return profiling.quantity_bounds(raw_lines(spark, data_dir))


QUANTITY_BOUNDS_SQL = f"""
    SELECT unnest(list_distinct([min(q), max(q)])) AS quantity FROM ({sql.RAW_VALUES})"""


def extreme_quantity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the raw lines with the minimum or maximum quantity."""
    return profiling.find_extreme_quantity_rows(raw_lines(spark, data_dir))


EXTREME_QUANTITY_ROWS_SQL = f"""
    SELECT source_row_id, {sql.LINE_COLUMNS_SQL} FROM ({sql.RAW_VALUES})
    QUALIFY q = min(q) OVER () OR q = max(q) OVER ()"""


def parse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsable and unparsable raw lines after dropping orphan outliers."""
    return loading.count_parse_results(
        extremes.drop_orphan_extremes(raw_lines(spark, data_dir)).kept()
    )


PARSE_COUNTS_SQL = f"""
    SELECT count(*) AS total_data,
        sum((q IS NOT NULL AND t IS NOT NULL AND p IS NOT NULL)::INT)::BIGINT AS valid_data,
        total_data - valid_data AS invalid_data
    FROM ({sql.screened(sql.RAW_VALUES)}) WHERE NOT deleted"""


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values that violate the working table's column types or length limits."""
    return loading.find_schema_violations(raw_lines(spark, data_dir))


SCHEMA_VIOLATIONS_SQL = f"""
    SELECT source_row_id, column_name,
        CASE WHEN column_name NOT IN ('quantity', 'invoice_date', 'unit_price')
             THEN if(length(trim(raw_value, ' ')) > MAP {TEXT_WIDTHS}[column_name],
                'TOO_LONG', NULL)
             WHEN raw_value IS NULL THEN 'MISSING'
             WHEN trim(raw_value, ' ') = '' THEN 'BLANK'
             WHEN column_name = 'quantity' AND q IS NULL OR column_name = 'unit_price' AND p IS NULL
               OR column_name = 'invoice_date' AND t IS NULL THEN 'UNREADABLE'
        END AS reason,
        raw_value
    FROM ({sql.RAW_VALUES}) UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN ({sql.LINE_COLUMNS_SQL}))
    WHERE reason IS NOT NULL"""


def invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose typed lines have conflicting customers, countries or dates."""
    return customers.find_invoice_conflicts(typed_lines(spark, data_dir))


INVOICE_CONFLICTS_SQL = """
    SELECT trim(invoice_no, ' ') AS invoice_no, count(*) AS total_rows,
        count(DISTINCT nullif(nullif(trim(customer_id, ' '), ''), 'UNKNOWN')) AS customers,
        count(DISTINCT nullif(trim(country, ' '), '')) AS countries,
        count(DISTINCT invoice_date::DATE) AS invoice_days
    FROM typed_invoice_lines WHERE trim(invoice_no, ' ') <> ''
    GROUP BY 1 HAVING greatest(customers, countries, invoice_days) > 1"""


def daily_defect_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparsable raw lines per day and flag spikes against a trailing 28-day baseline."""
    return profiling.daily_defect_alerts(raw_lines(spark, data_dir))


DAILY_DEFECT_ALERTS_SQL = f"""
    WITH days AS (
        SELECT t::DATE AS invoice_day, count(*) AS total_rows,
            count(*) FILTER (q IS NULL OR p IS NULL) AS bad_rows
        FROM ({sql.RAW_VALUES}) GROUP BY ALL)
    SELECT today.*, sum(past.bad_rows) / sum(past.total_rows) AS baseline_rate,
        (today.bad_rows >= 5 AND today.bad_rows * sum(past.total_rows)
            > 3 * sum(past.bad_rows) * today.total_rows) IS TRUE AS alert
    FROM days today LEFT JOIN days past ON today.invoice_day - past.invoice_day BETWEEN 1 AND 28
    GROUP BY 1, 2, 3"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct invoices, products and customers to spot missing or duplicate loads."""
    return profiling.approx_distinct_counts(typed_lines(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 50 raw lines per country for manual review of a table too large to preview."""
    return profiling.sample_by_country(raw_lines(spark, data_dir))


def quality_trend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute monthly defect rates before and after cleaning.

    Reads the persisted quality report in ``output`` if given, otherwise ``quality_history``.
    """
    if output:
        return quality.compute_quality_trend(RunStore(spark, output).quality_report())
    return quality.compute_quality_trend(read_input(spark, data_dir, "quality_history"))


QUALITY_TREND_SQL = """
    WITH months AS (
        SELECT date_trunc('month', report_date)::DATE AS report_month, phase, count(*) AS reports,
            sum(null_customer) / nullif(sum(total_rows), 0) AS null_customer_rate,
            sum(zero_price) / nullif(sum(total_rows), 0) AS zero_price_rate,
            sum(negative_qty) / nullif(sum(total_rows), 0) AS negative_qty_rate
        FROM (SELECT DISTINCT * FROM quality_history)
        WHERE total_rows + null_customer + zero_price + negative_qty IS NOT NULL GROUP BY ALL)
    SELECT this.*, previous.zero_price_rate AS previous_zero_price_rate
    FROM months this LEFT JOIN months previous
    ON this.phase IS NOT DISTINCT FROM previous.phase
    AND this.report_month = previous.report_month + INTERVAL 1 MONTH"""
