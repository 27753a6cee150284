"""Individual cleaning steps, each run standalone on a full input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tidytill.operators import (
    audit,
    capping,
    customers,
    duplicates,
    extremes,
    loading,
    reports,
    returns,
)
from tidytill.queries import sql_parts as sql
from tidytill.queries.outputs import create_audited_step, make_table_factory
from tidytill.scale.scratch import materialize_lines
from tidytill.scale.sizes import repartition_if_small
from tidytill.schemas import LINE_COLUMNS, UNKNOWN, WORKING_SCHEMA
from tidytill.sources.inputs import raw_lines, typed_lines
from tidytill.sources.tables import with_timestamp


def drop_orphan_extremes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Move lines with unmatched extreme negative quantities to the deleted log.

    Return all lines with a ``deleted`` flag.
    """
    step = create_audited_step("drop_orphan_extremes", spark, data_dir, output)
    deletion = extremes.drop_orphan_extremes(step.lines)
    step.delete(deletion)
    return deletion.flagged


DROP_ORPHAN_EXTREMES_SQL = f"""
    SELECT source_row_id, {sql.LINE_COLUMNS_SQL}, deleted FROM ({sql.screened(sql.RAW_VALUES)})"""


def fill_unknown_customer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw table with missing customers set to UNKNOWN and return a new change log."""
    step = create_audited_step("fill_unknown_customer", spark, data_dir, output)
    log_entries = step.update(
        customers.fill_unknown_customer(step.lines), fresh_log=True
    )
    return log_entries.drop("step", "request_id", "change_date")


FILL_UNKNOWN_CUSTOMER_SQL = f"""
    SELECT source_row_id, {sql.change_log_columns_sql(customer_id="'UNKNOWN'")}
    FROM raw_invoice_lines WHERE {sql.is_blank_sql("customer_id")}"""


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the text columns of the raw lines without parsing or filtering them."""
    return loading.normalize_text(raw_lines(spark, data_dir))


NORMALIZE_TEXT_SQL = """
    SELECT * REPLACE (
        trim(invoice_no, ' ') AS invoice_no, trim(stock_code, ' ') AS stock_code,
        trim(country, ' ') AS country, nullif(trim(description, ' '), '') AS description,
        nullif(trim(customer_id, ' '), '') AS customer_id)
    FROM raw_invoice_lines"""


def parse_typed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recreate the working table from the raw lines that parse successfully."""
    lines = with_timestamp(
        loading.parse_typed(repartition_if_small(raw_lines(spark, data_dir))),
        "load_date",
    )
    working_table = make_table_factory(spark, output)("working")
    return working_table.replace(lines, WORKING_SCHEMA).drop("load_date")


PARSE_TYPED_SQL = sql.parsed_lines_sql(f"({sql.RAW_VALUES})")


def fallback_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log for setting missing customers in the typed lines to UNKNOWN."""
    return customers.fill_unknown_customer(typed_lines(spark, data_dir)).changes()


FALLBACK_CUSTOMER_SQL = f"""
    SELECT row_id, {sql.change_log_columns_sql(customer_id="'UNKNOWN'")}
    FROM typed_invoice_lines WHERE {sql.is_blank_sql("customer_id")}"""


def fill_customer_from_invoice(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fill missing customers from the same invoice, default to UNKNOWN, and log all changes."""
    step = create_audited_step("fill_customer_from_invoice", spark, data_dir, output)
    update = customers.fill_missing_customers(
        step.lines.withColumn("old_customer_id", col("customer_id"))
    )
    step.update(update)

    customer_id = col("customer_id")
    fill_source = when(customer_id == UNKNOWN, "FALLBACK").otherwise("INVOICE")
    filled_by = when(~customer_id.eqNullSafe(col("old_customer_id")), fill_source)
    return update.lines().select(
        "row_id",
        "invoice_no",
        "old_customer_id",
        "customer_id",
        filled_by.alias("filled_by"),
    )


FILL_CUSTOMER_FROM_INVOICE_SQL = f"""
    SELECT row_id, invoice_no, customer_id AS old_customer_id,
        if(missing, coalesce(donor, 'UNKNOWN'), customer_id) AS customer_id,
        CASE WHEN missing THEN if(donor IS NULL, 'FALLBACK', 'INVOICE') END AS filled_by
    FROM (
        SELECT *, {sql.is_blank_sql("customer_id")} AS missing
        FROM ({sql.invoice_customer_sql("typed_invoice_lines")}))"""


def deduplicate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the typed lines and append the removed rows to the deleted log."""
    step = create_audited_step("deduplicate", spark, data_dir, output)
    dedup_result = duplicates.deduplicate(step.lines)
    deletion = audit.Deletion(materialize_lines(dedup_result.flagged, "deduplicated"))
    step.delete(deletion)
    return deletion.kept().select("row_id", *LINE_COLUMNS, "removed_copies")


DEDUPLICATE_SQL = f"""
    SELECT row_id, {sql.LINE_COLUMNS_SQL}, removed_copies FROM typed_invoice_lines
    JOIN (
        SELECT min(row_id) AS row_id, count(*) - 1 AS removed_copies
        FROM typed_invoice_lines GROUP BY {sql.DUPLICATE_KEYS}
    ) USING (row_id)"""


def quantity_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 99th percentile of the typed lines' absolute quantities."""
    threshold = capping.compute_quantity_threshold(typed_lines(spark, data_dir))
    return threshold.select(col("threshold").cast("double"))


_THRESHOLD = sql.percentile_sql(sql.ABS_QUANTITY, 99, "typed_invoice_lines")

QUANTITY_THRESHOLD_SQL = f"SELECT {_THRESHOLD}::DOUBLE AS threshold"


def cap_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each typed line's quantity before and after capping outlier stock adjustments."""
    lines = typed_lines(spark, data_dir).withColumn("old_quantity", col("quantity"))
    threshold = capping.collect_threshold(lines)
    classified_lines = returns.settle_returns(returns.label_transactions(lines))
    capped_lines = capping.cap_adjustments(classified_lines, threshold).lines()
    return capped_lines.select(
        "row_id",
        "transaction_type",
        "old_quantity",
        "quantity",
        lit(threshold).cast("double").alias("threshold"),
    )


CAP_ADJUSTMENTS_SQL = f"""
    SELECT row_id, transaction_type, quantity AS old_quantity, {sql.CAPPED_QUANTITY} AS quantity,
        threshold::DOUBLE AS threshold
    FROM (
        SELECT *, {_THRESHOLD} AS threshold
        FROM ({sql.settled("typed_invoice_lines")}))"""


def derive_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each typed line's amount, date parts and customer type."""
    enriched_lines = reports.derive_report_columns(typed_lines(spark, data_dir))
    return enriched_lines.drop(*LINE_COLUMNS, "load_date")


DERIVE_REPORT_COLUMNS_SQL = (
    f"SELECT row_id, {sql.REPORT_COLUMNS} FROM typed_invoice_lines"
)
