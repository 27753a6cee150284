"""Audited manual edits and reports on the edit log."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidytill.operators import audit, customers, edits, requests
from tidytill.queries import sql_parts as sql
from tidytill.queries.outputs import (
    create_audited_step,
    resolve_output_folder,
    make_table_factory,
)
from tidytill.schemas import LINE_COLUMNS, UNKNOWN
from tidytill.sources.inputs import read_input, typed_lines
from tidytill.sources.tables import content_digest

_log = logging.getLogger(__name__)


def audited_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the queued update requests to the raw table, and return the logged entries."""
    output = resolve_output_folder(spark, output)
    update_requests = read_input(spark, data_dir, "update_requests")
    rejected_table = make_table_factory(spark, output)("rejected_requests")
    if rejected_count := rejected_table.replace(
        requests.find_rejected_requests(update_requests)
    ).count():
        _log.warning(
            "%d update request(s) rejected, see %s",
            rejected_count,
            rejected_table.folder.path,
        )
    step = create_audited_step(
        "audited_set", spark, data_dir, output, request=content_digest(update_requests)
    )
    lines, changes = requests.apply_requests(step.lines, update_requests)
    entries = step.log_changes(changes)
    step.store(lines)
    return entries.select(changes.columns)


def audited_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fill missing countries from the customer's other lines, and return the logged entries."""
    step = create_audited_step("audited_update", spark, data_dir, output)
    entries = step.update(customers.fill_country_from_customer(step.lines))
    typed_entries = audit.with_typed_images(entries).withColumnRenamed(
        "source_row_id", "row_id"
    )
    return typed_entries.drop("step", "request_id", "change_date")


AUDITED_UPDATE_SQL = f"""
    SELECT row_id, {sql.change_log_columns_sql(country="donor")}
    FROM (
        SELECT *, max(country) FILTER (NOT {sql.is_blank_sql("country")})
            OVER (PARTITION BY customer_id) AS donor
        FROM typed_invoice_lines
    ) WHERE {sql.is_blank_sql("country")} AND {sql.IS_KNOWN_CUSTOMER}"""


def audited_delete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Delete and log negative-price and known-customer zero-quantity lines; return all with a flag."""
    step = create_audited_step("audited_delete", spark, data_dir, output)
    is_known_customer_zero_qty = (col("quantity") == 0) & (
        col("customer_id") != UNKNOWN
    )
    deletion = audit.audited_delete(
        step.lines, (col("unit_price") < 0) | is_known_customer_zero_qty
    )
    step.delete(deletion)
    return deletion.flagged.drop("load_date")


AUDITED_DELETE_SQL = f"""
    SELECT row_id, {sql.LINE_COLUMNS_SQL},
        (unit_price < 0 OR quantity = 0 AND customer_id <> 'UNKNOWN') IS TRUE AS deleted
    FROM typed_invoice_lines"""


def edit_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changed, filled and cleared values per column and month."""
    return edits.summarize_edit_log(read_input(spark, data_dir, "edit_log"))


_CHANGED_VALUES = " UNION ALL ".join(
    f"""SELECT edit_id, '{name}' AS name, old_{name} IS NULL AS fills, new_{name} IS NULL AS clears
    FROM edit_log WHERE old_{name} IS DISTINCT FROM new_{name}"""
    for name in LINE_COLUMNS
)

EDIT_LOG_SUMMARY_SQL = f"""
    SELECT date_trunc('month', change_date)::DATE AS change_month,
        coalesce(name, 'none') AS column_name,
        count(*) AS edits, count(DISTINCT row_id) AS edited_lines,
        count(*) FILTER (fills) AS filled, count(*) FILTER (clears) AS cleared
    FROM edit_log LEFT JOIN ({_CHANGED_VALUES}) USING (edit_id) GROUP BY ALL"""


def edit_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log entries followed by an unlogged update or deletion of the same line."""
    edit_log = read_input(spark, data_dir, "edit_log")
    return edits.find_edit_chain_breaks(edit_log, typed_lines(spark, data_dir))


_DIFFERING_COLUMNS = ", ".join(
    f"""if(entry.new_{name} IS DISTINCT FROM if(next_id IS NULL, line.{name}, later.old_{name}),
        '{name}', NULL)"""
    for name in sorted(LINE_COLUMNS)
)

EDIT_CHAIN_BREAKS_SQL = f"""
    SELECT entry.edit_id, entry.row_id,
        CASE WHEN next_id IS NOT NULL THEN 'BETWEEN_EDITS'
             WHEN line.row_id IS NULL THEN 'LINE_GONE' ELSE 'AFTER_LAST_EDIT' END AS break_kind,
        if(break_kind = 'LINE_GONE', NULL, concat_ws(',', {_DIFFERING_COLUMNS})) AS changed_columns
    FROM (
        SELECT *, lead(edit_id) OVER (PARTITION BY row_id ORDER BY change_date, edit_id) AS next_id
        FROM edit_log
    ) entry
    LEFT JOIN edit_log later ON later.edit_id = next_id
    LEFT JOIN typed_invoice_lines line ON line.row_id = entry.row_id
    WHERE changed_columns IS DISTINCT FROM ''"""


def rollback_edits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Roll back all edits to the typed lines logged at or after ``since``, and write the result."""
    edit_log = read_input(spark, data_dir, "edit_log")
    restored = edits.rollback_edits(typed_lines(spark, data_dir), edit_log, since)
    return (
        make_table_factory(spark, output)("restored")
        .replace(restored)
        .drop("load_date")
    )


_RESTORED_VALUES = ", ".join(
    f"if(edit_id IS NULL, {name}, old_{name}) AS {name}" for name in LINE_COLUMNS
)

ROLLBACK_EDITS_SQL = f"""
    SELECT row_id, {_RESTORED_VALUES}, coalesce(entries, 0) AS undone_edits
    FROM typed_invoice_lines LEFT JOIN (
        SELECT DISTINCT ON (row_id) *, count(*) OVER (PARTITION BY row_id) AS entries
        FROM edit_log WHERE change_date >= '2024-07-01' ORDER BY row_id, change_date, edit_id
    ) USING (row_id)"""
