"""Queries for end-to-end cleaning runs, their audit logs and validation of their results."""

from contextlib import suppress
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tidytill.operators import audit, quality
from tidytill.plans import convergence, tracing
from tidytill.plans.cleaning import LABEL_COLUMNS, Cleaning
from tidytill.plans.drills import PlannedStop, stop_after
from tidytill.plans.options import CORRECTED, STANDARD, CleaningOptions
from tidytill.plans.publishing import run_cleaning
from tidytill.queries import sql_parts as sql
from tidytill.queries.outputs import resolve_output_folder, make_table_factory
from tidytill.scale.concurrency import run_concurrently
from tidytill.scale.sizes import compact_for_write
from tidytill.schemas import DELETED_LOG_SCHEMA
from tidytill.sources.inputs import raw_lines, read_input, table_path, typed_lines
from tidytill.sources.runs import CLEAN, QUALITY_REPORT, RunStore
from tidytill.sources.tables import empty_frame, with_timestamp

_LOGS = ("deleted_log", "quarantine", "change_log")


def _build_cleaning_without_labels(
    spark: SparkSession, data_dir: str, options: CleaningOptions = STANDARD
) -> Cleaning:
    return Cleaning(raw_lines(spark, data_dir), options, unused=LABEL_COLUMNS)


def _publish_and_read_lines(
    spark: SparkSession, source: str, output: str | None, options: CleaningOptions
) -> DataFrame:
    run = run_cleaning(spark, source, resolve_output_folder(spark, output), options)
    return run.read(CLEAN).drop("load_date")


def clean_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw lines, publish the run with backups and logs, and return the clean table."""
    return _publish_and_read_lines(
        spark, table_path(data_dir, "raw_invoice_lines"), output, STANDARD
    )


CLEAN_TRANSACTIONS_SQL = f"{sql.CLEANING_CTES} SELECT * FROM clean"


def clean_transactions_corrected(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline with ``CORRECTED``, which fixes all known flaws in the standard rules."""
    return _publish_and_read_lines(
        spark, table_path(data_dir, "raw_invoice_lines"), output, CORRECTED
    )


CLEAN_TRANSACTIONS_CORRECTED_SQL = f"{sql.CORRECTED_CLEANING_CTES} SELECT * FROM clean"


def clean_typed_input(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the standard pipeline on already typed input, so no line fails to parse."""
    return _publish_and_read_lines(
        spark, table_path(data_dir, "typed_invoice_lines"), output, STANDARD
    )


CLEAN_TYPED_INPUT_SQL = f"{sql.cleaning_ctes_sql(sql.TYPED_VALUES)} SELECT * FROM clean"


def publish_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Complete one run, inject a failure into the next, and count rows in each published output."""
    output = resolve_output_folder(spark, output)
    run_cleaning(spark, table_path(data_dir, "raw_invoice_lines"), output)
    with suppress(PlannedStop):
        typed_path = table_path(data_dir, "typed_invoice_lines")
        run_cleaning(spark, typed_path, output, on_stored=stop_after(CLEAN))

    current_run = RunStore(spark, output).current()
    count_dfs = (
        current_run.read(name).agg(
            lit(name).alias("output_name"),
            lit(current_run.run_id).cast("long").alias("run_id"),
            count("*").alias("row_count"),
        )
        for name in (CLEAN, *_LOGS, QUALITY_REPORT)
    )
    return reduce(DataFrame.unionByName, count_dfs)


_LINES_BY_OUTPUT = f"""
    SELECT 'clean' AS output_name, row_id AS source_row_id, transaction_type, line_amount FROM clean
    UNION ALL SELECT 'deleted_log', source_row_id, NULL, NULL FROM screening WHERE deleted
    UNION ALL SELECT 'deleted_log', row_id, NULL, NULL FROM copies WHERE row_id <> kept_row_id
    UNION ALL SELECT 'quarantine', source_row_id, NULL, NULL FROM quarantine
    UNION ALL SELECT 'change_log', source_row_id, NULL, NULL
        FROM screening WHERE NOT deleted AND {sql.is_blank_sql("customer_id")}"""

PUBLISH_RUN_SQL = f"""{sql.CLEANING_CTES}
    SELECT output_name, 1::BIGINT AS run_id, count(source_row_id) AS row_count
    FROM (VALUES ('clean'), ('deleted_log'), ('quarantine'), ('change_log')) outputs(output_name)
    LEFT JOIN ({_LINES_BY_OUTPUT}) USING (output_name) GROUP BY ALL
    UNION ALL SELECT 'quality_report', 1, 2"""


def resume_stopped_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Inject a failure after duplicates are logged, resume the run, and list its output rows."""
    source = table_path(data_dir, "raw_invoice_lines")
    output = resolve_output_folder(spark, output)
    with suppress(PlannedStop):
        run_cleaning(spark, source, output, on_stored=stop_after("deleted_log"))
    run = run_cleaning(spark, source, output)

    result_df = run.read(CLEAN).select(
        lit(CLEAN).alias("output_name"),
        col("row_id").alias("source_row_id"),
        "transaction_type",
        "line_amount",
    )
    for name in _LOGS:
        log_df = run.read(name).select(lit(name).alias("output_name"), "source_row_id")
        result_df = result_df.unionByName(log_df, allowMissingColumns=True)
    return result_df


RESUME_STOPPED_RUN_SQL = f"{sql.CLEANING_CTES} {_LINES_BY_OUTPUT}"


def quality_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the defects in the unmodified raw lines."""
    return quality.measure_quality_before(raw_lines(spark, data_dir))


QUALITY_BEFORE_SQL = f"{sql.BEFORE_COUNTS} FROM ({sql.RAW_VALUES})"


def quality_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the defects that remain after cleaning."""
    return quality.measure_quality_after(
        _build_cleaning_without_labels(spark, data_dir).clean
    )


QUALITY_AFTER_SQL = f"{sql.CLEANING_CTES} {sql.AFTER_COUNTS}"


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = datetime(2025, 2, 1, 3),
) -> DataFrame:
    """Append a run's before and after counts to the report, seeded from ``quality_history``."""
    store = RunStore(spark, resolve_output_folder(spark, output))
    store.report.ensure(lambda: read_input(spark, data_dir, "quality_history"))
    counts_df = with_timestamp(
        _build_cleaning_without_labels(spark, data_dir).quality_report(),
        "report_date",
        run_time,
    )
    store.report.append(counts_df, label=f"run-{run_time:%Y%m%d%H%M%S%f}")
    return store.quality_report()


QUALITY_REPORT_SQL = f"""{sql.CLEANING_CTES}
    SELECT * FROM quality_history
    UNION ALL SELECT TIMESTAMP '2025-02-01 03:00:00', *
    FROM ({sql.REPORT_ROWS})"""


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of a run's clean table, deletion log and quarantine table."""
    pipeline = _build_cleaning_without_labels(spark, data_dir)
    # No step after deduplication changes the row count.
    return quality.reconcile_row_counts(
        pipeline.copies.kept(), pipeline.deleted_log, pipeline.quarantine
    )


ROW_RECONCILIATION_SQL = f"""{sql.CLEANING_CTES}
    SELECT count(*) FILTER (output_name = 'clean') AS rows_clean,
        count(*) FILTER (output_name = 'deleted_log') AS rows_deleted_log,
        count(*) FILTER (output_name = 'quarantine') AS rows_quarantine
    FROM ({_LINES_BY_OUTPUT})"""


def deleted_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Truncate the deletion log, then append each deleted line with the step that removed it."""
    log_table = make_table_factory(spark, output)("deleted_log")
    log_table.replace(empty_frame(spark, DELETED_LOG_SCHEMA))
    for deleted_df in Cleaning(raw_lines(spark, data_dir)).deletions:
        log_table.append(compact_for_write(deleted_df))
    return log_table.read()


DELETED_LOG_SQL = f"""{sql.CLEANING_CTES}
    SELECT source_row_id, 'drop_orphan_extremes' AS step, {sql.LINE_COLUMNS_SQL} FROM screening WHERE deleted
    UNION ALL SELECT row_id, 'deduplicate', {sql.LINE_COLUMNS_SQL} FROM copies WHERE row_id <> kept_row_id"""


def full_change_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the change log with the ``CORRECTED`` preset, which logs every repaired value."""
    changes_df = Cleaning(raw_lines(spark, data_dir), CORRECTED).change_log
    log_table = make_table_factory(spark, output)("change_log")
    log_df = log_table.replace(audit.build_change_log_entries(changes_df))
    return audit.with_typed_images(log_df).drop("request_id", "change_date")


FULL_CHANGE_LOG_SQL = f"""{sql.CORRECTED_CLEANING_CTES}
    SELECT row_id AS source_row_id, 'impute_description' AS step,
        {sql.change_log_columns_sql(description="top_desc")}
    FROM with_master WHERE description IS NULL AND top_desc IS NOT NULL
    UNION ALL SELECT row_id, 'standardize_description',
        {sql.change_log_columns_sql(description=sql.normalize_text_sql("description"))}
    FROM parsed WHERE description <> {sql.normalize_text_sql("description")}
    UNION ALL SELECT row_id, 'fill_customer_from_invoice', {sql.change_log_columns_sql(customer_id="donor")}
    FROM with_donor WHERE customer_id IS NULL AND donor IS NOT NULL
    UNION ALL SELECT row_id, 'fallback_customer', {sql.change_log_columns_sql(customer_id="'UNKNOWN'")}
    FROM with_donor WHERE customer_id IS NULL AND donor IS NULL
    UNION ALL SELECT row_id, 'cap_adjustments', {sql.change_log_columns_sql(quantity=sql.CAPPED_QUANTITY)}
    FROM settled WHERE quantity <> {sql.CAPPED_QUANTITY}
    UNION ALL SELECT row_id, 'impute_zero_price', {sql.change_log_columns_sql(unit_price="imputed_price")}
    FROM with_price WHERE imputed_price IS NOT NULL"""


def quarantine_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine raw lines whose (invoice, product) key is missing from the working table."""
    quarantine_table = make_table_factory(spark, output)("quarantine")
    return quarantine_table.replace(Cleaning(raw_lines(spark, data_dir)).quarantine)


QUARANTINE_ROWS_SQL = f"{sql.CLEANING_CTES} SELECT * FROM quarantine"


def row_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each raw line's outcome in a run to detect lines missing from every output."""
    return tracing.trace_row_outcomes(_build_cleaning_without_labels(spark, data_dir))


ROW_FATES_SQL = f"""{sql.CLEANING_CTES}
    SELECT source_row_id,
        CASE WHEN deleted THEN 'EXTREME' WHEN row_id IS NULL THEN 'UNPARSED'
             WHEN row_id <> kept_row_id THEN 'DUPLICATE' ELSE 'CLEAN' END AS fate,
        kept_row_id,
        source_row_id IN (SELECT source_row_id FROM quarantine) AS quarantined,
        fate = 'UNPARSED' AND source_row_id NOT IN (SELECT source_row_id FROM quarantine) AS lost
    FROM screening LEFT JOIN copies ON row_id = source_row_id"""


def cleaning_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between raw and clean monthly totals by cleaning step."""
    return tracing.build_revenue_bridge(_build_cleaning_without_labels(spark, data_dir))


CLEANING_REVENUE_BRIDGE_SQL = f"""{sql.CLEANING_CTES},
    totals AS (
        SELECT year(t)::INT AS invoice_year, month(t)::INT AS invoice_month,
            sum(q * p::DECIMAL(29, 4)) AS raw_amount,
            coalesce(sum(loaded), 0) AS after_extremes, coalesce(sum(kept), 0) AS after_duplicates,
            coalesce(sum(limited), 0) AS after_capping,
            coalesce(sum(line_amount), 0) AS clean_amount
        FROM (SELECT source_row_id AS row_id, q, t, p FROM screening)
        LEFT JOIN (SELECT row_id, {sql.LINE_AMOUNT} AS loaded FROM parsed) USING (row_id)
        LEFT JOIN (SELECT row_id, {sql.LINE_AMOUNT} AS kept FROM distinct_lines) USING (row_id)
        LEFT JOIN (SELECT row_id, {sql.LINE_AMOUNT} AS limited FROM capped) USING (row_id)
        LEFT JOIN (SELECT row_id, line_amount FROM clean) USING (row_id)
        WHERE q IS NOT NULL AND t IS NOT NULL AND p IS NOT NULL GROUP BY ALL)
    SELECT invoice_year, invoice_month, raw_amount, after_extremes - raw_amount AS extremes_effect,
        after_duplicates - after_extremes AS duplicates_effect,
        after_capping - after_duplicates AS capping_effect,
        clean_amount - after_capping AS imputation_effect, clean_amount
    FROM totals"""


def preset_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that differ between ``STANDARD`` and ``CORRECTED``, to review before switching."""
    standard_df, corrected_df = run_concurrently(
        spark,
        lambda: _build_cleaning_without_labels(spark, data_dir, STANDARD).clean,
        lambda: _build_cleaning_without_labels(spark, data_dir, CORRECTED).clean,
    )
    return tracing.compare_presets(standard_df, corrected_df)


PRESET_DIFFERENCES_SQL = f"""
    SELECT coalesce(a.row_id, b.row_id) AS row_id,
        CASE WHEN b.row_id IS NULL THEN 'ONLY_OLD' WHEN a.row_id IS NULL THEN 'ONLY_NEW'
             ELSE 'CHANGED' END AS difference,
        a.customer_id AS old_customer_id, b.customer_id AS new_customer_id,
        a.transaction_type AS old_transaction_type, b.transaction_type AS new_transaction_type,
        a.line_amount AS old_line_amount, b.line_amount AS new_line_amount
    FROM ({CLEAN_TRANSACTIONS_SQL}) a
    FULL JOIN ({CLEAN_TRANSACTIONS_CORRECTED_SQL}) b ON a.row_id = b.row_id
    WHERE (a.customer_id, a.transaction_type, a.line_amount)
        IS DISTINCT FROM (b.customer_id, b.transaction_type, b.line_amount)"""


def clean_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the steps that can introduce duplicates until the typed lines reach a fixed point."""
    input_df = typed_lines(spark, data_dir).drop("description", "country", "load_date")
    clean_df, num_iterations = convergence.clean_until_stable(input_df)
    return clean_df.select(
        "row_id",
        "quantity",
        "unit_price",
        "transaction_type",
        lit(num_iterations).alias("rounds"),
    )
