"""Maintenance jobs that apply multiple steps, runs, edits or loads to one output folder."""

from contextlib import suppress
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, trunc

from tidytill.functions.parsing import timestamp_ntz_lit
from tidytill.operators import duplicates, loading, quality
from tidytill.operators.recovery import date_blank_lines
from tidytill.plans.drills import PlannedStop, stop_after
from tidytill.plans.editing import publish_edits, setting, with_edit_counts
from tidytill.plans.increments import CHANGES, clean_new_load
from tidytill.plans.publishing import open_views, publish_cleaning, run_cleaning
from tidytill.plans.recovery import recover_quarantine
from tidytill.queries import audits, steps, storage
from tidytill.queries import sql_parts as sql
from tidytill.queries.outputs import (
    create_audited_step,
    resolve_output_folder,
    make_table_factory,
)
from tidytill.queries.profiles import QUALITY_TREND_SQL
from tidytill.scale.concurrency import run_concurrently
from tidytill.scale.sizes import compact_for_write, repartition_if_small
from tidytill.schemas import LINE_COLUMNS, UNKNOWN
from tidytill.sources.inputs import raw_lines, read_input, table_path, typed_lines
from tidytill.sources.runs import CHANGE_LOG, QUALITY_REPORT, RunStore
from tidytill.sources.tables import with_timestamp

# The amount and quantity columns to aggregate for each view.
_VIEW_TOTALS = {
    "net_sales": ("net_revenue", "net_quantity"),
    "sales_return": ("return_revenue", "return_quantity"),
    "stock_adjustments": ("adj_amount", "adj_qty"),
    "analysis_view": ("line_amount", "quantity"),
}


def shared_audit_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all audited steps in one folder, simulate retries of two, and return both audit logs."""
    output = resolve_output_folder(spark, output)
    for step in (
        storage.snapshot_table,
        steps.drop_orphan_extremes,
        steps.fill_unknown_customer,
        audits.audited_set,
        audits.audited_update,
        steps.fill_customer_from_invoice,
    ):
        step(spark, data_dir, output)
    interrupted_step = create_audited_step("deduplicate", spark, data_dir, output)
    interrupted_step.log_deletion(duplicates.deduplicate(interrupted_step.lines))
    for step in (steps.deduplicate, audits.audited_delete, audits.audited_delete):
        step(spark, data_dir, output)

    def read_log(name: str) -> DataFrame:
        log = make_table_factory(spark, output)(name).read()
        rename_map = {"source_row_id": "line_id"} | {
            col: f"old_{col}" for col in LINE_COLUMNS
        }
        return log.withColumnsRenamed(rename_map).withColumn("log_name", lit(name))

    change_columns = [
        f"{prefix}_{name}" for name in LINE_COLUMNS for prefix in ("old", "new")
    ]
    logs = read_log(CHANGE_LOG).unionByName(
        read_log("deleted_log"), allowMissingColumns=True
    )
    return logs.select("log_name", "step", "request_id", "line_id", *change_columns)


def edit_published_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a run, fix prices in cents, customer placeholders and blank dates, and republish."""
    output = resolve_output_folder(spark, output)
    run_cleaning(spark, table_path(data_dir, "raw_invoice_lines"), output)
    price = F.col("unit_price")
    is_priced_in_cents = (F.col("stock_code") == "WRAP01") & (price > 20)
    edits = [
        setting("unit_price", F.round(price / 100, 4), is_priced_in_cents),
        setting("customer_id", lit(UNKNOWN), F.col("customer_id") == "unknown"),
        date_blank_lines,
    ]
    run = publish_edits(spark, output, "routine mending", edits)
    return with_edit_counts(run).drop("load_date")


EDIT_PUBLISHED_RUN_SQL = f"""{sql.CLEANING_CTES},
    matched AS (
        SELECT *, (stock_code = 'WRAP01' AND unit_price > 20) IS TRUE AS repriced,
            customer_id = 'unknown' AS renamed,
            invoice_date = '1900-01-01' AND NOT {sql.is_blank_sql("invoice_no")} AS redated,
            max(invoice_date) OVER (PARTITION BY invoice_no) AS latest
        FROM priced),
    edited AS (
        SELECT * REPLACE (
            if(repriced, round(unit_price::DECIMAL(24, 4) * 0.01, 4), unit_price)::DECIMAL(18, 4)
                AS unit_price,
            if(renamed, 'UNKNOWN', customer_id) AS customer_id,
            if(redated, latest, invoice_date) AS invoice_date)
        FROM matched)
    SELECT row_id, {sql.LINE_COLUMNS_SQL}, transaction_type, flag_zero_price, {sql.REPORT_COLUMNS},
        repriced::BIGINT + renamed::BIGINT + redated::BIGINT AS logged_edits
    FROM edited"""


def quality_across_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the quality report's trend after three more runs, one with an injected failure."""
    output = resolve_output_folder(spark, output)
    store = RunStore(spark, output)
    store.report.ensure(lambda: read_input(spark, data_dir, "quality_history"))
    source_path = table_path(data_dir, "raw_invoice_lines")
    _, merged = run_concurrently(
        spark,
        lambda: run_cleaning(
            spark, source_path, output, run_time=datetime(2025, 2, 1, 3)
        ),
        lambda: storage.merge_corrections(spark, data_dir, output),
    )
    with suppress(PlannedStop):
        failure_kwargs = {
            "run_time": datetime(2025, 2, 15, 3),
            "on_stored": stop_after(QUALITY_REPORT),
        }
        publish_cleaning(merged, output, "corrected lines", **failure_kwargs)
    for _ in ("the run", "its retry"):
        publish_cleaning(
            merged, output, "corrected lines", run_time=datetime(2025, 3, 1, 3)
        )
    return quality.compute_quality_trend(store.quality_report())


_MERGED_CLEANING = sql.cleaning_ctes_sql(
    sql.parse_values_sql(f"({storage.MERGE_CORRECTIONS_SQL})")
)

QUALITY_ACROSS_RUNS_SQL = QUALITY_TREND_SQL.replace(
    "quality_history",
    f"""(
    FROM quality_history
    UNION ALL SELECT TIMESTAMP '2025-02-01 03:00:00', * FROM ({sql.CLEANING_CTES} {sql.REPORT_ROWS})
    UNION ALL SELECT TIMESTAMP '2025-03-01 03:00:00', * FROM ({_MERGED_CLEANING} {sql.REPORT_ROWS})
    )""",
)


def lasting_views(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish two runs, then aggregate the four views by month.

    The views are opened in a new session using only the output folder.
    """
    output = resolve_output_folder(spark, output)
    for source in ("raw_invoice_lines", "typed_invoice_lines"):
        run_cleaning(spark, table_path(data_dir, source), output)

    reader_session = spark.newSession()
    open_views(reader_session, output)
    month = trunc("invoice_day", "month").alias("sales_month")
    totals = (
        reader_session.table(view)
        .groupBy(lit(view).alias("view_name"), month)
        .agg(
            count("*").alias("view_rows"),
            F.sum(amount_col).alias("total_amount"),
            F.sum(quantity_col).alias("total_quantity"),
        )
        for view, (amount_col, quantity_col) in _VIEW_TOTALS.items()
    )
    return reduce(DataFrame.unionByName, totals)


LASTING_VIEWS_SQL = f"""{sql.cleaning_ctes_sql(sql.TYPED_VALUES)}
    SELECT view_name, date_trunc('month', invoice_day)::DATE AS sales_month,
        count(DISTINCT (stock_code, description, invoice_day, if(is_flat, row_id, 0))) AS view_rows,
        sum(if(list_contains(summed, transaction_type), line_amount, 0)) AS total_amount,
        sum(if(list_contains(summed, transaction_type), quantity, 0))::BIGINT AS total_quantity
    FROM clean JOIN (VALUES
        ('net_sales', false, ['SALE', 'RETURN'], ['SALE', 'RETURN']),
        ('sales_return', false, ['SALE', 'RETURN'], ['RETURN']),
        ('stock_adjustments', false, ['STOCK_ADJUSTMENT'], ['STOCK_ADJUSTMENT']),
        ('analysis_view', true, ['SALE', 'RETURN', 'STOCK_ADJUSTMENT'],
            ['SALE', 'RETURN', 'STOCK_ADJUSTMENT'])
    ) views(view_name, is_flat, shown, summed) ON list_contains(shown, transaction_type)
    GROUP BY 1, 2"""


def clean_new_loads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_load: datetime = datetime(2024, 12, 1),
) -> DataFrame:
    """Clean the typed lines in three incremental loads and return the changes from each.

    The loads contain the lines loaded before, during and after the day starting at ``second_load``.
    """
    output, lines = resolve_output_folder(spark, output), typed_lines(spark, data_dir)
    load_starts = (timestamp_ntz_lit(second_load + timedelta(days)) for days in (0, 1))
    load_no = sum(
        ((F.col("load_date") >= start).cast("int") for start in load_starts), lit(1)
    )
    changes = [
        clean_new_load(lines.filter(load_no == number), output, name=str(number))
        .read(CHANGES)
        .select(lit(number).alias("load_no"), "*")
        for number in (1, 2, 3)
    ]
    return reduce(DataFrame.unionByName, changes)


_CLEAN_AFTER_EACH_LOAD = " UNION ALL ".join(
    f"""SELECT {number} AS load_no, row_id,
        struct_pack({sql.LINE_COLUMNS_SQL}, transaction_type, flag_zero_price, line_amount) AS line
    FROM ({sql.cleaning_ctes_sql(f"{sql.TYPED_VALUES} WHERE load_date < '{end}'")} FROM clean)"""
    for number, end in enumerate(("2024-12-01", "2024-12-02", "infinity"), start=1)
)

CLEAN_NEW_LOADS_SQL = f"""
    WITH states AS ({_CLEAN_AFTER_EACH_LOAD})
    SELECT load_no, row_id,
        CASE WHEN earlier IS NULL THEN 'INSERT' WHEN line IS NULL THEN 'DELETE' ELSE 'UPDATE' END
            AS change_kind,
        unnest(coalesce(line, earlier))
    FROM states FULL JOIN (
        SELECT load_no + 1 AS load_no, row_id, line AS earlier FROM states WHERE load_no < 3
    ) USING (load_no, row_id) WHERE line IS DISTINCT FROM earlier"""


def recover_unparsed_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw lines, repair parse failures, and add fully recovered lines to the working table."""
    get_table = make_table_factory(spark, output)
    raw = repartition_if_small(raw_lines(spark, data_dir))
    working_table = get_table("working")
    quarantine_table = get_table("quarantine")
    run_concurrently(
        spark,
        lambda: working_table.ensure(
            lambda: with_timestamp(loading.parse_typed(raw), "load_date")
        ),
        lambda: quarantine_table.replace(
            compact_for_write(loading.find_unparsable_rows(raw)), label="rejected"
        ),
    )
    return recover_quarantine(
        raw, working_table, quarantine_table, get_table(CHANGE_LOG)
    )


_REPAIRED_TEXT = r"""(
    SELECT source_row_id, invoice_date,
        regexp_replace(replace(trim(quantity, ' '), ',', ''), '(\.0| pcs)$', '') AS quantity,
        regexp_replace(trim(unit_price, ' '), '^\p{Sc}', '') AS unit_price,
        nullif(trim(invoice_no, ' '), '') AS invoice
    FROM raw_invoice_lines)"""

RECOVER_UNPARSED_LINES_SQL = f"""
    SELECT *, quantity IS NOT NULL AND invoice_date IS NOT NULL AND unit_price IS NOT NULL
        AS recovered
    FROM (
        SELECT source_row_id, trim(invoice_no, ' ') AS invoice_no,
            trim(stock_code, ' ') AS stock_code, nullif(trim(description, ' '), '') AS description,
            coalesce(q, new_q) AS quantity, coalesce(t, new_t) AS invoice_date,
            coalesce(p, new_p) AS unit_price, nullif(trim(customer_id, ' '), '') AS customer_id,
            trim(country, ' ') AS country
        FROM ({sql.RAW_VALUES}) JOIN (
            SELECT source_row_id, q AS new_q, p AS new_p,
                if(invoice IS NULL, NULL, min(t) OVER (PARTITION BY invoice)) AS new_t
            FROM ({sql.parse_values_sql(_REPAIRED_TEXT, reject_blanks=True)})
        ) USING (source_row_id) WHERE q IS NULL OR t IS NULL OR p IS NULL)"""
