"""Apply audited edits to a published clean table and publish the result as a new run."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tidytill.operators.audit import (
    Update,
    audited_update,
    build_change_log_entries,
    union_logs,
)
from tidytill.operators.reports import derive_report_columns
from tidytill.plans.publishing import open_views
from tidytill.scale.scratch import materialize_if_large, passing_scratch
from tidytill.scale.sieve import build_bloom_filter
from tidytill.scale.sizes import is_broadcastable, compact_for_write
from tidytill.scale.skew import join_lookup
from tidytill.sources.runs import CHANGE_LOG, CLEAN, Run, RunStore

Edit = Callable[[DataFrame], Update]

# Step name for edits in the change log; ``request_id`` numbers them within a run.
EDIT_STEP = "edit_published_run"


def setting(column: str, value: Column, condition: Column) -> Edit:
    """Build an edit setting one of the eight line columns to ``value`` where a condition holds."""
    return lambda lines: audited_update(lines, column, value, condition)


def publish_edits(
    spark: SparkSession,
    output_path: str,
    name: str,
    edits: Sequence[Edit],
    run_time: datetime | None = None,
) -> Run:
    """Apply the edits in order to the current run's clean table, and publish it as a new run.

    The amount, date parts, customer type, layout and views are refreshed from the new values;
    cleaning is not rerun. The parent run is unchanged, and the new run inherits its other outputs.
    Retrying with the same ``name`` resumes an incomplete run and is a no-op for a completed one.
    """
    if not edits:
        raise ValueError("there is no edit to publish")
    store = RunStore(spark, output_path)
    run = store.open_run(f"edit {name}", run_time, parent=store.current())
    if not run.is_published():
        with passing_scratch():
            _store_edits(run, edits)
        store.publish(run)
    open_views(spark, output_path)
    return run


def with_edit_counts(run: Run) -> DataFrame:
    """Return the clean lines with ``logged_edits``, each line's entry count in this run's log.

    A broadcast join or Bloom filter avoids shuffling lines that cannot be in the log.
    """
    log_by_row = (
        run.table(CHANGE_LOG).read().groupBy(col("source_row_id").alias("row_id"))
    )
    counts = materialize_if_large(
        log_by_row.agg(count("*").alias("logged_edits")), "edits"
    )
    maybe_edited = (
        None if is_broadcastable(counts) else build_bloom_filter(counts, ["row_id"])
    )
    return join_lookup(run.read(CLEAN), counts, ["row_id"], where=maybe_edited).fillna(
        0, "logged_edits"
    )


def _store_edits(run: Run, edits: Sequence[Edit]) -> None:
    lines, logs = run.parent().read(CLEAN), []
    for request_id, edit in enumerate(edits, start=1):
        update = edit(lines)
        logs.append(update.changes().withColumn("request_id", lit(request_id)))
        lines = update.lines()
    entries = build_change_log_entries(union_logs(*logs), EDIT_STEP, run.time())
    run.table(CHANGE_LOG).replace(compact_for_write(entries))
    run.clean().replace(derive_report_columns(lines))
