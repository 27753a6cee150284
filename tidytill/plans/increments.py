"""Incrementally update the clean table from loads of typed lines, at a cost that scales with the load.

Whether a line is an orphan extreme, a duplicate or a valid return depends only on the lines dated
within a few days of it, so a load reprocesses only those days. Descriptions, the cap and median
prices depend on the whole table. They are recomputed from a few columns, and applied to the new
days and to the few lines on other days that need a repair.

Each load is a run that writes only the months it changes. It is published with a manifest that
maps every month to the run that stores it.
"""

import json
from collections import defaultdict
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from tidytill.functions.days import Days
from tidytill.functions.lines import is_transaction_type
from tidytill.operators import capping, descriptions, prices
from tidytill.operators.reports import derive_report_columns
from tidytill.operators.returns import MATCH_DAYS
from tidytill.plans.cleaning import Cleaning
from tidytill.scale.concurrency import run_concurrently
from tidytill.scale.scratch import materialize, materialize_lines, passing_scratch
from tidytill.scale.skew import join_lookup
from tidytill.schemas import LINE_COLUMNS, STOCK_ADJUSTMENT
from tidytill.sources.clustered import ClusteredLines
from tidytill.sources.runs import Run, RunStore
from tidytill.sources.tables import content_digest, empty_like

CHANGES = "changes"
_CLEAN_TABLE = "clean_months"
_RECEIVED_TABLE = "received_months"
_SETTLED_TABLE = "settled_months"
_VALUE_COLUMNS = (*LINE_COLUMNS, "transaction_type", "flag_zero_price")
# Flags the lines whose clean values depend on the whole table.
_REPAIRABLE = "repairable"


class _MonthlyTables:
    """Tables with monthly partitions spread across runs, initialized from a published manifest."""

    def __init__(self, store: RunStore, published_run: Run | None):
        self._store = store
        self._holders = defaultdict(
            dict, json.loads(published_run.note()) if published_run else {}
        )

    def read(
        self, name: str, months: Collection[int] | None = None
    ) -> DataFrame | None:
        """Read the table, or only the given months. Return None if it has never been written."""
        run_id_by_month = dict(self._holders[name])
        # Always read the latest run so that an empty selection of months still has a schema.
        months_by_run_id = (
            {run_id_by_month.pop("latest"): []} if run_id_by_month else {}
        )
        for month, run_id in run_id_by_month.items():
            if months is None or int(month) in months:
                months_by_run_id.setdefault(run_id, []).append(int(month))
        dfs = [
            self._table(run_id, name).of_months(run_months)
            for run_id, run_months in months_by_run_id.items()
        ]
        return reduce(DataFrame.unionByName, dfs) if dfs else None

    def write(
        self, run: Run, name: str, months: Collection[int], lines: DataFrame
    ) -> None:
        """Write the lines to the run, replacing the given months."""
        self._table(run.run_id, name).replace(lines)
        self._holders[name] |= dict.fromkeys(["latest", *map(str, months)], run.run_id)

    def note(self) -> str:
        return json.dumps(self._holders)

    def _table(self, run_id: int, name: str) -> ClusteredLines:
        folder = Run(self._store.folder, run_id).folder
        return ClusteredLines(folder.spark, folder.child(name), file_by_file=True)


def current_clean_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the clean table as of the latest load published in the output folder."""
    store = RunStore(spark, output)
    return _MonthlyTables(store, store.current()).read(_CLEAN_TABLE).drop(_REPAIRABLE)


def clean_new_load(load: DataFrame, output: str, name: str | None = None) -> Run:
    """Merge typed lines into the folder's clean table, as if all loads were cleaned in one batch.

    The returned run's :data:`CHANGES` table lists each clean line that the load inserted, updated
    or deleted; it is published atomically with the clean table. A load is identified by ``name``,
    or else by its content hash, and redelivering it is a no-op. A line redelivered in another load
    with the same id and date is also ignored.
    """
    load, store = load.select("row_id", *LINE_COLUMNS), RunStore(
        load.sparkSession, output
    )
    idempotency_key = f"load {name or content_digest(load)}"
    for published_run in store.published():
        if published_run.work() == idempotency_key:
            return published_run
    run = store.open_run(idempotency_key)
    tables = _MonthlyTables(store, next(store.published(), None))
    with passing_scratch():
        days = Days.around(load, MATCH_DAYS)
        _reprocess_days(load, days, run, tables)
        _repair_lines(days, run, tables)
    run.publish(tables.note())
    return run


def _or_empty(df: DataFrame | None, template: DataFrame) -> DataFrame:
    return empty_like(template) if df is None else df


def _reprocess_days(
    load: DataFrame, days: Days, run: Run, tables: _MonthlyTables
) -> None:
    """Write the load, then rerun screening, deduplication and matching for the affected days."""
    load_months = Days.around(load).months()
    received = _or_empty(tables.read(_RECEIVED_TABLE, load_months), load)
    new_lines = load.join(received.filter(days.has_line()), "row_id", "left_anti")
    tables.write(run, _RECEIVED_TABLE, load_months, received.unionByName(new_lines))

    context_days = Days.around(load, 2 * MATCH_DAYS)
    cleaning = Cleaning(
        tables.read(_RECEIVED_TABLE, context_days.months()).filter(
            context_days.has_line()
        )
    )
    needs_repair = (
        col("description").isNull()
        | is_transaction_type(STOCK_ADJUSTMENT)
        | (col("unit_price") == 0)
    )
    reprocessed = cleaning.settled.flagged.filter(days.has_line()).select(
        "row_id",
        *LINE_COLUMNS,
        "transaction_type",
        "deleted",
        needs_repair.alias(_REPAIRABLE),
    )
    unaffected = _or_empty(
        tables.read(_SETTLED_TABLE, days.months()), reprocessed
    ).filter(~days.has_line())
    tables.write(
        run, _SETTLED_TABLE, days.months(), unaffected.unionByName(reprocessed)
    )


def _repair_lines(days: Days, run: Run, tables: _MonthlyTables) -> None:
    """Repair the lines that may have changed, record the changes and rewrite the affected months."""
    settled = tables.read(_SETTLED_TABLE)
    may_change = days.has_line() | col(_REPAIRABLE)
    deduplicated = settled.filter(~col("deleted"))
    product_master, threshold, medians = run_concurrently(
        settled.sparkSession,
        lambda: materialize(descriptions.product_master(settled), "master"),
        lambda: capping.collect_threshold(deduplicated),
        lambda: materialize(prices.median_price(deduplicated), "medians"),
    )
    new = descriptions.impute_description(
        deduplicated.filter(may_change), product_master
    ).lines()
    new = capping.cap_adjustments(
        descriptions.standardize_description(new).lines(), threshold
    )
    new = prices.impute_zero_price(prices.flag_zero_price(new.lines()), medians).lines()
    new = new.select("row_id", *_VALUE_COLUMNS, _REPAIRABLE)
    old = _or_empty(tables.read(_CLEAN_TABLE), new).filter(may_change)
    changes = materialize_lines(_diff_lines(old, new), CHANGES)

    changed_months = Days.around(changes).months()
    existing = _or_empty(tables.read(_CLEAN_TABLE, changed_months), new).select(
        new.columns
    )
    flagged = join_lookup(existing, changes.select("row_id", "change_kind"), ["row_id"])
    change_kind = col("change_kind")
    merged = flagged.filter(change_kind.isNull()).unionByName(
        changes.filter(change_kind != "DELETE")
    )
    tables.write(
        run,
        _CLEAN_TABLE,
        changed_months,
        derive_report_columns(merged.drop(change_kind)),
    )
    change_feed = derive_report_columns(changes).select(
        "row_id", change_kind, *_VALUE_COLUMNS, "line_amount"
    )
    run.table(CHANGES).replace(change_feed)


def _diff_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    line_struct = struct(*_VALUE_COLUMNS, _REPAIRABLE)
    before = col("before")
    after = col("after")
    joined = old.select("row_id", line_struct.alias("before")).join(
        new.select("row_id", line_struct.alias("after")), "row_id", "full"
    )
    change_kind = (
        when(before.isNull(), "INSERT")
        .when(after.isNull(), "DELETE")
        .otherwise("UPDATE")
    )
    return (
        joined.filter(~before.eqNullSafe(after))
        .select(
            "row_id",
            change_kind.alias("change_kind"),
            coalesce(after, before).alias("line"),
        )
        .select("row_id", "change_kind", "line.*")
    )
