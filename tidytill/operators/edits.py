"""Summarize the edit log, detect unlogged changes and roll back edits."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    min_by,
    struct,
    trunc,
    when,
)

from tidytill.functions.parsing import timestamp_ntz_lit
from tidytill.scale.skew import join_lookup, with_preceding_aggregates
from tidytill.schemas import LINE_COLUMNS

# Placeholder column name for no-op log entries.
NO_COLUMN = "none"


def _build_row_image(prefix: str = "") -> Column:
    return struct(*(col(prefix + name).alias(name) for name in LINE_COLUMNS))


def summarize_edit_log(edit_log: DataFrame) -> DataFrame:
    """Count edits, distinct edited rows, and filled and cleared values per month and column."""

    def build_change(name: str, is_filled: Column, is_cleared: Column) -> Column:
        return struct(
            lit(name).alias("column_name"),
            is_filled.alias("filled"),
            is_cleared.alias("cleared"),
        )

    is_unchanged = _build_row_image("old_") == _build_row_image("new_")
    changes = [when(is_unchanged, build_change(NO_COLUMN, lit(False), lit(False)))]
    for name in LINE_COLUMNS:
        old = col(f"old_{name}")
        new = col(f"new_{name}")
        changes.append(
            when(~old.eqNullSafe(new), build_change(name, old.isNull(), new.isNull()))
        )
    month = trunc(col("change_date").cast("date"), "month")
    return (
        edit_log.select(month.alias("change_month"), "row_id", inline(array(*changes)))
        .filter(col("column_name").isNotNull())
        .groupBy("change_month", "column_name")
        .agg(
            count("*").alias("edits"),
            count_distinct("row_id").alias("edited_lines"),
            count_if("filled").alias("filled"),
            count_if("cleared").alias("cleared"),
        )
    )


def find_edit_chain_breaks(edit_log: DataFrame, lines: DataFrame) -> DataFrame:
    """Return log entries that were followed by an unlogged change.

    Each entry's after image is compared with the before image of the row's next entry, or with
    the current row if there is no later entry. ``changed_columns`` lists the columns that differ.
    """
    log_with_next = with_preceding_aggregates(
        edit_log,
        ["row_id"],
        order=[desc("change_date"), desc("edit_id")],
        next_entry=(
            F.min,
            struct("change_date", "edit_id", _build_row_image("old_").alias("image")),
        ),
    )
    is_last_edit = col("next_entry").isNull()
    edited_ids = edit_log.select("row_id").distinct()
    current_df = lines.join(edited_ids, "row_id", "left_semi").select(
        "row_id", _build_row_image().alias("line")
    )

    next_image = coalesce("next_entry.image", "line")
    changed_columns = [
        when(~col(f"new_{name}").eqNullSafe(next_image[name]), name)
        for name in sorted(LINE_COLUMNS)
    ]
    break_kind = (
        when(~is_last_edit, "BETWEEN_EDITS")
        .when(col("line").isNotNull(), "AFTER_LAST_EDIT")
        .otherwise("LINE_GONE")
    )
    return (
        join_lookup(log_with_next, current_df, ["row_id"])
        .select(
            "edit_id",
            "row_id",
            break_kind.alias("break_kind"),
            when(next_image.isNotNull(), concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
        .filter(~col("changed_columns").eqNullSafe(""))
    )


def rollback_edits(lines: DataFrame, edit_log: DataFrame, since: datetime) -> DataFrame:
    """Restore each row to its state before its first edit at or after ``since``.

    ``undone_edits`` counts the entries rolled back. Entries for deleted rows are ignored.
    """
    rollback_df = (
        edit_log.filter(col("change_date") >= timestamp_ntz_lit(since))
        .groupBy("row_id")
        .agg(
            min_by(_build_row_image("old_"), struct("change_date", "edit_id")).alias(
                "_before"
            ),
            count("*").alias("undone_edits"),
        )
    )
    before_image = col("_before")
    restored_columns = {
        name: when(before_image.isNull(), col(name)).otherwise(before_image[name])
        for name in LINE_COLUMNS
    }
    restored_columns["undone_edits"] = coalesce("undone_edits", lit(0))
    return (
        join_lookup(lines, rollback_df, ["row_id"])
        .withColumns(restored_columns)
        .drop("_before")
    )
