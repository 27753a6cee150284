"""Updates and deletes with audit logging.

Conditions and new values are evaluated against the rows before the change. A null condition leaves
a row unchanged, and a matched row is logged even if its value stays the same. The new table and
the log are computed separately, so expressions must be deterministic: pass a fixed timestamp, not
``now()``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when

from tidytill.functions.parsing import timestamp_ntz_lit
from tidytill.schemas import (
    CHANGE_LOG_SCHEMA,
    DELETED_LOG_SCHEMA,
    LINE_COLUMNS,
    VALUE_TYPES,
    get_id_column,
)

_MATCHED = "_matched"
_NEW_VALUE = "_new_value"


def _quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))


@dataclass(frozen=True)
class Update:
    """A staged update to one column that produces both the new table and its change log entries."""

    staged: DataFrame
    column: str
    helpers: Sequence[str] = ()

    def lines(self) -> DataFrame:
        """Return all rows with the update applied."""
        updated = self.staged.withColumn(self.column, self._after(self.column))
        return updated.drop(_MATCHED, _NEW_VALUE, *self.helpers)

    def changes(
        self, columns: Sequence[str] = LINE_COLUMNS, ids: Sequence[str] | None = None
    ) -> DataFrame:
        """Return one entry per matched row: its id, then each column's ``old_`` and ``new_`` values."""
        if self.column not in columns:
            raise ValueError(f"the log would not show a change to {self.column!r}")
        ids = [get_id_column(self.staged)] if ids is None else ids
        images = [
            image
            for name in columns
            for image in (
                _quoted_col(name).alias(f"old_{name}"),
                self._after(name).alias(f"new_{name}"),
            )
        ]
        return self.staged.filter(_MATCHED).select(*map(_quoted_col, ids), *images)

    def _after(self, name: str) -> Column:
        if name != self.column:
            return _quoted_col(name)
        return when(col(_MATCHED), col(_NEW_VALUE)).otherwise(_quoted_col(name))


@dataclass(frozen=True)
class Deletion:
    """Rows with a non-null ``deleted`` flag, so each row is either kept or deleted."""

    flagged: DataFrame

    def kept(self) -> DataFrame:
        """Return the rows that were not deleted."""
        return self.flagged.filter(~col("deleted")).drop("deleted")

    def deleted(self) -> DataFrame:
        """Return the deleted rows with their original values."""
        return self.flagged.filter(col("deleted")).drop("deleted")


def audited_update(
    df: DataFrame,
    column: str,
    value: Column,
    condition: Column,
    helpers: Sequence[str] = (),
) -> Update:
    """Set ``column`` to any expression, including windows and subqueries, where ``condition`` is true.

    An unknown column raises immediately. The job fails if a matched row's new value cannot be cast
    to the column's type. ``helpers`` lists temporary columns added only to compute the value.
    """
    if column not in df.columns:
        raise ValueError(
            f"cannot update unknown column {column!r}; there are {df.columns}"
        )
    staged = df.withColumns(
        {_MATCHED: condition.eqNullSafe(True), _NEW_VALUE: when(condition, value)}
    )
    target_type = df.schema[column].dataType
    if staged.schema[_NEW_VALUE].dataType != target_type:
        new_value = col(_NEW_VALUE)
        cast_value = new_value.try_cast(target_type)
        error_message = concat(
            new_value.cast("string"), lit(f" does not fit column {column}")
        )
        cast_failed = new_value.isNotNull() & cast_value.isNull()
        staged = staged.withColumn(
            _NEW_VALUE,
            when(cast_failed, raise_error(error_message)).otherwise(cast_value),
        )
    return Update(staged, column, helpers)


def audited_set(df: DataFrame, column: str, value: Any, condition: Column) -> Update:
    """Set ``column`` to a literal, which may be ``None``, where ``condition`` is true."""
    literal = timestamp_ntz_lit(value) if isinstance(value, datetime) else lit(value)
    return audited_update(df, column, literal, condition)


def audited_delete(
    df: DataFrame, condition: Column, helpers: Sequence[str] = ()
) -> Deletion:
    """Delete the rows where ``condition`` is true, capturing them for the audit log."""
    return Deletion(df.withColumn("deleted", condition.eqNullSafe(True)).drop(*helpers))


def _build_log_entries(entries: DataFrame, step: str) -> DataFrame:
    """Select deleted lines or change entries with leading ``source_row_id`` and ``step`` columns."""
    id_column = get_id_column(entries)
    other_columns = [name for name in entries.columns if name != id_column]
    return entries.select(
        col(id_column).alias("source_row_id"), lit(step).alias("step"), *other_columns
    )


def change_log(**steps: Update) -> DataFrame:
    """Combine several updates into one change log, tagging each entry with its step name."""
    return union_logs(
        *(_build_log_entries(update.changes(), step) for step, update in steps.items())
    )


def build_change_log_entries(
    changes: DataFrame, step: str | None = None, change_date: datetime | None = None
) -> DataFrame:
    """Convert changes to raw or typed lines into the schema shared by all stored change logs.

    Typed values are cast to strings that can be parsed back. ``step`` is the default for changes
    without a ``step`` column.
    """
    defaults = {
        "source_row_id": col(get_id_column(changes)),
        "step": lit(step),
        "request_id": lit(None),
        "change_date": timestamp_ntz_lit(change_date or datetime.now()),
    }
    missing_columns = {
        name: value for name, value in defaults.items() if name not in changes.columns
    }
    return changes.withColumns(missing_columns).select(
        *(col(field.name).cast(field.dataType) for field in CHANGE_LOG_SCHEMA)
    )


def with_typed_images(entries: DataFrame) -> DataFrame:
    """Cast the stored before and after images of typed lines back to their original types."""
    prefixes = ("old", "new")
    image_types = {
        f"{prefix}_{name}": dtype
        for name, dtype in VALUE_TYPES.items()
        for prefix in prefixes
    }
    return entries.withColumns(
        {name: col(name).cast(dtype) for name, dtype in image_types.items()}
    )


def build_deleted_log_entries(lines: DataFrame, step: str) -> DataFrame:
    """Convert raw or typed lines to the deleted log schema, casting typed values to parseable strings."""
    return _build_log_entries(lines, step).select(
        *(col(field.name).cast(field.dataType) for field in DELETED_LOG_SCHEMA)
    )


def union_logs(*logs: DataFrame) -> DataFrame:
    """Union logs by column name, casting a column to string if its type differs between them."""
    dtypes_per_log = [dict(log.dtypes) for log in logs]
    string_casts = {
        name: _quoted_col(name).cast("string")
        for name in logs[0].columns
        if len({dtypes[name] for dtypes in dtypes_per_log}) > 1
    }
    return reduce(
        DataFrame.unionByName, (log.withColumns(string_casts) for log in logs)
    )
