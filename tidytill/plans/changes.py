"""Idempotent writes of an audited change and its audit log entries."""

import hashlib

from pyspark.sql import DataFrame

from tidytill.operators.audit import (
    Deletion,
    Update,
    build_change_log_entries,
    build_deleted_log_entries,
)
from tidytill.scale.sizes import compact_for_write
from tidytill.sources.tables import Table


class AuditedStep:
    """An audited step on a table of lines, initialized from ``source`` if it does not exist yet.

    Compute the change from :attr:`lines`. The log is written first, so a failure can leave an
    entry without its change, but never the reverse. Both writes use the step's label as an
    idempotency key, so retrying an interrupted or completed step neither duplicates nor loses data.

    Steps with the same ``name`` and ``request`` share a label until another kind of operation, such
    as a load or a restore, rewrites the table. Finish an interrupted step before starting the next.
    """

    def __init__(
        self,
        name: str,
        table: Table,
        log: Table,
        source: DataFrame | None = None,
        request: str = "",
    ):
        self.name = name
        self._table = table
        self._log = log
        table_name = table.folder.path.rpartition("/")[2]
        step_key = f"{table_name} {table.version(labelled_too=False)} {request}"
        self.label = f"{name}-{hashlib.sha256(step_key.encode()).hexdigest()[:16]}"
        snapshot = table.read_before(self.label)
        if snapshot is None and source is None:
            raise FileNotFoundError(f"{table.folder.path} holds no table")
        self.lines = source if snapshot is None else snapshot

    def log_changes(self, changes: DataFrame, fresh_log: bool = False) -> DataFrame:
        """Log before/after images and return the stored entries.

        Appends to the log, or overwrites it if ``fresh_log`` is set.
        """
        entries = build_change_log_entries(changes, self.name)
        write = self._log.replace if fresh_log else self._log.append
        return write(entries, label=self.label)

    def log_deletion(self, deletion: Deletion) -> DataFrame:
        """Append the deleted lines to the log, evolving its schema as it may lack ``step``."""
        entries = compact_for_write(
            build_deleted_log_entries(deletion.deleted(), self.name)
        )
        return self._log.append(entries, self.label, add_columns=True)

    def store(self, lines: DataFrame) -> DataFrame:
        """Overwrite the table with the step's output, dropping any helper columns."""
        return self._table.replace(lines.select(self.lines.columns), label=self.label)

    def update(self, update: Update, fresh_log: bool = False) -> DataFrame:
        """Log an update, apply it to the table and return the stored log entries."""
        entries = self.log_changes(update.changes(), fresh_log)
        self.store(update.lines())
        return entries

    def delete(self, deletion: Deletion) -> DataFrame:
        """Log a deletion, apply it to the table and return the stored log entries."""
        entries = self.log_deletion(deletion)
        self.store(deletion.kept())
        return entries
