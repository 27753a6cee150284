"""Reprocess quarantined lines and load those that can be repaired."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tidytill.operators.recovery import repair_unparsed
from tidytill.plans.changes import AuditedStep
from tidytill.scale.scratch import materialize
from tidytill.schemas import LINE_COLUMNS
from tidytill.sources.tables import Table, with_timestamp


def recover_quarantine(
    raw: DataFrame, working: Table, quarantine: Table, change_log: Table
) -> DataFrame:
    """Move the quarantined lines that :func:`repair_unparsed` recovers to the working table.

    Recovered lines keep their ids and are logged with their old and new values. The rest stay in
    quarantine unchanged. Returns the repair result for every line, recovered or not. Idempotent,
    including when retried after a failure.
    """
    step = AuditedStep("recover_unparsed_lines", quarantine, change_log)
    repaired = materialize(repair_unparsed(step.lines, raw), "repaired")
    recovered = repaired.filter("recovered")
    source_row_id = col("row_id").alias("source_row_id")

    old_columns = [col("received")[name].alias(f"old_{name}") for name in LINE_COLUMNS]
    new_columns = [col(name).alias(f"new_{name}") for name in LINE_COLUMNS]
    step.log_changes(recovered.select(source_row_id, *old_columns, *new_columns))
    working.append(
        with_timestamp(recovered.select("row_id", *LINE_COLUMNS), "load_date"),
        step.label,
    )
    step.store(repaired.filter(~col("recovered")).select(source_row_id, "received.*"))
    return repaired.select(source_row_id, *LINE_COLUMNS, "recovered")
