"""Output locations for the tables that queries write."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from tidytill.plans.changes import AuditedStep
from tidytill.scale.scratch import create_scratch_folder
from tidytill.sources.inputs import raw_lines, typed_lines
from tidytill.sources.tables import Table

_SOURCES = {"raw": raw_lines, "working": typed_lines}
# Maps each audited step to its target table and audit log table.
_AUDITED_STEPS = {
    "drop_orphan_extremes": ("raw", "deleted_log"),
    "fill_unknown_customer": ("raw", "change_log"),
    "audited_set": ("raw", "change_log"),
    "audited_update": ("working", "change_log"),
    "fill_customer_from_invoice": ("working", "change_log"),
    "deduplicate": ("working", "deleted_log"),
    "audited_delete": ("working", "deleted_log"),
}


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, or else a new folder in the shared scratch space."""
    return str(output) if output else create_scratch_folder(spark, "output").path


def make_table_factory(
    spark: SparkSession, output: str | None
) -> Callable[[str], Table]:
    """Return a factory for named tables in the folder given by :func:`resolve_output_folder`."""
    folder = resolve_output_folder(spark, output)
    return lambda name: Table(spark, f"{folder}/{name}")


def create_audited_step(
    name: str, spark: SparkSession, data_dir: str, output: str | None, request: str = ""
) -> AuditedStep:
    """Create a step that reads the output of earlier steps, falling back to the input table."""
    get_table, (target_name, log_name) = (
        make_table_factory(spark, output),
        _AUDITED_STEPS[name],
    )
    return AuditedStep(
        name,
        get_table(target_name),
        get_table(log_name),
        _SOURCES[target_name](spark, data_dir),
        request,
    )
