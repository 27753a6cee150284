"""Back up and restore the raw table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tidytill.scale.concurrency import run_concurrently
from tidytill.scale.sizes import repartition_if_small
from tidytill.schemas import LINE_COLUMNS
from tidytill.sources.tables import Table


def snapshot_table(df: DataFrame, *backups: Table) -> list[DataFrame]:
    """Write a full, independent copy to each backup table and return the stored copies.

    Nothing is written if any of the backups already exists.
    """
    for backup in backups:
        if backup.exists():
            raise FileExistsError(
                f"refusing to overwrite the backup in {backup.folder.path}"
            )
    df = repartition_if_small(df)
    return run_concurrently(
        df.sparkSession, *(partial(backup.create, df) for backup in backups)
    )


def diff_snapshot(backup_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Return the rows a restore would change, with the change type in ``restore_kind``.

    A row is ``REINSERTED`` if it is only in the backup, ``REMOVED`` if it is only in the live table
    and ``REVERTED`` if its values differ. The eight invoice line columns come from the backup.
    """
    line_struct = struct(*LINE_COLUMNS)
    joined_df = backup_df.select("source_row_id", line_struct.alias("saved")).join(
        live_df.select("source_row_id", line_struct.alias("live")),
        "source_row_id",
        "full",
    )
    restore_kind = (
        when(col("live").isNull(), "REINSERTED")
        .when(col("saved").isNull(), "REMOVED")
        .otherwise("REVERTED")
    )
    return joined_df.filter(~col("saved").eqNullSafe(col("live"))).select(
        "source_row_id", restore_kind.alias("restore_kind"), "saved.*"
    )


def restore_from_snapshot(backup_table: Table, live_table: Table) -> DataFrame:
    """Overwrite the live table from the backup and return the diff. The backup is left intact."""
    backup_df = backup_table.read()
    diff_df = diff_snapshot(backup_df, live_table.read())
    live_table.replace(backup_df)
    return diff_df
