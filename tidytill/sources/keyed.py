"""Upserts and deletes by key on top of an append-only table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from tidytill.folders import Folder
from tidytill.scale.scratch import passing_scratch
from tidytill.scale.sieve import build_bloom_filter, build_duplicate_bloom_filter
from tidytill.scale.sizes import is_broadcastable
from tidytill.scale.skew import prefilter_by_key_hash
from tidytill.sources.tables import Table

_DELETED = "_deleted"

# Compact at the lower merge count if the deltas are larger than the base, and always at the higher
# one. Size-based compaction keeps the amortized cost per merged row constant.
_MERGES_BEFORE_COMPACTION_CHECK = 8
_MAX_UNCOMPACTED_MERGES = 256


class KeyedTable:
    """A merge-on-read table with one row per key, using null-safe key equality.

    A merge writes only the changed rows, so its cost scales with the delta rather than the table.
    Reads apply the latest change for each key to the base.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.keys = list(keys)
        self._table = Table(spark, path)

    def exists(self) -> bool:
        """Return whether any write has completed."""
        return self._table.exists()

    def ensure(self, build_initial_rows: Callable[[], DataFrame]) -> None:
        """Create the table if it does not exist. The initial rows are only built in that case."""
        if not self.exists():
            self.replace(build_initial_rows())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must have unique keys."""
        self._table.replace(rows.withColumn(_DELETED, lit(False)))

    def merge(
        self,
        changes_df: DataFrame,
        delete_where: Column | None = None,
        label: str | None = None,
    ) -> DataFrame:
        """Upsert one row per key, or delete the key where ``delete_where`` is true.

        Returns the stored changes. A merge with an already committed ``label`` is skipped.
        """
        if self.exists() and self._needs_rewrite():
            self._rewrite()
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        return self._table.append(
            changes_df.withColumn(_DELETED, is_deleted), label
        ).drop(_DELETED)

    def settle(self) -> None:
        """Compact pending changes into the base so that reads need no join."""
        _, changes_df = self._table.read_layers(order="_merge")
        if changes_df is not None and not changes_df.isEmpty():
            self._rewrite()

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        return self._overlay(*self._table.read_layers(order="_merge"))

    def read_matching(self, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read rows matching ``keys_df`` on a subset of the key columns, allowing false positives.

        Other rows are filtered out before changes are applied, so they are not re-aggregated.
        """
        layers = self._table.read_layers(order="_merge")
        return self._overlay(
            *(layer and prefilter_by_key_hash(layer, keys_df, keys) for layer in layers)
        )

    def _overlay(self, rows: DataFrame, changes_df: DataFrame | None) -> DataFrame:
        if changes_df is not None:
            join_condition = [
                rows[key].eqNullSafe(changes_df[key]) for key in self.keys
            ]
            rows = rows.join(changes_df, join_condition, "left_anti").unionByName(
                self._newest(changes_df)
            )
        return rows.filter(~col(_DELETED)).drop(_DELETED)

    def _rewrite(self) -> None:
        """Compact the table. Rows that cannot have been superseded skip the shuffle."""
        base_df, changes_df = self._table.read_layers(order="_merge")
        if is_broadcastable(changes_df):
            self.replace(self._overlay(base_df, changes_df))
            return
        with passing_scratch():
            maybe_changed = build_bloom_filter(changes_df, self.keys)
            maybe_duplicate = build_duplicate_bloom_filter(changes_df, self.keys)
            join_condition = [
                base_df[key].eqNullSafe(changes_df[key]) for key in self.keys
            ]
            current_df = (
                base_df.filter(~maybe_changed)
                .unionByName(
                    base_df.filter(maybe_changed).join(
                        changes_df, join_condition, "left_anti"
                    )
                )
                .unionByName(changes_df.filter(~maybe_duplicate).drop("_merge"))
                .unionByName(self._newest(changes_df.filter(maybe_duplicate)))
            )
            self.replace(self._overlay(current_df, None))

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        latest_change = max_by(struct(*changes_df.drop("_merge").columns), "_merge")
        return (
            changes_df.groupBy(*self.keys)
            .agg(latest_change.alias("newest"))
            .select("newest.*")
        )

    def _needs_rewrite(self) -> bool:
        paths = self._table.paths()
        if len(paths) <= _MERGES_BEFORE_COMPACTION_CHECK:
            return False
        base_size, *delta_sizes = (
            Folder(self._table.spark, path).size() for path in paths
        )
        return (
            len(delta_sizes) >= _MAX_UNCOMPACTED_MERGES or sum(delta_sizes) > base_size
        )
