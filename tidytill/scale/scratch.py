"""Materialize intermediate results in the cluster's shared checkpoint folder.

Results are written as Parquet rather than cached, which truncates their lineage. A materialized
result survives executor loss, supports column pruning and row group skipping, and has a known size.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidytill.folders import TemporaryFolder
from tidytill.scale.sizes import (
    COMPACT_WRITE_OPTIONS,
    is_broadcastable,
    is_plain_file_scan,
)

_scope_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scope_folders")


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint root (``spark.checkpoint.dir``), which is optional only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a folder under the shared root, removed when its :class:`ScratchScope` is released.

    Outside any scope, the folder is kept for the lifetime of the application.
    """
    folder = TemporaryFolder(spark, shared_root(spark), label)
    _scope_folders.get([]).append(folder)
    return folder


class ScratchScope:
    """Track the scratch folders created by one batch or iteration for later cleanup."""

    def __init__(self):
        self._folders: list[TemporaryFolder] = []

    @contextmanager
    def collecting(self) -> Iterator["ScratchScope"]:
        """Register scratch folders created inside the block with this scope."""
        token = _scope_folders.set(self._folders)
        try:
            yield self
        finally:
            _scope_folders.reset(token)

    def release(self) -> None:
        """Remove the tracked folders. DataFrames backed by them can no longer be read."""
        while self._folders:
            self._folders.pop().remove()


@contextmanager
def passing_scratch() -> Iterator[None]:
    """Remove scratch folders created inside the block on exit, even if it raises."""
    with ScratchScope().collecting() as scope:
        try:
            yield
        finally:
            scope.release()


def _store(rows: DataFrame, folder: TemporaryFolder, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(folder.child("rows"))
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.child("rows"))


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Compute the rows once and return a scan of the stored result."""
    return _store(rows, create_scratch_folder(rows.sparkSession, label))


def materialize_lines(lines: DataFrame, label: str = "lines") -> DataFrame:
    """Like :func:`materialize`, but write compact files.

    Do not use this for lookup tables, as their size would be underestimated.
    """
    return _store(
        lines, create_scratch_folder(lines.sparkSession, label), **COMPACT_WRITE_OPTIONS
    )


def materialize_if_large(rows: DataFrame, label: str = "step") -> DataFrame:
    """Materialize rows that will be read several times, unless recomputing them is cheaper."""
    return (
        rows
        if is_broadcastable(rows) or is_plain_file_scan(rows)
        else materialize(rows, label)
    )


class IterationCheckpoint:
    """Checkpoint for an iterative algorithm that retains only the latest result."""

    def __init__(self, label: str):
        self._label = label
        self._folder: TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but remove the previous checkpoint after writing."""
        folder = create_scratch_folder(rows.sparkSession, self._label)
        materialized = _store(rows, folder)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return materialized

    def advance(self, build_fn: Callable[..., DataFrame], *args) -> DataFrame:
        """Checkpoint the result of ``build_fn``, then remove the scratch folders it created."""
        with ScratchScope().collecting() as scope:
            rows = build_fn(*args)
        materialized = self.store(rows)
        scope.release()
        return materialized
