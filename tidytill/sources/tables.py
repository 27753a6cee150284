"""Parquet tables that support overwrite and append without deleting files.

Each write goes to a new numbered subdirectory and becomes visible once its commit marker exists::

    clean/write=00000001.replace/         superseded
    clean/write=00000002.replace/         active (base)
    clean/write=00000003.append.batch-7/  active (appended to the base)
    clean/write=00000004.append.batch-8/  uncommitted, so ignored

Frequent appends can be compacted with ``pack``: ``write=00000020.pack.4`` contains the rows of
writes 4 to 19 and supersedes them.

A job that fails mid-write therefore leaves the table unchanged, and a table can be overwritten
by a query that reads from it. Each table supports one writer at a time and any number of readers.
"""

import json
import math
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, to_json, xxhash64
from pyspark.sql.types import StringType, StructType

from tidytill.folders import Folder
from tidytill.functions.parsing import timestamp_ntz_lit
from tidytill.scale.sizes import COMPACT_WRITE_OPTIONS

WRITES_PER_PACK = 16

_WRITE = "write"
_MARKER = "_COMMITTED"
_LABEL = r"[\w-]+"
_WRITE_NAME = re.compile(rf"{_WRITE}=(\d+)\.(replace|append|pack)(?:\.({_LABEL}))?")


class _Write(NamedTuple):
    name: str
    number: int
    kind: str
    label: str | None

    @property
    def first_number(self) -> int:
        """The earliest write number covered by this write."""
        if self.kind == "pack":
            return int(self.label)
        return self.number if self.kind == "append" else 0

    @property
    def tier(self) -> int:
        """The compaction tier: how many times this write's rows have been compacted."""
        return round(math.log(self.number - self.first_number + 1, WRITES_PER_PACK))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def empty_like(rows: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the same schema as ``rows``."""
    return rows.limit(0)


def with_timestamp(
    rows: DataFrame, column: str, timestamp: datetime | None = None
) -> DataFrame:
    """Add a timestamp column (default: now), as a literal so task retries use the same value."""
    return rows.withColumn(column, timestamp_ntz_lit(timestamp or datetime.now()))


def content_digest(rows: DataFrame) -> str:
    """Return an order-independent checksum of the rows; collisions are very unlikely."""
    hash_sum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38,0)"))
    return "{} rows, {}".format(*rows.agg(count("*"), hash_sum).first())


class Table:
    """A versioned Parquet table stored in a directory."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._partition_by = list(partition_by)
        self._write_options = COMPACT_WRITE_OPTIONS | dict(write_options or {})
        self._known_committed: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has any committed write."""
        return any(self._is_committed(write) for write in reversed(self._writes()))

    def read(self) -> DataFrame:
        """Return the current snapshot; later writes do not affect the returned DataFrame."""
        return self._rows(self._current_writes())

    def read_layers(self, order: str) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows of the first active write, and the rows appended since (or None).

        The appended rows have an extra column, named by ``order``, that increases with each append.
        """
        base, *appends = self._current_writes()
        appended_df = (
            self._scan(appends).withColumnRenamed(_WRITE, order) if appends else None
        )
        return self._rows([base]), appended_df

    def has_label(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._labelled(label) is not None

    def read_before(self, label: str) -> DataFrame | None:
        """Return the snapshot before the labelled write, or the current one if the label is unused.

        Return None if the table did not exist at that point.
        """
        labelled_write = self._labelled(label)
        writes = self._surviving(
            before=labelled_write.number if labelled_write else math.inf
        )
        return self._rows(writes) if writes else None

    def version(self, labelled_too: bool = True) -> int:
        """Return the number of the latest committed write, or 0 if there is none.

        Labelled writes are ignored when ``labelled_too`` is false.
        """
        writes = (
            write
            for write in reversed(self._writes())
            if labelled_too or not write.label
        )
        return next((write.number for write in writes if self._is_committed(write)), 0)

    def create(self, rows: DataFrame) -> DataFrame:
        """Create the table from ``rows``, raising FileExistsError if it already exists."""
        if self.exists():
            raise FileExistsError(f"{self.folder.path} already holds a table")
        return self.replace(rows)

    def ensure(self, rows_factory: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, calling ``rows_factory`` to create it only if it does not exist."""
        return self.read() if self.exists() else self.replace(rows_factory())

    def replace(
        self,
        rows: DataFrame,
        schema: StructType | None = None,
        label: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored.

        If ``label`` is already committed, skip the write and return the earlier write's rows.
        """
        rows = rows if schema is None else rows.to(schema)
        return self._rows(
            [self._labelled(label) or self._write(rows, "replace", label)]
        )

    def append(
        self, rows: DataFrame, label: str | None = None, add_columns: bool = False
    ) -> DataFrame:
        """Append ``rows``, creating the table if needed, and return them as stored.

        If ``label`` is already committed, skip the write and return the earlier write's rows.
        ``add_columns`` enables schema evolution: new columns are null in existing rows.
        """
        if existing_write := self._labelled(label):
            return self._rows([existing_write])
        if latest_write := next(
            filter(self._is_committed, reversed(self._writes())), None
        ):
            fields = self._schema(latest_write).fields
            if add_columns:
                existing_columns = {field.name for field in fields}
                fields += [
                    field for field in rows.schema if field.name not in existing_columns
                ]
            schema = StructType(fields)
            if set(rows.columns) != set(schema.names):
                raise ValueError(
                    f"cannot append {rows.columns} to a table of {schema.names}"
                )
            rows = rows.to(schema)
        return self._rows([self._write(rows, "append", label)])

    def pack(self, order: Sequence[str] = ()) -> None:
        """Compact the latest writes whenever :data:`WRITES_PER_PACK` of them share a tier.

        Calling this with each append keeps both the number of active writes and the write
        amplification logarithmic in the number of appends.
        """
        while True:
            candidates = [w for w in self._surviving() if w.kind != "replace"][
                -WRITES_PER_PACK:
            ]
            if (
                len(candidates) < WRITES_PER_PACK
                or candidates[0].tier > candidates[-1].tier
            ):
                return
            df = self._rows(candidates).hint("rebalance", *self._partition_by)
            df = df.sortWithinPartitions(*self._partition_by, *order) if order else df
            self._write(df, "pack", str(candidates[0].first_number))

    def paths(self) -> list[str]:
        """Return the current snapshot's directories, which any Parquet reader can load."""
        return [self.folder.child(write.name) for write in self._current_writes()]

    def superseded(self) -> list[str]:
        """Return directories that new readers do not need, for a retention policy to expire."""
        active = self._current_writes()
        older = (write for write in self._writes() if write.number < active[-1].number)
        return [self.folder.child(write.name) for write in older if write not in active]

    def _writes(self) -> list[_Write]:
        matches = filter(None, map(_WRITE_NAME.fullmatch, self.folder.names(_WRITE)))
        return [
            _Write(match[0], int(match[1]), match[2], match[3]) for match in matches
        ]

    def _is_committed(self, write: _Write) -> bool:
        if write.name in self._known_committed or self.folder.contains(
            f"{write.name}/{_MARKER}"
        ):
            self._known_committed.add(write.name)
        return write.name in self._known_committed

    def _labelled(self, label: str | None) -> _Write | None:
        writes = self._writes() if label else []
        matching = (
            write for write in writes if write.label == label and write.kind != "pack"
        )
        return next(filter(self._is_committed, matching), None)

    def _surviving(self, before: float = math.inf) -> list[_Write]:
        active = []
        for write in reversed(self._writes()):
            if write.number < before and self._is_committed(write):
                active.append(write)
                before = write.first_number
        return active[::-1]

    def _current_writes(self) -> list[_Write]:
        if active := self._surviving():
            return active
        raise FileNotFoundError(f"{self.folder.path} holds no table")

    def _schema(self, write: _Write) -> StructType:
        return StructType.fromJson(
            json.loads(self.folder.read_marker(f"{write.name}/{_MARKER}"))
        )

    def _scan(self, writes: Sequence[_Write]) -> DataFrame:
        schema = self._schema(writes[-1]).add(_WRITE, StringType())
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*(self.folder.child(write.name) for write in writes)).to(
            schema
        )

    def _rows(self, writes: Sequence[_Write]) -> DataFrame:
        return self._scan(writes).drop(_WRITE)

    def _write(self, rows: DataFrame, kind: str, label: str | None = None) -> _Write:
        if label and not re.fullmatch(_LABEL, label):
            raise ValueError(
                f"a label holds only letters, digits, '_' and '-', not {label!r}"
            )
        number = max((write.number for write in self._writes()), default=0) + 1
        name = ".".join(filter(None, (f"{_WRITE}={number:08d}", kind, label)))
        writer = rows.write.options(**self._write_options).partitionBy(
            self._partition_by
        )
        writer.parquet(self.folder.child(name))
        self.folder.write_marker(f"{name}/{_MARKER}", rows.schema.toNullable().json())
        return _Write(name, number, kind, label)
