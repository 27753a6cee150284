"""Apply Python functions to Arrow batches in chunks to limit per-task memory usage."""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Target size per call, in bytes of text or list elements. A single larger value is never split.
CHUNK_SIZE = 1 << 19
_ROWS_PER_BATCH = 1024


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid conflicts with other columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


class _CloudpickleWrapper:
    """Unpickles as the wrapped value, embedding classes that plain pickle would only reference."""

    def __init__(self, value):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, value) -> Broadcast:
    """Broadcast a model of bounded size so that each Python worker loads it only once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def iter_chunks(values: pa.Array) -> Iterator[slice]:
    """Split an array of strings or lists into consecutive slices of about :data:`CHUNK_SIZE`."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_func(values).fill_null(0).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_SIZE
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def _release_unused_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each chunk of a string or list column."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(values: pa.Array) -> pa.Array:
        results = [
            func(values[chunk]).cast(arrow_type) for chunk in iter_chunks(values)
        ]
        results = pa.chunked_array(results, arrow_type).combine_chunks()
        _release_unused_memory()
        return results

    apply.__name__ = getattr(func, "func", func).__name__
    return arrow_udf(apply, return_type)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Chunk rows by ``text`` size and apply ``func``, which returns columns of any row count."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                yield pa.record_batch(list(func(batch[chunk])), schema=arrow_schema)
            _release_unused_memory()

    return df.mapInArrow(apply, schema)


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(map(sys.getsizeof, row))
        if size >= CHUNK_SIZE:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition, streaming input and output rows as tuples."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                columns = batch.slice(start, _ROWS_PER_BATCH).columns
                yield from zip(*(column.to_pylist() for column in columns))

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _batch_rows(func(iter_rows(batches))):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=arrow_schema
            )

    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group's rows, excluding the keys. The caller must bound group size.

    Unlike ``applyInArrow``, this sends many groups per batch, which suits millions of small groups.
    """
    num_keys = len(keys)

    def apply(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, key=lambda row: row[:num_keys]):
            yield from func([row[num_keys:] for row in group])

    keyed_df = df.select(*keys, *(name for name in df.columns if name not in keys))
    return map_rows(
        keyed_df.repartition(*keys).sortWithinPartitions(*keys), apply, schema
    )
