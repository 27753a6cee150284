"""Column expression helpers with no built-in Spark equivalent."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    transform,
    zip_with,
)

_BLOCK_SIZE = 256


def with_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]


def cumulative_offsets(sizes: Column, start: int = 0) -> Column:
    """Return the start offsets of consecutive segments, given an array of their sizes.

    Appending to an array copies it, so the prefix sum of a long array is computed in blocks.
    """

    def prefix_sums(values: Column, initial: Column) -> Column:
        def append_sum(acc: Column, value: Column) -> Column:
            return concat(acc, array(element_at(acc, -1) + value))

        return F.slice(
            aggregate(values, array(initial), append_sum), 1, array_size(values)
        )

    def split_into_blocks(values: Column) -> Column:
        block_starts = sequence(lit(1), array_size(values) + 1, lit(_BLOCK_SIZE))
        return transform(block_starts, lambda pos: F.slice(values, pos, _BLOCK_SIZE))

    def compute_offsets(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda a, b: a + b)
        )
        return flatten(zip_with(blocks, prefix_sums(totals, lit(start)), prefix_sums))

    return with_value(with_value(sizes, split_into_blocks), compute_offsets)
