"""Manual correction requests for the raw table, each setting one column to a constant."""

from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, explode, get, lit, when

from tidytill.functions.text import is_blank
from tidytill.operators.audit import union_logs
from tidytill.scale.scratch import materialize
from tidytill.schemas import LINE_COLUMNS

EQUALS = "equals"
MISSING = "missing"

# Requests are compiled to expressions in batches of this size. Each batch shares one table scan,
# and lineage is truncated between batches.
REQUESTS_PER_SCAN = 32


class AppliedRequests(NamedTuple):
    """The updated raw table and its change log, with one entry per request and matched line."""

    lines: DataFrame
    changes: DataFrame


def _rejection_reason() -> Column:
    def is_invalid(name: str, allowed: Sequence[str]) -> Column:
        return ~col(name).isin(*allowed).eqNullSafe(True)

    return (
        when(is_invalid("target_column", LINE_COLUMNS), "UNKNOWN_TARGET_COLUMN")
        .when(is_invalid("where_column", LINE_COLUMNS), "UNKNOWN_WHERE_COLUMN")
        .when(is_invalid("where_test", (EQUALS, MISSING)), "UNKNOWN_TEST")
    )


def find_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the invalid requests, each with a rejection ``reason``."""
    return requests.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )


def _iter_valid_requests(requests: DataFrame) -> Iterator[Row]:
    """Stream valid requests to the driver to build the query plan. No line data is collected."""
    return (
        requests.filter(_rejection_reason().isNull())
        .orderBy("request_id")
        .toLocalIterator()
    )


def _match_flag_name(index: int) -> str:
    return f"_matched_{index}"


def _resolve_value_after(
    num_applied: Column | int, name: str, requests: Sequence[Row]
) -> Column:
    """Return a column's value after the first ``num_applied`` requests (last write wins)."""
    value = col(name)
    for i, request in enumerate(requests):
        if request.target_column == name:
            is_applied = col(_match_flag_name(i)) & (lit(i) < num_applied)
            value = when(is_applied, lit(request.new_value)).otherwise(value)
    return value


def _apply_in_one_scan(lines: DataFrame, requests: Sequence[Row]) -> AppliedRequests:
    """Flag the requests each line matches, then derive its final values and before/after images."""
    flagged = lines
    for i, request in enumerate(requests):
        value = _resolve_value_after(i, request.where_column, requests[:i])
        is_match = (
            is_blank(value)
            if request.where_test == MISSING
            else value == request.where_value
        )
        flagged = flagged.withColumn(_match_flag_name(i), is_match)
    final_values = {
        name: _resolve_value_after(len(requests), name, requests)
        for name in LINE_COLUMNS
    }

    matched_indices = array(
        *(when(col(_match_flag_name(i)), i) for i in range(len(requests)))
    )
    request_ids = lit([request.request_id for request in requests]).cast(
        "array<bigint>"
    )
    image_columns = [
        _resolve_value_after(col("_turn") + offset, name, requests).alias(
            f"{prefix}_{name}"
        )
        for name in LINE_COLUMNS
        for offset, prefix in enumerate(("old", "new"))
    ]
    changes = (
        flagged.withColumn("_turn", explode(matched_indices.cast("array<int>")))
        .filter(col("_turn").isNotNull())
        .select(
            get(request_ids, "_turn").alias("request_id"),
            "source_row_id",
            *image_columns,
        )
    )
    return AppliedRequests(
        flagged.withColumns(final_values).select(lines.columns), changes
    )


def apply_requests(lines: DataFrame, requests: DataFrame) -> AppliedRequests:
    """Apply the valid requests in ``request_id`` order, each to the result of the previous one."""
    queue = _iter_valid_requests(requests)
    result = _apply_in_one_scan(lines, list(islice(queue, REQUESTS_PER_SCAN)))
    logs = [result.changes]
    while batch := list(islice(queue, REQUESTS_PER_SCAN)):
        result = _apply_in_one_scan(materialize(result.lines, "requests"), batch)
        logs.append(result.changes)
    return AppliedRequests(result.lines, union_logs(*logs))
