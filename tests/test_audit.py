"""Tests for audited updates and deletes, and their audit logs."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import by_hand
from tests.support.frames import (
    to_multiset,
    column,
    make_dataframe,
    raw,
    make_raw_records,
    rows,
    typed,
)
from tidytill.operators import audit, edits, loading, requests
from tidytill.schemas import LINE_COLUMNS, UPDATE_REQUEST_SCHEMA
from tidytill.sources.tables import with_timestamp


def test_update_logs_unchanged_matches_and_skips_null_conditions(spark):
    lines = raw(spark, {"country": "X"}, {"country": "Y"}, {"country": None})
    update = audit.audited_set(lines, "country", "X", col("country") != "Z")
    assert column(update.lines(), "country") == ["X", "X", None]
    assert rows(update.changes(), "old_country", "new_country") == [
        ("X", "X"),
        ("Y", "X"),
    ]
    assert update.lines().columns == lines.columns


def test_condition_and_value_are_evaluated_before_update(spark):
    lines = typed(spark, {"quantity": 1}, {"quantity": 2}, {"quantity": 9})
    total = F.sum("quantity").over(Window.partitionBy("invoice_no"))
    update = audit.audited_update(lines, "quantity", total, col("quantity") < 5)
    assert column(update.lines(), "quantity") == [12, 12, 9]
    assert update.lines().dtypes == lines.dtypes


def test_update_supports_correlated_subquery_value(spark):
    lines = typed(
        spark, {"customer_id": None}, {"customer_id": "9"}, {"customer_id": "10"}
    )
    same_invoice = col("other.invoice_no") == col("line.invoice_no").outer()
    max_customer_id = (
        lines.alias("other").filter(same_invoice).select(F.max("customer_id")).scalar()
    )
    is_missing = col("customer_id").isNull()
    update = audit.audited_update(
        lines.alias("line"), "customer_id", max_customer_id, is_missing
    )
    assert rows(update.changes(), "row_id", "new_customer_id") == [(1, "9")]


def test_timestamp_literal_ignores_session_time_zone(cluster_like):
    timestamp = datetime(2024, 7, 1, 9)
    update = audit.audited_set(
        typed(cluster_like, {}), "invoice_date", timestamp, lit(True)
    )
    assert column(update.lines(), "invoice_date") == [timestamp]


def test_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="unknown column 'colour'"):
        audit.audited_set(raw(spark, {}), "colour", "red", lit(True))


def test_rejects_change_to_unlogged_column(spark):
    with pytest.raises(ValueError, match="would not show"):
        audit.audited_set(raw(spark, {}), "source_row_id", 1, lit(True)).changes()


@pytest.mark.parametrize("value", ["many", 2**31])
def test_uncastable_value_fails_only_when_a_row_matches(spark, value):
    lines = typed(spark, {})
    noop_update = audit.audited_set(lines, "quantity", value, col("row_id") == 2)
    assert rows(noop_update.lines()) == rows(lines)
    with pytest.raises(SparkRuntimeException, match="does not fit column quantity"):
        audit.audited_set(
            lines, "quantity", value, col("row_id") == 1
        ).lines().collect()


def test_supports_dotted_column_names(spark):
    lines = typed(spark, {}).withColumnRenamed("country", "ship.to")
    update = audit.audited_set(lines, "ship.to", "North", lit(True))
    assert rows(update.changes(["ship.to"])) == [(1, "Aldermark", "North")]


def test_delete_keeps_row_when_condition_is_null(spark):
    lines = typed(
        spark, {"customer_id": "1"}, {"customer_id": "2"}, {"customer_id": None}
    )
    deletion = audit.audited_delete(lines, col("customer_id") == "1")
    assert column(deletion.deleted(), "row_id") == [1]
    assert column(deletion.kept(), "row_id") == [2, 3]


def test_typed_rows_round_trip_through_deleted_log(spark):
    lines = typed(
        spark, {"invoice_date": "2024-03-10 02:30:00.000001", "unit_price": "0.0001"}
    )
    reloaded = loading.parse_typed(audit.build_deleted_log_entries(lines, "by_hand"))
    assert rows(reloaded, "row_id", *LINE_COLUMNS) == rows(
        lines, "row_id", *LINE_COLUMNS
    )


def test_raw_and_typed_logs_are_unioned_as_strings(spark):
    def clear_country(lines):
        return audit.audited_set(lines, "country", None, lit(True))

    log = audit.change_log(
        first=clear_country(raw(spark, {"quantity": "n/a"})),
        second=clear_country(typed(spark, {})),
    )
    assert rows(log, "step", "old_quantity") == [("first", "n/a"), ("second", "5")]


def test_requests_apply_sequentially_across_scans(spark):
    def make_request(request_id, *fields):
        return dict(zip(UPDATE_REQUEST_SCHEMA.names, (request_id, *fields)))

    queue = [
        make_request(n, "customer_id", str(n + 1), "customer_id", "equals", str(n))
        for n in range(requests.REQUESTS_PER_SCAN + 3, 0, -1)
    ]
    queue += [
        make_request(100, "country", None, "description", "missing", None),
        make_request(101, "description", "lost", "country", "missing", None),
        make_request(102, "country", "nowhere", "country", "equals", None),
        make_request(103, "colour", "red", "country", "missing", None),
        make_request(104, "country", "X", "country", None, None),
    ]
    lines = ({}, {"customer_id": "30", "description": " "}, {"customer_id": None})
    requests_df = make_dataframe(spark, UPDATE_REQUEST_SCHEMA, queue)

    result = requests.apply_requests(raw(spark, *lines), requests_df)

    expected_lines = make_raw_records(*lines)
    expected_log = list(by_hand.apply_requests(expected_lines, queue))
    assert to_multiset(result.changes.toArrow().to_pylist()) == to_multiset(
        expected_log
    )
    assert to_multiset(result.lines.toArrow().to_pylist()) == to_multiset(
        expected_lines
    )
    reasons = column(requests.find_rejected_requests(requests_df), "reason")
    assert reasons == ["UNKNOWN_TARGET_COLUMN", "UNKNOWN_TEST"]


def test_logged_edits_can_be_validated_and_rolled_back(spark):
    original = typed(spark, {}, {})
    may_update = audit.audited_set(
        original, "unit_price", Decimal(3), col("row_id") == 1
    )
    june_update = audit.audited_set(may_update.lines(), "country", None, lit(True))
    log = audit.union_logs(
        with_timestamp(may_update.changes(), "change_date", datetime(2024, 5, 1)),
        with_timestamp(june_update.changes(), "change_date", datetime(2024, 6, 1)),
    ).withColumn("edit_id", F.month("change_date") * 10 + col("row_id"))

    assert rows(edits.find_edit_chain_breaks(log, june_update.lines())) == []
    tampered = june_update.lines().filter("row_id = 1").withColumn("quantity", lit(6))
    assert rows(edits.find_edit_chain_breaks(log, tampered)) == [
        (61, 1, "AFTER_LAST_EDIT", "quantity"),
        (62, 2, "LINE_GONE", None),
    ]
    for month, expected in (
        (5, original),
        (6, may_update.lines()),
        (7, june_update.lines()),
    ):
        restored = edits.rollback_edits(
            june_update.lines(), log, datetime(2024, month, 1)
        )
        assert rows(restored, *original.columns) == rows(expected)
