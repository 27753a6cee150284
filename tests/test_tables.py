"""Test table storage, keyed merges, snapshots and incremental refreshes."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from tests.support.frames import column, raw, rows, typed
from tidytill.operators import reports
from tidytill.operators.returns import label_transactions
from tidytill.plans.restating import refresh_net_sales
from tidytill.schemas import CORRECTION_SCHEMA
from tidytill.sources import snapshots, tables
from tidytill.sources.keyed import KeyedTable
from tidytill.sources.tables import Table, empty_like


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "table")


def test_table_can_be_overwritten_from_its_own_rows(spark, table):
    original = table.replace(spark.range(2))
    table.append(spark.range(2, 3))
    table.replace(table.read().withColumn("id", col("id") * 10))

    assert column(table.read(), "id") == [0, 10, 20]
    assert column(spark.read.parquet(*table.paths()), "id") == [0, 10, 20]
    assert column(original, "id") == [0, 1]
    assert len(table.superseded()) == 2


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(1))
    failing_df = spark.range(9).filter(assert_true(col("id") < 8).isNull())
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.append(failing_df, label="batch-1")
    assert column(table.read(), "id") == [0]

    for _ in range(2):
        table.append(spark.range(1, 2), label="batch-1")
    assert column(table.read(), "id") == [0, 1]


def test_empty_table_preserves_and_enforces_schema(spark, table):
    lines = raw(spark, {})
    table.ensure(lambda: empty_like(lines))
    assert table.ensure(lambda: lines).isEmpty()
    assert table.read().dtypes == lines.dtypes
    with pytest.raises(ValueError, match="cannot append"):
        table.append(lines.drop("country"))


def test_schema_evolution_on_append_is_opt_in(spark, table):
    table.replace(spark.range(1))
    extra_column_df = spark.range(1, 2).select(lit("a").alias("note"), "id")
    with pytest.raises(ValueError, match="cannot append"):
        table.append(extra_column_df)
    table.append(extra_column_df, add_columns=True)
    assert rows(table.read()) == [(0, None), (1, "a")]


def test_compaction_preserves_rows_and_labels_and_bounds_path_count(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "WRITES_PER_PACK", 3)
    for batch_id in (*range(14), 2):
        table.pack()
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"batch-{batch_id}"
        )
        assert len(table.paths()) <= 6
    assert column(spark.read.parquet(*table.paths()), "id") == list(range(14))
    assert (
        set(table.superseded()).isdisjoint(table.paths())
        and len(table.superseded()) >= 12
    )


def test_keyed_table_applies_successive_upserts_and_deletes(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"])
    expected = {}
    for i in range(11):
        key = (None, "a", "b")[i % 3]
        value = None if i % 4 == 1 else i
        change = spark.range(1).select(
            lit(key).cast("string").alias("key"), lit(value).cast("int").alias("value")
        )
        table.merge(change, delete_where=col("value").isNull())
        expected[key] = value
    assert rows(table.read()) == [
        item for item in expected.items() if item[1] is not None
    ]
    assert Table(spark, tmp_path).superseded()


def test_snapshot_writes_nothing_if_a_backup_exists(spark, table, tmp_path):
    other_table = Table(spark, tmp_path / "other")
    snapshots.snapshot_table(raw(spark, {}), table)
    with pytest.raises(FileExistsError):
        snapshots.snapshot_table(raw(spark, {}, {}), other_table, table)
    assert (table.read().count(), other_table.exists()) == (1, False)


def test_restore_reports_and_reverts_all_differences(spark, table, tmp_path):
    original = raw(spark, {}, {"country": None}, {})
    live_table = Table(spark, tmp_path / "live")
    table.create(original)
    live_table.create(raw(spark, {}, {"country": ""}, {"source_row_id": 4}))
    differences = snapshots.restore_from_snapshot(table, live_table)
    assert column(differences, "restore_kind") == ["REVERTED", "REINSERTED", "REMOVED"]
    assert rows(live_table.read()) == rows(table.read()) == rows(original)


def test_net_sales_refresh_is_incremental_and_idempotent(spark, tmp_path):
    def make_net_sales(*sales):
        lines = typed(
            spark, *({"stock_code": code, "quantity": qty} for code, qty in sales)
        )
        return reports.net_sales(
            reports.derive_report_columns(label_transactions(lines))
        )

    target_table = KeyedTable(spark, tmp_path, reports.GRAIN)
    target_table.replace(make_net_sales((None, 1), ("A", 1), ("B", 1)))
    current = make_net_sales((None, 2), ("A", 1), ("C", 1))

    restatements = rows(
        refresh_net_sales(target_table, current), "stock_code", "change_kind"
    )
    assert restatements == [(None, "UPDATE"), ("B", "DELETE"), ("C", "INSERT")]
    assert rows(target_table.read()) == rows(current)
    assert refresh_net_sales(target_table, current).isEmpty()
