"""Test pipeline steps, quarantine recovery and reloads that share an output directory."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.support.awkward import write_tables
from tests.support.frames import column, make_raw_records, rows, typed
from tidytill.operators import audit
from tidytill.operators.baskets import find_frequent_product_pairs
from tidytill.operators.returns import label_transactions
from tidytill.plans.changes import AuditedStep
from tidytill.queries import steps, upkeep
from tidytill.sources.tables import Table


def test_rerunning_step_is_idempotent(spark, tmp_path):
    lines = make_raw_records({}, {"quantity": "-5000"}, {"customer_id": None})
    data_dir = write_tables(tmp_path, {"raw_invoice_lines": lines})
    output_dir = tmp_path / "out"
    first_result = rows(steps.drop_orphan_extremes(spark, data_dir, output_dir))
    steps.fill_unknown_customer(spark, data_dir, output_dir)

    assert rows(steps.drop_orphan_extremes(spark, data_dir, output_dir)) == first_result
    assert column(Table(spark, output_dir / "deleted_log").read(), "source_row_id") == [
        2
    ]
    assert column(Table(spark, output_dir / "raw").read(), "customer_id") == [
        "1",
        "UNKNOWN",
    ]


def test_step_runs_again_after_table_reload(spark, tmp_path):
    table = Table(spark, tmp_path / "working")
    audit_log = Table(spark, tmp_path / "log")
    for _ in range(2):
        table.replace(typed(spark, {}))
        step = AuditedStep("clear", table, audit_log)
        step.delete(audit.audited_delete(step.lines, lit(True)))
    assert (table.read().count(), audit_log.read().count()) == (0, 2)


def test_recovery_moves_repaired_lines_once_and_keeps_others_quarantined(
    spark, tmp_path
):
    lines = make_raw_records(
        {},
        {"quantity": " 1,200.0", "unit_price": "€2.50", "invoice_date": None},
        {"quantity": "5 pcs", "unit_price": "free"},
        {"invoice_no": " ", "invoice_date": "soon"},
    )
    data_dir = write_tables(tmp_path, {"raw_invoice_lines": lines})
    output_dir = tmp_path / "out"
    for _ in range(2):
        repaired = upkeep.recover_unparsed_lines(spark, data_dir, output_dir)
        assert rows(
            repaired, "source_row_id", "quantity", "unit_price", "recovered"
        ) == [
            (2, 1200, Decimal("2.5"), True),
            (3, 5, None, False),
            (4, 5, 2, False),
        ]
    working, quarantine, change_log = (
        Table(spark, output_dir / name).read()
        for name in ("working", "quarantine", "change_log")
    )
    assert column(working, "row_id") == [1, 2]
    assert column(quarantine, "quantity") == ["5 pcs", "5"]
    assert rows(change_log, "old_quantity", "new_quantity", "new_invoice_date") == [
        (" 1,200.0", "1200", "2024-01-10 09:00:00")
    ]


def test_large_baskets_are_counted_without_generating_all_pairs(any_session):
    all_products = [f"P{i}" for i in range(20_000)]
    baskets = {
        "1": all_products,
        "2": all_products,
        "3": ["P1", "P2", "P2"],
        "4": ["P1"],
        " ": ["P1"],
    }
    lines = [
        {"invoice_no": invoice, "stock_code": code}
        for invoice in baskets
        for code in baskets[invoice]
    ]
    assert rows(
        find_frequent_product_pairs(label_transactions(typed(any_session, *lines)))
    ) == [
        ("P1", "P2", 3, 0.75, 0.75, 1.0),
        ("P2", "P1", 3, 0.75, 1.0, 1.0),
    ]
