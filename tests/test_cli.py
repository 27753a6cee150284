"""Tests for the CLI usage documented in the README."""

import shlex

import pytest

from tests.support.frames import raw, rows, typed
from tidytill.cli import main
from tidytill.sources.exports import HEADER
from tidytill.sources.tables import Table


@pytest.fixture
def run(spark, capsys, tmp_path):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns captured stdout."""

    def run_command(command):
        main(shlex.split(command.replace("@", f"{tmp_path}/")))
        return capsys.readouterr().out

    return run_command


def test_clean_publishes_queryable_views(run, ledger):
    assert "run 1 is published" in run(
        f"clean {ledger} @out --correct quarantine_by_row"
    )
    assert "5018.0000" in run("sql @out 'SELECT sum(net_revenue) FROM net_sales'")
    assert "not a date" in run("sql @out 'SELECT invoice_date FROM quarantine'")
    assert "AfterCleaning" in run("sql @out 'SELECT phase FROM quality_report'")


def test_editing_published_run_updates_views(run, ledger):
    run(f"clean {ledger} @out")
    assert "run 2 is published with 15" in run("edit @out unit_price 0 --where true")
    assert " 0.0000" in run("sql @out 'SELECT sum(net_revenue) FROM net_sales'")


def test_add_load_is_idempotent(spark, run, tmp_path):
    typed(spark, {}).write.parquet(str(tmp_path / "load"))
    assert "INSERT" in run("add-load @load @out") == run("add-load @load @out")
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["run-000001"]


def test_edit_and_restore(spark, run, ledger, tmp_path):
    assert "19 lines copied" in run(f"snapshot {ledger} @raw @backup")
    update = "update @raw quantity 1 --where 'source_row_id = 16' --log @changes"
    assert "1 lines updated" in run(update)
    assert "2 lines deleted" in run(
        "delete @raw --where 'customer_id IS NULL' --log @deleted"
    )
    changes = Table(spark, tmp_path / "changes").read()
    assert rows(changes, "old_quantity", "new_quantity") == [("n/a", "1")]

    assert "REINSERTED" in run("restore @backup @raw")
    assert rows(Table(spark, tmp_path / "raw").read()) == rows(
        spark.read.parquet(ledger)
    )


def test_update_supports_correlated_subquery(spark, run, tmp_path):
    table = Table(spark, tmp_path / "working")
    table.create(typed(spark, {"customer_id": None}, {"customer_id": "7"}))
    subquery = "(SELECT max(customer_id) FROM lines WHERE invoice_no = line.invoice_no)"
    run(
        f"update @working customer_id '{subquery}' --where 'customer_id IS NULL' --log @changes"
    )
    assert rows(table.read(), "row_id", "customer_id") == [(1, "7"), (2, "7")]


def test_load_exports(run, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        f"{HEADER}\n1,A,mug,5,1/10/2024,2,7,North\n1,A\n"
    )
    assert "1 lines loaded, 1 quarantined" in run(
        "load-exports @in @working @quarantine"
    )


def test_stream_processes_available_data(spark, run, tmp_path):
    typed(spark, {}).write.parquet(str(tmp_path / "inbox"))
    assert "RED MUG" in run("stream product-master @inbox @master")


def test_stream_bootstraps_from_base_table(spark, run, tmp_path):
    typed(spark, {}).write.parquet(str(tmp_path / "history"))
    raw(spark, {"description": None}).write.parquet(str(tmp_path / "inbox"))
    assert "RED MUG" in run(
        "stream impute-from-history @inbox @repaired --base @history"
    )


def test_accepts_query_specific_options(spark, run, data_root, tmp_path):
    run(
        f"query rollback_edits {data_root / 'sf0.001'} --since 2099-01-01 --save @restored"
    )
    restored = spark.read.parquet(str(tmp_path / "restored"))
    assert set(rows(restored, "undone_edits")) == {(0,)}


@pytest.mark.parametrize(
    "line, message",
    [
        ("query nothing @data", "invalid choice"),
        ("sql @out 'SELECT 1'", "no published run"),
        ("clean @missing @out", "Path does not exist"),
        ("stream merge-corrections @inbox @out", "needs --base"),
    ],
)
def test_invalid_command_exits_with_error_message(run, capsys, line, message):
    with pytest.raises(SystemExit):
        run(line)
    assert message in capsys.readouterr().err
