"""Test streaming jobs with late-arriving data, failures and restarts."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.support.frames import (
    DEFAULT_RAW_LINE,
    column,
    make_dataframe,
    raw,
    rows,
    typed,
)
from tests.support.sessions import new_session, count_shuffled_rows
from tidytill.schemas import CORRECTION_SCHEMA
from tidytill.streaming import loading, returns, totals
from tidytill.streaming.arrivals import BATCH_BYTES_SETTING, replay


def inject_failure_once(job):
    """Make the job fail once after writing its second batch, before Spark commits that batch."""
    original_store, failed_batches = job.store, []

    def store_and_fail(batch, label):
        original_store(batch, label)
        if label == "batch-1" and not failed_batches:
            failed_batches.append(label)
            raise InterruptedError

    job.store = store_and_fail
    return job


@pytest.mark.parametrize(
    "job_type, lines, name, expected",
    [
        (loading.ParseAndQuarantine, raw, "source_row_id", [1, 2, 3]),
        (loading.Deduplicate, typed, "row_id", [1, 2]),
        (returns.ClassifyReturns, typed, "sale_row", [1]),
        (totals.DailySales, typed, "net_quantity", [8]),
        (totals.LoadQuality, typed, "total_rows", [3]),
        (totals.ProductMaster, typed, "total_votes", [3]),
    ],
)
def test_batch_replay_is_idempotent(spark, tmp_path, job_type, lines, name, expected):
    input_df = lines(spark, {}, {"quantity": "-2"}, {})
    batches = [input_df.filter(input_df[0] == row_id) for row_id in (1, 2, 3)]
    job = inject_failure_once(job_type(spark, tmp_path))
    with pytest.raises(StreamingQueryException):
        replay(job, batches)
    assert column(replay(job, batches), name) == expected


def test_return_is_reclassified_when_nearer_sale_arrives_late(spark, tmp_path):
    arrivals = [
        ({"quantity": -5, "invoice_date": "2024-03-01"}, (None, "STOCK_ADJUSTMENT")),
        ({"quantity": 5, "invoice_date": "2024-02-28"}, (2, "RETURN")),
        ({"quantity": 1, "invoice_date": "2024-03-30"}, (2, "RETURN")),
        ({"quantity": 1, "invoice_date": "2024-03-02"}, (4, "STOCK_ADJUSTMENT")),
    ]
    input_dir = str(tmp_path / "inbox")
    for row_id, (line, expected) in enumerate(arrivals, start=1):
        typed(spark, {"row_id": row_id, **line}).write.mode("append").parquet(input_dir)
        job = returns.ClassifyReturns(spark, tmp_path / "job")
        job.watch(input_dir).awaitTermination()
        assert rows(job.result(), "sale_row", "new_type") == [expected]


def test_only_lines_over_thirty_days_late_are_routed_to_late_table(spark, tmp_path):
    first_batch = typed(spark, {}, {"invoice_date": "2099-01-01"})
    second_batch = typed(
        spark,
        {"row_id": 3, "load_date": "2024-02-09 23:59"},
        {"row_id": 4, "load_date": "2024-02-09 23:59", "quantity": 6},
        {"row_id": 5, "load_date": "2024-02-10 00:00", "quantity": 7},
        {"row_id": 6, "load_date": "2025-01-01", "invoice_date": "2099-01-01"},
    )
    job = loading.Deduplicate(spark, tmp_path)
    assert column(replay(job, [first_batch, second_batch]), "row_id") == [1, 2, 4]
    assert column(job.too_late.read(), "row_id") == [5]


def test_imputation_history_is_unchanged_after_restart(spark, tmp_path):
    loading.ImputeFromHistory(spark, tmp_path, history=typed(spark, {}))
    other_history = typed(spark, {"description": "other", "unit_price": "9"})
    restarted_job = loading.ImputeFromHistory(spark, tmp_path, other_history)
    imputed = replay(
        restarted_job, [raw(spark, {"description": None, "unit_price": "0"})]
    )
    assert rows(imputed, "description", "unit_price", "flag_zero_price") == [
        ("RED MUG", 2, 2)
    ]


def test_backlog_is_split_into_batches_that_clean_up_scratch_files(
    spark, tmp_path, monkeypatch
):
    scratch_dir = tmp_path / "scratch"
    leftover_counts = []
    monkeypatch.setattr(
        "tidytill.scale.scratch.shared_root", lambda _: str(scratch_dir)
    )
    for row_id in range(1, 6):
        line = typed(
            spark, {"row_id": row_id, "quantity": 5 if row_id == 1 else -row_id}
        )
        line.coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))

    class ClassifyReturnsSpy(returns.ClassifyReturns):
        def store(self, batch, label):
            leftover_counts.append(len(list(scratch_dir.glob("*"))))
            super().store(batch, label)
            assert any(scratch_dir.iterdir())

    job = ClassifyReturnsSpy(
        new_session(spark, {BATCH_BYTES_SETTING: "1"}), tmp_path / "job"
    )
    job.watch(tmp_path / "inbox").awaitTermination()
    assert leftover_counts == [0] * 5
    assert column(job.result(), "sale_row") == [1] * 4


@pytest.mark.parametrize(
    "job_type",
    [
        loading.Deduplicate,
        returns.ClassifyReturns,
        totals.ProductMaster,
        loading.MergeCorrections,
    ],
)
def test_batch_does_not_shuffle_unrelated_history(
    spark, tmp_path, monkeypatch, job_type
):
    def make_batch(row_ids):
        if job_type is loading.MergeCorrections:
            id_fields = ({"correction_id": n, "source_row_id": n} for n in row_ids)
            corrections = (
                DEFAULT_RAW_LINE | ids | {"change_kind": "UPSERT"} for ids in id_fields
            )
            return make_dataframe(spark, CORRECTION_SCHEMA, corrections)
        lines = (
            {"row_id": n, "stock_code": f"P{n // 2}", "quantity": (-1) ** n}
            for n in row_ids
        )
        return job.transform(typed(spark, *lines))

    extra_args = [raw(spark, {})] if job_type is loading.MergeCorrections else []
    job = job_type(spark, tmp_path, *extra_args)
    original_write = DataFrameWriter.parquet
    shuffle_counts = []
    job.store(make_batch(range(100, 1100)), "batch-0")
    job.store(make_batch(range(1100, 2100)), "batch-1")

    def count_and_write(writer, path):
        shuffle_counts.append(count_shuffled_rows(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    job.store(make_batch([2, 3]), "batch-2")
    assert 0 < sum(shuffle_counts) < 50
