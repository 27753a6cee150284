"""Test that large tables are stored compactly and only the necessary rows are shuffled."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, expr, input_file_name, lit

from tests.support.frames import rows
from tests.support.sessions import physical_plan, new_session, count_shuffled_rows
from tidytill.operators import baskets, duplicates, reports, returns
from tidytill.plans.cleaning import Cleaning
from tidytill.plans.options import CORRECTED
from tidytill.plans.restating import compute_restatements
from tidytill.queries import steps
from tidytill.scale import scratch, sieve, skew
from tidytill.scale.quantiles import compute_value_positions
from tidytill.scale.sizes import SHORT_TASK_BYTES, short_tasks
from tidytill.sources.keyed import KeyedTable
from tidytill.sources.tables import Table

NUM_ROWS = 2000
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def generate_sales(session, num_rows=NUM_ROWS):
    """Generate sales for one month in one partition, each with a unique invoice and customer."""
    return session.range(num_rows, numPartitions=1).selectExpr(
        "id AS row_id",
        "string(id) AS invoice_no",
        "concat('P', id % 500) AS stock_code",
        "'MUG' AS description",
        "2 AS quantity",
        "TIMESTAMP_NTZ '2024-03-05 10:00:00' AS invoice_date",
        "CAST(3 AS DECIMAL(18, 4)) AS unit_price",
        "string(id) AS customer_id",
        "'Here' AS country",
    )


def get_compression_codecs(df):
    footers = (pq.read_metadata(urlparse(uri).path) for uri in df.inputFiles())
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }


def test_tables_use_zstd_compression(spark, tmp_path):
    assert get_compression_codecs(
        Table(spark, tmp_path).replace(generate_sales(spark))
    ) == {"ZSTD"}


def test_deduplication_shuffles_only_candidate_duplicates(cluster_like):
    lines = generate_sales(cluster_like)
    duplicate_lines = lines.filter("row_id < 50").withColumn(
        "row_id", col("row_id") + NUM_ROWS
    )
    anonymous_lines = lines.union(duplicate_lines).withColumn(
        "customer_id", lit(None).cast("string")
    )
    result = duplicates.deduplicate(anonymous_lines)
    assert rows(result.deleted(), "row_id", "copy_of") == [
        (NUM_ROWS + n, n) for n in range(50)
    ]
    assert rows(result.kept(), "row_id", "removed_copies") == [
        (n, n < 50) for n in range(NUM_ROWS)
    ]
    assert count_shuffled_rows(result.flagged) < NUM_ROWS / 10


def test_saturated_bloom_filter_has_no_false_negatives(cluster_like, monkeypatch):
    monkeypatch.setattr(sieve, "MOST_WORDS", 8)
    df = cluster_like.range(NUM_ROWS).selectExpr("id", "nullif(id % 1500, 0) AS key")
    df = df.withColumn("size", count("*").over(Window.partitionBy("key")))
    assert df.filter(~sieve.build_bloom_filter(df, ["key"])).isEmpty()
    assert (
        df.filter(~sieve.build_duplicate_bloom_filter(df, ["key"]))
        .filter("size > 1")
        .isEmpty()
    )


@pytest.mark.parametrize("settings", [{}, {MAX_PARTITION_BYTES_KEY: "1g"}])
def test_max_partition_bytes_is_restored_after_overlapping_contexts(spark, settings):
    session = new_session(spark, settings)
    first_context = short_tasks(session)
    first_context.__enter__()
    with short_tasks(session):
        first_context.__exit__(None, None, None)
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == str(SHORT_TASK_BYTES)
    assert session.conf.get(MAX_PARTITION_BYTES_KEY, None) == settings.get(
        MAX_PARTITION_BYTES_KEY
    )


@pytest.fixture
def replacements(monkeypatch):
    """Capture the DataFrames passed to ``Table.replace`` during the test."""
    captured, original_replace = [], Table.replace

    def replace_spy(table, df, *args, **kwargs):
        captured.append(df)
        return original_replace(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "replace", replace_spy)
    return captured


def test_sales_without_candidate_returns_are_not_shuffled(cluster_like):
    lines = generate_sales(cluster_like)
    return_cols = {"row_id": col("row_id") + NUM_ROWS, "quantity": lit(-1)}
    labelled = returns.label_transactions(
        lines.union(generate_sales(cluster_like, 50).withColumns(return_cols))
    )
    matches = returns.nearest_sales(labelled)
    assert rows(matches, "sale_row", "sale_qty") == [
        (row_id, 2) for row_id in range(50)
    ]
    assert count_shuffled_rows(matches) < 150


def test_prefilter_falls_back_to_join_when_bloom_filter_is_saturated(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(sieve, "MOST_WORDS", 8)
    lines = generate_sales(cluster_like)
    subset = lines.filter("row_id % 2 = 0")
    assert rows(skew.prefilter_with_bloom(lines, subset, ["invoice_no"])) == rows(
        subset
    )


def test_keyed_table_compaction_shuffles_only_changed_keys(
    cluster_like, tmp_path, replacements
):
    def make_keyed_rows(num_rows, value):
        return cluster_like.range(num_rows).selectExpr(
            "nullif(id, 0) AS key", f"{value} AS value"
        )

    table = KeyedTable(cluster_like, tmp_path, ["key"])
    table.replace(make_keyed_rows(NUM_ROWS, 0))
    table.merge(make_keyed_rows(20, 1))
    table.merge(make_keyed_rows(10, 2), delete_where=col("key") == 5)
    rows_before_compaction = rows(table.read())
    table.settle()
    assert rows(table.read()) == rows_before_compaction
    assert rows(table.read().groupBy("value").count()) == [
        (0, NUM_ROWS - 20),
        (1, 10),
        (2, 9),
    ]
    plan = physical_plan(replacements[-1])
    assert plan.index("FileScan") < plan.index("Exchange")


def test_restatement_shuffles_each_side_once(cluster_like):
    clean_lines = reports.derive_report_columns(
        returns.label_transactions(generate_sales(cluster_like))
    )
    clean_lines = scratch.materialize(clean_lines)
    old_net_sales = scratch.materialize(reports.net_sales(clean_lines))
    changes = compute_restatements(
        old_net_sales, reports.net_sales(clean_lines.filter("row_id > 0"))
    )
    assert rows(changes, "stock_code", "old_net_quantity", "new_net_quantity") == [
        ("P0", 8, 6)
    ]
    assert count_shuffled_rows(changes) == 2 * 500


def test_working_table_keeps_original_text_only_when_changed_on_load(spark):
    stages, split_sizes = {}, {}

    def store_stage(name, build):
        split_sizes[name], stages[name] = spark.conf.get(
            MAX_PARTITION_BYTES_KEY
        ), scratch.materialize(build())
        return stages[name]

    descriptions = ["MUG", " MUG ", " ", None]
    dirty_cols = {
        "description": lit(descriptions)[col("row_id").cast("int")],
        "customer_id": lit(""),
    }
    cleaning = Cleaning(
        generate_sales(spark, 4).withColumns(dirty_cols),
        store_stage=store_stage,
        keep_received=True,
    )
    assert rows(cleaning.change_log, "source_row_id", "old_description") == list(
        enumerate(descriptions)
    )
    original_values = rows(stages["working"].select("row_id", "received.description"))
    assert original_values == [(0, None), (1, " MUG "), (2, " "), (3, None)]
    assert split_sizes["working"] == str(SHORT_TASK_BYTES)


def test_value_positions_avoid_hash_aggregate_on_band_keys(spark):
    positions = compute_value_positions(
        generate_sales(spark), ["stock_code"], "unit_price"
    )
    assert set(rows(positions, "occurrences", "below", "total")) == {(4, 0, 4)}
    assert "HashAggregate(keys=[_band" not in physical_plan(positions)


@pytest.fixture
def scratch_tables(monkeypatch):
    """Capture the DataFrames written to scratch directories during the test, in order."""
    captured, original_store = [], scratch._store

    def store_spy(*args, **kwargs):
        captured.append(df := original_store(*args, **kwargs))
        return df

    monkeypatch.setattr(scratch, "_store", store_spy)
    return captured


def test_customer_recovery_stages_zstd_files(cluster_like, scratch_tables):
    assert (
        Cleaning(generate_sales(cluster_like), CORRECTED).copies.kept().count()
        == NUM_ROWS
    )
    full_size_tables = [df for df in scratch_tables if df.count() == NUM_ROWS]
    assert [get_compression_codecs(df) for df in full_size_tables] == [
        {"ZSTD"},
        {"ZSTD"},
    ]


def test_audited_deduplication_stages_zstd_files(
    cluster_like, tmp_path, scratch_tables
):
    lines = generate_sales(cluster_like).withColumn("load_date", col("invoice_date"))
    lines.write.parquet(str(tmp_path / "typed_invoice_lines.parquet"))
    assert steps.deduplicate(cluster_like, tmp_path).count() == NUM_ROWS
    assert get_compression_codecs(scratch_tables[-1]) == {"ZSTD"}


def test_task_count_scales_with_number_of_product_pairs(any_session, monkeypatch):
    monkeypatch.setattr(baskets, "PAIRS_PER_TASK", 100)
    stages = {}

    def materialize_spy(df, label):
        stages[label] = scratch.materialize(df)
        return stages[label]

    monkeypatch.setattr(baskets, "materialize", materialize_spy)
    identical_basket_cols = {
        "invoice_no": expr("string(row_id % 5)"),
        "stock_code": expr("hex(row_id DIV 5)"),
    }
    lines = returns.label_transactions(
        generate_sales(any_session, 5 * 60).withColumns(identical_basket_cols)
    )
    pairs = baskets.find_frequent_product_pairs(lines)
    assert rows(pairs.groupBy("baskets", "lift").count()) == [(5, 1.0, 60 * 59)]
    rows_per_task = stages["pairs"].groupBy(input_file_name()).count()
    assert max(size for _, size in rows(rows_per_task)) < 100
