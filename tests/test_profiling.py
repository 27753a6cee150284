"""Tests for profiling and sampling raw invoice lines."""

from datetime import date

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from tests.support.frames import column, raw, rows
from tidytill.operators import profiling
from tidytill.sources.inputs import raw_lines


def test_ledger_profiles_match_expected_values(spark, ledger):
    lines = spark.read.parquet(ledger)
    assert rows(profiling.profile_quality(lines)) == [
        (19, 2, 2, 8, 0, 0, 2, 0, 0, 1, 0)
    ]
    assert rows(profiling.anonymous_invoices(lines)) == [("C114", 1)]
    assert column(profiling.find_extreme_quantity_rows(lines), "source_row_id") == [
        13,
        14,
        15,
    ]


def test_equal_min_and_max_quantity_is_reported_once(spark):
    lines = raw(spark, {}, {"quantity": None})
    assert rows(profiling.quantity_bounds(lines)) == [(5,)]
    assert column(profiling.find_extreme_quantity_rows(lines), "source_row_id") == [1]


def test_alert_requires_defect_rate_above_three_times_four_week_baseline(spark):
    def make_daily_records(invoice_date, invalid, valid):
        return [{"invoice_date": invoice_date, "quantity": None}] * invalid + [
            {"invoice_date": invoice_date}
        ] * valid

    lines = raw(
        spark,
        *make_daily_records("2024-01-01", invalid=1, valid=9),
        *make_daily_records("2024-01-29", invalid=6, valid=14),
        *make_daily_records("2024-01-30", invalid=5, valid=0),
        *make_daily_records("2024-02-28", invalid=5, valid=0),
    )
    assert rows(
        profiling.daily_defect_alerts(lines), "invoice_day", "baseline_rate", "alert"
    ) == [
        (date(2024, 1, 1), None, False),
        (date(2024, 1, 29), 0.1, False),
        (date(2024, 1, 30), 0.3, True),
        (date(2024, 2, 28), None, False),
    ]


def test_sample_is_uniform_and_independent_of_row_order(spark, data_root):
    lines = raw_lines(spark, data_root / "sf0.01")
    percent_rank = F.percent_rank().over(
        Window.partitionBy("country").orderBy("source_row_id")
    )
    sample = profiling.sample_by_country(lines.withColumn("place", percent_rank))
    assert (
        0.45 < sample.filter("country_rows > 100").agg(avg("place")).first()[0] < 0.55
    )
    assert rows(sample.drop("place")) == rows(
        profiling.sample_by_country(lines.repartition(5))
    )


def test_value_patterns_report_parse_failures_by_format(spark):
    dates = ("2024-02-29", "2023-02-29", "1 März 2024", None)
    patterns = profiling.profile_value_patterns(
        raw(spark, *({"invoice_date": value} for value in dates))
    )
    assert rows(
        patterns.filter("column_name = 'invoice_date'").drop("column_name")
    ) == [
        (None, 1, 1, None),
        ("9 A 9", 1, 1, "1 März 2024"),
        ("9-9-9", 2, 1, "2023-02-29"),
    ]
