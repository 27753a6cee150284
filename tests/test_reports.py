"""Test reports and profiling on small datasets against manually calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.frames import column, make_dataframe, raw, rows, typed
from tidytill.operators import (
    customers,
    edits,
    linking,
    prices,
    profiling,
    quality,
    reports,
    returns,
)
from tidytill.plans.cleaning import Cleaning
from tidytill.plans.options import CORRECTED
from tidytill.plans.tracing import compare_presets
from tidytill.schemas import EDIT_LOG_SCHEMA, QUALITY_REPORT_SCHEMA

JANUARY = date(2024, 1, 1)


def clean(spark, *lines):
    labelled = returns.label_transactions(typed(spark, *lines))
    return reports.derive_report_columns(returns.settle_returns(labelled))


@pytest.fixture(scope="module")
def labelled(spark):
    """A five-unit sale and four returns: valid, oversized, late and unmatched."""
    return_specs = [(-2, "2024-01-11"), (-9, "2024-01-10"), (-1, "2024-01-15")]
    lines = ({"quantity": qty, "invoice_date": day} for qty, day in return_specs)
    return returns.label_transactions(
        typed(spark, {}, *lines, {"quantity": -3, "stock_code": "B"})
    )


def test_countries_are_sorted_by_missing_customers_descending(spark):
    lines = [{"country": country, "customer_id": None} for country in "BCCCAADD"]
    actual = profiling.count_missing_customers_by_country(
        raw(spark, *lines, {"country": "0"})
    ).collect()
    assert actual == [("C", 3, 3), ("A", 2, 2), ("D", 2, 2), ("B", 1, 1), ("0", 1, 0)]


def test_products_are_sorted_by_zero_price_sales_descending(spark):
    quantities = [("A", -1), ("A", -1), ("A", -1), ("B", 1), ("C", 1), ("C", 1)]
    lines = (
        {"stock_code": code, "quantity": qty, "unit_price": "0"}
        for code, qty in quantities
    )
    actual = prices.zero_price_by_product(typed(spark, *lines, {})).collect()
    assert actual == [("C", 2, 2), ("B", 1, 1), ("A", 3, 0)]


def test_top_returns_breaks_cutoff_tie_by_lowest_stock_code(spark):
    returned = {f"P{qty}": qty for qty in range(2, 21)} | {"Y": 1, "X": 1}
    lines = [
        {"stock_code": code, "quantity": sign * returned[code]}
        for code in returned
        for sign in (1, -1)
    ]
    top_returns = reports.get_top_returns(reports.sales_return(clean(spark, *lines)))
    assert rows(top_returns, "return_rank", "stock_code", "return_revenue") == [
        *((21 - qty, f"P{qty}", -2 * qty) for qty in range(20, 1, -1)),
        (20, "X", -2),
    ]


def test_null_country_is_distinct_from_subtotal_row(spark):
    lines = clean(
        spark, {"country": None}, {"quantity": 1}, {"invoice_no": "2", "quantity": 2}
    )
    assert rows(reports.compute_monthly_sales_subtotals(lines)) == [
        (0, None, None, None, 3, 2, 16, 8),
        (1, JANUARY, None, None, 3, 2, 16, 8),
        (2, JANUARY, None, None, 1, 1, 10, 5),
        (2, JANUARY, "Aldermark", None, 2, 2, 6, 3),
        (3, JANUARY, None, "KNOWN", 1, 1, 10, 5),
        (3, JANUARY, "Aldermark", "KNOWN", 2, 2, 6, 3),
    ]


def test_customer_value_ranks_ties_equally_and_includes_unknown_in_reference_date(
    spark,
):
    lines = clean(
        spark,
        {"customer_id": "1", "quantity": 7},
        {"customer_id": "1", "quantity": -2, "invoice_no": "C1"},
        {"customer_id": "2", "invoice_date": "2024-01-12"},
        {"customer_id": "3", "quantity": 1},
        {"customer_id": "4", "quantity": -1},
        {"customer_id": "UNKNOWN", "quantity": 90, "invoice_date": "2024-01-20"},
    )
    assert rows(reports.compute_customer_value(lines)) == [
        ("1", date(2024, 1, 10), 10, 1, 10, 1),
        ("2", date(2024, 1, 12), 8, 1, 10, 1),
        ("3", date(2024, 1, 10), 10, 1, 2, 3),
    ]


def test_return_classifications_are_applied_in_two_steps_and_counted(labelled):
    classifications = returns.classify_returns(labelled)
    settled = returns.settle_returns(labelled)

    def get_adjustment_ids(lines):
        return column(lines.filter("transaction_type = 'STOCK_ADJUSTMENT'"), "row_id")

    assert get_adjustment_ids(
        returns.apply_return_class(labelled, classifications)
    ) == [3]
    assert get_adjustment_ids(
        returns.relabel_unmatched_returns(labelled, classifications)
    ) == [4, 5]
    counts = rows(returns.count_by_transaction_type(settled))
    assert counts == [("RETURN", 1), ("SALE", 1), ("STOCK_ADJUSTMENT", 3)]
    assert rows(returns.count_returns_and_adjustments(settled)) == [(1, 3)]


def test_return_rates_are_null_for_product_without_sales(labelled):
    lines = reports.derive_report_columns(returns.settle_returns(labelled))
    assert rows(reports.compute_product_return_rates(lines)) == [
        ("A", 5, 2, 10, 6, 0.4, 2.0),
        ("B", 0, 0, 3, 0, None, None),
    ]


def test_wider_windows_match_more_returns(labelled):
    assert rows(returns.compute_return_window_sensitivity(labelled, (0, 1, 5))) == [
        (0, 0, 1, 3, 0),
        (1, 1, 1, 2, -4),
        (5, 2, 1, 1, -6),
    ]


def test_percentiles_interpolate_and_skip_unparseable_values(spark):
    values = [("1", "-1"), ("-101", "1"), ("11", "3"), ("junk", None)]
    lines = raw(
        spark, *({"quantity": qty, "unit_price": price} for qty, price in values)
    )
    percentiles = (92, 99.2, 2.8, 2.96)
    assert rows(profiling.profile_distribution(lines)) == [
        (1, 101, -1, 3, *percentiles)
    ]
    assert [row[-4:] for row in rows(profiling.with_global_percentiles(lines))] == [
        percentiles
    ] * 4


def test_adds_product_median_price_to_priced_lines(spark):
    product_prices = [("A", "1"), ("A", "4"), ("A", "0"), (None, "3")]
    lines = typed(
        spark,
        *({"stock_code": code, "unit_price": price} for code, price in product_prices),
    )
    actual = rows(
        prices.with_median_price(lines), "row_id", "median_price", "price_ratio"
    )
    assert actual == [(1, 2.5, 0.4), (2, 2.5, 1.6), (4, 3.0, 1.0)]


def test_invoice_conflicts_ignore_missing_values_and_whitespace(spark):
    lines = typed(
        spark,
        *({}, {"customer_id": " 1", "country": None}, {"customer_id": "UNKNOWN"}),
        *({"invoice_no": "2"}, {"invoice_no": "2 ", "customer_id": "9"}),
        *({"invoice_no": "3"}, {"invoice_no": "3", "invoice_date": "2024-01-11"}),
        *({"invoice_no": None}, {"invoice_no": None, "country": "North"}),
    )
    assert rows(customers.find_invoice_conflicts(lines)) == [
        ("2", 2, 2, 1, 1),
        ("3", 2, 1, 1, 2),
    ]


def test_spelling_variants_map_to_most_frequent_then_lowest_value(spark):
    lines = typed(
        spark, *({"stock_code": code} for code in ("a", "a", "A ", "b", "B", None))
    )
    assert rows(linking.find_spelling_variants(lines)) == [
        ("stock_code", "A ", "a", 1),
        ("stock_code", "b", "B", 1),
    ]


def test_quality_trend_previous_rate_is_null_after_missing_month(spark):
    def make_report(month, day, total_rows, zero_price_count):
        fields = (
            datetime(2024, month, day),
            "AfterCleaning",
            total_rows,
            1,
            zero_price_count,
            0,
        )
        return dict(zip(QUALITY_REPORT_SCHEMA.names, fields))

    history = [
        make_report(1, 1, 10, 1),
        make_report(1, 1, 10, 1),
        make_report(1, 2, 30, 9),
        make_report(1, 3, 5, None),
    ]
    history += [make_report(2, 1, 0, 0), make_report(4, 1, 10, 5)]
    trend = quality.compute_quality_trend(
        make_dataframe(spark, QUALITY_REPORT_SCHEMA, history)
    )
    assert rows(trend.drop("phase")) == [
        (JANUARY, 2, 0.05, 0.25, 0, None),
        (date(2024, 2, 1), 1, None, None, None, 0.25),
        (date(2024, 4, 1), 1, 0.1, 0.5, 0, None),
    ]


def test_edit_log_is_aggregated_by_month_and_column(spark):
    def make_edit(row_id, month, **values):
        return {"row_id": row_id, "change_date": datetime(2024, month, 9), **values}

    edit_log = [
        make_edit(1, 1, new_country="A"),
        make_edit(1, 1, old_country="A", old_quantity=1, new_quantity=2),
        make_edit(2, 2, old_country="A", new_country="A"),
    ]
    assert rows(
        edits.summarize_edit_log(make_dataframe(spark, EDIT_LOG_SCHEMA, edit_log))
    ) == [
        (JANUARY, "country", 2, 1, 1, 1),
        (JANUARY, "quantity", 1, 1, 0, 0),
        (date(2024, 2, 1), "none", 1, 1, 0, 0),
    ]


def test_presets_differ_on_blank_values_and_customer_recovery(spark):
    lines = raw(spark, {}, {"quantity": " "}, {"quantity": "-1", "customer_id": None})
    differences = compare_presets(
        Cleaning(lines).clean, Cleaning(lines, CORRECTED).clean
    )
    assert rows(differences) == [
        (2, "ONLY_OLD", "1", None, "SALE", None, 0, None),
        (
            3,
            "CHANGED",
            "UNKNOWN",
            "1",
            "STOCK_ADJUSTMENT",
            "RETURN",
            Decimal(-2),
            Decimal(-2),
        ),
    ]
