"""Test matching and allocation of returns to sales."""

from datetime import datetime, timedelta
from random import Random

import pytest

from tests.support import by_hand
from tests.support.frames import to_multiset, column, rows, typed, make_typed_records
from tidytill.operators import returns
from tidytill.operators.allocation import allocate_returns


def make_line(quantity, day, time_of_day="12:00", **overrides):
    return {
        "quantity": quantity,
        "invoice_date": f"2024-01-{day} {time_of_day}",
        **overrides,
    }


def make_labelled_lines(spark, *lines):
    return returns.label_transactions(typed(spark, *lines))


def test_credit_notes_and_negative_quantities_are_returns(spark):
    lines = [{"invoice_no": invoice_no} for invoice_no in ("C1", "c1", " C1", None)]
    lines += [{"quantity": -1, "invoice_no": None}, {"quantity": 0}]
    types = column(make_labelled_lines(spark, *lines), "transaction_type")
    assert types == ["RETURN", "RETURN", "SALE", "SALE", "RETURN", "SALE"]


def test_return_window_counts_calendar_days_in_both_directions(spark):
    lines = make_labelled_lines(
        spark,
        make_line(5, 12, "00:00"),
        make_line(-1, 14, "23:59"),
        make_line(-1, 15, "00:00"),
        make_line(-1, 10),
    )
    assert rows(returns.classify_returns(lines)) == [
        (2, 1, 2, "RETURN"),
        (4, 1, 2, "RETURN"),
    ]


def test_matches_only_nearest_sale_and_breaks_ties_by_lowest_id(spark):
    lines = make_labelled_lines(
        spark,
        make_line(9, 10),
        make_line(1, 13),
        make_line(9, 11),
        make_line(9, 13),
        make_line(-5, 12),
    )
    assert rows(returns.classify_returns(lines)) == [(5, 2, 1, "STOCK_ADJUSTMENT")]
    assert column(returns.find_return_candidates(lines), "sale_row") == [1, 2, 3, 4]


def test_placeholder_customers_match_by_default_and_nulls_never_match(spark):
    lines = make_labelled_lines(
        spark,
        *(
            make_line(qty, 10, customer_id=customer)
            for customer in ("UNKNOWN", None)
            for qty in (5, -5)
        ),
    )
    types = column(returns.settle_returns(lines), "transaction_type")
    assert types == ["SALE", "RETURN", "SALE", "STOCK_ADJUSTMENT"]
    assert returns.nearest_sales(lines, known_only=True).isEmpty()


def test_sale_matches_multiple_returns_but_units_are_allocated_once(spark):
    lines = make_labelled_lines(
        spark, make_line(5, 10), make_line(-4, 11), make_line(-3, 12)
    )
    assert rows(returns.find_over_returned_sales(lines)) == [(1, "A", "1", 5, 2, 7, 4)]
    assert rows(allocate_returns(lines)) == [(2, 1, 4), (3, None, 2), (3, 1, 1)]


@pytest.mark.parametrize("days", [3, 150])
def test_random_transactions_match_reference_implementation(any_session, days):
    rng = Random(days)
    transactions = [
        {
            "customer_id": rng.choice(["77", "77", "77", "1", "2", None]),
            "quantity": rng.randint(-6, 9),
            "invoice_date": datetime(1969, 12, 30)
            + timedelta(hours=6 * rng.randrange(4 * days)),
        }
        for _ in range(400)
    ]
    lines = make_labelled_lines(any_session, *transactions)
    records = make_typed_records(*transactions)

    settled = rows(returns.settle_returns(lines), "row_id", "transaction_type")
    assert dict(settled) == by_hand.transaction_types(records)
    allocations = allocate_returns(lines).toArrow().to_pylist()
    assert to_multiset(allocations) == to_multiset(by_hand.allocate_returns(records))
