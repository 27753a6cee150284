"""Edge case tests for individual cleaning steps."""

from decimal import Decimal

from pyspark.sql.functions import col, when

from tests.support.frames import column, raw, rows, typed
from tidytill.operators import (
    capping,
    customers,
    descriptions,
    duplicates,
    extremes,
    prices,
)
from tidytill.operators.returns import label_transactions


def test_drops_extreme_quantities_without_matching_offset_row(any_session):
    offsetting_sale = {
        "quantity": "+2000",
        "unit_price": "2",
        "invoice_date": "1/10/2024 9:00",
    }
    cases = [
        ({"quantity": "-1000"}, False),
        ({"quantity": "-1001"}, True),
        ({"quantity": "-2147483648"}, True),
        ({"quantity": "-2,000"}, False),
        (offsetting_sale, False),
        (offsetting_sale, False),
        ({"quantity": "-2000"}, False),
        ({"quantity": "-2000", "invoice_date": "2024-01-10 09:01"}, True),
        ({"quantity": "-2000", "stock_code": "A "}, True),
        ({"quantity": "2000", "customer_id": None}, False),
        ({"quantity": "-2000", "customer_id": None}, True),
    ]
    lines, expected_deleted = zip(*cases)
    flagged = extremes.drop_orphan_extremes(raw(any_session, *lines)).flagged
    assert column(flagged, "deleted") == list(expected_deleted)


def test_late_reversal_matches_latest_prior_sale_within_one_week(spark):
    lines = typed(
        spark,
        {"quantity": 2000, "invoice_date": "2024-01-09 09:00"},
        {"quantity": 2000},
        {"quantity": 2000},
        {"quantity": -2000},
        {"quantity": -2000, "invoice_date": "2024-01-10 09:00:01.999999"},
        {"quantity": -2000, "invoice_date": "2024-01-17 09:00:00"},
        {"quantity": -2000, "invoice_date": "2024-01-17 09:00:00.000001"},
    )
    assert rows(extremes.find_late_reversals(lines)) == [
        (5, 2, 1, 4000),
        (6, 2, 168 * 3600, 4000),
    ]


def test_deduplication_ignores_description_and_country_and_is_null_safe(spark):
    lines = typed(
        spark,
        {},
        {"description": "red cup", "country": None},
        {"customer_id": None},
        {"customer_id": None},
        {"stock_code": "a"},
        {"invoice_date": "2024-01-10 09:00:00.000001"},
    )
    result = duplicates.deduplicate(lines)
    assert column(result.flagged, "copy_of") == [None, 1, None, 3, None, None]
    assert column(result.kept(), "removed_copies") == [1, 1, 0, 0]


def test_description_mode_is_case_insensitive_and_breaks_ties_lexicographically(
    any_session,
):
    lines = typed(
        any_session,
        *(
            {"description": text}
            for text in ("mug", " MUG ", "cup", "Cup", "bowl", " ")
        ),
        {"stock_code": "B", "description": None},
        {"stock_code": None, "description": "stray"},
        {"stock_code": None, "description": None},
    )
    master = descriptions.product_master(lines)
    assert rows(master) == [(None, "STRAY"), ("A", "CUP")]
    imputed = descriptions.impute_description(lines, master).changes(["description"])
    assert rows(imputed) == [(6, " ", "CUP")]


def test_description_variants_distinguish_typos_from_unrelated_names(spark):
    texts = ("RED MUG", "RED MUG", "RED MUG𝄞", "RDE MUG", "DAMAGED")
    variants = descriptions.find_description_variants(
        typed(spark, *({"description": t} for t in texts))
    )
    assert rows(variants, "description", "typo_distance") == [
        ("DAMAGED", None),
        ("RDE MUG", 2),
        ("RED MUG𝄞", 1),
    ]


def test_customer_fill_uses_lexicographic_max_per_invoice_excluding_placeholder(
    any_session,
):
    lines = typed(
        any_session,
        *(
            {"customer_id": customer_id}
            for customer_id in ("9", "10", "UNKNOWN", " ", None)
        ),
        {"invoice_no": None, "customer_id": "5"},
        {"invoice_no": None, "customer_id": None},
        {"invoice_no": "101", "customer_id": None},
    )
    filled = customers.fill_customer_from_invoice(lines).changes(["customer_id"])
    assert rows(filled) == [(4, " ", "9"), (5, None, "9")]


def test_capping_truncates_preserves_sign_and_only_affects_adjustments(spark):
    lines = typed(
        spark, *({"quantity": quantity} for quantity in (-(2**31), 8, -7, 900))
    )
    transaction_type = when(col("row_id") == 4, "SALE").otherwise("STOCK_ADJUSTMENT")
    capped = capping.cap_adjustments(
        lines.withColumn("transaction_type", transaction_type), Decimal("7.9")
    )
    assert rows(capped.changes(["quantity"])) == [(1, -(2**31), -7), (2, 8, 7)]


def test_imputes_median_price_rounded_half_up_for_valid_sales_only(any_session):
    lines = typed(
        any_session,
        *({"unit_price": price} for price in ("1.0001", "1.0002", "-9", "0")),
        {"unit_price": "0", "quantity": 0},
        {"unit_price": "0", "invoice_no": "c1"},
        {"unit_price": "0", "stock_code": "B"},
    )
    flagged = prices.flag_zero_price(label_transactions(lines))
    update = prices.impute_zero_price(flagged, prices.median_price(lines))
    assert rows(update.changes(["unit_price"])) == [(4, 0, Decimal("1.0002"))]
    assert column(update.lines(), "flag_zero_price") == [None, None, None, 2, 1, 1, 1]


def test_distinguishes_misplaced_decimals_from_high_prices(spark):
    unit_prices = [*["2.50"] * 5, "255", "0.24", "12"]
    lines = typed(
        spark,
        *({"unit_price": price} for price in unit_prices),
        *({"unit_price": price, "stock_code": "RARE"} for price in ("1", "1", "100")),
    )
    actual = rows(
        prices.find_misplaced_decimal_prices(lines), "row_id", "places", "likely_price"
    )
    assert actual == [(6, 2, Decimal("2.55")), (7, -1, Decimal("2.4"))]
