"""Tests for column pruning, predicate pushdown and shuffle counts in physical plans."""

import re

import pytest

from tests.support.sessions import physical_plan, new_session
from tidytill.operators import duplicates, loading
from tidytill.queries.catalog import all_queries
from tidytill.sources.inputs import raw_lines, typed_lines


@pytest.fixture(scope="module")
def verbose(spark):
    return new_session(spark, {"spark.sql.maxMetadataStringLength": "1000"})


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def columns_read(plan):
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    "name, expected_shuffles, columns",
    [
        ("label_transactions", 0, "row_id invoice_no quantity"),
        (
            "derive_report_columns",
            0,
            "row_id quantity unit_price invoice_date customer_id",
        ),
        ("quantity_bounds", 1, "quantity"),
        ("anonymous_invoices", 1, "invoice_no customer_id"),
        ("approx_distribution_profile", 1, "quantity unit_price"),
        ("daily_defect_alerts", 2, "quantity unit_price invoice_date"),
        ("zero_price_by_product", 2, "stock_code quantity unit_price"),
    ],
)
def test_query_prunes_columns_and_has_expected_shuffles(
    verbose, data_root, name, expected_shuffles, columns
):
    plan = physical_plan(all_queries()[name].run(verbose, data_root / "sf0.001"))
    assert count_shuffles(plan) == expected_shuffles
    assert columns_read(plan) == set(columns.split())


def test_filter_is_pushed_down_to_scan(verbose, data_root):
    query = all_queries()["zero_price_by_product"].run(verbose, data_root / "sf0.001")
    assert "EqualTo(unit_price,0.0000)" in physical_plan(query)


def test_parses_each_value_once_without_shuffle(verbose, data_root):
    parsed = loading.parse_typed(raw_lines(verbose, data_root / "sf0.001"))
    plan = physical_plan(parsed.filter("quantity > 0 AND unit_price > 0"))
    assert (count_shuffles(plan), plan.count("RLIKE")) == (0, 3)


def test_deduplication_uses_one_shuffle(verbose, data_root):
    result = duplicates.deduplicate(typed_lines(verbose, data_root / "sf0.001"))
    assert count_shuffles(physical_plan(result.flagged)) == 1
