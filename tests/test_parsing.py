"""Tests for parsing strings into typed values. The malformed inputs are synthetic test data."""

from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.support import by_hand
from tests.support.frames import column, raw, rows, typed
from tests.support.sessions import new_session
from tidytill.functions.parsing import parse_column
from tidytill.functions.text import is_blank, normalize_text
from tidytill.functions.text import normalize_text
from tidytill.operators import loading

PARSE_CASES = {
    "quantity": {
        " +5 ": 5,
        "-007": -7,
        "-2147483648": -(2**31),
        "  ": 0,
        **dict.fromkeys(
            [None, "2147483648", "5.0", "1,200", "2e2", "\t5", "5\n", "٥", "-"]
        ),
    },
    "unit_price": {
        "1,250.00": Decimal(1250),
        "2,55": Decimal(255),
        ".5": Decimal("0.5"),
        "3.": Decimal(3),
        "0.00004": Decimal(0),
        "-0.00005": Decimal("-0.0001"),
        "99999999999999.99994": Decimal("99999999999999.9999"),
        "0" * 50 + "1." + "9" * 50: Decimal(2),
        **dict.fromkeys(
            [None, "", ".", "2e1", "1.2.3", "NaN", "1d", "99999999999999.99995"]
        ),
    },
    "invoice_date": {
        "2024-02-29": datetime(2024, 2, 29),
        "12/1/2023 8:26": datetime(2023, 12, 1, 8, 26),
        "2024-03-10T02:30:00.000001": datetime(2024, 3, 10, 2, 30, 0, 1),
        "1/1/1753": datetime(1753, 1, 1),
        "9999-12-31 23:59:59": datetime(9999, 12, 31, 23, 59, 59),
        "": datetime(1900, 1, 1),
        **dict.fromkeys(
            [None, "2024", "2023-02-29", "2024-1-5", "13/1/2024", "1752-12-31"]
        ),
        **dict.fromkeys(
            ["2024-01-05 24:00", "2024-01-05 10:00:60", "2024-01-05 10:00:00Z"]
        ),
    },
}

_TIME_PATTERN = r"([ T][0-2]?[0-9]:[0-6][0-9](:[0-6][0-9](\.[0-9]{0,7})?)?)?"
_DATE_PATTERN = (
    r"((17|20)[0-9]{2}-[01]?[0-9]-[0-3][0-9]|[01]?[0-9]/[0-3]?[0-9]/(17|20)[0-9]{2})"
)
FUZZ_SPECS = {
    "quantity": (by_hand.read_quantity, r"[ \t]?[+-]{0,2}[0-9]{0,11}[ .,e]?"),
    "unit_price": (by_hand.read_price, r" ?[+-]?[0-9,]{0,17}\.{0,2}[0-9]{0,7}[ e]?"),
    "invoice_date": (by_hand.read_time, rf" ?{_DATE_PATTERN}{_TIME_PATTERN}[ Z]?"),
}


def read(spark, column_name, raw_values):
    lines = raw(spark, *({column_name: value} for value in raw_values))
    return column(lines.withColumn("value", parse_column(lines, column_name)), "value")


@pytest.mark.parametrize("name", PARSE_CASES)
@pytest.mark.parametrize("ansi, zone", [("true", "UTC"), ("false", "America/New_York")])
def test_parsing_is_independent_of_ansi_mode_and_time_zone(spark, name, ansi, zone):
    session = new_session(
        spark, {"spark.sql.ansi.enabled": ansi, "spark.sql.session.timeZone": zone}
    )
    assert (
        dict(zip(PARSE_CASES[name], read(session, name, PARSE_CASES[name])))
        == PARSE_CASES[name]
    )


@pytest.mark.parametrize("name", FUZZ_SPECS)
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(data=st.data())
def test_parsers_match_python_reference(spark, name, data):
    reference_parser, pattern = FUZZ_SPECS[name]
    raw_values = data.draw(
        st.lists(st.from_regex(pattern, fullmatch=True), min_size=40, max_size=40)
    )
    assert read(spark, name, raw_values) == list(map(reference_parser, raw_values))


def test_only_ascii_spaces_count_as_blank(spark):
    raw_values = [None, "", "  ", "\t", "\N{NO-BREAK SPACE}", " straße "]
    lines = raw(spark, *({"description": value} for value in raw_values))
    result = lines.withColumns(
        {"blank": is_blank("description"), "standard": normalize_text("description")}
    )
    assert column(result, "blank") == [True, True, True, False, False, False]
    assert column(result, "standard") == [None, None, None, *raw_values[3:5], "STRASSE"]


def test_only_description_and_customer_become_null_when_blank(spark):
    string_columns = (
        "invoice_no",
        "stock_code",
        "description",
        "customer_id",
        "country",
    )
    parsed = loading.parse_typed(raw(spark, dict.fromkeys(string_columns, " ")))
    assert rows(parsed, *string_columns) == [("", "", None, None, "")]


@pytest.mark.parametrize("reject_blanks, loaded", [(False, [1, 2, 3]), (True, [1])])
def test_each_row_is_either_parsed_or_unparsable(spark, reject_blanks, loaded):
    lines = raw(spark, {}, {"quantity": ""}, {"invoice_date": " "}, {"unit_price": ""})
    assert column(loading.parse_typed(lines, reject_blanks), "row_id") == loaded
    rejected = column(
        loading.find_unparsable_rows(lines, reject_blanks), "source_row_id"
    )
    assert loaded + rejected == [1, 2, 3, 4]
    assert rows(loading.count_parse_results(lines, reject_blanks)) == [
        (4, len(loaded), len(rejected))
    ]


def test_parsing_leaves_typed_rows_unchanged(spark):
    lines = typed(spark, {"invoice_date": "1700-01-01"}, {"quantity": -(2**31)})
    assert rows(loading.parse_typed(lines)) == rows(lines)


def test_quarantine_is_keyed_on_invoice_and_stock_code(spark):
    lines = raw(
        spark,
        {},
        {"invoice_no": " 100 ", "quantity": "n/a"},
        {"invoice_no": "101", "quantity": "n/a"},
        {"invoice_no": "101", "unit_price": None},
        {"invoice_no": None},
        {"invoice_no": ""},
    )
    assert column(loading.find_quarantine_rows(lines), "source_row_id") == [3, 4, 5]


def test_schema_violations_report_column_and_reason(spark):
    invalid_record = {
        "quantity": None,
        "invoice_date": " ",
        "unit_price": "free",
        "country": "x" * 101,
    }
    lines = raw(spark, {"country": f" {'𝄞' * 100} "}, invalid_record)
    assert rows(
        loading.find_schema_violations(lines), "source_row_id", "column_name", "reason"
    ) == [
        (2, "country", "TOO_LONG"),
        (2, "invoice_date", "BLANK"),
        (2, "quantity", "MISSING"),
        (2, "unit_price", "UNREADABLE"),
    ]


def test_generated_ids_are_unique_for_duplicates_and_stable(spark):
    lines_with_ids = loading.assign_row_id(
        raw(spark, *[{}] * 20).drop("source_row_id").repartition(3)
    )
    assert len(set(rows(lines_with_ids))) == 20
    assert rows(lines_with_ids.repartition(5)) == rows(lines_with_ids)


def test_uppercasing_ignores_jvm_locale(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        assert (
            spark.range(1).select(normalize_text(lit("café tin"))).first()[0]
            == "CAFÉ TIN"
        )
    finally:
        locale_class.setDefault(original_locale)
