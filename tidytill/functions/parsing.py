"""Strict parsers for quantity, timestamp and price strings.

Spark's casts are too lenient for financial data: they accept ``2e1`` as a price, ``2024`` as a
timestamp and tabs as padding. Each parser therefore validates the format first. Invalid input
returns null and never fails a job, with ANSI mode on or off.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    when,
)
from pyspark.sql.types import StringType

from tidytill.schemas import PRICE, VALUE_TYPES

# Defaults for blank quantities and timestamps. A blank price is invalid.
BLANK_QUANTITY = 0
BLANK_TIME = datetime(1900, 1, 1)
EARLIEST_TIME = datetime(1753, 1, 1)

_INTEGER = r"^[+-]?\d++\z"
_DECIMAL = r"^[+-]?(?:\d++\.?\d*+|\.\d++)\z"
_TIME_OF_DAY = r"(?:[ T]\d\d?:\d\d(?::\d\d(?:\.\d{1,6})?)?)?"
_ISO_TIME = rf"^\d{{4}}-\d\d-\d\d{_TIME_OF_DAY}\z"
_MONTH_FIRST_TIME = rf"^(\d\d?)/(\d\d?)/(\d{{4}})({_TIME_OF_DAY})\z"


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal independent of the session and system time zones."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the column's expression, but it
    does not push one below an ``explode``.
    """
    return explode(array(value))


def read_quantity(text: Column | str, reject_blank: bool = False) -> Column:
    """Parse an optionally signed 32-bit integer."""
    trimmed = trim(text)
    quantity = when(trimmed.rlike(_INTEGER), trimmed.try_cast("int"))
    return quantity if reject_blank else quantity.when(trimmed == "", BLANK_QUANTITY)


def read_time(text: Column | str, reject_blank: bool = False) -> Column:
    """Parse ``yyyy-MM-dd`` or ``M/d/yyyy`` with an optional time, rejecting years before 1753."""
    trimmed = trim(text)
    normalized = when(
        trimmed.rlike(_ISO_TIME) & (trimmed >= str(EARLIEST_TIME.year)), trimmed
    ).when(
        regexp_extract(trimmed, _MONTH_FIRST_TIME, 3) >= str(EARLIEST_TIME.year),
        regexp_replace(trimmed, _MONTH_FIRST_TIME, "$3-$1-$2$4"),
    )
    if not reject_blank:
        normalized = normalized.when(trimmed == "", BLANK_TIME.isoformat())
    return normalized.try_cast("timestamp_ntz")


def read_price(text: Column | str) -> Column:
    """Parse a plain decimal, ignoring commas and rounding half away from zero to four places."""
    number = replace(trim(text), lit(","))
    return when(number.rlike(_DECIMAL), number.try_cast(PRICE))


def parse_column(lines: DataFrame, name: str, reject_blank: bool = False) -> Column:
    """Parse a quantity, timestamp or price column if it is a string; otherwise cast it."""
    if not isinstance(lines.schema[name].dataType, StringType):
        return col(name).try_cast(VALUE_TYPES[name])
    if name == "unit_price":
        return read_price(name)
    parser = {"quantity": read_quantity, "invoice_date": read_time}[name]
    return parser(name, reject_blank)
