"""Derived columns and predicates for typed invoice lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    lit,
    month,
    substring,
    upper,
    when,
    year,
)

from tidytill.functions.text import is_blank
from tidytill.schemas import KNOWN, UNKNOWN

# Invoice number prefix that identifies credit notes (case-insensitive).
CREDIT_PREFIX = "C"


def abs_quantity(quantity: Column | str = "quantity") -> Column:
    """Return the absolute quantity, cast to long first so the minimum int cannot overflow."""
    quantity = col(quantity) if isinstance(quantity, str) else quantity
    return F.abs(quantity.cast("long"))


def is_credit_note(prefix: str = CREDIT_PREFIX) -> Column:
    """Return whether the invoice number has the credit note prefix. Never null."""
    invoice_prefix = substring("invoice_no", 1, len(prefix))
    return coalesce(upper(invoice_prefix) == prefix.upper(), lit(False))


def is_return(prefix: str = CREDIT_PREFIX) -> Column:
    """Return whether the line is on a credit note or has a negative quantity."""
    return is_credit_note(prefix) | (col("quantity") < 0)


def is_transaction_type(*transaction_types: str) -> Column:
    """Return whether the line is labelled with one of the given transaction types."""
    return col("transaction_type").isin(*transaction_types)


def has_known_customer() -> Column:
    """Return whether ``customer_id`` is neither blank nor the placeholder. Never null."""
    return ~is_blank("customer_id") & (col("customer_id") != UNKNOWN)


def customer_type() -> Column:
    """Return ``UNKNOWN`` for the placeholder customer and ``KNOWN`` otherwise."""
    return when(col("customer_id") == UNKNOWN, UNKNOWN).otherwise(KNOWN)


def line_amount() -> Column:
    """Return signed quantity times unit price as an exact ``decimal(29,4)``."""
    return col("quantity") * col("unit_price")


def invoice_day() -> Column:
    """Return the date part of ``invoice_date``."""
    return col("invoice_date").cast("date")


def days_until_loaded() -> Column:
    """Return the number of calendar days from ``invoice_date`` to ``load_date``."""
    return datediff(col("load_date").cast("date"), invoice_day())


def year_month(timestamp: Column | str) -> Column:
    """Return the month as a ``yyyyMM`` integer, the partition key for stored lines."""
    return year(timestamp) * 100 + month(timestamp)
