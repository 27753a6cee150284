"""Imputation of missing customer IDs and countries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    greatest,
    lit,
    trim,
    when,
)

from tidytill.functions.lines import invoice_day, has_known_customer
from tidytill.functions.text import is_blank, trim_to_null
from tidytill.operators.audit import Update, audited_set, audited_update
from tidytill.scale.scratch import materialize
from tidytill.scale.skew import join_lookup
from tidytill.schemas import UNKNOWN


def fill_unknown_customer(lines: DataFrame) -> Update:
    """Replace null and blank customer IDs in raw or typed rows with the ``UNKNOWN`` placeholder."""
    return audited_set(lines, "customer_id", UNKNOWN, is_blank("customer_id"))


def with_invoice_customer(
    lines: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Add ``invoice_customer``, the invoice's maximum customer ID, to rows missing a customer.

    IDs are compared as strings. The placeholder is excluded because it would sort above every
    real ID. Candidate IDs come from ``source_df``, which defaults to ``lines``.
    """
    is_missing = is_blank("customer_id")
    # Few invoices have both known and missing customers, which keeps the lookup small.
    customer_lookup = (
        (lines if source_df is None else source_df)
        .groupBy("invoice_no")
        .agg(
            F.max(when(has_known_customer(), col("customer_id"))).alias(
                "invoice_customer"
            ),
            bool_or(is_missing).alias("needed"),
        )
        .filter("needed")
        .drop("needed")
        .dropna()
    )
    return join_lookup(
        lines, materialize(customer_lookup, "donors"), ["invoice_no"], where=is_missing
    )


def apply_invoice_customer(enriched_df: DataFrame) -> Update:
    """Fill ``customer_id`` from the column added by :func:`with_invoice_customer`."""
    invoice_customer = col("invoice_customer")
    return audited_update(
        enriched_df,
        "customer_id",
        invoice_customer,
        invoice_customer.isNotNull(),
        helpers=["invoice_customer"],
    )


def fill_customer_from_invoice(lines: DataFrame) -> Update:
    """Fill missing customer IDs with the maximum known ID on the same invoice, if any."""
    return apply_invoice_customer(with_invoice_customer(lines))


def fill_missing_customers(lines: DataFrame) -> Update:
    """Fill missing customer IDs with the invoice's maximum known ID, defaulting to ``UNKNOWN``."""
    fill_value = coalesce("invoice_customer", lit(UNKNOWN))
    enriched_df = with_invoice_customer(lines)
    is_missing = is_blank("customer_id")
    return audited_update(
        enriched_df, "customer_id", fill_value, is_missing, helpers=["invoice_customer"]
    )


def fill_country_from_customer(lines: DataFrame) -> Update:
    """Fill a known customer's missing country with their maximum non-blank country, or null."""
    country_lookup = (
        lines.filter(has_known_customer() & ~is_blank("country"))
        .groupBy("customer_id")
        .agg(F.max("country").alias("_donor"))
    )
    needs_country = has_known_customer() & is_blank("country")
    return audited_update(
        join_lookup(lines, country_lookup, ["customer_id"], where=needs_country),
        "country",
        col("_donor"),
        needs_country,
        helpers=["_donor"],
    )


def find_invoice_conflicts(lines: DataFrame) -> DataFrame:
    """Return invoices with conflicting customers, countries or days, where imputation is unsafe."""
    customer = trim_to_null("customer_id")
    variant_counts = (
        lines.filter(~is_blank("invoice_no"))
        .groupBy(
            trim("invoice_no").alias("invoice_no"),
            when(customer != UNKNOWN, customer).alias("customer"),
            trim_to_null("country").alias("country"),
            invoice_day().alias("day"),
        )
        .count()
    )
    return (
        variant_counts.groupBy("invoice_no")
        .agg(
            F.sum("count").alias("total_rows"),
            count_distinct("customer").alias("customers"),
            count_distinct("country").alias("countries"),
            count_distinct("day").alias("invoice_days"),
        )
        .filter(greatest("customers", "countries", "invoice_days") > 1)
    )
