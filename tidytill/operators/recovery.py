"""Repair unparsable or missing values when the intended value is unambiguous."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    replace,
    struct,
    trim,
)

from tidytill.functions.parsing import (
    BLANK_TIME,
    read_price,
    read_quantity,
    read_time,
    timestamp_ntz_lit,
)
from tidytill.functions.text import is_blank, trim_to_null
from tidytill.operators.audit import Update, audited_update
from tidytill.operators.loading import is_parsed, parse_all
from tidytill.scale.skew import join_lookup, prefilter_by_key_hash, prefilter_with_bloom
from tidytill.schemas import LINE_COLUMNS


def repair_unparsed(rejected_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Repair and parse rejected rows, adding a ``recovered`` flag and raw values as ``received``.

    Parsable values are kept. Unparsable quantities are stripped of commas and one trailing ``.0``
    or `` pcs``, and prices of one leading currency symbol. Unparsable dates are replaced with the
    invoice's earliest valid, non-blank date in ``raw_df``. Values that still fail become null.
    """
    typed_df = parse_all(rejected_df.withColumn("received", struct(*LINE_COLUMNS)))
    needs_date = col("invoice_date").isNull()
    invoice_dates = raw_df.select(
        "source_row_id", trim_to_null("invoice_no").alias("invoice_no"), "invoice_date"
    )
    earliest_dates = (
        prefilter_by_key_hash(
            invoice_dates, typed_df.filter(needs_date), ["invoice_no"]
        )
        .groupBy("invoice_no")
        .agg(F.min(read_time("invoice_date", reject_blank=True)).alias("earliest"))
    )
    quantity_text = replace(trim("received.quantity"), lit(","))
    repairs = {
        "quantity": read_quantity(
            regexp_replace(quantity_text, r"(\.0| pcs)\z", ""), reject_blank=True
        ),
        "invoice_date": col("earliest"),
        "unit_price": read_price(
            regexp_replace(trim("received.unit_price"), r"^\p{Sc}", "")
        ),
    }
    return (
        join_lookup(typed_df, earliest_dates, ["invoice_no"], where=needs_date)
        .withColumns({name: coalesce(name, repair) for name, repair in repairs.items()})
        .select("row_id", *LINE_COLUMNS, is_parsed().alias("recovered"), "received")
    )


def date_blank_lines(lines: DataFrame) -> Update:
    """Replace the ``BLANK_TIME`` placeholder in typed rows with the invoice's latest date."""
    needs_date = (col("invoice_date") == timestamp_ntz_lit(BLANK_TIME)) & ~is_blank(
        "invoice_no"
    )
    invoice_dates = lines.select("row_id", "invoice_no", "invoice_date")
    latest_dates = (
        prefilter_with_bloom(
            invoice_dates, invoice_dates.filter(needs_date), ["invoice_no"]
        )
        .groupBy("invoice_no")
        .agg(F.max("invoice_date").alias("_latest"))
    )
    joined_df = join_lookup(lines, latest_dates, ["invoice_no"], where=needs_date)
    return audited_update(
        joined_df, "invoice_date", col("_latest"), needs_date, helpers=["_latest"]
    )
