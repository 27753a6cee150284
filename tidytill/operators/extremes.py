"""Quantity outliers: delete unmatched reversals and detect late reversals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    desc,
    lit,
    octet_length,
    struct,
    timestamp_diff,
    when,
)

from tidytill.functions.lines import line_amount, abs_quantity
from tidytill.functions.parsing import parse_column
from tidytill.operators.audit import Deletion, audited_delete
from tidytill.scale.scratch import materialize, materialize_if_large
from tidytill.scale.sizes import compact_for_write
from tidytill.scale.skew import join_lookup, with_preceding_aggregates

# A quantity is extreme when its absolute value exceeds this threshold.
EXTREME_QUANTITY = 1000


def drop_orphan_extremes(
    lines: DataFrame, threshold: int = EXTREME_QUANTITY
) -> Deletion:
    """Delete raw or typed rows with a quantity below ``-threshold`` and no offsetting sale.

    An offsetting sale has the negated quantity and the same customer, product, price and
    timestamp. Strings are compared as stored, and null or unparsable values never match.
    """
    quantity = parse_column(lines, "quantity")
    is_extreme = abs_quantity(quantity) > threshold
    if dict(lines.dtypes)["quantity"] == "string":
        # Check the length first to skip parsing: nearly all values are too short to be extreme.
        is_extreme = (octet_length("quantity") >= len(str(threshold))) & is_extreme
    is_extreme = is_extreme.eqNullSafe(True)
    parsed_keys = {
        "_units": abs_quantity(quantity),
        "_time": parse_column(lines, "invoice_date"),
        "_price": parse_column(lines, "unit_price"),
    }
    join_keys = ["customer_id", "stock_code", *parsed_keys]

    # Both sides of a match have extreme quantities, so all other rows can bypass the join.
    extreme_df = materialize_if_large(
        compact_for_write(lines.filter(is_extreme)), "extremes"
    ).withColumns(parsed_keys)
    sales_df = extreme_df.filter(quantity > 0).select(
        *join_keys, lit(True).alias("_explained")
    )
    deletion = audited_delete(
        join_lookup(extreme_df, sales_df.distinct(), join_keys, is_final=True),
        (quantity < 0) & col("_explained").isNull(),
        helpers=[*parsed_keys, "_explained"],
    )
    non_extreme_df = lines.filter(~is_extreme).withColumn("deleted", lit(False))
    return Deletion(
        non_extreme_df.unionByName(materialize(deletion.flagged, "screened"))
    )


def find_late_reversals(
    lines: DataFrame, threshold: int = EXTREME_QUANTITY, max_hours: int = 168
) -> DataFrame:
    """Return extreme reversals that cleaning deletes even though they offset a recent sale.

    The sale then still counts toward revenue. Each reversal is as-of matched to the latest
    offsetting sale at or before its timestamp, with ties broken by lowest ``row_id``. Reversals
    matched at the same timestamp are not deleted, so they are not reported.
    """
    match_keys = ["customer_id", "stock_code", "unit_price", "units"]
    extreme_df = (
        lines.filter(~col("quantity").between(-threshold, threshold))
        .withColumn("units", abs_quantity())
        .select("row_id", "quantity", "invoice_date", *match_keys)
        .dropna(subset=match_keys)
    )
    sale = struct("invoice_date", bitwise_not("row_id").alias("preference"), "row_id")
    matched_df = with_preceding_aggregates(
        extreme_df,
        match_keys,
        order=["invoice_date", desc("quantity"), "row_id"],
        sale=(F.max, when(col("quantity") > 0, sale)),
    )
    delay_micros = timestamp_diff("MICROSECOND", "sale.invoice_date", "invoice_date")
    return matched_df.filter(
        (col("quantity") < 0) & delay_micros.between(1, max_hours * 3600 * 10**6)
    ).select(
        col("row_id").alias("reversal_row"),
        col("sale.row_id").alias("sale_row"),
        timestamp_diff("SECOND", "sale.invoice_date", "invoice_date").alias(
            "delay_seconds"
        ),
        (-line_amount()).alias("sale_amount"),
    )
