"""Cap outlier quantities in stock adjustments."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tidytill.functions.lines import is_transaction_type, abs_quantity
from tidytill.operators.audit import Update, audited_update
from tidytill.scale.quantiles import compute_percentiles
from tidytill.schemas import STOCK_ADJUSTMENT

CAP_PERCENTILE = 0.99


def compute_quantity_threshold(
    lines: DataFrame, percentile: float = CAP_PERCENTILE
) -> DataFrame:
    """Return one row with ``threshold``, the exact percentile of absolute quantity over all lines."""
    quantities = lines.select(abs_quantity().alias("units"))
    return compute_percentiles(quantities, [], "units", {"threshold": percentile})


def collect_threshold(
    lines: DataFrame, percentile: float = CAP_PERCENTILE
) -> Decimal | None:
    """Collect :func:`compute_quantity_threshold` to the driver to avoid recomputing it downstream."""
    return compute_quantity_threshold(lines, percentile).first()["threshold"]


def cap_adjustments(lines: DataFrame, threshold: Decimal | None) -> Update:
    """Cap stock adjustment quantities at the integer part of the threshold, preserving their sign."""
    cap = lit(None if threshold is None else int(threshold)).cast("long")
    return audited_update(
        lines,
        "quantity",
        when(col("quantity") < 0, -cap).otherwise(cap),
        is_transaction_type(STOCK_ADJUSTMENT) & (abs_quantity() > cap),
    )
