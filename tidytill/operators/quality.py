"""Data quality reporting: defect counts before and after cleaning, and monthly trends."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    month,
    trunc,
    try_divide,
    year,
)

from tidytill.functions.parsing import parse_column
from tidytill.schemas import QUALITY_COUNTS, UNKNOWN

BEFORE_CLEANING = "BeforeCleaning"
AFTER_CLEANING = "AfterCleaning"


def _count_defects(
    lines: DataFrame, phase: str, is_customer_missing: Column
) -> DataFrame:
    return lines.agg(
        lit(phase).alias("phase"),
        count("*").alias("total_rows"),
        count_if(is_customer_missing).alias("null_customer"),
        count_if(parse_column(lines, "unit_price") == 0).alias("zero_price"),
        count_if(parse_column(lines, "quantity") < 0).alias("negative_qty"),
    )


def measure_quality_before(lines: DataFrame) -> DataFrame:
    """Return the pre-cleaning report row, counting null customer IDs as missing."""
    return _count_defects(lines, BEFORE_CLEANING, col("customer_id").isNull())


def measure_quality_after(clean_df: DataFrame) -> DataFrame:
    """Return the post-cleaning report row, counting ``UNKNOWN`` customer IDs as missing."""
    return _count_defects(clean_df, AFTER_CLEANING, col("customer_id") == UNKNOWN)


def reconcile_row_counts(
    clean_df: DataFrame, deleted_log: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    """Return one row with the row counts of the clean table, deletion log and quarantine."""
    outputs = {
        "rows_clean": clean_df,
        "rows_deleted_log": deleted_log,
        "rows_quarantine": quarantine_df,
    }
    tagged_dfs = (df.select(lit(name).alias("place")) for name, df in outputs.items())
    return reduce(DataFrame.unionByName, tagged_dfs).agg(
        *(count_if(col("place") == name).alias(name) for name in outputs)
    )


def compute_quality_trend(report_df: DataFrame) -> DataFrame:
    """Compute monthly defect rates per phase after dropping incomplete and duplicate rows."""
    rate_exprs = [
        try_divide(F.sum(metric), F.sum("total_rows")).alias(f"{metric}_rate")
        for metric in QUALITY_COUNTS
        if metric != "total_rows"
    ]
    monthly_rates = (
        report_df.dropna(subset=list(QUALITY_COUNTS))
        .distinct()
        .groupBy(
            trunc(col("report_date").cast("date"), "month").alias("report_month"),
            "phase",
        )
        .agg(count("*").alias("reports"), *rate_exprs)
    )
    month_index = year("report_month") * 12 + month("report_month")
    previous_month_window = (
        Window.partitionBy("phase").orderBy(month_index).rangeBetween(-1, -1)
    )
    return monthly_rates.withColumn(
        "previous_zero_price_rate", F.max("zero_price_rate").over(previous_month_window)
    )
