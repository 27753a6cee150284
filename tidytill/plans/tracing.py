"""Row-level lineage and step-by-step reconciliation of totals for a cleaning run."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tidytill.functions.lines import line_amount
from tidytill.functions.totals import sum_where
from tidytill.operators.audit import Update
from tidytill.operators.loading import parse_typed
from tidytill.operators.reports import date_parts
from tidytill.plans.cleaning import Cleaning
from tidytill.scale.skew import join_lookup
from tidytill.schemas import TOTAL_TYPE


def trace_row_outcomes(cleaning: Cleaning) -> DataFrame:
    """Return each source line's ``fate``: ``EXTREME``, ``UNPARSED``, ``DUPLICATE`` or ``CLEAN``.

    ``kept_row_id`` identifies the surviving line in the clean table. A line is ``lost`` if it is
    neither loaded nor quarantined, and so appears in none of the run's outputs.
    """
    outcomes = cleaning.copies.flagged.select(
        col("row_id").alias("source_row_id"),
        when(col("deleted"), "DUPLICATE").otherwise("CLEAN").alias("fate"),
        coalesce("copy_of", "row_id").alias("kept_row_id"),
    )
    rejected_by_outcome = {
        "EXTREME": cleaning.screening.deleted(),
        "UNPARSED": cleaning.unparsable,
    }
    for outcome, lines in rejected_by_outcome.items():
        rejected = lines.select("source_row_id", lit(outcome).alias("fate"))
        outcomes = outcomes.unionByName(rejected, allowMissingColumns=True)
    quarantined_ids = cleaning.quarantine.select(
        "source_row_id", lit(True).alias("quarantined")
    )
    is_quarantined = col("quarantined").isNotNull()
    return join_lookup(outcomes, quarantined_ids, ["source_row_id"]).withColumns(
        {
            "quarantined": is_quarantined,
            "lost": (col("fate") == "UNPARSED") & ~is_quarantined,
        }
    )


def build_revenue_bridge(cleaning: Cleaning) -> DataFrame:
    """Return the total of all parsable lines, each step's effect and the clean total, per month.

    Each metric is summed from its own lines, so reconciling the bridge is an independent check.
    """

    def select_amounts(lines: DataFrame, amount: Column) -> DataFrame:
        return lines.select("invoice_date", amount.alias("amount"))

    def compute_deltas(update: Update) -> DataFrame:
        changes = update.changes(["quantity", "unit_price"], ids=["invoice_date"])
        old_amount = col("old_quantity") * col("old_unit_price")
        return select_amounts(
            changes, col("new_quantity") * col("new_unit_price") - old_amount
        )

    def parse_lines(lines: DataFrame) -> DataFrame:
        return parse_typed(lines, cleaning.options.reject_blanks)

    metrics = {
        "raw_amount": select_amounts(parse_lines(cleaning.source), line_amount()),
        "extremes_effect": select_amounts(
            parse_lines(cleaning.screening.deleted()), -line_amount()
        ),
        "duplicates_effect": select_amounts(cleaning.copies.deleted(), -line_amount()),
        "capping_effect": compute_deltas(cleaning.value_steps["cap_adjustments"]),
        "imputation_effect": compute_deltas(cleaning.value_steps["impute_zero_price"]),
        "clean_amount": select_amounts(cleaning.clean, col("line_amount")),
    }
    tagged_dfs = (df.withColumn("figure", lit(name)) for name, df in metrics.items())
    totals = [
        sum_where(col("figure") == name, "amount").cast(TOTAL_TYPE).alias(name)
        for name in metrics
    ]
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .withColumns(date_parts())
        .groupBy("invoice_year", "invoice_month")
        .agg(*totals)
    )


def compare_presets(old_clean: DataFrame, new_clean: DataFrame) -> DataFrame:
    """Return lines that appear in only one of two runs, or differ in customer, type or amount."""
    compared_columns = ("customer_id", "transaction_type", "line_amount")
    old, new = col("old"), col("new")
    joined = old_clean.select("row_id", struct(*compared_columns).alias("old")).join(
        new_clean.select("row_id", struct(*compared_columns).alias("new")),
        "row_id",
        "full",
    )
    diff_kind = (
        when(new.isNull(), "ONLY_OLD")
        .when(old.isNull(), "ONLY_NEW")
        .otherwise("CHANGED")
    )
    value_columns = [
        col(side)[name].alias(f"{side}_{name}")
        for name in compared_columns
        for side in ("old", "new")
    ]
    return joined.filter(~old.eqNullSafe(new)).select(
        "row_id", diff_kind.alias("difference"), *value_columns
    )
