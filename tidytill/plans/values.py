"""The three steps that determine a line's final transaction type, quantity and price."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tidytill.functions.lines import is_transaction_type
from tidytill.operators import capping, prices, returns
from tidytill.operators.audit import Deletion, Update
from tidytill.operators.loading import is_parsed
from tidytill.plans.options import CleaningOptions
from tidytill.scale.concurrency import run_concurrently
from tidytill.scale.scratch import materialize
from tidytill.schemas import RETURN

Steps = dict[str, Update]


def label_and_cluster_by_defect(
    deduplication: Deletion, options: CleaningOptions
) -> DataFrame:
    """Label transaction types and sort each partition by defect type before writing.

    Each repair affects a few percent of the lines. With this sort order within the files, Parquet
    page statistics let it skip reading the rest.
    """
    labelled = returns.label_transactions(deduplication.flagged, options.credit_prefix)
    sort_key = (
        when(~is_parsed(), 0)
        .when(col("deleted"), 1)
        .when(is_transaction_type(RETURN), 2)
    )
    sort_key = sort_key.when(col("unit_price") <= 0, 3)
    if "description" in labelled.columns:
        sort_key = sort_key.when(col("description").isNull(), 4)
    return labelled.sortWithinPartitions(sort_key.otherwise(5))


@dataclass(frozen=True)
class ValueRules:
    """Table-wide lookups and statistics for classification, capping and price imputation.

    None of the three steps affects another's statistics, so all are computed concurrently.
    """

    options: CleaningOptions
    nearest_sales: DataFrame
    threshold: Decimal | None
    medians: DataFrame

    @classmethod
    def measure(cls, labelled: DataFrame, options: CleaningOptions) -> "ValueRules":
        """Compute statistics from deduplicated lines. Materialize them first: each one scans them."""

        def find_nearest_sales() -> DataFrame:
            return returns.nearest_sales(
                labelled, options.match_days, options.match_known_only
            )

        stats = run_concurrently(
            labelled.sparkSession,
            lambda: materialize(find_nearest_sales(), "nearest-sales"),
            lambda: capping.collect_threshold(labelled, options.cap_percentile),
            lambda: materialize(prices.median_price(labelled), "medians"),
        )
        return cls(options, *stats)

    def apply(self, labelled: DataFrame) -> Steps:
        """Resolve transaction types, then cap adjustments, then impute zero prices."""
        classified = returns.settle_returns(labelled, self.nearest_sales)
        cap_update = capping.cap_adjustments(classified, self.threshold)
        flagged = prices.flag_zero_price(
            cap_update.lines(), self.options.fill_zero_flag
        )
        return {
            "cap_adjustments": cap_update,
            "impute_zero_price": prices.impute_zero_price(flagged, self.medians),
        }
