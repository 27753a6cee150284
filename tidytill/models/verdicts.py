"""Classify which credit lines are real returns, using clerks' reviews as labels.

The model is a logistic regression on a dozen binary features of a line and the time gap to its
nearest sale. Lines with identical features are aggregated before fitting, so the fit costs the
same for any number of reviews and does not depend on partitioning.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    floor,
    inline,
    lit,
    log2,
    max_by,
    struct,
    try_divide,
    when,
)

from tidytill.functions.lines import (
    invoice_day,
    is_credit_note,
    is_transaction_type,
    abs_quantity,
    has_known_customer,
)
from tidytill.functions.parsing import timestamp_ntz_lit
from tidytill.functions.text import normalize_text
from tidytill.operators.descriptions import product_master
from tidytill.operators.returns import (
    MATCH_DAYS,
    label_transactions,
    nearest_sales,
    with_nearest_sale,
)
from tidytill.scale.quantiles import compute_value_positions
from tidytill.scale.scratch import materialize
from tidytill.scale.skew import join_lookup
from tidytill.schemas import RETURN, STOCK_ADJUSTMENT
from tidytill.sources.tables import Table

_INTERCEPT = "intercept"
_REG_PARAM = 0.002
# Pseudocount added to both classes for each feature combination, so neither has zero probability.
_SMOOTHING = 0.01


def _build_features() -> dict[str, Column]:
    has_sale = datediff("sale_day", invoice_day()) <= MATCH_DAYS
    flags = {
        "credit_note": is_credit_note(),
        "anonymous": ~has_known_customer(),
        "anonymous_credit_note": ~has_known_customer() & is_credit_note(),
        "zero_price": col("unit_price") == 0,
        "usual_description": normalize_text("description") == col("top_desc"),
        "positive_quantity": col("quantity") > 0,
        "several_units": abs_quantity() > 2,
        "dozens_of_units": abs_quantity() >= 24,
        "hundreds_of_units": abs_quantity() >= 100,
        "sold_before": has_sale,
        "sale_is_large_enough": has_sale & (abs_quantity() <= col("sale_qty")),
        "sale_is_undone_exactly": has_sale & (abs_quantity() == col("sale_qty")),
    }
    binary_features = {
        name: flag.eqNullSafe(True).cast("double") for name, flag in flags.items()
    }
    log2_gap = floor(log2(col("day_gap") + 1)).cast("double")
    return binary_features | {
        "doublings_of_gap": when(has_sale, log2_gap).otherwise(0.0)
    }


def build_return_dataset(
    lines: DataFrame, reviews: DataFrame, holdout_start: datetime
) -> DataFrame:
    """Build one row per return: features (``facts``), latest valid verdict (``label``) and ``held_out``."""
    labels = (
        reviews.filter(col("verdict").isin(RETURN, STOCK_ADJUSTMENT))
        .groupBy("row_id")
        .agg(max_by("verdict", struct("reviewed_at", "review_id")).alias("label"))
    )
    labelled_lines = label_transactions(lines)
    sale_matches = nearest_sales(labelled_lines, max_days=None)
    returns = with_nearest_sale(
        labelled_lines.filter(is_transaction_type(RETURN)), sale_matches
    )
    returns = join_lookup(returns, product_master(lines), ["stock_code"])
    return returns.select(
        "row_id",
        (col("invoice_date") >= timestamp_ntz_lit(holdout_start)).alias("held_out"),
        array(*_build_features().values()).alias("facts"),
    ).join(labels, "row_id", "left")


class ReturnClassifier:
    """A classifier persisted for later runs as one row of weights, named after the features."""

    def __init__(self, spark: SparkSession, path: str):
        self.weights = Table(spark, path)

    def exists(self) -> bool:
        """Return whether training has completed."""
        return self.weights.exists()

    def train(self, dataset: DataFrame) -> None:
        """Train on the labelled rows outside the holdout set. If there are none, all weights are 0."""
        weighted_labels = [
            struct(
                lit(float(verdict == RETURN)).alias("label"),
                (count_if(col("label") == verdict) + _SMOOTHING).alias("weight"),
            )
            for verdict in (RETURN, STOCK_ADJUSTMENT)
        ]
        # There are fewer than 100,000 feature combinations, so they fit in one sorted partition.
        feature_groups = (
            dataset.filter(col("label").isNotNull() & ~col("held_out"))
            .groupBy("facts")
            .agg(array(*weighted_labels).alias("tallies"))
            .repartition(1)
            .sortWithinPartitions("facts")
        )
        feature_groups = materialize(feature_groups, "fact-groups")
        names = [_INTERCEPT, *_build_features()]
        weights = [0.0] * len(names)
        if not feature_groups.isEmpty():
            features = array_to_vector("facts").alias("features")
            estimator = LogisticRegression(
                weightCol="weight", regParam=_REG_PARAM, tol=1e-4
            )
            model = estimator.fit(feature_groups.select(features, inline("tallies")))
            weights = [model.intercept, *model.coefficients.toArray().tolist()]
        columns = [lit(weight).alias(name) for name, weight in zip(names, weights)]
        self.weights.replace(
            dataset.sparkSession.range(1, numPartitions=1).select(*columns)
        )

    def predict(self, dataset: DataFrame) -> DataFrame:
        """Add ``return_probability``, the probability that a clerk would label the line a return."""
        weights = self.weights.read().first()
        terms = (
            col("facts")[index] * weights[name]
            for index, name in enumerate(_build_features())
        )
        log_odds = sum(terms, lit(weights[_INTERCEPT]))
        return dataset.withColumn("return_probability", 1 / (1 + exp(-log_odds)))


def compute_holdout_auc(predictions: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve on the labelled holdout set, counting ties as half."""
    holdout = predictions.filter(col("held_out") & col("label").isNotNull())
    score_column = "return_probability"
    positive_counts = holdout.groupBy(score_column).agg(
        count_if(col("label") == RETURN).alias("real")
    )
    ranked = compute_value_positions(holdout, [], score_column).join(
        positive_counts, score_column
    )

    mean_rank = col("below") + (col("occurrences") + 1) / 2
    num_positives = F.sum("real").cast("double")
    mann_whitney_u = (
        F.sum(col("real") * mean_rank) - num_positives * (num_positives + 1) / 2
    )
    num_pairs = num_positives * (F.sum("occurrences") - num_positives)
    return ranked.agg(
        coalesce(F.sum("occurrences"), lit(0)).alias("test_lines"),
        try_divide(mann_whitney_u, num_pairs).alias("area_under_roc"),
    )
