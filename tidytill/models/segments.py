"""Cluster customers by recency, frequency and monetary value (RFM).

k-means runs on one feature vector per customer. The vectors are first repartitioned and sorted by
customer, so the segments are deterministic regardless of input partitioning.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
    unix_date,
)

from tidytill.functions.lines import (
    invoice_day,
    is_credit_note,
    line_amount,
    has_known_customer,
)
from tidytill.scale.concurrency import run_concurrently
from tidytill.scale.scratch import materialize

NUM_SEGMENTS = 5

_RFM_COLUMNS = ("recency_days", "active_days", "spend")
_CUSTOMERS_PER_TASK = 250_000
# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3, 4)


def compute_rfm_features(lines: DataFrame) -> DataFrame:
    """Compute days since last purchase, active days and total spend from each known customer's paid sales."""
    is_paid_sale = (col("quantity") > 0) & (col("unit_price") > 0) & ~is_credit_note()
    customers = materialize(
        lines.filter(is_paid_sale & has_known_customer())
        .groupBy("customer_id")
        .agg(
            F.max(invoice_day()).alias("last_day"),
            count_distinct(invoice_day()).alias("active_days"),
            F.sum(line_amount()).alias("spend"),
        ),
        "buyers",
    )
    latest_day = lit(customers.agg(F.max(unix_date("last_day"))).first()[0]).cast("int")
    recency = (latest_day - unix_date("last_day")).alias("recency_days")
    return customers.select("customer_id", recency, "active_days", "spend")


def _standardize_features(rfm: DataFrame) -> list[Column]:
    """Log-transform each RFM feature and scale it to mean 0 and variance 1, or to 0 if constant."""
    log_features = [log1p(name) for name in _RFM_COLUMNS]
    # Round to nine places, because the last bits of a floating-point sum depend on summation order.
    moments = [
        array(F.round(avg(x), 9), F.round(stddev_pop(x), 9)) for x in log_features
    ]
    return [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(log_features, rfm.agg(*moments).first())
    ]


def _fit_cluster_centres(
    rfm: DataFrame, features: Sequence[Column], num_clusters: int
) -> list[list[float]]:
    num_partitions = math.ceil(rfm.count() / _CUSTOMERS_PER_TASK)
    vectors = (
        rfm.repartition(num_partitions, "customer_id")
        .sortWithinPartitions("customer_id")
        .select(array_to_vector(array(*features)).alias("features"))
    )
    k_means = partial(KMeans, k=num_clusters, maxIter=50, tol=0.005)
    fit_jobs = [partial(k_means(seed=seed).fit, vectors) for seed in _SEEDS]
    models = run_concurrently(rfm.sparkSession, *fit_jobs)
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return [centre.round(9).tolist() for centre in best_model.clusterCenters()]


def segment_customers(lines: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add a ``segment`` to :func:`compute_rfm_features`, from 1 to ``num_segments`` by ascending mean spend."""
    rfm = compute_rfm_features(lines)
    if rfm.isEmpty():
        return rfm.withColumn("segment", lit(None).cast("int"))
    features = _standardize_features(rfm)
    centres = _fit_cluster_centres(rfm, features, num_segments)
    distances = array(
        *(
            sum((x - coord) ** 2 for x, coord in zip(features, centre))
            for centre in centres
        )
    )
    clustered = rfm.withColumn(
        "cluster", array_position(distances, array_min(distances))
    )

    cluster_spend = clustered.groupBy("cluster").agg(avg("spend").alias("mean_spend"))
    ranked_clusters = [
        row["cluster"]
        for row in cluster_spend.orderBy("mean_spend", "cluster").take(num_segments)
    ]
    segment = array_position(lit(ranked_clusters), col("cluster")).cast("int")
    return clustered.withColumn("segment", segment).drop("cluster")
