"""Streaming jobs that upsert running totals into keyed tables.

Spark's state store holds the totals and emits only those updated by each micro-batch. There is no
watermark, because lines must be counted however late they arrive; state is one row per group.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tidytill.functions.lines import (
    days_until_loaded,
    invoice_day,
    is_return,
    line_amount,
    has_known_customer,
)
from tidytill.functions.text import is_blank
from tidytill.functions.totals import sum_where
from tidytill.operators.descriptions import (
    count_descriptions,
    select_most_frequent_descriptions,
)
from tidytill.schemas import WORKING_SCHEMA
from tidytill.sources.keyed import KeyedTable
from tidytill.streaming.arrivals import StreamJob

# A line loaded more than this many calendar days after its invoice counts as late.
ON_TIME_THRESHOLD_DAYS = 2


class _RunningTotals(StreamJob):
    schema = WORKING_SCHEMA
    output_mode = "update"
    table_name: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.totals = KeyedTable(spark, f"{output}/{self.table_name}", self.keys)

    def store(self, batch_df: DataFrame, label: str) -> None:
        self._merge_totals(batch_df)

    def result(self) -> DataFrame:
        """Return the current running totals."""
        return self.totals.read()

    def _merge_totals(self, batch_df: DataFrame) -> DataFrame:
        coalesced_df = batch_df.coalesce(self.spark.sparkContext.defaultParallelism)
        # No label is passed, because a retried batch must be evaluated for Spark to commit its
        # state. The batch contains full totals rather than deltas, so the upsert is idempotent.
        return self.totals.merge(coalesced_df)


class DailySales(_RunningTotals):
    """Provisional sales and returns per product and invoice day, before any cleaning."""

    table_name = "daily_sales"
    keys = ("stock_code", "invoice_day")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy("stock_code", invoice_day().alias("invoice_day")).agg(
            sum_where(~is_return(), line_amount()).alias("sale_revenue"),
            sum_where(is_return(), line_amount()).alias("return_revenue"),
            F.sum(line_amount()).alias("net_revenue"),
            F.sum("quantity").alias("net_quantity"),
        )


class LoadQuality(_RunningTotals):
    """Counts of data quality issues per load day."""

    table_name = "load_quality"
    keys = ("load_day",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(col("load_date").cast("date").alias("load_day")).agg(
            count("*").alias("total_rows"),
            count_if(~has_known_customer()).alias("missing_customer"),
            count_if(is_blank("description")).alias("missing_description"),
            count_if(col("unit_price") == 0).alias("zero_price"),
            count_if(col("quantity") < 0).alias("negative_qty"),
            count_if(days_until_loaded() > ON_TIME_THRESHOLD_DAYS).alias("late_rows"),
        )


class ProductMaster(_RunningTotals):
    """Maintains each product's most frequent description.

    Counts are kept for every description, since any of them could become the most frequent. After
    each micro-batch, only the products whose counts changed are recomputed.
    """

    table_name = "description_votes"
    keys = ("stock_code", "description")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.master = KeyedTable(spark, f"{output}/product_master", ["stock_code"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return count_descriptions(stream_df)

    def store(self, batch_df: DataFrame, label: str) -> None:
        counts_df = self.totals.read_matching(
            self._merge_totals(batch_df), ["stock_code"]
        )
        self.master.merge(select_most_frequent_descriptions(counts_df), label=label)

    def result(self) -> DataFrame:
        """Return each product's top description, with its count and the product's total count."""
        return self.master.read()
