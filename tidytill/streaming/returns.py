"""Streaming job that incrementally matches returns to sales."""

from pyspark.sql import DataFrame, SparkSession

from tidytill.functions.days import Days
from tidytill.functions.lines import is_transaction_type
from tidytill.operators.returns import (
    MATCH_COLUMNS,
    MATCH_DAYS,
    MATCH_KEYS,
    get_first_daily_sales,
    label_transactions,
    compute_return_verdicts,
)
from tidytill.scale.concurrency import run_concurrently
from tidytill.scale.scratch import materialize
from tidytill.scale.skew import prefilter_by_key_hash
from tidytill.schemas import RETURN, WORKING_SCHEMA
from tidytill.sources.keyed import KeyedTable
from tidytill.streaming.arrivals import StreamJob
from tidytill.streaming.history import LineHistory


class ClassifyReturns(StreamJob):
    """Classifies each return and updates its verdict when a sale closer in date arrives.

    Sales can match however late they arrive, so a stream-stream join could never evict state.
    Instead, the returns and one candidate sale per join key and day are stored by date, and each
    micro-batch reprocesses only the dates and keys it affects.
    """

    schema = WORKING_SCHEMA

    def __init__(self, spark: SparkSession, output: str, max_days: int = MATCH_DAYS):
        super().__init__(spark, output)
        self.verdicts = KeyedTable(spark, f"{output}/verdicts", ["return_row"])
        self._returns = LineHistory(spark, f"{output}/returns")
        self._sales = LineHistory(spark, f"{output}/sales")
        self._max_days = max_days

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return label_transactions(stream_df).select(*MATCH_COLUMNS)

    def store(self, batch_df: DataFrame, label: str) -> None:
        returns_df, sales_df = run_concurrently(
            self.spark,
            lambda: self._returns.append(
                batch_df.filter(is_transaction_type(RETURN)), label
            ),
            lambda: self._sales.append(get_first_daily_sales(batch_df), label),
        )
        new_df = returns_df.unionByName(sales_df)
        in_window_df = self._returns.on(Days.around(new_df, self._max_days))
        affected_df = materialize(
            prefilter_by_key_hash(in_window_df, new_df, MATCH_KEYS), "affected-returns"
        )
        candidates_df = affected_df.unionByName(
            self._sales.on(Days.around(affected_df, self._max_days))
        )
        self.verdicts.merge(
            compute_return_verdicts(candidates_df, self._max_days), label=label
        )

    def result(self) -> DataFrame:
        """Return the current verdict for each return."""
        return self.verdicts.read()
