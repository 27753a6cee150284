"""History of processed lines, stored so that a micro-batch reads only the dates it needs."""

from pyspark.sql import DataFrame, SparkSession

from tidytill.functions.days import Days
from tidytill.functions.lines import year_month
from tidytill.sources.tables import Table

_MONTH_COLUMN = "year_month"


class LineHistory:
    """Typed invoice lines, partitioned by month and sorted by invoice date within each file."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, partition_by=[_MONTH_COLUMN])

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._table.exists()

    def append(self, lines_df: DataFrame, label: str) -> DataFrame:
        """Append a batch, unless its label is already committed, and return it as stored."""
        self._table.pack(order=["invoice_date"])
        df = lines_df.withColumn(_MONTH_COLUMN, year_month("invoice_date"))
        stored_df = self._table.append(
            df.sortWithinPartitions(_MONTH_COLUMN, "invoice_date"), label
        )
        return stored_df.drop(_MONTH_COLUMN)

    def read(self) -> DataFrame:
        """Return all stored lines."""
        return self._table.read().drop(_MONTH_COLUMN)

    def on(self, days: Days) -> DataFrame:
        """Return the lines invoiced on the given days, pruning partitions by month."""
        df = self._table.read()
        return df.filter(df[_MONTH_COLUMN].isin(days.months()) & days.has_line()).drop(
            _MONTH_COLUMN
        )
