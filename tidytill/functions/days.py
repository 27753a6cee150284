"""Date filters built from invoice lines, for partition pruning and predicate pushdown."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    expr,
    lit,
    sequence,
    unix_date,
)

from tidytill.functions.lines import invoice_day, year_month


@dataclass(frozen=True)
class Days:
    """A mapping from epoch day to month. Its size is bounded by the date range, not row count."""

    month_by_day: dict[int, int]

    @classmethod
    def around(cls, lines: DataFrame, margin: int = 0) -> "Days":
        """Collect all dates within ``margin`` days of any invoice date in ``lines``."""
        day = col("day")
        days_df = (
            lines.select(invoice_day().alias("day"))
            .distinct()
            .select(explode(sequence(unix_date(day) - margin, unix_date(day) + margin)))
            .toDF("day")
        )
        return cls(
            dict(days_df.select(day, year_month(date_from_unix_date(day))).collect())
        )

    def months(self) -> list[int]:
        """Return the sorted distinct months as ``yyyyMM`` integers, such as 202403."""
        return sorted(set(self.month_by_day.values()))

    def has_line(self) -> Column:
        """Return a predicate matching lines dated on one of these days."""
        days = sorted(self.month_by_day)
        ts = col("invoice_date")
        if not days:
            return lit(False)
        start, end = (date_from_unix_date(lit(day)) for day in (days[0], days[-1] + 1))
        # The IN list makes the range redundant, but only the range enables Parquet page skipping.
        in_range = (ts >= start.cast("timestamp_ntz")) & (
            ts < end.cast("timestamp_ntz")
        )
        days_sql = ", ".join(map(str, days))
        return in_range & expr(f"unix_date(CAST(invoice_date AS DATE)) IN ({days_sql})")
