"""Conditional aggregates shared by the profiles and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def sum_where(condition: Column, value: Column | str | int = 1) -> Column:
    """Sum ``value`` over the rows that match ``condition``.

    Returns 0 when no rows match, and null only when the input is empty.
    """
    value = col(value) if isinstance(value, str) else value
    return F.sum(when(condition, value).otherwise(0))
