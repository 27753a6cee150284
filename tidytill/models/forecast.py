"""Forecast weekly net quantity per product.

Most products sell too rarely to estimate their own seasonality, so one seasonal curve is pooled
across all products. A product's level is then its exponentially weighted, seasonally adjusted mean
since its first sale, with missing weeks treated as zero. That is a ratio of weighted sums, so a
single aggregation fits all products at once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    element_at,
    floor,
    greatest,
    inline,
    lag,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from tidytill.functions.parsing import BLANK_TIME
from tidytill.functions.totals import sum_where
from tidytill.scale.scratch import materialize

WEEKS_AHEAD = 8
# A gap of more than this many weeks ends a trading period; later rows start a new one.
MAX_GAP_WEEKS = 13

_WEEKS_PER_YEAR = 52
_HALF_LIFE_WEEKS = 26
_SEASON_HALF_LIFE_YEARS = 3
# A week's seasonal factor is averaged with this many weeks on either side.
_SEASON_SMOOTHING = 2
# Number of product-week observations at which a seasonal factor is shrunk halfway towards 1.
_SEASON_PRIOR = 5
# Z-score for a two-sided 80% prediction interval under a normal distribution.
_INTERVAL_Z_SCORE = 1.2816
_RECENT_WEEKS = 4
# Weeks start on Monday and are indexed from the one containing Thursday, 1 January 1970.
_EPOCH_OFFSET_DAYS = 3


def get_week_index(day: date) -> int:
    """Return the index of the week containing ``day``."""
    return (day.toordinal() - date(1970, 1, 1).toordinal() + _EPOCH_OFFSET_DAYS) // 7


def aggregate_weekly_quantities(net_sales: DataFrame) -> DataFrame:
    """Sum daily net sales by product and ``week``, and materialize the result for reuse."""
    day_index = unix_date("invoice_day") + _EPOCH_OFFSET_DAYS
    weekly_sales = net_sales.groupBy(
        "stock_code", floor(day_index / 7).alias("week")
    ).agg(
        F.sum("net_quantity").alias("quantity"),
        F.max(pmod(day_index, lit(7))).alias("last_weekday"),
    )
    return materialize(weekly_sales, "weekly")


def find_last_complete_week(
    weekly_sales: DataFrame, max_gap_weeks: int = MAX_GAP_WEEKS
) -> int:
    """Return the last week of the longest trading period, or the previous week if it is partial.

    A mistyped year or a placeholder date forms its own short period. Each week counts once
    regardless of volume, so no single week can skew the result.
    """
    # These windows only process one row per calendar week.
    week_window = Window.orderBy("week")
    is_new_period = col("week") - lag("week").over(week_window) > max_gap_weeks + 1
    latest_weeks = (
        weekly_sales.groupBy("week")
        .agg(F.max("last_weekday").alias("last_weekday"))
        .withColumn("resumes", is_new_period)
        .withColumn("spell", count_if("resumes").over(week_window))
        .withColumn("spell_weeks", count("*").over(Window.partitionBy("spell")))
        .orderBy(desc("spell_weeks"), desc("week"))
        .take(_RECENT_WEEKS)
    )
    if not latest_weeks:
        return 0
    expected_last_weekday = max(row["last_weekday"] for row in latest_weeks)
    return latest_weeks[0]["week"] - (
        latest_weeks[0]["last_weekday"] < expected_last_weekday
    )


@dataclass(frozen=True)
class _Season:
    """Seasonal factors for the 52 weeks of a year, indexed by weeks before the forecast origin."""

    factors: Sequence[float]

    @classmethod
    def measure(cls, history: DataFrame) -> "_Season":
        """Estimate each week's sales relative to the annual mean, shrunk towards 1 for sparse data."""
        weight = 0.5 ** (floor(col("age") / _WEEKS_PER_YEAR) / _SEASON_HALF_LIFE_YEARS)
        weekly_stats = (
            history.dropna(subset="age")
            .groupBy("age")
            .agg(
                F.sum(greatest("quantity", lit(0))).alias("sold"), count("*").alias("n")
            )
            .groupBy(col("age") % _WEEKS_PER_YEAR)
            .agg(
                array(
                    F.sum(weight * col("sold")), F.sum(weight), F.sum(weight * col("n"))
                )
            )
        )
        sums = dict(weekly_stats.take(_WEEKS_PER_YEAR))
        smoothed_sales, credibilities = [], []
        for week in range(_WEEKS_PER_YEAR):
            window = range(week - _SEASON_SMOOTHING, week + _SEASON_SMOOTHING + 1)
            sales, weeks, sample_size = map(
                sum, zip(*(sums.get(n % _WEEKS_PER_YEAR, (0, 0, 0)) for n in window))
            )
            smoothed_sales.append(sales / (weeks or 1))
            credibilities.append(sample_size / (sample_size + _SEASON_PRIOR))
        estimates = list(zip(smoothed_sales, credibilities))
        mean = sum(sales * credibility for sales, credibility in estimates) / (
            sum(credibilities) or 1
        )
        return cls(
            [
                1 + credibility * (sales - mean) / (mean or 1)
                for sales, credibility in estimates
            ]
        )

    def at(self, age: int) -> float:
        return self.factors[age % _WEEKS_PER_YEAR]


def _decay_weight(age: Column | int) -> Column | float:
    return 0.5 ** (age / _HALF_LIFE_WEEKS)


def _sum_seasonal_weights(factors: Sequence[float], max_age: Column) -> Column:
    """Sum the decay-weighted seasonal factors for ages up to ``max_age`` as a geometric series."""
    cumulative_weights = list(
        accumulate(_decay_weight(age) * factor for age, factor in enumerate(factors))
    )
    decay = _decay_weight(max_age - max_age % _WEEKS_PER_YEAR)
    full_years_sum = (
        cumulative_weights[-1] * (1 - decay) / (1 - _decay_weight(_WEEKS_PER_YEAR))
    )
    return full_years_sum + decay * lit(cumulative_weights)[max_age % _WEEKS_PER_YEAR]


def forecast(
    weekly_sales: DataFrame, origin: int, weeks_ahead: int = WEEKS_AHEAD
) -> DataFrame:
    """Forecast the weeks after ``origin`` for every product, using its history up to that week.

    Returns ``forecast_quantity`` and a prediction interval from ``low_quantity`` to
    ``high_quantity`` with coverage of about 80% or more. All three are non-negative. They are 0 for
    a product whose lines are all later than the origin or were loaded with a blank date.
    """
    week = col("week")
    is_observed = (week <= origin) & (week != get_week_index(BLANK_TIME))
    history = weekly_sales.withColumn(
        "age", when(is_observed, origin - week).cast("int")
    )
    seasonality = _Season.measure(history)

    quantity = col("quantity").cast("double")
    weight = _decay_weight(col("age"))
    weight_sum = _sum_seasonal_weights([1.0] * _WEEKS_PER_YEAR, F.max("age"))
    seasonal_weight_sum = _sum_seasonal_weights(seasonality.factors, F.max("age"))
    variance = (
        F.sum(weight * quantity**2) / weight_sum
        - (F.sum(weight * quantity) / weight_sum) ** 2
    )
    level = try_divide(F.sum(weight * quantity), seasonal_weight_sum)
    product_stats = history.groupBy("stock_code").agg(
        greatest(level, lit(0.0)).alias("level"),
        sqrt(greatest(variance, lit(0.0))).alias("deviation"),
    )

    horizon_factors = [
        struct(
            lit(horizon).alias("weeks_ahead"),
            lit(seasonality.at(-horizon)).alias("factor"),
        )
        for horizon in range(1, weeks_ahead + 1)
    ]
    week_start_day = (origin + col("weeks_ahead")) * 7 - _EPOCH_OFFSET_DAYS

    def estimate_quantity(z_score: float) -> Column:
        estimate = (col("level") + z_score * col("deviation")) * col("factor")
        return F.round(greatest(estimate, lit(0.0)), 3)

    return product_stats.select("*", inline(array(*horizon_factors))).select(
        "stock_code",
        date_from_unix_date(week_start_day).alias("week_start"),
        "weeks_ahead",
        estimate_quantity(0).alias("forecast_quantity"),
        estimate_quantity(-_INTERVAL_Z_SCORE).alias("low_quantity"),
        estimate_quantity(_INTERVAL_Z_SCORE).alias("high_quantity"),
    )


def forecast_net_sales(
    net_sales: DataFrame, weeks_ahead: int = WEEKS_AHEAD, last_day: date | None = None
) -> DataFrame:
    """Run :func:`forecast` from the week of ``last_day``, or :func:`find_last_complete_week` if unset."""
    weekly_sales = aggregate_weekly_quantities(net_sales)
    origin = (
        get_week_index(last_day) if last_day else find_last_complete_week(weekly_sales)
    )
    return forecast(weekly_sales, origin, weeks_ahead)


def backtest_forecast(
    net_sales: DataFrame, weeks_ahead: int = WEEKS_AHEAD, last_day: date | None = None
) -> DataFrame:
    """Hold out the last weeks, forecast them from earlier data and compare with all actual sales.

    Returns one row per horizon: the mean absolute error across products of the forecast and of a
    baseline that repeats the last four weeks' mean, and the prediction interval coverage. The last
    week is chosen as in :func:`forecast_net_sales`. New products are included with a forecast of 0.
    """
    weekly_sales = aggregate_weekly_quantities(net_sales)
    origin = (
        get_week_index(last_day) if last_day else find_last_complete_week(weekly_sales)
    ) - weeks_ahead
    horizon = col("week") - origin
    recent_mean = (
        sum_where(horizon.between(1 - _RECENT_WEEKS, 0), "quantity") / _RECENT_WEEKS
    )
    actual_sales = weekly_sales.groupBy(col("stock_code").alias("product")).agg(
        recent_mean.alias("recent"),
        array(
            *(sum_where(horizon == n + 1, "quantity") for n in range(weeks_ahead))
        ).alias("sold"),
    )
    actual = element_at("sold", col("weeks_ahead"))
    is_in_interval = actual.between(col("low_quantity"), col("high_quantity"))
    return (
        forecast(weekly_sales, origin, weeks_ahead)
        .join(actual_sales, col("stock_code").eqNullSafe(col("product")))
        .groupBy("weeks_ahead", "week_start")
        .agg(
            count("*").alias("products"),
            F.sum(actual).alias("actual_quantity"),
            F.round(F.sum("forecast_quantity"), 3).alias("forecast_quantity"),
            avg(F.abs(col("forecast_quantity") - actual)).alias("forecast_error"),
            avg(F.abs(col("recent") - actual)).alias("recent_mean_error"),
            avg(is_in_interval.cast("int")).alias("share_in_range"),
        )
    )
