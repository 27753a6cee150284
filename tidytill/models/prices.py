"""Predict sale prices to impute zero prices more accurately than the product median does.

Price adjustments are percentages, such as a volume discount or a markup for walk-in customers or
a new year. The model is therefore additive in log price. It uses the product median as a baseline,
and each later stage fits one table of effects to the residuals of the previous stages. All sums
are over integers, so training is deterministic regardless of partitioning.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    trim,
    when,
    year,
)

from tidytill.functions.lines import is_credit_note, has_known_customer
from tidytill.functions.parsing import timestamp_ntz_lit
from tidytill.functions.text import normalize_text
from tidytill.operators.prices import median_price
from tidytill.scale.scratch import materialize, materialize_if_large
from tidytill.scale.sizes import is_broadcastable
from tidytill.scale.skew import join_lookup
from tidytill.sources.tables import Table

IMPUTE = "IMPUTE"
TEST = "TEST"

# Logarithms are stored as fixed-point integers, in millionths.
_SCALE = 1_000_000


@dataclass(frozen=True)
class _EffectStage:
    """A model stage that fits one effect per key as the mean of its clipped residuals.

    Clipping limits the influence of outliers such as a misplaced decimal point. ``prior_lines``
    shrinks the effects of rare keys towards zero.
    """

    name: str
    keys: tuple[str, ...]
    clip: float
    prior_lines: int


_STAGES = (
    _EffectStage(
        "terms", ("quantity_band", "has_account", "years_back"), clip=0.5, prior_lines=1
    ),
    _EffectStage("product", ("stock_code",), clip=0.4, prior_lines=0),
    _EffectStage("market", ("market",), clip=0.2, prior_lines=20),
    _EffectStage("account", ("account",), clip=0.2, prior_lines=3),
)


def _sales(lines: DataFrame) -> DataFrame:
    return lines.filter((col("quantity") > 0) & ~is_credit_note())


def _scaled_log(price_column: str) -> Column:
    return F.round(log(price_column) * _SCALE).cast("long")


def _with_features(lines: DataFrame, last_year: int) -> DataFrame:
    # Bands start at 1, 2, 3, 4, 6, 8, 12, 16, 24 and so on, where pack discounts tend to begin.
    power_of_two = F.pow(lit(2), floor(log2("quantity")))
    return lines.withColumns(
        {
            "quantity_band": (
                floor(col("quantity") / power_of_two * 2) * power_of_two / 2
            ).cast("long"),
            "has_account": has_known_customer(),
            "years_back": greatest(last_year - year("invoice_date"), lit(0)),
            "market": normalize_text("country"),
            "account": when(has_known_customer(), trim("customer_id")),
        }
    )


def _materialize_if_shuffled(lookup: DataFrame, joined: DataFrame) -> DataFrame:
    """Materialize a shuffle join. A broadcast join is cheaper for later stages to recompute."""
    return joined if is_broadcastable(lookup) else materialize(joined, "prices")


class PriceModel:
    """A price model persisted to a directory, so later runs can predict without retraining."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def exists(self) -> bool:
        """Return whether training has completed."""
        return self._table("summary").exists()

    def train(self, lines: DataFrame, before: datetime) -> None:
        """Train on the positively priced sales dated before the given time."""
        if self.exists():
            raise FileExistsError(f"{self._path} already holds a trained model")
        is_training_row = (col("unit_price") > 0) & (
            col("invoice_date") < timestamp_ntz_lit(before)
        )
        sales = _sales(lines).filter(is_training_row)
        last_year = (before - timedelta(microseconds=1)).year

        medians = self._table("medians").replace(median_price(sales))
        feature_columns = sorted({key for stage in _STAGES for key in stage.keys})
        residual = _scaled_log("unit_price") - _scaled_log("median_price")
        residuals = (
            join_lookup(_with_features(sales, last_year), medians, ["stock_code"])
            .filter(col("median_price").isNotNull())
            .select("row_id", *feature_columns, residual.alias("residual"))
        )
        residuals = materialize_if_large(residuals, "residuals")
        for stage in _STAGES:
            effects = self._table(stage.name).replace(self._fit(residuals, stage))
            if stage is not _STAGES[-1]:
                residuals = self._deduct(residuals, effects, stage)

        mean_log_price = avg(_scaled_log("median_price").cast("decimal(18,0)")).cast(
            "long"
        )
        self._table("summary").create(
            medians.agg(
                coalesce(mean_log_price, lit(0)).alias("typical_log_price"),
                lit(last_year).alias("last_year"),
            )
        )

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add ``predicted_price`` and, for products seen in training, their ``median_price``."""
        summary = self._table("summary").read().first()
        baseline = coalesce(
            _scaled_log("median_price"), lit(summary["typical_log_price"])
        )
        features = _with_features(sales, summary["last_year"])
        lookup = self._table("medians").read()
        scored = join_lookup(features, lookup, ["stock_code"]).withColumn(
            "log_price", baseline
        )
        for stage in _STAGES:
            scored = _materialize_if_shuffled(lookup, scored)
            lookup = self._table(stage.name).read()
            scored = (
                join_lookup(scored, lookup, stage.keys)
                .withColumn("log_price", col("log_price") + coalesce("effect", lit(0)))
                .drop("effect")
            )
        predicted_price = exp(col("log_price") / _SCALE).alias("predicted_price")
        return scored.select(*sales.columns, "median_price", predicted_price)

    def _table(self, name: str) -> Table:
        return Table(self._spark, f"{self._path}/{name}")

    @staticmethod
    def _fit(residuals: DataFrame, stage: _EffectStage) -> DataFrame:
        limit = lit(round(stage.clip * _SCALE))
        clipped = least(greatest("residual", -limit), limit)
        effect = F.round(F.sum(clipped) / (count("*") + stage.prior_lines)).cast("long")
        return residuals.groupBy(*stage.keys).agg(effect.alias("effect"))

    @staticmethod
    def _deduct(
        residuals: DataFrame, effects: DataFrame, stage: _EffectStage
    ) -> DataFrame:
        new_residual = col("residual") - coalesce("effect", lit(0))
        updated = (
            join_lookup(residuals, effects, stage.keys)
            .withColumn("residual", new_residual)
            .drop("effect")
        )
        return _materialize_if_shuffled(effects, updated)


def select_sales_for_prediction(lines: DataFrame, test_start: datetime) -> DataFrame:
    """Select sales and set ``line_use``: ``IMPUTE`` if priced 0, ``TEST`` if priced and in the test period."""
    is_test_row = (col("unit_price") > 0) & (
        col("invoice_date") >= timestamp_ntz_lit(test_start)
    )
    line_use = when(col("unit_price") == 0, IMPUTE).when(is_test_row, TEST)
    return (
        _sales(lines)
        .withColumn("line_use", line_use)
        .filter(col("line_use").isNotNull())
    )


def price_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the model and the median on test lines of known products."""

    def mean_abs_log_error(prediction_column: str) -> Column:
        return avg(F.abs(log(prediction_column) - log("unit_price")))

    test_set = predictions.filter(
        (col("line_use") == TEST) & col("median_price").isNotNull()
    )
    return test_set.agg(
        count("*").alias("test_lines"),
        mean_abs_log_error("predicted_price").alias("model_error"),
        mean_abs_log_error("median_price").alias("median_error"),
    )
