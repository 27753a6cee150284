"""Train and apply the statistical models."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tidytill.models import anomalies, forecast, prices, segments, verdicts
from tidytill.queries import sales
from tidytill.queries.outputs import resolve_output_folder
from tidytill.scale.scratch import materialize
from tidytill.sources.inputs import read_input, typed_lines
from tidytill.sources.tables import Table

_log = logging.getLogger(__name__)


def _report_score(metrics: DataFrame, path: str) -> None:
    saved_metrics = Table(metrics.sparkSession, path).replace(metrics)
    _log.info("%s: %s", path, saved_metrics.first().asDict())


def learned_price_imputation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: datetime = datetime(2024, 10, 1),
) -> DataFrame:
    """Predict prices for zero-priced sales and for a test set of recent priced sales.

    An existing model in ``output`` is reused without retraining. Test errors for the model and the
    product median baseline are logged and saved alongside it.
    """
    output = resolve_output_folder(spark, output)
    lines = typed_lines(spark, data_dir)
    model = prices.PriceModel(spark, f"{output}/price_model")
    if not model.exists():
        model.train(lines, before=test_from)
    predictions = model.predict(prices.select_sales_for_prediction(lines, test_from))
    saved_predictions = Table(spark, f"{output}/predicted_prices").replace(
        predictions.select(
            "row_id", "line_use", "predicted_price", "unit_price", "median_price"
        )
    )
    _report_score(prices.price_errors(saved_predictions), f"{output}/price_errors")
    return saved_predictions.drop("unit_price", "median_price")


def learned_return_verdicts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    held_out_from: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Predict the probability that a reviewer would label each return as genuine.

    An existing model in ``output`` is reused without retraining. Its AUC on the holdout set is
    logged and saved alongside it.
    """
    output = resolve_output_folder(spark, output)
    lines = typed_lines(spark, data_dir)
    reviews = read_input(spark, data_dir, "return_reviews")
    dataset = materialize(
        verdicts.build_return_dataset(lines, reviews, held_out_from), "cases"
    )
    model = verdicts.ReturnClassifier(spark, f"{output}/verdict_model")
    if not model.exists():
        model.train(dataset)
    predictions = model.predict(dataset).select(
        "row_id", "label", "held_out", "return_probability"
    )
    _report_score(verdicts.compute_holdout_auc(predictions), f"{output}/verdict_score")
    return predictions


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group known customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(typed_lines(spark, data_dir))


def line_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each typed line's quantity and price are for its product and customer."""
    return anomalies.score_line_anomalies(typed_lines(spark, data_dir))


def net_sales_forecast(
    spark: SparkSession, data_dir: str, last_day: str | None = None
) -> DataFrame:
    """Forecast each product's net quantity for the next eight weeks from daily net sales.

    The horizon starts after the week of ``last_day`` (ISO date), or else the last full sales week.
    """
    cutoff_date = last_day and date.fromisoformat(last_day)
    return forecast.forecast_net_sales(
        sales.net_sales(spark, data_dir), last_day=cutoff_date
    )


def forecast_accuracy(
    spark: SparkSession, data_dir: str, last_day: str | None = None
) -> DataFrame:
    """Backtest the forecast on the last eight weeks against a naive baseline."""
    cutoff_date = last_day and date.fromisoformat(last_day)
    return forecast.backtest_forecast(
        sales.net_sales(spark, data_dir), last_day=cutoff_date
    )
