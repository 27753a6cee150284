"""Tests for model accuracy on held-out data and for reproducibility."""

import math
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, pmod, when

from tests.support.frames import column, make_dataframe, rows, typed
from tidytill.models import anomalies, forecast, prices, segments, verdicts
from tidytill.operators.prices import find_misplaced_decimal_prices
from tidytill.queries import predictions
from tidytill.schemas import REVIEW_SCHEMA
from tidytill.sources.inputs import read_input, typed_lines
from tidytill.sources.tables import Table


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def test_price_model_beats_median_baseline(spark, data_dir, tmp_path):
    predicted = predictions.learned_price_imputation(
        spark, data_dir, tmp_path
    ).toPandas()

    lines = typed_lines(spark, data_dir).toPandas().astype({"unit_price": float})
    is_credit = lines.invoice_no.fillna("").str.upper().str.startswith("C")
    sales = lines[(lines.quantity > 0) & (lines.unit_price > 0) & ~is_credit]
    medians = (
        sales[sales.invoice_date < "2024-10-01"]
        .groupby("stock_code")
        .unit_price.median()
    )
    holdout = sales.merge(predicted).join(
        medians.rename("usual"), "stock_code", "inner"
    )
    model_error = np.abs(np.log(holdout.predicted_price / holdout.unit_price)).mean()
    baseline_error = np.abs(np.log(holdout.usual / holdout.unit_price)).mean()

    assert model_error <= 0.7 * baseline_error
    metrics = rows(Table(spark, tmp_path / "price_errors").read())
    assert metrics == [pytest.approx((len(holdout), model_error, baseline_error))]


def test_saved_price_model_ignores_post_cutoff_prices_and_partitioning(
    spark, data_root, tmp_path
):
    cutoff = datetime(2024, 10, 1)
    lines = typed_lines(spark, data_root / "sf0.001")
    is_holdout = (col("invoice_date") >= "2024-10-01") & (col("unit_price") > 0)
    altered = lines.withColumn(
        "unit_price", when(is_holdout, 1).otherwise(col("unit_price"))
    )

    def train_and_predict(model_name, df):
        prices.PriceModel(spark, tmp_path / model_name).train(df, before=cutoff)
        saved_model = prices.PriceModel(spark, tmp_path / model_name)
        predicted = saved_model.predict(prices.select_sales_for_prediction(df, cutoff))
        return rows(predicted, "row_id", "predicted_price")

    assert train_and_predict("plain", lines) == train_and_predict(
        "altered", altered.repartition(5)
    )


def test_return_classifier_meets_holdout_auc_without_label_leakage(
    spark, data_dir, tmp_path
):
    scored = predictions.learned_return_verdicts(spark, data_dir, tmp_path)
    scores_by_label = (
        scored.filter("held_out").toPandas().groupby("label").return_probability
    )
    score_diffs = np.subtract.outer(
        *(
            scores_by_label.get_group(label).values
            for label in ("RETURN", "STOCK_ADJUSTMENT")
        )
    )
    auc = (np.sign(score_diffs).mean() + 1) / 2

    assert auc >= 0.78
    metrics = Table(spark, tmp_path / "verdict_score").read().first()
    assert metrics["area_under_roc"] == pytest.approx(auc)

    reviews = read_input(spark, data_dir, "return_reviews")
    train_reviews = reviews.join(
        scored.filter("held_out"), "row_id", "left_anti"
    ).repartition(3)
    dataset = verdicts.build_return_dataset(
        typed_lines(spark, data_dir), train_reviews, datetime(2024, 7, 1)
    )
    reference_model = verdicts.ReturnClassifier(spark, tmp_path / "blind")
    reference_model.train(dataset)
    assert rows(reference_model.weights.read()) == rows(
        Table(spark, tmp_path / "verdict_model").read()
    )


def test_segments_are_compact_and_deterministic(spark, data_dir):
    lines = typed_lines(spark, data_dir)
    result = segments.segment_customers(lines)
    customers = result.toPandas()
    features = np.log1p(
        customers[["recency_days", "active_days", "spend"]].astype(float)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    sq_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(features)), customers.segment - 1
    ]

    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.45 * (features.values**2).sum()
    assert rows(segments.segment_customers(lines.repartition(5))) == rows(result)


def test_flags_entry_errors_but_not_typical_wholesale_orders(spark):
    rng = Random(1)

    def make_order(customer_id, pack_size):
        price = f"{rng.uniform(1.8, 2.2):.2f}"
        packs = rng.randint(1, 3)
        return {
            "customer_id": customer_id,
            "quantity": pack_size * packs,
            "unit_price": price,
        }

    # Synthetic entry errors: a misplaced decimal point, and a wholesale quantity for a small shop.
    entry_errors = [{"unit_price": "200"}, {"quantity": 600}]
    retail_orders = [make_order(str(rng.randrange(10)), 2) for _ in range(600)]
    wholesale_orders = [make_order("77", 200) for _ in range(60)]
    scores = anomalies.score_line_anomalies(
        typed(spark, *entry_errors, *retail_orders, *wholesale_orders)
    )
    flagged = rows(scores.dropna(subset="suspect"), "row_id", "suspect")
    assert flagged == [(1, "PRICE"), (2, "QUANTITY")]


def test_flags_misplaced_decimals_with_high_recall_and_low_flag_rate(spark, data_dir):
    lines = typed_lines(spark, data_dir)
    scores = anomalies.score_line_anomalies(lines)
    flagged_ids = set(column(scores.dropna(subset="suspect"), "row_id"))
    error_ids = set(column(find_misplaced_decimal_prices(lines), "row_id"))
    assert len(error_ids & flagged_ids) >= 0.9 * len(error_ids) > 0
    assert len(flagged_ids) <= 0.05 * lines.count()


def test_injected_price_errors_rank_highest_and_zero_prices_are_flagged_separately(
    spark, data_dir
):
    lines = typed_lines(spark, data_dir)
    price = col("unit_price")
    # Inject synthetic errors: 1 row in 250 has its price multiplied or divided by 100.
    bucket = when(price > 0, pmod(F.hash("row_id"), lit(500)))
    corrupted_price = (
        when(bucket == 0, price * 100)
        .when(bucket == 1, price / 100)
        .cast("decimal(18,4)")
    )
    injected_ids = set(column(lines.filter(corrupted_price > 0), "row_id"))
    lines = lines.withColumn("unit_price", coalesce(corrupted_price, price))
    scores = anomalies.score_line_anomalies(lines)

    top_anomalies = scores.orderBy(desc("anomaly_score")).limit(lines.count() // 100)
    assert (
        len(injected_ids & set(column(top_anomalies, "row_id")))
        >= 0.9 * len(injected_ids)
        > 30
    )
    assert set(rows(scores.filter(price <= 0), "unpriced", "price_score")) == {
        (True, 0)
    }
    assert scores.filter((price > 0) & col("unpriced")).isEmpty()


def test_return_features_include_prior_sales_of_any_age(spark):
    returns = ({"quantity": -5, "stock_code": code} for code in "AB")
    lines = typed(spark, {"invoice_date": "2021-01-10"}, *returns)
    dataset = verdicts.build_return_dataset(
        lines, make_dataframe(spark, REVIEW_SCHEMA, []), datetime(2024, 7, 1)
    )
    old_sale_features, no_sale_features = column(dataset, "facts")
    assert (old_sale_features[-4:], no_sale_features[-4:]) == (
        [1, 1, 1, 10],
        [0, 0, 0, 0],
    )


def make_weekly_sales(spark, sales):
    """Build a net sales DataFrame from (stock code, weeks since 2021-01-04, quantity) tuples."""
    records = [
        (code, date(2021, 1, 4) + timedelta(weeks=week), quantity)
        for code, week, quantity in sales
    ]
    return spark.createDataFrame(
        records, "stock_code string, invoice_day date, net_quantity long"
    )


def test_forecast_covers_all_products_and_origin_ignores_one_week_spike(spark):
    steady_sales = [
        (f"P{product}", week, 10) for product in range(4) for week in range(156)
    ]
    spike_sales = [(f"F{product}", 20, 1) for product in range(100)]
    net_sales = make_weekly_sales(
        spark, [*steady_sales, *spike_sales, (None, 0, 3), ("misdated", 900, 3)]
    )
    forecasts = forecast.forecast_net_sales(net_sales)

    assert forecasts.count() == 106 * 8
    first_week = forecasts.filter(
        "weeks_ahead = 1 AND stock_code IN ('P0', 'misdated')"
    )
    assert rows(first_week, "week_start", "forecast_quantity") == [
        (date(2024, 1, 1), 0),
        (date(2024, 1, 1), pytest.approx(10, rel=0.03)),
    ]
    earlier_forecasts = forecast.forecast_net_sales(
        net_sales, 1, last_day=date(2022, 1, 9)
    )
    assert set(column(earlier_forecasts, "week_start")) == {date(2022, 1, 10)}


def test_seasonality_is_stable_when_history_reaches_one_year(spark):
    def forecast_next_week(weeks):
        sales = [
            (f"P{n}", week, 30 if week < 5 else 10) for n in range(20) for week in weeks
        ]
        return (
            forecast.forecast_net_sales(make_weekly_sales(spark, sales), 1)
            .first()
            .forecast_quantity
        )

    assert forecast_next_week(range(1, 52)) == pytest.approx(
        forecast_next_week(range(52)), rel=0.15
    )
    assert forecast_next_week(range(1, 52)) > 15


def test_backtest_actuals_include_new_and_null_stock_codes(spark):
    sales = [("old", week, 10) for week in range(30)] + [("new", 28, 7), (None, 29, 2)]
    weekly_metrics = forecast.backtest_forecast(make_weekly_sales(spark, sales))
    assert column(weekly_metrics, "actual_quantity") == [10] * 6 + [17, 12]


def test_forecast_captures_seasonality_and_ignores_misdated_rows(spark):
    start_date = date(2023, 1, 2)

    def compute_demand(week):
        return round(1000 + 500 * math.sin(2 * math.pi * week / 52))

    history = [
        (f"P{product}", start_date + timedelta(weeks=week), compute_demand(week))
        for product in range(30)
        for week in range(104)
    ]
    schema = "stock_code string, invoice_day date, net_quantity long"
    misdated = [
        ("P0", date(2025, 6, 1), 5),
        *((f"P{n}", date(9999, 12, 31), 5) for n in range(30)),
    ]
    net_sales = spark.createDataFrame(history + misdated, schema)
    forecasts = forecast.forecast_net_sales(net_sales).filter("stock_code = 'P0'")
    assert rows(forecasts, "week_start", "forecast_quantity") == [
        (
            start_date + timedelta(weeks=week),
            pytest.approx(compute_demand(week), rel=0.02),
        )
        for week in range(104, 112)
    ]


def test_forecast_beats_recent_mean_baseline_on_holdout_weeks(spark, data_dir):
    weekly_metrics = predictions.forecast_accuracy(spark, data_dir).toPandas()
    assert (
        weekly_metrics.forecast_error.mean() < weekly_metrics.recent_mean_error.mean()
    )
    assert weekly_metrics.share_in_range.mean() >= 0.8
