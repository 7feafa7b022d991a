"""Tests for model accuracy on held-out data and valid output across all input scenarios."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from tests.support import (
    check_scenarios,
    data_folder,
    make_df,
    march,
    sale,
    select,
    write_tables,
)
from tillbook import schemas
from tillbook.models import queries
from tillbook.models.release import build_hold_features

SAMPLE_SCALE = "sf0.01"

# Per job: reference SQL for its leading, model-independent columns, and a prediction range check.
SHAPES = {
    queries.impute_missing_quantity: (
        "SELECT product_id, vendor_id, count(*) - count(quantity_sold) FROM landing GROUP BY ALL",
        lambda row: 0 < row.predicted_quantity < math.inf,
    ),
    queries.suggest_missing_vendor: (
        "SELECT product_id, sale_currency, count(*) - count(vendor_id) FROM landing GROUP BY ALL",
        lambda row: row.suggested_vendor_id and 0 <= row.confidence <= 1,
    ),
    queries.predict_hold_release: (
        """
        SELECT DISTINCT
            sale_id, (sale_id IN (SELECT sale_id FROM landing)) IS TRUE, sale_id[-1] IN ('3', '7')
        FROM hold WHERE sale_id IS NOT NULL
        """,
        lambda row: 0 <= row.release_probability <= 1,
    ),
    queries.forecast_vendor_sales: (
        """
        WITH sold AS (FROM warehouse WHERE sale_id IS NOT NULL AND vendor_id IS NOT NULL)
        SELECT vendor_id, day::DATE, count(DISTINCT sale_id) FILTER (sold_at::DATE = day)
        FROM sold, range(DATE '2024-02-01', DATE '2024-02-15', INTERVAL 1 DAY) d(day)
        GROUP BY vendor_id, day HAVING min(sold_at) < '2024-02-01'
        """,
        lambda row: 0 <= row.forecast_sales < math.inf,
    ),
    queries.segment_vendors: (
        """
        SELECT vendor_id, count(*), count(DISTINCT product_id) FROM warehouse
        WHERE vendor_id IS NOT NULL AND sale_amount_usd > 0 AND isfinite(sale_amount_usd)
        GROUP BY ALL
        """,
        lambda row: row.segment in range(5),
    ),
    queries.score_unusual_sales: (
        "SELECT row_number() OVER () FROM (SELECT DISTINCT * FROM landing)",
        lambda row: 0 <= row.score < math.inf,
    ),
}


@pytest.mark.parametrize("job", SHAPES, ids=lambda job: job.__name__)
def test_each_entity_gets_one_prediction_in_range(job, scenarios):
    sql, is_in_range = SHAPES[job]

    def check(spark, data_dir):
        actual = job(spark, data_dir).collect()
        expected = select(sql, data_dir)
        assert len(actual) == len(expected)
        assert {row[: len(expected[0])] for row in actual} == set(expected)
        assert all(map(is_in_range, actual))

    check_scenarios(scenarios, check)


def test_imputed_quantities_beat_median_baseline(spark):
    data_dir = data_folder(SAMPLE_SCALE)
    predictions_df = queries.impute_missing_quantity(spark, data_dir)
    predicted = {row[:2]: row.predicted_quantity for row in predictions_df.collect()}
    test_rows = select(
        "SELECT product_id, vendor_id, quantity_sold FROM landing WHERE quantity_sold > 0",
        data_dir,
    )
    train_rows = select(
        "SELECT quantity_sold FROM warehouse WHERE quantity_sold > 0", data_dir
    )
    median = np.median(train_rows)
    error = np.mean([abs(math.log(predicted[row[:2]] / row[2])) for row in test_rows])
    assert error <= 0.6 * np.mean([abs(math.log(median / row[2])) for row in test_rows])


def test_saved_model_is_reused_until_retrained(spark, tmp_path):
    def suggest_vendor(training_vendor, **options):
        data_dir = write_tables(
            tmp_path / training_vendor,
            warehouse_sales=[sale("S1", 1.0, training_vendor)],
            sales_landing=[sale("S2", 1.0, None, pull_date=march(2))],
        )
        suggestions_df = queries.suggest_missing_vendor(
            spark, data_dir, f"{tmp_path}/models", **options
        )
        return suggestions_df.first().suggested_vendor_id

    assert [suggest_vendor("V1"), suggest_vendor("V2")] == ["V1", "V1"]
    assert suggest_vendor("V3", retrain=True) == "V3"


def test_vendor_suggestions_are_accurate_and_calibrated(spark):
    data_dir = data_folder(SAMPLE_SCALE)
    suggested = {
        row[:2]: row
        for row in queries.suggest_missing_vendor(spark, data_dir).collect()
    }
    test_rows = select(
        "SELECT product_id, sale_currency, vendor_id FROM landing WHERE vendor_id NOT NULL",
        data_dir,
    )
    accuracy = np.mean(
        [suggested[row[:2]].suggested_vendor_id == row[2] for row in test_rows]
    )
    assert accuracy >= 0.55
    assert (
        abs(np.mean([suggested[row[:2]].confidence for row in test_rows]) - accuracy)
        <= 0.15
    )


def test_hold_release_model_meets_minimum_auc(spark):
    sales = (
        queries.predict_hold_release(spark, data_folder(SAMPLE_SCALE))
        .where("is_test")
        .toPandas()
    )
    num_positives = sales.was_released.sum()
    num_negatives = (~sales.was_released).sum()
    mean_rank = sales.release_probability.rank()[sales.was_released].mean()
    roc_auc = (mean_rank - (num_positives + 1) / 2) / num_negatives
    assert roc_auc >= 0.7


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    hold = [
        sale(f"S{n}", None, f"V{n % 4}", sale_date=f"2024-02-{n:02d}")
        for n in range(1, 29)
    ]

    def predict_probabilities(run_name, resent_ids):
        landing = [sale(f"S{n}", 1.0, "V1", pull_date=march(1)) for n in resent_ids]
        data_dir = write_tables(
            tmp_path / run_name, sales_hold=hold, sales_landing=landing
        )
        predictions_df = queries.predict_hold_release(spark, data_dir)
        return dict(predictions_df.select("sale_id", "release_probability").collect())

    train_ids = [20, 24, 25, 28]
    expected = pytest.approx(predict_probabilities("without", train_ids), abs=1e-9)
    assert predict_probabilities("with", [*train_ids, 3, 7, 13, 27]) == expected


def test_forecasts_beat_vendor_mean_baseline(spark):
    data_dir = data_folder(SAMPLE_SCALE)
    daily_means_sql = """
        WITH past AS (
            FROM warehouse
            WHERE sale_id IS NOT NULL AND vendor_id IS NOT NULL AND sold_at < '2024-02-01'
        )
        SELECT
            vendor_id,
            count(DISTINCT (sale_id, sold_at::DATE))
                / (SELECT DATE '2024-02-01' - min(sold_at)::DATE FROM past)
        FROM past GROUP BY vendor_id
    """
    forecasts = queries.forecast_vendor_sales(spark, data_dir).toPandas()
    means = forecasts.vendor_id.map(dict(select(daily_means_sql, data_dir)))
    squared_error = ((forecasts.forecast_sales - forecasts.actual_sales) ** 2).sum()
    assert squared_error <= 0.95 * ((means - forecasts.actual_sales) ** 2).sum()


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark, tmp_path):
    mondays = [date(2024, 1, 29) - timedelta(weeks=weeks_ago) for weeks_ago in range(8)]
    sales = [
        sale(f"S{n}", 1.0, "V1", sale_date=str(day))
        for day in [*mondays, date(2024, 2, 1)]
        for n in range(10)
    ]
    forecasts_df = queries.forecast_vendor_sales(
        spark, write_tables(tmp_path, warehouse_sales=sales)
    )
    for row in forecasts_df.collect():
        assert row.forecast_sales == pytest.approx(
            10 if row.sale_day.weekday() == 0 else 0
        )


def test_segments_explain_most_of_the_variance(spark):
    vendors = queries.segment_vendors(spark, data_folder(SAMPLE_SCALE)).toPandas()
    log_features = np.log1p(vendors[["row_count", "products", "mean_usd"]])
    features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = features - features.groupby(vendors.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.45 * (features**2).to_numpy().sum()
    assert features.row_count.groupby(vendors.segment).mean().is_monotonic_increasing


def test_each_anomaly_type_ranks_above_normal_sale(spark, tmp_path):
    def make_sale(sale_id, **overrides):
        return sale(sale_id, 2.0, "V1", sale_date="2024-03-01 10:00:00") | overrides

    train_rows = [
        make_sale("S1"),
        make_sale("S2", product_id="P2", vendor_id="V2", sale_currency="EUR"),
    ] * 50
    test_rows = [
        make_sale("ordinary"),
        make_sale("vendor", vendor_id="V2"),
        make_sale("currency", sale_currency="EUR"),
        make_sale("quantity", quantity_sold=200.0),
        make_sale("time", sale_date="2024-03-01 03:00:00"),
    ]
    landing = [row | {"pull_date": march(2)} for row in test_rows]
    data_dir = write_tables(tmp_path, warehouse_sales=train_rows, sales_landing=landing)
    *anomalies, lowest_ranked = sorted(
        queries.score_unusual_sales(spark, data_dir).collect()
    )
    assert lowest_ranked.sale_id == "ordinary"
    assert all(row.main_reason == row.sale_id for row in anomalies)


def test_zero_infinite_and_negative_quantities_rank_above_mild_outlier(spark, tmp_path):
    quantities = {
        "usual": 2.0,
        "three": 3.0,
        "zero": 0.0,
        "infinite": math.inf,
        "return": -2.0,
    }
    landing = [
        sale(sale_id, units, "V1", pull_date=march(2))
        for sale_id, units in quantities.items()
    ]
    train_rows = [sale("S1", 2.0, "V1")] * 100
    data_dir = write_tables(tmp_path, warehouse_sales=train_rows, sales_landing=landing)
    ranked = sorted(queries.score_unusual_sales(spark, data_dir).collect())
    assert [row.sale_id for row in ranked[3:]] == ["three", "usual"]
    assert [row.quantity_surprise for row in ranked[:3]] == pytest.approx(
        [math.log(104)] * 3
    )


def test_hold_age_uses_as_of_date_when_provided(spark):
    hold_df = make_df(spark, schemas.HOLD, [sale("S1", None, "V1")])
    assert build_hold_features(hold_df).first().log_age == 0
    assert build_hold_features(hold_df, march(31)).first().log_age == pytest.approx(
        math.log(31)
    )
