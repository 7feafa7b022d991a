"""Training and scoring jobs that read input tables from `data_dir`.

Trained models are saved in `out_dir` and reused by later calls unless `retrain` is set.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.models import forecast, quantity, release, segments, seller, surprise
from tillbook.sources.inputs import Inputs
from tillbook.sources.scratch import materialize, output_path, temporary_tables
from tillbook.sources.tables import Table

# Held sales whose id ends in one of these form the test set and are excluded from training.
TEST_ID_ENDINGS = ("3", "7")
LAST_TRAINING_DAY = date(2024, 1, 31)


def impute_missing_quantity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    retrain: bool = False,
) -> DataFrame:
    """Estimate missing quantities in the landing data with a model trained on loaded sales."""
    inputs = Inputs(spark, data_dir)
    model = _load_or_train_model(
        "quantity_model", quantity.train, inputs.warehouse, out_dir, retrain
    )
    return quantity.estimate_missing_quantities(inputs.landing, model)


def suggest_missing_vendor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    retrain: bool = False,
) -> DataFrame:
    """Suggest missing vendors in the landing data with a model trained on loaded sales."""
    inputs = Inputs(spark, data_dir)
    model = _load_or_train_model(
        "seller_model", seller.train, inputs.warehouse, out_dir, retrain
    )
    return seller.suggest_vendors(inputs.landing, model)


def predict_hold_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    retrain: bool = False,
    today: date | None = None,
) -> DataFrame:
    """Predict which held sales will be resent. Rows marked `is_test` are excluded from training."""
    inputs = Inputs(spark, data_dir)
    labelled = release.with_release_label(
        release.build_hold_features(inputs.hold, today), inputs.landing
    )
    is_test = F.right("sale_id", F.lit(1)).isin(*TEST_ID_ENDINGS)
    sales = materialize(labelled.withColumn("is_test", is_test))
    model = _load_or_train_model(
        "release_model", release.train, sales.filter("NOT is_test"), out_dir, retrain
    )
    predictions = release.predict(sales, model)
    return predictions.select(
        "sale_id", "was_released", "is_test", "release_probability"
    )


def forecast_vendor_sales(
    spark: SparkSession, data_dir: str, last_training_day: date = LAST_TRAINING_DAY
) -> DataFrame:
    """Return forecast and actual daily sales per vendor for two weeks after `last_training_day`."""
    return forecast.backtest(Inputs(spark, data_dir).warehouse, last_training_day)


def segment_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendors into five segments by sales volume, product range and sale value."""
    return segments.segment(
        segments.build_vendor_profiles(Inputs(spark, data_dir).warehouse)
    )


def score_unusual_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    retrain: bool = False,
) -> DataFrame:
    """Rank anomalies in the landing data for review, using models trained on loaded sales."""
    inputs = Inputs(spark, data_dir)
    anomaly_model = _load_or_train_model(
        "habits_model", surprise.train, inputs.warehouse, out_dir, retrain
    )
    quantity_model = _load_or_train_model(
        "quantity_model", quantity.train, inputs.warehouse, out_dir, retrain
    )
    return surprise.rank_anomalies(inputs.landing, anomaly_model, quantity_model)


def _load_or_train_model(
    name: str,
    train_fn: Callable[[DataFrame], DataFrame],
    training_data: DataFrame,
    out_dir: str | None,
    retrain: bool,
) -> DataFrame:
    spark = training_data.sparkSession
    table = Table(spark, output_path(spark, out_dir, name))
    if retrain or not table.exists():
        with temporary_tables():
            table.replace(train_fn(training_data))
    return table.read()
