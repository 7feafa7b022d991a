"""Predict which held sales will be resent unprompted, so staff only follow up on the rest.

A logistic regression uses a sale's age and missing-field indicators. A per-vendor effect, fitted to
the residuals, then adjusts the log-odds. If the vendor is missing, a product effect is used instead.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_date
from tillbook.functions.missing import all_not_null
from tillbook.models.effects import (
    coefficients_to_effects,
    get_coefficients,
    fit_shrunk_effects,
    with_effects,
)
from tillbook.sources.scratch import materialize

_FEATURES = ("log_age", "age_in_years", "is_undated", "lacks_quantity", "lacks_vendor")
_CATEGORICAL_FEATURES = ("vendor_id", "product_id")
_CATEGORICAL_PRIOR_WEIGHT = 2.0


def build_hold_features(hold: DataFrame, today: date | None = None) -> DataFrame:
    """Build one feature row per held sale, using only the hold table.

    Age is relative to `today`, which should be omitted only for a complete, current hold table. It
    then defaults to the 97th percentile of the sale dates, because the latest ones are data errors.
    """
    with_day = hold.filter(all_not_null("sale_id")).withColumn(
        "day", F.unix_date(parse_date("sale_date"))
    )
    if today is None:
        reference_day = F.lit(with_day.agg(F.percentile("day", 0.97)).first()[0] or 0.0)
    else:
        reference_day = F.unix_date(F.lit(today))
    age = F.greatest(reference_day - F.max("day"), F.lit(0.0))
    return with_day.groupBy("sale_id").agg(
        F.log1p(age).alias("log_age"),
        F.least(age / 365, F.lit(1.0)).alias("age_in_years"),
        (F.count("day") == 0).cast("double").alias("is_undated"),
        (F.count("quantity_sold") == 0).cast("double").alias("lacks_quantity"),
        (F.count("vendor_id") == 0).cast("double").alias("lacks_vendor"),
        F.max("vendor_id").alias("vendor_id"),
        F.when(F.count("vendor_id") == 0, F.max("product_id")).alias("product_id"),
    )


def with_release_label(sales: DataFrame, landing: DataFrame) -> DataFrame:
    """Add the label `was_released`: whether the sale was resent in any dump."""
    landed_ids = (
        landing.select("sale_id").distinct().withColumn("was_released", F.lit(True))
    )
    return sales.join(landed_ids, "sale_id", "left").fillna({"was_released": False})


def train(labelled: DataFrame) -> DataFrame:
    """Fit the model to labelled feature rows."""
    spark = labelled.sparkSession
    label = F.col("was_released").cast("double")
    # One all-zero example per class keeps the coefficients finite when the data has only one class.
    pseudo_examples = spark.range(2, numPartitions=1).select(
        "id", F.lit([0.0] * len(_FEATURES))
    )
    examples = labelled.select(
        label.alias("label"), F.array(*_FEATURES).alias("features")
    )
    # Collapse identical examples into one weighted row to keep iterations cheap.
    weighted = examples.union(pseudo_examples).groupBy("label", "features").count()
    lr_model = LogisticRegression(
        regParam=1e-3, tol=1e-4, maxIter=50, weightCol="count"
    ).fit(materialize(weighted).withColumn("features", array_to_vector("features")))
    coefficients = {
        "intercept": lr_model.intercept,
        **dict(zip(_FEATURES, lr_model.coefficients)),
    }

    # Fit each categorical effect with one Newton step from the regression's prediction.
    probability = _logistic(_log_odds(coefficients))
    model = coefficients_to_effects(spark, coefficients)
    for factor in _CATEGORICAL_FEATURES:
        model = model.union(
            fit_shrunk_effects(
                labelled,
                factor,
                label - probability,
                probability * (1 - probability),
                _CATEGORICAL_PRIOR_WEIGHT,
            )
        )
    return model


def predict(sales: DataFrame, model: DataFrame) -> DataFrame:
    """Add `release_probability` to feature rows from `build_hold_features`."""
    probability = _logistic(_log_odds(get_coefficients(model)) + F.col("effect"))
    scored = with_effects(sales, model, _CATEGORICAL_FEATURES)
    return scored.select(*sales.columns, probability.alias("release_probability"))


def _log_odds(coefficients: Mapping[str, float]) -> Column:
    return (
        sum(coefficients[name] * F.col(name) for name in _FEATURES)
        + coefficients["intercept"]
    )


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
