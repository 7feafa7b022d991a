"""A multiplicative model of sale quantity: a baseline times product and vendor factors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.missing import all_not_null
from tillbook.functions.numbers import is_positive
from tillbook.models.effects import (
    coefficients_to_effects,
    get_coefficients,
    fit_shrunk_effects,
    with_effects,
)
from tillbook.sources.scratch import materialize

# Quantities vary far more by product than by vendor, so product effects need less shrinkage.
_PRIOR_WEIGHTS = {"product_id": 0.3, "vendor_id": 3.0}


def train(sales: DataFrame) -> DataFrame:
    """Model the log of positive quantities, fitting each factor to the residuals of earlier ones."""
    group_stats = materialize(
        sales.filter(is_positive("quantity_sold"))
        .groupBy(*_PRIOR_WEIGHTS)
        .agg(F.count("*").alias("rows"), F.sum(F.log("quantity_sold")).alias("log_sum"))
    )
    intercept = group_stats.agg(F.sum("log_sum") / F.sum("rows")).first()[0] or 0.0
    residual = F.col("log_sum") - F.col("rows") * (intercept + F.col("effect"))

    model = coefficients_to_effects(sales.sparkSession, {"base": intercept})
    fitted_factors = []
    for factor, prior_weight in _PRIOR_WEIGHTS.items():
        scored = with_effects(group_stats, model, fitted_factors)
        model = model.union(
            fit_shrunk_effects(scored, factor, residual, F.col("rows"), prior_weight)
        )
        fitted_factors.append(factor)
    return model


def predict(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_quantity` from `product_id` and `vendor_id`, which may be null or unseen."""
    quantity = F.exp(get_coefficients(model)["base"] + F.col("effect"))
    scored = with_effects(rows, model, list(_PRIOR_WEIGHTS))
    return scored.select(*rows.columns, quantity.alias("predicted_quantity"))


def estimate_missing_quantities(landing: DataFrame, model: DataFrame) -> DataFrame:
    """Count landing rows with a missing quantity and predict it, per product and vendor."""
    grouped = landing.groupBy("product_id", "vendor_id")
    return predict(
        grouped.agg(F.count_if(~all_not_null("quantity_sold")).alias("missing_rows")),
        model,
    )
