"""Estimates of the revenue that held sales would add once repaired."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.missing import all_not_null
from tillbook.functions.money import list_amount, sum_revenue
from tillbook.functions.numbers import is_finite
from tillbook.models import quantity, seller
from tillbook.operators.joins import skew_join
from tillbook.operators.pricing import get_current_prices, get_current_rates
from tillbook.sources.scratch import materialize


def estimate_held_value_by_vendor(
    sales: DataFrame,
    products: DataFrame,
    rates: DataFrame,
    quantity_model: DataFrame,
    seller_model: DataFrame,
) -> DataFrame:
    """Estimate held revenue per vendor at current prices and rates. Expects one row per sale.

    Missing vendors are imputed by the seller model, and `suggested_sales` counts those sales.
    `stated_usd` covers sales with a reported quantity, and `estimated_usd` those with a predicted
    quantity. `suggested_usd` is the portion of both with an imputed vendor. `unvalued_sales`
    counts sales with no usable price or rate, which a repair alone would not fix.
    """
    features = F.struct("product_id", "sale_currency").alias("clues")
    sales = materialize(sales.withColumn("clues", features))
    suggestions = seller.suggest_vendors(sales, seller_model).select(
        features, "suggested_vendor_id"
    )
    with_vendors = skew_join(
        sales, materialize(suggestions), "clues", "left"
    ).withColumns(
        {
            "is_suggested": ~all_not_null("vendor_id")
            & all_not_null("suggested_vendor_id"),
            "is_stated": all_not_null("quantity_sold"),
            "vendor_id": F.coalesce("vendor_id", "suggested_vendor_id"),
        }
    )
    with_quantities = quantity.predict(
        materialize(with_vendors), quantity_model
    ).withColumn("quantity_sold", F.coalesce("quantity_sold", "predicted_quantity"))
    with_prices = skew_join(
        with_quantities,
        get_current_prices(products),
        "product_id",
        "left",
        sample_from=sales,
    )
    with_rates = skew_join(
        with_prices,
        get_current_rates(rates),
        "sale_currency",
        "left",
        sample_from=sales,
    )
    revenue_columns = {
        "stated_usd": F.when(F.col("is_stated"), F.col("usd")),
        "estimated_usd": F.when(~F.col("is_stated"), F.col("usd")),
        "suggested_usd": F.when(F.col("is_suggested"), F.col("usd")),
    }
    return (
        with_rates.withColumn("usd", list_amount() / F.col("current_rate"))
        .withColumns(revenue_columns)
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("held_sales"),
            F.count_if("is_suggested").alias("suggested_sales"),
            (F.count("*") - F.count_if(is_finite("usd"))).alias("unvalued_sales"),
            *(sum_revenue(name).cast("double").alias(name) for name in revenue_columns),
        )
    )
