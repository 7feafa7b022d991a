"""Product price history and point-in-time pricing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.catalog.products import union_product_versions
from tillbook.functions.dates import (
    parse_timestamp,
    weeks_since_epoch,
    with_sale_timestamp,
)
from tillbook.functions.missing import all_not_null
from tillbook.functions.money import list_amount
from tillbook.operators.as_of import join_as_of
from tillbook.operators.ordered import with_previous_value
from tillbook.sources.scratch import materialize


def build_price_versions(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one price per product and `price_date`, preferring updates, then the highest price."""
    price = F.coalesce(
        F.max(F.when(F.col("is_update"), F.col("product_price"))),
        F.max("product_price"),
    )
    return (
        union_product_versions(products, updates)
        .withColumn("price_date", parse_timestamp("product_updated_date"))
        .filter(all_not_null("product_price", "price_date"))
        .groupBy("product_id", "price_date")
        .agg(price.alias("product_price"))
        .select("product_id", "product_price", "price_date")
    )


def build_price_periods(versions: DataFrame) -> DataFrame:
    """Build contiguous validity periods (SCD Type 2), one per price change.

    `valid_to` is exclusive, and null for the current period.
    """
    epoch_week = weeks_since_epoch("price_date")
    epoch_seconds = F.unix_seconds("price_date")
    price = F.col("product_price")
    lagged = with_previous_value(
        versions, "product_id", epoch_week, epoch_seconds, price, "price_before"
    )
    changes = materialize(lagged.filter(~price.eqNullSafe(F.col("price_before"))))
    # Negating the sort keys turns the lag into a lead, which gives the date of the next change.
    periods = with_previous_value(
        changes,
        "product_id",
        -epoch_week,
        -epoch_seconds,
        F.col("price_date"),
        "valid_to",
    )
    return periods.select(
        "product_id",
        F.col("price_date").alias("valid_from"),
        "valid_to",
        "product_price",
    )


def price_at_sale_time(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Price each sale using its product's latest price version as of the sale time, if any."""
    priced = join_as_of(
        with_sale_timestamp(sales), versions, "product_id", "sale_date", "price_date"
    )
    return priced.withColumn("sale_amount", list_amount())
