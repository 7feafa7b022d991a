"""Upsert product updates and recover sales of products missing from the price list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.dates import normalize_timestamp_string
from tillbook.functions.missing import all_not_null
from tillbook.functions.money import list_amount
from tillbook.operators.hold import is_complete
from tillbook.operators.joins import skew_join
from tillbook.operators.pricing import convert_to_usd, get_current_prices
from tillbook.sources.tables import Table

# Prefer the latest row, then updates over existing rows. The rest are deterministic tie-breakers.
_PRECEDENCE_COLUMNS = (
    "product_updated_date",
    "is_update",
    "product_price",
    "product_name",
    "product_price_currency",
)


def union_product_versions(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Union products and updates with an `is_update` flag, dropping rows with a null id."""
    existing = products.select(*schemas.PRODUCT.names, F.lit(False).alias("is_update"))
    incoming = updates.select(*schemas.PRODUCT.names, F.lit(True).alias("is_update"))
    return existing.union(incoming).filter(all_not_null("product_id"))


def get_merged_products(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest row per product with its merge `action`: inserted, updated or kept.

    All values come from the selected row, including nulls. Rows without a date rank as oldest.
    """
    merged = (
        union_product_versions(products, updates)
        .withColumn(
            "product_updated_date", normalize_timestamp_string("product_updated_date")
        )
        .groupBy("product_id")
        .agg(
            F.max(F.struct(*_PRECEDENCE_COLUMNS)).alias("winner"),
            F.bool_and("is_update").alias("is_new"),
        )
        .select("product_id", "winner.*", "is_new")
    )
    action = F.when(F.col("is_new"), "inserted").when(F.col("is_update"), "updated")
    return merged.select(
        *schemas.PRODUCT.names, action.otherwise("kept").alias("action")
    )


def upsert_products(table: Table, updates: DataFrame) -> None:
    """Upsert changes into a product table. Reapplying them leaves product values unchanged."""
    table.replace(get_merged_products(table.read(), updates))


def recover_unlisted_sales(
    landing: DataFrame, products: DataFrame, updates: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return final rows for sales of unlisted products that have a price in `updates`."""
    listed_ids = products.select("product_id").distinct()
    unlisted_prices = get_current_prices(updates).join(
        listed_ids, "product_id", "left_anti"
    )
    priced = skew_join(
        landing.filter(is_complete()), unlisted_prices, "product_id"
    ).withColumn("sale_amount", list_amount())
    return convert_to_usd(priced.select(*schemas.SALE_FIELDS, "product_price"), rates)
