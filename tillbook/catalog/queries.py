"""Product and vendor jobs over a directory of input tables. Output tables go to `out_dir`."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.catalog import prices, products, spelling, vendors
from tillbook.functions.dates import parse_timestamp, with_sale_timestamp
from tillbook.operators.hold import is_complete
from tillbook.sources.inputs import Inputs
from tillbook.sources.scratch import output_path, temporary_tables
from tillbook.sources.tables import Table


def merge_product_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert updates into the product table, initializing it from the price list if needed."""
    inputs = Inputs(spark, data_dir)
    product_table = Table(spark, output_path(spark, out_dir, "products"))
    if not product_table.exists():
        product_table.replace(inputs.products)
    products.upsert_products(product_table, inputs.product_updates)
    return product_table.read().withColumn(
        "product_updated_date", parse_timestamp("product_updated_date")
    )


def product_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each product's price history as contiguous validity periods."""
    inputs = Inputs(spark, data_dir)
    versions = prices.build_price_versions(inputs.products, inputs.product_updates)
    history_table = Table(spark, output_path(spark, out_dir, "price_history"))
    with temporary_tables():
        history_table.replace(prices.build_price_periods(versions))
    return history_table.read()


def price_as_of_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each complete sale using the price in effect at the time of sale."""
    inputs = Inputs(spark, data_dir)
    sales = inputs.landing.filter(is_complete()).select(*schemas.SALE_FIELDS)
    versions = prices.build_price_versions(inputs.products, inputs.product_updates)
    return prices.price_at_sale_time(sales, versions)


def recover_unlisted_product_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a supplementary load of sales whose product appears only in the updates."""
    inputs = Inputs(spark, data_dir)
    recovered_table = Table(spark, output_path(spark, out_dir, "recovered_sales"))
    recovered_table.replace(
        products.recover_unlisted_sales(
            inputs.landing, inputs.products, inputs.product_updates, inputs.rates
        )
    )
    return recovered_table.read()


def suggest_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a matching listed product for each mistyped product id."""
    inputs = Inputs(spark, data_dir)
    return spelling.suggest_ids(inputs.landing, inputs.products)


def sales_with_vendor_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich loaded sales with each vendor's current name and address."""
    inputs = Inputs(spark, data_dir)
    sales = with_sale_timestamp(inputs.warehouse).select(
        "sale_id", "product_id", "vendor_id", "sale_date", "sale_amount_usd"
    )
    return vendors.with_vendor_details(sales, inputs.vendors)


def vendor_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vendor ids that refer to the same business."""
    return vendors.find_duplicate_groups(Inputs(spark, data_dir).vendors)
