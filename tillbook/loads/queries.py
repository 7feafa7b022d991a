"""Jobs that process warehouse loads, reading from `data_dir` and writing to `out_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.catalog.prices import build_price_versions
from tillbook.catalog.products import get_merged_products
from tillbook.catalog.vendors import get_latest_vendors
from tillbook.loads.bookings import BookingJournal
from tillbook.loads.revaluation import revalue_loads
from tillbook.loads.star import StarSchema
from tillbook.sources.inputs import Inputs
from tillbook.sources.scratch import output_path
from tillbook.sources.tables import PartitionedTable


def revalue_warehouse_loads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill USD amounts for sales that were loaded without a price or exchange rate."""
    inputs = Inputs(spark, data_dir)
    table = PartitionedTable(spark, output_path(spark, out_dir, "loads"), "pull_date")
    if not table.exists():
        table.replace(inputs.verbatim("warehouse_loads").hint("rebalance", "pull_date"))
    prices = build_price_versions(inputs.products, inputs.product_updates)
    revalue_loads(table, prices, inputs.rate_history)
    return table.read()


def journal_sale_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append bookings and reversals to the journal for loads it has not processed yet."""
    journal = BookingJournal(spark, output_path(spark, out_dir, "booking_journal"))
    for loads in _split_backlog_and_latest(Inputs(spark, data_dir)):
        journal.add(loads)
    return journal.entries.read()


def load_sales_star_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert one fact per sale, with day, product and vendor dimensions on stable surrogate keys."""
    inputs = Inputs(spark, data_dir)
    star = StarSchema(spark, output_path(spark, out_dir, "star"))
    products = get_merged_products(inputs.products, inputs.product_updates)
    vendors = get_latest_vendors(inputs.vendors)
    for loads in _split_backlog_and_latest(inputs):
        star.load(
            loads,
            products.select("product_id", "product_name"),
            vendors.select("vendor_id", "vendor_name", "vendor_add_country"),
        )
    return star.read()


def _split_backlog_and_latest(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Return the earlier loads and the latest load, so readers see the latest as a separate write."""
    loads = inputs.verbatim("warehouse_loads")
    is_latest = F.col("pull_date") == loads.agg(F.max("pull_date")).first()[0]
    return loads.filter(~is_latest), loads.filter(is_latest)
