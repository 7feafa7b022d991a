"""Fix the stale and duplicate rows that append-only loads leave in the warehouse."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.missing import all_not_null
from tillbook.operators.hold import is_complete
from tillbook.operators.joins import has_hot_key, estimate_partitions
from tillbook.operators.pricing import convert_to_usd, price_sales
from tillbook.sources.scratch import Scratch, materialize
from tillbook.sources.warehouse import Warehouse


def get_latest_deliveries(landing: DataFrame) -> DataFrame:
    """Return each sale's distinct complete rows from the latest dump that contains any.

    The source amount is dropped because pricing overwrites it. To bound partition size, hot keys
    are not repartitioned by sale id; they get their latest pull date from a broadcast join.
    """
    complete = landing.filter(all_not_null("sale_id") & is_complete()).drop(
        "sale_amount"
    )
    is_hot = has_hot_key(complete, ["sale_id"])
    max_pull_date = F.max("pull_date")
    regular_rows = complete.filter(~is_hot).repartition(
        estimate_partitions(landing), "sale_id"
    )
    hot_rows = complete.filter(is_hot)
    latest_hot_dates = hot_rows.groupBy("sale_id").agg(
        max_pull_date.alias("last_pull_date")
    )
    branches = (
        regular_rows.withColumn(
            "last_pull_date", max_pull_date.over(Window.partitionBy("sale_id"))
        ),
        hot_rows.join(F.broadcast(latest_hot_dates), "sale_id"),
    )
    latest = (df.filter("pull_date >= last_pull_date").distinct() for df in branches)
    return DataFrame.unionByName(*latest).to(schemas.SALE)


def merge_corrections(
    warehouse: Warehouse, landing: DataFrame, products: DataFrame, rates: DataFrame
) -> None:
    """Upsert each sale's latest delivery into the warehouse. The operation is idempotent."""
    unique_products = products.dropDuplicates(
        ["product_id", "product_name", "product_price"]
    )
    unique_rates = rates.dropDuplicates(["currency_code", "exchange_rate"])
    with Scratch(landing.sparkSession) as scratch:
        latest = scratch.store(get_latest_deliveries(landing))
        warehouse.upsert(
            convert_to_usd(price_sales(latest, unique_products), unique_rates)
        )


def deduplicate_warehouse(warehouse: Warehouse) -> DataFrame:
    """Remove exact duplicates, and return the distinct rows with their original count in `copies`.

    Values are compared as stored, so null, '' and 'NaN' are distinct.
    """
    existing = warehouse.read()
    row_counts = materialize(
        existing.groupBy(*existing.columns).agg(F.count("*").alias("copies"))
    )
    warehouse.replace(row_counts.drop("copies"))
    return row_counts
