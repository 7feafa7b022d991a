"""Detect and reconcile duplicate sales in the landing and warehouse tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.dates import parse_month, with_sale_timestamp
from tillbook.functions.missing import all_not_null
from tillbook.functions.money import sum_revenue
from tillbook.functions.numbers import total
from tillbook.operators.hold import is_complete
from tillbook.operators.joins import skew_join
from tillbook.operators.latest import max_row_per_key
from tillbook.sources.scratch import materialize

_COMPARED_FIELDS = ("product_id", "quantity_sold", "vendor_id", "sale_currency")


def find_duplicate_sales(landing: DataFrame) -> DataFrame:
    """Find sales with multiple complete rows: exact duplicates if one version, else corrections."""
    complete = landing.filter(all_not_null("sale_id") & is_complete())
    # Most sale IDs are unique, so filter those out with a count before comparing fields.
    duplicate_ids = materialize(
        complete.groupBy("sale_id").count().filter("count > 1").drop("count")
    )
    duplicates = with_sale_timestamp(
        skew_join(complete, duplicate_ids, "sale_id", "left_semi")
    )
    version = F.struct(*(name for name in schemas.SALE_FIELDS if name != "sale_id"))
    return duplicates.groupBy("sale_id").agg(
        F.count("*").alias("complete_rows"),
        F.count_distinct(version).alias("versions"),
        F.size(F.collect_set("pull_date")).cast("long").alias("dumps"),
        F.min("pull_date").alias("first_pull_date"),
        F.max("pull_date").alias("last_pull_date"),
    )


def reconcile(landing: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Count complete landing rows and warehouse rows per sale ID, and report whether they match."""
    incoming = landing.filter(is_complete()).withColumn("is_loaded", F.lit(False))
    loaded = warehouse.withColumn("is_loaded", F.lit(True))
    versions = (
        incoming.unionByName(loaded, allowMissingColumns=True)
        .filter(all_not_null("sale_id"))
        .groupBy("sale_id", *_COMPARED_FIELDS)
        .agg(
            F.count_if(~F.col("is_loaded")).alias("landed"),
            F.count_if("is_loaded").alias("loaded"),
        )
    )
    status = (
        F.when(F.sum("loaded") == 0, "not_loaded")
        .when(F.sum("landed") == 0, "warehouse_only")
        .when(F.min(F.least("landed", "loaded")) > 0, "same")
        .otherwise("changed")
    )
    return versions.groupBy("sale_id").agg(
        F.sum("landed").alias("landing_rows"),
        F.sum("loaded").alias("warehouse_rows"),
        status.alias("status"),
    )


def find_redeliveries(landing: DataFrame) -> DataFrame:
    """Count each batch's distinct rows by first pull date, with their share of the batch.

    A large share from a single earlier date indicates a redelivered file.
    """
    # The collected set is bounded by the number of pull dates, however many duplicates a row has.
    grouped = with_sale_timestamp(landing).groupBy(*schemas.SALE_FIELDS)
    counts = (
        grouped.agg(F.collect_set("pull_date").alias("days"))
        .select(
            F.explode("days").alias("pull_date"),
            F.array_min("days").alias("first_pull_date"),
        )
        .groupBy("pull_date", "first_pull_date")
        .agg(F.count("*").alias("distinct_rows"))
    )
    batch_size = F.sum("distinct_rows").over(Window.partitionBy("pull_date"))
    return counts.withColumn("dump_share", F.col("distinct_rows") / batch_size)


def compute_revenue_overstatement(warehouse: DataFrame) -> DataFrame:
    """Split monthly booked revenue into exact duplicates, surplus versions and net revenue.

    The data does not identify the corrected version of a sale. The largest is kept, so the surplus
    is a lower bound on the overstatement. All distinct rows with a null sale ID are kept.
    """
    booked = warehouse.groupBy(*warehouse.columns).agg(
        F.count("*").alias("rows"), sum_revenue().alias("booked")
    )
    versions = materialize(
        booked.select(
            "sale_id",
            parse_month("sale_date").alias("sale_month"),
            "rows",
            "booked",
            (F.col("booked") / F.col("rows")).alias("once"),
        )
    )
    max_versions = max_row_per_key(
        versions.filter(all_not_null("sale_id")), ["sale_id"], ["once", "sale_month"]
    )
    deduplicated = max_versions.unionByName(
        versions.filter(~all_not_null("sale_id")), allowMissingColumns=True
    )
    net_revenue = deduplicated.select("sale_month", F.col("once").alias("net"))

    def as_usd_column(amount: Column, prefix: str) -> Column:
        return amount.cast("double").alias(f"{prefix}_usd")

    return (
        versions.unionByName(net_revenue, allowMissingColumns=True)
        .groupBy("sale_month")
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("rows") - F.count("once")).alias("copy_rows"),
            (F.count("once") - F.count("net")).alias("surplus_rows"),
            as_usd_column(total("booked"), "booked"),
            as_usd_column(total("booked") - total("once"), "copy"),
            as_usd_column(total("once") - total("net"), "surplus"),
            as_usd_column(total("net"), "net"),
        )
    )
