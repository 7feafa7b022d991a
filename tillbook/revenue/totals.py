"""Revenue aggregations by day and by region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.catalog.vendors import get_latest_vendors
from tillbook.functions.dates import parse_date
from tillbook.functions.missing import all_not_null
from tillbook.functions.money import sum_revenue
from tillbook.functions.numbers import total

_REGION_COLUMNS = {
    "vendor_add_country": "country",
    "vendor_add_state": "state",
    "vendor_add_city": "city",
}


def aggregate_by_day_and_currency(sales: DataFrame) -> DataFrame:
    """Aggregate rows, returns and revenue by day and currency; null keys form their own groups."""
    return sales.groupBy(
        parse_date("sale_date").alias("sale_day"), "sale_currency"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("quantity_sold") < 0).alias("return_rows"),
        F.count_if(~all_not_null("sale_amount_usd")).alias("unconverted_rows"),
        total("sale_amount").alias("local_amount"),
        sum_revenue().cast("double").alias("revenue_usd"),
    )


def aggregate_by_region(sales: DataFrame, vendors: DataFrame) -> DataFrame:
    """Roll up revenue by current vendor city, with state and country subtotals and a grand total.

    `depth` is the number of region columns grouped by, which distinguishes a subtotal from a null
    location. Each vendor has one location, so rolling up one row per vendor also gives the
    distinct vendor count.
    """
    vendor_totals = sales.groupBy("vendor_id").agg(
        F.count("*").alias("rows"), sum_revenue().alias("usd")
    )
    locations = get_latest_vendors(vendors, list(_REGION_COLUMNS)).withColumnsRenamed(
        _REGION_COLUMNS
    )
    agg_exprs = (
        total("rows").alias("row_count"),
        F.count("vendor_id").alias("vendors"),
        total("usd").cast("double").alias("revenue_usd"),
    )
    depth = len(_REGION_COLUMNS) - F.bit_count(F.grouping_id())
    region_totals = (
        vendor_totals.join(locations, "vendor_id", "left")
        .rollup(*_REGION_COLUMNS.values())
        .agg(depth.alias("depth"), *agg_exprs)
        .filter(F.col("depth") > 0)
    )
    # A rollup over empty input has no grand total row, so compute it separately.
    grand_total = vendor_totals.agg(F.lit(0).alias("depth"), *agg_exprs)
    return region_totals.unionByName(grand_total, allowMissingColumns=True).select(
        "depth", *_REGION_COLUMNS.values(), "row_count", "vendors", "revenue_usd"
    )
