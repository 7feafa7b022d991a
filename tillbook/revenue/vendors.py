"""Vendor time series. Window functions run on one row per vendor and day, never on raw sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_date
from tillbook.functions.missing import all_not_null
from tillbook.functions.money import sum_revenue

MIN_INACTIVE_DAYS = 14


def compute_revenue_trend(sales: DataFrame) -> DataFrame:
    """Compute daily, rolling seven-day and month-to-date revenue per vendor and day with sales."""
    daily_revenue = (
        _get_dated_vendor_sales(sales)
        .groupBy("vendor_id", "sale_day")
        .agg(sum_revenue().alias("usd"))
    )
    epoch_day = F.unix_date("sale_day")
    rolling_window = (
        Window.partitionBy("vendor_id").orderBy(epoch_day).rangeBetween(-6, 0)
    )
    mtd_window = Window.partitionBy("vendor_id", F.trunc("sale_day", "month")).orderBy(
        epoch_day
    )
    return daily_revenue.select(
        "vendor_id",
        "sale_day",
        F.col("usd").cast("double").alias("revenue_usd"),
        F.sum("usd").over(rolling_window).cast("double").alias("revenue_7d"),
        F.sum("usd").over(mtd_window).cast("double").alias("revenue_mtd"),
    )


def find_inactive_periods(
    sales: DataFrame, min_days: int = MIN_INACTIVE_DAYS
) -> DataFrame:
    """Find gaps of at least `min_days` days with no sales from a previously active vendor.

    A gap is open if it extends through the latest sale date across all vendors.
    """
    active_days = (
        _get_dated_vendor_sales(sales).select("vendor_id", "sale_day").distinct()
    )
    max_sale_day = active_days.agg(F.max("sale_day")).scalar()
    next_day = F.lead("sale_day").over(
        Window.partitionBy("vendor_id").orderBy("sale_day")
    )
    gap_end = F.coalesce(F.date_sub("next_day", 1), max_sale_day)
    gaps = active_days.withColumn("next_day", next_day).select(
        "vendor_id",
        F.date_add("sale_day", 1).alias("first_day"),
        gap_end.alias("last_day"),
        F.date_diff(gap_end, "sale_day").alias("silent_days"),
        F.isnull("next_day").alias("is_open"),
    )
    return gaps.filter(F.col("silent_days") >= min_days)


def _get_dated_vendor_sales(sales: DataFrame) -> DataFrame:
    return sales.withColumn("sale_day", parse_date("sale_date")).filter(
        all_not_null("vendor_id", "sale_day")
    )
