"""Measure how demand responds to price changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import to_utc_date, parse_date, with_normalized_sale_date
from tillbook.functions.missing import all_not_null
from tillbook.functions.numbers import is_positive
from tillbook.operators.hold import is_complete
from tillbook.operators.joins import skew_join
from tillbook.operators.latest import max_row_per_key
from tillbook.sources.scratch import materialize

COMPARISON_WINDOW_DAYS = 7

_DEMAND_COLUMNS = ("sale_date", "quantity_sold", "product_id")
# A few misdated sales can fall on days with no data delivered, so coverage needs a minimum volume.
_MIN_COVERAGE_RATIO = 0.01


def deduplicate_sales(landing: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return the date, quantity and product of each sale's latest complete version in either table.

    Rows with a null sale ID are deduplicated on all sale fields except the amount.
    """
    versions = landing.filter(is_complete()).unionByName(
        warehouse, allowMissingColumns=True
    )
    versions = with_normalized_sale_date(versions)
    latest_by_id = max_row_per_key(
        versions.filter(all_not_null("sale_id")),
        ["sale_id"],
        ["pull_date", *_DEMAND_COLUMNS],
    )
    null_id_sales = (
        versions.filter(~all_not_null("sale_id"))
        .select(*_DEMAND_COLUMNS, "vendor_id", "sale_currency")
        .distinct()
    )
    return latest_by_id.select(*_DEMAND_COLUMNS).union(
        null_id_sales.select(*_DEMAND_COLUMNS)
    )


def compare_demand_around_price_changes(
    sales: DataFrame,
    price_versions: DataFrame,
    window_days: int = COMPARISON_WINDOW_DAYS,
) -> DataFrame:
    """Sum units sold in the `window_days` before and after each change in daily closing price.

    Only covered days count, meaning those with at least 1% of the sales-weighted mean daily sale
    count. `days_before` and `days_after` give the number of covered days so that the windows can
    be compared per day; a window with none has null units.

    The change date is in neither window, and returns are excluded. Prices and sales are merged
    into one daily series per product to avoid joining each sale to every nearby price change.
    """
    daily_sales = materialize(
        sales.filter(all_not_null("product_id") & is_positive("quantity_sold"))
        .groupBy("product_id", parse_date("sale_date").alias("day"))
        .agg(F.sum("quantity_sold").alias("units"), F.count("*").alias("sales"))
        .filter(all_not_null("day"))
    )
    covered_days = materialize(_get_covered_days(daily_sales))
    closing_prices = price_versions.groupBy(
        "product_id", to_utc_date("price_date").alias("day")
    ).agg(F.max_by("product_price", "price_date").alias("new_price"))
    product_window = Window.partitionBy("product_id").orderBy(F.unix_date("day"))
    preceding_window = product_window.rowsBetween(Window.unboundedPreceding, -1)
    bounds = {"before": (-window_days, -1), "after": (1, window_days)}
    covered_sales = skew_join(daily_sales, covered_days, "day", "left_semi")
    daily_series = closing_prices.join(
        covered_sales, ["product_id", "day"], "full"
    ).select(
        "product_id",
        F.col("day").alias("change_day"),
        F.last("new_price", ignorenulls=True).over(preceding_window).alias("old_price"),
        "new_price",
        *(
            F.sum("units").over(product_window.rangeBetween(*bounds[side])).alias(side)
            for side in bounds
        ),
    )
    price_changes = daily_series.filter(F.col("old_price") != F.col("new_price"))
    coverage = materialize(_count_covered_days_in_window(covered_days, window_days))
    with_coverage = skew_join(price_changes, coverage, "change_day", "left").fillna(0)
    return with_coverage.select(
        *price_changes.drop(*bounds).columns,
        *(
            F.when(F.col(f"days_{side}") > 0, F.col(side)).alias(f"units_{side}")
            for side in bounds
        ),
        *(f"days_{side}" for side in bounds),
    )


def _get_covered_days(daily_sales: DataFrame) -> DataFrame:
    daily_counts = daily_sales.groupBy("day").agg(
        F.sum("sales").cast("double").alias("sales")
    )
    weighted_mean = daily_counts.agg(
        F.sum(F.col("sales") ** 2) / F.sum("sales")
    ).scalar()
    return daily_counts.filter(
        F.col("sales") >= _MIN_COVERAGE_RATIO * weighted_mean
    ).select("day")


def _count_covered_days_in_window(
    covered_days: DataFrame, window_days: int
) -> DataFrame:
    offsets = covered_days.withColumn(
        "later", F.explode(F.sequence(F.lit(-window_days), F.lit(window_days)))
    )
    return offsets.groupBy(F.date_add("day", "later").alias("change_day")).agg(
        F.count_if(F.col("later") > 0).alias("days_before"),
        F.count_if(F.col("later") < 0).alias("days_after"),
    )
