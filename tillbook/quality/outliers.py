"""Detect quantities that pass the not-null validation but are implausibly large."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.missing import all_not_null
from tillbook.functions.numbers import is_positive
from tillbook.operators.joins import skew_join
from tillbook.operators.ordered import weighted_median
from tillbook.sources.scratch import Scratch, materialize

MIN_ROWS = 10
MAX_DEVIATIONS = 10


def find_quantity_outliers(
    landing: DataFrame, min_rows: int = MIN_ROWS, max_deviations: float = MAX_DEVIATIONS
) -> DataFrame:
    """Find rows whose quantity is more than `max_deviations` MADs above the product's median.

    The median absolute deviation (MAD) has a floor of one unit. Medians are used because outliers
    would distort a mean. Returns and products with fewer than `min_rows` sales are excluded.
    """
    sales = landing.filter(all_not_null("product_id") & is_positive("quantity_sold"))
    threshold = F.col("median_quantity") + max_deviations * F.greatest(
        "deviation", F.lit(1.0)
    )
    return (
        skew_join(sales, _compute_median_and_mad(sales, min_rows), "product_id")
        .filter(F.col("quantity_sold").cast("double") > threshold)
        .select(
            "sale_id",
            "product_id",
            "vendor_id",
            "pull_date",
            "quantity_sold",
            "median_quantity",
            "deviation",
        )
    )


def _compute_median_and_mad(sales: DataFrame, min_rows: int) -> DataFrame:
    """Compute each product's median and MAD from one histogram to avoid sorting the sales rows."""
    quantity = F.col("quantity_sold").cast("double").alias("quantity")
    with Scratch(sales.sparkSession) as scratch:
        histogram = scratch.store(sales.groupBy("product_id", quantity).count())
        quantity_stats = weighted_median(histogram, "product_id", "quantity", "count")
        medians = scratch.store(
            quantity_stats.filter(F.col("size") >= min_rows).select(
                "product_id", F.col("median").alias("median_quantity")
            )
        )
        abs_deviations = skew_join(histogram, medians, "product_id").withColumn(
            "distance", F.abs(F.col("quantity") - F.col("median_quantity"))
        )
        deviation_stats = weighted_median(
            abs_deviations, "product_id", "distance", "count"
        )
        mads = deviation_stats.select("product_id", F.col("median").alias("deviation"))
        return materialize(medians.join(mads, "product_id"))
