"""Product revenue rankings, concentration and growth decomposition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_month
from tillbook.functions.missing import all_not_null
from tillbook.functions.money import sum_revenue
from tillbook.functions.numbers import is_positive
from tillbook.operators.joins import skew_join
from tillbook.operators.ordered import rank_globally, with_running_total
from tillbook.sources.scratch import materialize

TOP_PRODUCTS = 10


def rank_monthly_top_products(sales: DataFrame, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Return each month's `top_n` products by revenue, with their overall rank the month before.

    This avoids fully sorting any month. Spark limits each partition to its top rows before the
    shuffle, and the previous rank is computed by counting the products ranked at least as high.
    """
    monthly_revenue = materialize(
        sales.groupBy(parse_month("sale_date").alias("sale_month"), "product_id")
        .agg(F.count("*").alias("row_count"), sum_revenue().alias("usd"))
        .filter(all_not_null("sale_month", "product_id"))
    )
    rank = F.row_number().over(
        Window.partitionBy("sale_month").orderBy(*_revenue_sort_order())
    )
    top_products = monthly_revenue.withColumn("revenue_rank", rank).filter(
        F.col("revenue_rank") <= top_n
    )

    previous_month = monthly_revenue.select(
        F.add_months("sale_month", 1).alias("sale_month"),
        "product_id",
        F.col("usd").alias("before"),
    )
    top_products = materialize(
        top_products.join(previous_month, ["sale_month", "product_id"], "left")
    )
    comparison_products = previous_month.toDF("sale_month", "rival_id", "rival_usd")
    ranks_at_or_above = (F.col("rival_usd") > F.col("before")) | (
        (F.col("rival_usd") == F.col("before"))
        & (F.col("rival_id") <= F.col("product_id"))
    )
    previous_ranks = (
        skew_join(comparison_products, top_products, "sale_month")
        .filter(ranks_at_or_above)
        .groupBy("sale_month", "product_id")
        .agg(F.count("*").alias("previous_rank"))
    )
    return top_products.join(
        previous_ranks, ["sale_month", "product_id"], "left"
    ).select(
        "sale_month",
        F.col("revenue_rank").cast("long"),
        "product_id",
        "row_count",
        F.col("usd").cast("double").alias("revenue_usd"),
        "previous_rank",
    )


def compute_revenue_concentration(sales: DataFrame) -> DataFrame:
    """Rank all products by revenue, with cumulative revenue and its share of the total."""
    product_revenue = (
        sales.filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(sum_revenue().alias("usd"))
    )
    running_total = F.col("running").cast("double")
    return with_running_total(
        rank_globally(product_revenue, _revenue_sort_order()), "usd"
    ).select(
        "product_id",
        F.col("usd").cast("double").alias("revenue_usd"),
        F.col("position").alias("revenue_rank"),
        running_total.alias("running_usd"),
        F.try_divide(running_total, F.col("total").cast("double")).alias(
            "running_share"
        ),
    )


def decompose_growth(sales: DataFrame) -> DataFrame:
    """Decompose each product's month-over-month change in USD revenue into three factors.

    The volume, local price and exchange rate factors multiply to the revenue factor. Returns are
    excluded.
    """
    measures = {
        "quantity_sold": "units",
        "sale_amount": "local",
        "sale_amount_usd": "usd",
    }
    group_keys = ["product_id", "sale_currency"]
    eligible_sales = sales.withColumn("sale_month", parse_month("sale_date")).filter(
        all_not_null(*group_keys)
    )
    for name in measures:
        eligible_sales = eligible_sales.filter(is_positive(name))
    monthly_totals = eligible_sales.groupBy(*group_keys, "sale_month").agg(
        *(F.sum(name).alias(alias) for name, alias in measures.items())
    )

    window = Window.partitionBy(*group_keys).orderBy("sale_month")
    metrics = {
        "volume_factor": F.col("units"),
        "price_factor": F.col("local") / F.col("units"),
        "rate_factor": F.col("usd") / F.col("local"),
        "revenue_factor": F.col("usd"),
    }
    factors = {
        n: F.try_divide(metric, F.lag(metric).over(window))
        for n, metric in metrics.items()
    }
    is_consecutive = F.add_months(F.lag("sale_month").over(window), 1) == F.col(
        "sale_month"
    )
    growth = monthly_totals.withColumns({**factors, "follows": is_consecutive}).filter(
        "follows"
    )
    return growth.select(*group_keys, "sale_month", *factors)


def _revenue_sort_order() -> list[Column]:
    return [F.desc("usd"), F.asc("product_id")]
