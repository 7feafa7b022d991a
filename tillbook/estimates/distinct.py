"""Approximate distinct counts of sales, products and vendors from daily HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_date
from tillbook.functions.missing import all_not_null
from tillbook.functions.numbers import total

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error below 1%.
_HLL_PRECISION = 14
_DISTINCT_COUNT_ALIASES = {
    "sale_id": "sale_ids",
    "product_id": "products",
    "vendor_id": "vendors",
}


def build_daily_sketches(sales: DataFrame) -> DataFrame:
    """Return one row per `sale_day` with an exact row count and an HLL sketch per id column."""
    sketches = (
        F.hll_sketch_agg(id_col, _HLL_PRECISION).alias(name)
        for id_col, name in _DISTINCT_COUNT_ALIASES.items()
    )
    sales_by_day = sales.groupBy(parse_date("sale_date").alias("sale_day"))
    return sales_by_day.agg(F.count("*").alias("row_count"), *sketches).filter(
        all_not_null("sale_day")
    )


def estimate_distinct_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per day, per month and overall. Each id counts once per period."""
    agg_exprs = (
        total("row_count").alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_ALIASES.values()
        ),
    )
    period_starts = {"day": F.col("sale_day"), "month": F.trunc("sale_day", "month")}
    period_estimates = (
        sketches.withColumns(period_starts)
        .unpivot(
            ["row_count", *_DISTINCT_COUNT_ALIASES.values()],
            list(period_starts),
            "period",
            "period_start",
        )
        .groupBy("period", "period_start")
        .agg(*agg_exprs)
    )
    overall_estimates = sketches.agg(F.lit("all").alias("period"), *agg_exprs)
    return period_estimates.unionByName(overall_estimates, allowMissingColumns=True)
