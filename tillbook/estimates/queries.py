"""Approximate queries over a directory of input tables. Sketches are written to `out_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.estimates import distinct, dominant, membership, quantiles, sampling
from tillbook.functions.missing import all_not_null
from tillbook.sources.inputs import Inputs
from tillbook.sources.scratch import output_path
from tillbook.sources.tables import Table


def approx_distinct_by_period(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct sales, products and vendors per day, month and overall."""
    sketch_table = Table(spark, output_path(spark, out_dir, "daily_sketches"))
    sketch_table.replace(
        distinct.build_daily_sketches(Inputs(spark, data_dir).warehouse)
    )
    return distinct.estimate_distinct_by_period(sketch_table.read())


def approx_sale_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of USD sale amounts per month and currency."""
    return quantiles.sale_value_quantiles(Inputs(spark, data_dir).warehouse)


def approx_dominant_products_and_vendors(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Find products and vendors that account for at least 0.2% of landing rows."""
    return dominant.find_heavy_hitters(
        Inputs(spark, data_dir).landing, ["product_id", "vendor_id"]
    )


def approx_already_loaded(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag landed sales that may already be loaded, using a Bloom filter of warehouse sale ids."""
    inputs = Inputs(spark, data_dir)
    bloom_table = Table(spark, output_path(spark, out_dir, "loaded_ids"))
    bloom_table.replace(membership.build_bloom_filter(inputs.warehouse, "sale_id"))
    landing_by_id = inputs.landing.filter(all_not_null("sale_id")).groupBy("sale_id")
    return membership.probe_bloom_filter(
        landing_by_id.agg(F.count("*").alias("landing_rows")),
        "sale_id",
        bloom_table.read(),
        "maybe_loaded",
    )


def audit_sample_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 100 loaded sales per currency in a way that auditors can reproduce independently."""
    return sampling.audit_sample(Inputs(spark, data_dir).warehouse)
