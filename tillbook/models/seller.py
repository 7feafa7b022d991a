"""Predict the most likely vendor for sales with a missing vendor id."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.missing import all_not_null
from tillbook.operators.joins import skew_join
from tillbook.operators.latest import max_row_per_key

_FEATURES = ("product_id", "sale_currency")


def train(sales: DataFrame) -> DataFrame:
    """Return the most frequent vendor and its `confidence` per `context` (feature combination).

    Confidence is the vendor's share of sales, smoothed by adding one to the denominator, so a
    context seen only once scores 0.5 rather than 1.0.
    """
    counts = (
        sales.filter(all_not_null("vendor_id"))
        .groupBy(*_FEATURES, "vendor_id")
        .agg(F.count("*").alias("rows"))
        .withColumn("context", _explode_contexts())
        .groupBy("context", "vendor_id")
        .agg(F.sum("rows").alias("rows"))
    )
    return counts.groupBy("context").agg(
        F.max(F.struct("rows", "vendor_id"))["vendor_id"].alias("suggested_vendor_id"),
        (F.max("rows") / (F.sum("rows") + 1)).alias("confidence"),
    )


def suggest_vendors(landing: DataFrame, model: DataFrame) -> DataFrame:
    """Return the missing-vendor row count and most confident suggestion per product and currency."""
    missing_counts = landing.groupBy(*_FEATURES).agg(
        F.count_if(~all_not_null("vendor_id")).alias("missing_rows")
    )
    candidates = skew_join(
        missing_counts.withColumn("context", _explode_contexts()),
        model,
        "context",
        "left",
    )
    best = max_row_per_key(
        candidates, missing_counts.columns, ["confidence", "suggested_vendor_id"]
    )
    return best.select(*missing_counts.columns, "suggested_vendor_id", "confidence")


def _explode_contexts() -> Column:
    """Explode into one context per feature subset. A null in a context acts as a wildcard."""
    contexts = (
        F.struct(
            *(
                F.when(F.lit(include), F.col(c)).alias(c)
                for c, include in zip(_FEATURES, mask)
            )
        )
        for mask in itertools.product((True, False), repeat=len(_FEATURES))
    )
    return F.explode(F.array_distinct(F.array(*contexts)))
