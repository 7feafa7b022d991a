"""Additive models stored as tables of `factor`, `level` and `effect`.

A factor is a column and a level is one of its values. Rows with a null level are scalar coefficients.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.missing import all_not_null
from tillbook.operators.joins import skew_join


def fit_shrunk_effects(
    df: DataFrame, factor: str, residual: Column, weight: Column, prior_weight: float
) -> DataFrame:
    """Fit each level's effect as total residual over total weight, shrinking rare levels toward 0."""
    effect = F.sum(residual) / (F.sum(weight) + prior_weight)
    levels = df.filter(all_not_null(factor)).groupBy(F.col(factor).alias("level"))
    return levels.agg(effect.alias("effect")).select(F.lit(factor).alias("factor"), "*")


def coefficients_to_effects(
    spark: SparkSession, coefficients: Mapping[str, float]
) -> DataFrame:
    """Convert scalar coefficients to model rows with a null level."""
    row = spark.range(1).select(
        *(F.lit(float(v)).alias(name) for name, v in coefficients.items())
    )
    effects = row.unpivot([], list(coefficients), "factor", "effect")
    return effects.select("factor", F.lit(None).cast("string").alias("level"), "effect")


def get_coefficients(model: DataFrame) -> dict[str, float]:
    """Collect the model's few scalar coefficients to the driver."""
    return dict(
        model.filter(~all_not_null("level")).select("factor", "effect").collect()
    )


def with_effects(df: DataFrame, model: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Add `effect`, the sum of the effects of each row's levels. Unseen levels contribute 0."""
    result = df.withColumn("effect", F.lit(0.0))
    for factor in factors:
        levels = model.filter(F.col("factor") == factor).select("level", "effect")
        joined = skew_join(
            result, levels.toDF(factor, "own"), factor, "left", sample_from=df
        )
        result = joined.withColumn(
            "effect", F.col("effect") + F.coalesce("own", F.lit(0.0))
        )
        result = result.select(*df.columns, "effect")
    return result
