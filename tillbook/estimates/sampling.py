"""Deterministic hash-based sampling, reproducible from the ids alone without Spark or a seed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_SIZE = 100
SAMPLE_HASH_PREFIX = "audit:"


def audit_sample(
    sales: DataFrame, sample_size: int = SAMPLE_SIZE, prefix: str = SAMPLE_HASH_PREFIX
) -> DataFrame:
    """Select the `sample_size` sales per currency with the smallest SHA-256 of prefix + id.

    `weight` is the number of sales each sampled row represents. Spark limits each partition to its
    smallest hashes before the shuffle, so a skewed currency does not overload a single task.
    """
    population = sales.select("sale_currency", "sale_id").dropna().distinct()
    population_sizes = population.groupBy("sale_currency").agg(
        F.count("*").alias("population")
    )
    hash_rank = F.row_number().over(
        Window.partitionBy("sale_currency").orderBy("ticket")
    )
    sampled = (
        population.withColumn("ticket", F.sha2(F.concat(F.lit(prefix), "sale_id"), 256))
        .withColumn("draw_no", hash_rank)
        .filter(F.col("draw_no") <= sample_size)
    )
    weight = F.col("population") / F.least("population", F.lit(sample_size))
    return sampled.join(population_sizes, "sale_currency").withColumn("weight", weight)
