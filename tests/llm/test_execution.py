"""Tests that group aggregates are exact and hot keys stay spread across partitions."""

from collections import Counter

from pyspark.sql import functions as F

from tests.support import bag, max_partition_fraction
from tillbook.llm.execution import with_group_aggregates


def test_adds_group_aggregates_to_every_row_without_partition_skew(shuffling_spark):
    key = F.when(F.col("id") % 4 < 2, -1).otherwise(F.floor(F.col("id") / 4))
    skewed_df = shuffling_spark.range(20_000, numPartitions=8).withColumn("key", key)
    result = with_group_aggregates(
        skewed_df, "key", lowest=F.min("id"), members=F.count("*")
    )
    assert bag(result) == Counter(
        (n, -1, 0, 10_000) if n % 4 < 2 else (n, n // 4, n // 4 * 4 + 2, 2)
        for n in range(20_000)
    )
    assert max_partition_fraction(result.filter("members > 0")) < 0.2


def test_empty_input_returns_no_rows(shuffling_spark):
    assert (
        with_group_aggregates(
            shuffling_spark.range(0), "id", members=F.count("*")
        ).collect()
        == []
    )
