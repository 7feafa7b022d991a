"""Scalable ranking, running totals and forward fill for groups too large for a single task.

A window function processes each group in one task. These operators split each group into ordered
blocks, apply the window within each block, and propagate one summary row per block to subsequent
blocks. Key and block columns must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.operators.joins import skew_join
from tillbook.sources.scratch import Scratch

_ROWS_PER_BLOCK = 100_000
# Number of log-scale blocks per power of two. This gives at most 18,000 blocks per group and
# 200,000 distinct floats per block.
_BLOCKS_PER_DOUBLING = 64


def rank_globally(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a 1-based `position` using one distributed sort. `order_by` must be a total order."""
    # Range partition boundaries are sampled, so materialize the sorted rows before reusing them.
    index_cols = {
        "_part": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    scratch = Scratch(df.sparkSession)
    sorted_df = scratch.store(df.orderBy(*order_by).withColumns(index_cols), "zstd")
    return number_across_blocks(sorted_df, [], "_part", "_id", scratch)


def number_across_blocks(
    df: DataFrame, keys: Sequence[str], block_col: str, index_col: str, scratch: Scratch
) -> DataFrame:
    """Convert `index_col`, consecutive within each block, to a 1-based `position` per key."""
    block_stats_df = df.groupBy(*keys, block_col).agg(
        F.count("*").alias("size"), F.max(index_col).alias("last")
    )
    last_position = F.sum("size").over(Window.partitionBy(*keys).orderBy(block_col))
    offsets_df = block_stats_df.select(
        *keys, block_col, (last_position - F.col("last")).alias("_shift")
    )
    joined_df = skew_join(df, scratch.store(offsets_df), [*keys, block_col])
    numbered_df = joined_df.withColumn("position", F.col(index_col) + F.col("_shift"))
    return numbered_df.drop(block_col, index_col, "_shift")


def with_running_total(ranked_df: DataFrame, value_col: str) -> DataFrame:
    """Add the `running` sum and grand `total` of `value_col` to the output of `rank_globally`."""
    blocked_df = ranked_df.withColumn(
        "_block", F.floor(F.col("position") / _ROWS_PER_BLOCK)
    )
    return _with_running_sum(blocked_df, [], "position", value_col)


def weighted_median(
    counts_df: DataFrame, key: str, value_col: str, weight_col: str
) -> DataFrame:
    """Compute the exact `median` of non-negative values per key, with `weight_col` as frequency.

    For an even count, the median is the mean of the two middle values. `size` is the total count.
    """
    block_id = F.floor(F.log2(value_col) * _BLOCKS_PER_DOUBLING)
    blocked_df = counts_df.withColumn("_block", F.coalesce(block_id, F.lit(-(2**31))))
    cumulative_df = _with_running_sum(blocked_df, [key], value_col, weight_col)

    total_weight = F.col("total")
    running_weight = F.col("running")
    lower = F.min(F.when(2 * running_weight >= total_weight, F.col(value_col)))
    upper = F.min(F.when(2 * running_weight > total_weight, F.col(value_col)))
    return cumulative_df.groupBy(key).agg(
        ((lower + upper) / 2).alias("median"), F.max(total_weight).alias("size")
    )


def with_previous_value(
    df: DataFrame,
    key: str,
    block_id: Column,
    order_by: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the last non-null `value` from strictly earlier rows of the same key.

    `order_by` must be unique within a key, and `block_id` must be non-decreasing in that order.
    """
    blocked_df = df.withColumns(
        {"_block": block_id, "_order": order_by, "_value": value}
    )
    non_null_order = F.when(F.col("_value").isNotNull(), F.col("_order"))
    block_last_df = blocked_df.groupBy(key, "_block").agg(
        F.max_by("_value", non_null_order).alias("_value")
    )
    last_value = F.last("_value", ignorenulls=True)
    seed_df = block_last_df.withColumn(
        "_value", last_value.over(_preceding_window([key], "_block"))
    )
    # Seed rows have a null `_order`, so they sort first within their block.
    filled_df = blocked_df.unionByName(seed_df, allowMissingColumns=True).withColumn(
        output_col, last_value.over(_preceding_window([key, "_block"], "_order"))
    )
    return filled_df.filter(F.col("_order").isNotNull()).select(*df.columns, output_col)


def _with_running_sum(
    blocked_df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add the `running` sum and `total` of `value_col` per key."""
    subtotals_df = blocked_df.groupBy(*keys, "_block").agg(
        F.sum(value_col).alias("subtotal")
    )
    offsets_df = subtotals_df.select(
        *keys,
        "_block",
        F.sum("subtotal").over(_preceding_window(keys, "_block")).alias("_offset"),
        F.sum("subtotal").over(Window.partitionBy(*keys)).alias("total"),
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sum = F.sum(value_col).over(running_window) + F.coalesce(
        "_offset", F.lit(0)
    )
    cumulative_df = blocked_df.join(offsets_df, [*keys, "_block"]).withColumn(
        "running", running_sum
    )
    return cumulative_df.drop("_block", "_offset")


def _preceding_window(keys: Sequence[str], order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
