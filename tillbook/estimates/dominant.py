"""Single-pass heavy hitter detection without counting every key."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.missing import all_not_null
from tillbook.sources.scratch import materialize

MIN_SHARE = 0.002

# A single task cannot merge every partition's sketch, so the merge is split into this many slices.
_NUM_SLICES = 1_000


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = MIN_SHARE
) -> DataFrame:
    """Find non-null values of the given string columns that occur in at least `min_share` of rows.

    Top-k counts from a frequent-items sketch are computed per slice and then summed. The error in
    `estimated_rows` is at most `min_share / 4` of the total row count, so no heavy hitter is missed
    and no value below `min_share / 2` is reported.
    """
    top_k = math.ceil(4 / min_share)
    sketches = (
        F.call_function("approx_top_k", name, F.lit(top_k), F.lit(4 * top_k)).alias(
            name
        )
        for name in columns
    )
    rows_by_slice = df.withColumn(
        "_slice", F.spark_partition_id() % _NUM_SLICES
    ).groupBy("_slice")
    slice_summaries = materialize(
        rows_by_slice.agg(F.count("*").alias("_rows"), *sketches)
    )
    return (
        slice_summaries.unpivot([], list(columns), "column_name", "leaders")
        .select("column_name", F.inline("leaders").alias("key_value", "rows"))
        .filter(all_not_null("key_value"))
        .groupBy("column_name", "key_value")
        .agg(F.sum("rows").alias("estimated_rows"))
        .withColumn("total_rows", slice_summaries.agg(F.sum("_rows")).scalar())
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))
    )
