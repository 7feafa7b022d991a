"""Batch-level data profiling: column statistics, arrival lag and null rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillbook import schemas
from tillbook.functions.dates import parse_date
from tillbook.functions.missing import NULL_MARKERS, all_not_null
from tillbook.functions.numbers import total
from tillbook.operators.hold import REQUIRED_FIELDS
from tillbook.operators.joins import fits_broadcast, has_hot_key, estimate_partitions

BASELINE_DUMPS = 7
ALERT_FACTOR = 2


def profile_columns(raw_landing: DataFrame) -> DataFrame:
    """Count nulls, null markers, distinct values and top-value rows per batch and column."""
    # A NaN cast to string matches one of the null markers. Adding zero first normalizes -0 to 0.
    numeric_cols = (
        field.name for field in schemas.SALE if field.dataType != StringType()
    )
    stringified = raw_landing.withColumns(
        {n: (F.col(n) + 0).cast("string") for n in numeric_cols}
    )
    value_counts = _value_counts(stringified)
    row_count = F.col("rows")
    is_null_marker = F.col("value").isin(*NULL_MARKERS)
    return value_counts.groupBy("pull_date", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        total(F.when(~all_not_null("value"), row_count)).alias("null_rows"),
        total(F.when(is_null_marker, row_count)).alias("spelled_rows"),
        F.count_if(~is_null_marker).alias("distinct_values"),
        F.max(F.when(~is_null_marker, row_count).otherwise(0)).alias("top_value_rows"),
    )


def profile_lateness(landing: DataFrame) -> DataFrame:
    """Summarize the lag in days from sale to arrival for each batch, with exact percentiles.

    Percentiles are computed from a histogram with one row per day of lag.
    """
    lag, row_count = F.col("lag"), F.col("rows")
    histogram = landing.groupBy(
        "pull_date", F.date_diff("pull_date", parse_date("sale_date")).alias("lag")
    ).agg(F.count("*").alias("rows"))
    dated_rows = F.sum(F.when(all_not_null("lag"), row_count))
    batch_window = Window.partitionBy("pull_date")
    cumulative = histogram.withColumns(
        {
            "so_far": dated_rows.over(batch_window.orderBy("lag")),
            "dated": dated_rows.over(batch_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(100 * F.col("so_far") >= percent * F.col("dated"), lag))

    return cumulative.groupBy("pull_date").agg(
        F.sum(row_count).alias("row_count"),
        total(F.when(~all_not_null("lag"), row_count)).alias("undated_rows"),
        total(F.when(lag < 0, row_count)).alias("future_rows"),
        total(F.when(lag > 1, row_count)).alias("late_rows"),
        percentile(50).alias("median_lag"),
        percentile(99).alias("p99_lag"),
        F.max(lag).alias("max_lag"),
    )


def missing_field_alerts(
    landing: DataFrame,
    baseline_batches: int = BASELINE_DUMPS,
    factor: int = ALERT_FACTOR,
) -> DataFrame:
    """Flag required fields whose null rate in a batch is over `factor` times the trailing rate."""
    null_counts = (
        landing.groupBy("pull_date")
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(~all_not_null(n)).alias(n) for n in REQUIRED_FIELDS)
        )
        .unpivot(
            ["pull_date", "row_count"],
            list(REQUIRED_FIELDS),
            "column_name",
            "missing_rows",
        )
    )
    baseline_window = (
        Window.partitionBy("column_name")
        .orderBy("pull_date")
        .rowsBetween(-baseline_batches, -1)
    )
    with_baseline = null_counts.select(
        "pull_date",
        "column_name",
        "row_count",
        "missing_rows",
        F.coalesce(F.sum("row_count").over(baseline_window), F.lit(0)).alias(
            "baseline_rows"
        ),
        F.coalesce(F.sum("missing_rows").over(baseline_window), F.lit(0)).alias(
            "baseline_missing"
        ),
    )
    # Cross-multiply the rates as decimals; multiplying counts in the billions overflows a bigint.
    current_scaled = F.col("missing_rows").cast("decimal(19, 0)") * F.col(
        "baseline_rows"
    )
    baseline_scaled = F.col("baseline_missing").cast("decimal(19, 0)") * F.col(
        "row_count"
    )
    return with_baseline.withColumn("alert", current_scaled > factor * baseline_scaled)


def _value_counts(landing: DataFrame) -> DataFrame:
    """Count the `rows` for each batch, column and `value`.

    Map-side aggregation would keep every sale ID in a task's input in memory. Only the few hot
    keys are aggregated before the shuffle; the rest are counted in partitions of bounded size.
    """
    unpivoted = landing.unpivot(
        "pull_date", list(schemas.SALE_FIELDS), "column_name", "value"
    )
    keys = unpivoted.columns
    row_count = F.count("*").alias("rows")
    if fits_broadcast(landing):
        return unpivoted.groupBy(*keys).agg(row_count)
    is_hot = has_hot_key(unpivoted, keys)
    non_skewed = unpivoted.filter(~is_hot).repartition(
        estimate_partitions(landing), *keys
    )
    return (
        non_skewed.groupBy(*keys)
        .agg(row_count)
        .union(unpivoted.filter(is_hot).groupBy(*keys).agg(row_count))
    )
