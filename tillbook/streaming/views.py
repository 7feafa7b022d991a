"""Materialized views over the landing stream that handle late and out-of-order data.

Late rows must never be dropped, so these jobs use no watermark and never evict state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.dates import parse_hour, with_sale_timestamp
from tillbook.functions.missing import all_not_null
from tillbook.functions.numbers import total
from tillbook.operators.hold import is_complete
from tillbook.operators.latest import max_row_per_key
from tillbook.sources.tables import KeyedTable, Table
from tillbook.streaming.job import StreamJob

# The latest pull date takes precedence. The other columns are only deterministic tie-breakers.
_VERSION_ORDER_COLUMNS = (
    "pull_date",
    "sale_date",
    "quantity_sold",
    "vendor_id",
    "product_id",
    "sale_amount",
    "sale_currency",
)


class SalesDeduplicationJob(StreamJob):
    """Deduplicates sale rows across pull dates, appending each to `output` when first seen.

    `dropDuplicates` would shuffle every duplicate of a row to one task. An aggregation combines
    duplicates before the shuffle, and a row is new if its min and max batch times are equal.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(job_dir, Table(spark, f"{job_dir}/deliveries"))

    def transform(self, landing_df: DataFrame) -> DataFrame:
        timestamped_df = with_sale_timestamp(landing_df).withColumn(
            "batch_time", F.current_timestamp()
        )
        is_new = F.min("batch_time") == F.max("batch_time")
        rows = timestamped_df.groupBy(*schemas.SALE_FIELDS).agg(is_new.alias("is_new"))
        return rows.filter("is_new").drop("is_new")


class HourlyTotalsJob(StreamJob):
    """Upserts total and incomplete row counts and units into `output` by sale hour and currency."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str):
        key_columns = ["hour_start", "sale_currency"]
        super().__init__(job_dir, KeyedTable(spark, f"{job_dir}/totals", key_columns))

    def transform(self, landing_df: DataFrame) -> DataFrame:
        return landing_df.groupBy(
            parse_hour("sale_date").alias("hour_start"), "sale_currency"
        ).agg(
            F.count("*").alias("row_count"),
            F.count_if(~is_complete()).alias("incomplete_rows"),
            total(F.when(is_complete(), F.col("quantity_sold"))).alias("units"),
        )

    def store(self, rows: DataFrame, batch_name: str) -> bool:
        return self.output.upsert(rows, batch_name)


class LatestSalesJob(StreamJob):
    """Upserts the latest complete version of each sale into `output`."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(job_dir, KeyedTable(spark, f"{job_dir}/sales", ["sale_id"]))

    def transform(self, landing_df: DataFrame) -> DataFrame:
        versions_df = with_sale_timestamp(
            landing_df.filter(all_not_null("sale_id") & is_complete())
        )
        return max_row_per_key(versions_df, ["sale_id"], _VERSION_ORDER_COLUMNS).select(
            *schemas.LANDING.names
        )

    def store(self, rows: DataFrame, batch_name: str) -> bool:
        return self.output.upsert(rows, batch_name)
