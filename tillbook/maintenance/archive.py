"""Archive the warehouse to the data lake, partitioned by month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_month, with_sale_timestamp
from tillbook.functions.missing import normalize_missing
from tillbook.functions.money import sum_revenue
from tillbook.sources.tables import PartitionedTable


def archive_by_month(raw_sales: DataFrame, path: str) -> PartitionedTable:
    """Write all rows unchanged, partitioned by `sale_month` (null for undated rows)."""
    archive = PartitionedTable(raw_sales.sparkSession, path, "sale_month")
    with_month = raw_sales.withColumn("sale_month", parse_month("sale_date"))
    # Late-arriving sales would make every task write a small file to every partition. Rebalancing
    # consolidates those rows while still splitting a large month across many tasks.
    archive.replace(with_month.hint("rebalance", "sale_month"))
    return archive


def compute_control_totals(archive: PartitionedTable) -> DataFrame:
    """Compute monthly control totals from the written files, to verify the archive is complete."""
    return (
        with_sale_timestamp(normalize_missing(archive.read()))
        .groupBy("sale_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("sale_id").alias("sale_ids"),
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
            sum_revenue().cast("double").alias("revenue_usd"),
        )
    )
