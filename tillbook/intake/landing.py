"""Date parsing and the delivery calendar for the landing table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import batch_suffix, parse_timestamp
from tillbook.functions.missing import all_not_null


def parse_landing_dates(landing: DataFrame) -> DataFrame:
    """Parse `sale_date` as a timestamp. `date_unreadable` flags malformed, non-null dates."""
    timestamp = parse_timestamp("sale_date")
    return landing.withColumns(
        {
            "sale_date": timestamp,
            "date_unreadable": all_not_null("sale_date") & timestamp.isNull(),
        }
    )


def build_dump_calendar(landing: DataFrame) -> DataFrame:
    """Return one row per day from the first dump to the last.

    Each row has the day's row count and the previous dump, whose hold that day depends on.
    """
    dumps = landing.groupBy(F.col("pull_date").alias("delivered")).agg(
        F.count("*").alias("size")
    )
    # The window sees one row per delivery day. Each is exploded to fill the date gap before it.
    previous_date = F.lag("delivered").over(Window.orderBy("delivered"))
    start_date = F.coalesce(F.date_add("previous_pull_date", 1), "delivered")
    days = dumps.withColumn("previous_pull_date", previous_date).withColumn(
        "pull_date", F.explode(F.sequence(start_date, "delivered"))
    )
    is_delivery_day = F.col("pull_date") == F.col("delivered")
    return days.select(
        "pull_date",
        batch_suffix("pull_date").alias("suffix"),
        F.when(is_delivery_day, F.col("size")).otherwise(0).alias("row_count"),
        "previous_pull_date",
        batch_suffix("previous_pull_date").alias("previous_suffix"),
    )
