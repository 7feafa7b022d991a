"""An incrementally updated summary table of units per product and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_date
from tillbook.operators.hold import is_complete
from tillbook.sources.scratch import Scratch
from tillbook.sources.tables import KeyedTable, filter_new_pull_dates

_KEY_COLUMNS = ("sale_day", "product_id")


def open_summary(spark: SparkSession, path: str, loaded_sales: DataFrame) -> KeyedTable:
    """Open the summary at `path`. `loaded_sales` is read only to create it if it does not exist."""
    summary = KeyedTable(spark, path, _KEY_COLUMNS)
    if not summary.exists():
        summary.replace(_aggregate_daily_totals(loaded_sales))
    return summary


def add_new_dumps(summary: KeyedTable, landing: DataFrame) -> bool:
    """Merge dumps with unprocessed pull dates, in any order. Return False if there are none.

    Each dump must be passed in full, and late-arriving sales are always counted. Only the affected
    day and product keys are upserted, committed atomically with the new pull dates.
    """
    landing, new_dates = filter_new_pull_dates(landing, summary)
    if not new_dates:
        return False

    with Scratch(summary.spark) as scratch:
        incoming = scratch.store(_aggregate_daily_totals(landing))
        existing = summary.read()
        affected = existing.join(
            incoming,
            [existing[k].eqNullSafe(incoming[k]) for k in _KEY_COLUMNS],
            "left_semi",
        )
        sums = (F.sum(name).alias(name) for name in ("row_count", "units"))
        merged = affected.unionByName(incoming).groupBy(*_KEY_COLUMNS).agg(*sums)
        return summary.upsert(merged, pull_dates=new_dates)


def _aggregate_daily_totals(sales: DataFrame) -> DataFrame:
    return (
        sales.filter(is_complete())
        .groupBy(parse_date("sale_date").alias("sale_day"), "product_id")
        .agg(F.count("*").alias("row_count"), F.sum("quantity_sold").alias("units"))
    )
