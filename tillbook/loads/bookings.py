"""An append-only journal that lets ledgers apply corrections without double counting.

A sale's first version produces a `booking`. Each later change produces a `reversal` of the previous
version and a `rebooking`, so a sale's entries always sum to its latest version.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.loads.versions import (
    VALUE_COLUMNS,
    get_sale_versions,
    set_unidentified_aside,
)
from tillbook.sources.scratch import Scratch
from tillbook.sources.tables import Table, filter_new_pull_dates

_ENTRY_SCHEMA = (
    "sale_id string, pull_date date, entry string, product_id string, vendor_id string,"
    " sale_date timestamp, sale_currency string, quantity_sold float, sale_amount_usd double"
)


class BookingJournal:
    """The journal `entries` and the `unidentified` rows (no sale id), stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.entries = Table(
            spark, f"{folder}/entries", StructType.fromDDL(_ENTRY_SCHEMA)
        )
        self.unidentified = Table(spark, f"{folder}/unidentified", schemas.LOAD)

    def add(self, loads: DataFrame) -> bool:
        """Atomically append entries for new loads. Return False if there are no new loads.

        Each load must be passed in full. A new load older than the latest journalled one raises
        ValueError, because it would change existing entries.
        """
        loads, new_dates = filter_new_pull_dates(loads, self.entries)
        if not new_dates:
            return False
        if new_dates[0] < (
            latest := max(self.entries.pull_dates(), default=new_dates[0])
        ):
            raise ValueError(
                f"the load of {new_dates[0]} came after that of {latest} was journalled"
            )
        set_unidentified_aside(loads, self.unidentified)
        with Scratch(loads.sparkSession) as scratch:
            versions = scratch.store(get_sale_versions(loads))
            return self.entries.append(
                build_journal_entries(versions, self.entries.read()),
                pull_dates=new_dates,
            )


def build_journal_entries(
    versions: DataFrame, existing_entries: DataFrame
) -> DataFrame:
    """Return the journal entries to append for newer sale versions.

    A sale has at most one version per day, so each window partition is bounded by the number of days.
    """
    bookings = existing_entries.filter(F.col("entry") != "reversal")
    history = bookings.join(versions, "sale_id", "left_semi").unionByName(
        versions, allowMissingColumns=True
    )
    values = F.struct(*VALUE_COLUMNS)
    previous = F.col("before")
    sale_window = Window.partitionBy("sale_id").orderBy("pull_date")
    changes = history.withColumn("before", F.lag(values).over(sale_window)).filter(
        F.col("entry").isNull() & ~values.eqNullSafe(previous)
    )
    reversal = previous
    for name in ("quantity_sold", "sale_amount_usd"):
        amount = previous[name]
        reversal = reversal.withField(
            name, F.when(amount != 0, -amount).otherwise(amount)
        )
    entries = F.when(previous.isNull(), F.array(_entry("booking", values))).otherwise(
        F.array(_entry("reversal", reversal), _entry("rebooking", values))
    )
    return changes.select("sale_id", "pull_date", F.inline(entries))


def _entry(entry_type: str, values: Column) -> Column:
    return values.withField("entry", F.lit(entry_type))
