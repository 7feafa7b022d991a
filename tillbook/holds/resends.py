"""Change tracking across the held and delivered versions of a sale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.dates import with_sale_timestamp
from tillbook.functions.missing import all_not_null
from tillbook.operators.hold import REQUIRED_FIELDS, is_complete
from tillbook.operators.joins import skew_join

_CHANGE_FLAGS = {
    "product_id": "product_changed",
    "quantity_sold": "quantity_changed",
    "vendor_id": "vendor_changed",
    "sale_date": "date_changed",
    "sale_currency": "currency_changed",
}


def detect_changed_fields(hold: DataFrame, landing: DataFrame) -> DataFrame:
    """Return the held sales that were resent with different values, with a change flag per field.

    A field has changed if and only if both sides have a non-null value and the values are not all
    equal, so comparing each side's min and max avoids a pairwise comparison.
    """

    def aggregate_min_max(sales: DataFrame, alias: str) -> DataFrame:
        ranges = (
            F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
            for name in _CHANGE_FLAGS
        )
        return with_sale_timestamp(sales).groupBy("sale_id").agg(*ranges).alias(alias)

    def has_changed(name: str) -> Column:
        held = F.col(f"held.{name}")
        sent = F.col(f"sent.{name}")
        return ((held.low < sent.high) | (sent.low < held.high)).eqNullSafe(True)

    resent = skew_join(
        landing, hold.select("sale_id").distinct(), "sale_id", "left_semi"
    )
    joined = aggregate_min_max(hold, "held").join(
        aggregate_min_max(resent, "sent"), "sale_id"
    )
    flags = joined.select(
        "sale_id",
        *(has_changed(name).alias(flag) for name, flag in _CHANGE_FLAGS.items()),
    )
    return flags.filter(F.greatest(*_CHANGE_FLAGS.values()))


def compute_repair_times(landing: DataFrame) -> DataFrame:
    """Compute days to repair, or days pending, for sales incomplete on their first pull date."""
    sales = (
        landing.filter(all_not_null("sale_id"))
        .groupBy("sale_id")
        .agg(
            F.min("pull_date").alias("first_pull_date"),
            F.collect_set("pull_date").alias("pull_dates"),
            *(
                F.min(F.when(all_not_null(name), F.col("pull_date"))).alias(name)
                for name in REQUIRED_FIELDS
            ),
        )
    )
    initially_missing = {
        name: ~F.col(name).eqNullSafe(F.col("first_pull_date"))
        for name in REQUIRED_FIELDS
    }
    first_reason = F.coalesce(
        *(
            F.when(initially_missing[name], reason)
            for name, reason in REQUIRED_FIELDS.items()
        )
    )
    repaired_on = F.when(all_not_null(*REQUIRED_FIELDS), F.greatest(*REQUIRED_FIELDS))
    repair_status = sales.withColumns(
        {"first_reason": first_reason, "repaired_on": repaired_on}
    )

    end_date = F.coalesce("repaired_on", landing.agg(F.max("pull_date")).scalar())
    dates_until_repair = F.filter(
        "pull_dates", lambda day: day <= F.coalesce("repaired_on", day)
    )
    return repair_status.filter(all_not_null("first_reason")).select(
        "sale_id",
        "first_pull_date",
        "first_reason",
        "repaired_on",
        F.date_diff(end_date, "first_pull_date").alias("days_waiting"),
        F.size(dates_until_repair).cast("long").alias("deliveries"),
    )


def coalesce_sale_versions(hold: DataFrame, landing: DataFrame) -> DataFrame:
    """Return one record per sale with the latest non-null value of each field.

    Held rows are treated as older than any dump. Ties are broken by the greatest value.
    """
    versions = with_sale_timestamp(landing.unionByName(hold, allowMissingColumns=True))
    latest_values = (
        F.max(F.when(all_not_null(name), F.struct("pull_date", name)))[name].alias(name)
        for name in schemas.SALE_FIELDS
        if name != "sale_id"
    )
    by_sale = versions.filter(all_not_null("sale_id")).groupBy("sale_id")
    return by_sale.agg(*latest_values, F.count("*").alias("version_rows")).withColumn(
        "is_complete", is_complete()
    )
