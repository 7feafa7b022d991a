"""Aging analysis of held sales and archival of expired rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_date
from tillbook.functions.missing import all_not_null
from tillbook.functions.numbers import total
from tillbook.operators.joins import skew_join, mark_listed
from tillbook.sources.scratch import Scratch
from tillbook.sources.tables import Table

RETENTION_DAYS = 90


def age_profile(hold: DataFrame, landing: DataFrame) -> DataFrame:
    """Count held and resent rows by reason and by age in whole weeks as of the first dump."""
    first_pull_date = landing.agg(F.min("pull_date")).scalar()
    age_weeks = F.floor(F.date_diff(first_pull_date, parse_date("sale_date")) / 7).cast(
        "int"
    )
    sales = (
        hold.withColumn("age_weeks", age_weeks)
        .groupBy("reason_invalid", "age_weeks", "sale_id")
        .agg(F.count("*").alias("rows"))
    )
    return (
        mark_listed(sales, landing, "sale_id", "is_resent", sample_from=hold)
        .groupBy("reason_invalid", "age_weeks")
        .agg(
            F.sum("rows").alias("held_rows"),
            F.count("sale_id").alias("sale_ids"),
            total(F.when(F.col("is_resent"), F.col("rows"))).alias("resent_rows"),
            total(F.when(~all_not_null("sale_id"), F.col("rows"))).alias(
                "rows_without_id"
            ),
        )
    )


def with_expiry_status(
    hold: DataFrame, landing: DataFrame, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Add `status`: `expired` for sales past retention that were never resent, otherwise `kept`.

    Age is measured as of the latest dump. All rows of a sale share one status, based on their
    latest sale date. Rows with a null id are evaluated individually, and undated sales are kept.
    """
    by_sale = hold.filter(all_not_null("sale_id")).groupBy("sale_id")
    not_resent = by_sale.agg(F.max(parse_date("sale_date")).alias("last_day")).join(
        landing.select("sale_id").distinct(), "sale_id", "left_anti"
    )
    effective_date = F.when(all_not_null("sale_id"), F.col("last_day")).otherwise(
        parse_date("sale_date")
    )
    cutoff = F.date_sub(landing.agg(F.max("pull_date")).scalar(), retention_days)
    return skew_join(hold, not_resent, "sale_id", "left").select(
        *hold.columns,
        F.when(effective_date < cutoff, "expired").otherwise("kept").alias("status")
    )


def archive_expired_rows(
    hold: DataFrame,
    landing: DataFrame,
    archive: Table,
    new_hold: Table,
    retention_days: int = RETENTION_DAYS,
) -> None:
    """Append expired rows to the archive, then write the remaining rows as the new hold.

    This order prevents data loss on failure. A rerun appends only rows not yet archived.
    """
    with Scratch(hold.sparkSession) as scratch:
        with_status = scratch.store(with_expiry_status(hold, landing, retention_days))
        expired, retained = (
            with_status.filter(F.col("status") == status).drop("status")
            for status in ("expired", "kept")
        )
        row_struct = F.struct(*hold.columns).alias("row")
        archived = archive.read().select(row_struct).distinct()
        archive.append(
            skew_join(expired.select(row_struct), archived, "row", "left_anti").select(
                "row.*"
            )
        )
        new_hold.replace(retained)
