"""Row count reconciliation for a run. Pair counts are computed without materializing the pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.missing import all_not_null
from tillbook.functions.numbers import total
from tillbook.operators.hold_replay import VISIT_KEY
from tillbook.operators.joins import skew_join
from tillbook.operators.pricing import rates_by_currency

# Maps each missing-field flag to the column counting the held rows that can backfill it.
_BACKFILL_SOURCE_COLUMNS = {
    "need_nothing": "hold_rows",
    "need_quantity": "with_quantity",
    "need_vendor": "with_vendor",
    "need_both": "with_both",
}


def get_released_sales(dump: DataFrame, hold: DataFrame) -> DataFrame:
    """Return the held sales resent in the dump, flagging those with any incomplete pair."""
    sales = _count_missing_fields(dump, ["sale_id"]).join(
        _count_backfill_sources_by_sale(hold), "sale_id"
    )
    return sales.select(
        "sale_id",
        "dump_rows",
        "hold_rows",
        _complete_pair_count().alias("complete_pairs"),
        (_complete_pair_count() < F.col("dump_rows") * F.col("hold_rows")).alias(
            "back_on_hold"
        ),
    )


def stage_row_counts(
    dump: DataFrame, hold: DataFrame, products: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute the expected row count at each stage, to expose dropped rows and join fan-out."""
    dump_flags = dump.select(
        "sale_id", "product_id", "sale_currency", *_missing_field_flags()
    )
    sale_counts = (
        skew_join(dump_flags, _count_backfill_sources_by_sale(hold), "sale_id", "left")
        .groupBy("product_id", "sale_currency")
        .agg(
            F.count("*").alias("dump"),
            F.sum(F.coalesce("hold_rows", F.lit(1))).alias("combined"),
            F.sum(_complete_pair_count()).alias("valid"),
        )
    )
    product_counts = products.groupBy("product_id").agg(F.count("*").alias("listings"))
    rate_counts = (
        rates_by_currency(rates)
        .groupBy("sale_currency")
        .agg(F.count("*").alias("quotes"))
    )
    with_products = sale_counts.join(product_counts, "product_id", "left")
    dump_counts = skew_join(
        with_products, rate_counts, "sale_currency", "left", sample_from=dump
    ).withColumns(
        {
            "enriched": F.expr("valid * listings"),
            "final": F.expr("valid * listings * quotes"),
        }
    )

    dump_ids = dump.select("sale_id", F.lit(True).alias("is_sent")).distinct()
    hold_by_sale = hold.groupBy("sale_id").agg(F.count("*").alias("hold"))
    hold_counts = hold_by_sale.join(dump_ids, "sale_id", "left").select(
        "hold",
        F.when(all_not_null("is_sent"), F.col("hold")).alias("released"),
        F.when(~all_not_null("sale_id"), F.col("hold")).alias("unidentified"),
    )

    dropped_count = F.when(total("released") > 0, total("unidentified")).otherwise(0)
    stages = {
        "dump": total("dump"),
        "hold": total("hold"),
        "combined": total("combined"),
        "valid": total("valid"),
        "rejected": total("combined") - total("valid"),
        "still_held": total("hold") - total("released") - dropped_count,
        "enriched": total("enriched"),
        "final": total("final"),
    }
    counts = dump_counts.unionByName(hold_counts, allowMissingColumns=True).agg(
        *(count.alias(stage) for stage, count in stages.items())
    )
    return counts.unpivot([], list(stages), "stage", "row_count")


def build_daily_ledger(
    dumps: DataFrame, hold: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Return opening and closing hold sizes and released, lost and valid row counts per pull date.

    `intervals` is the output of `count_hold_intervals`. Lost rows are rows with a null `sale_id`
    that a run drops.
    """
    by_exit_date = intervals.withColumnRenamed("left_on", "pull_date")

    # Few deliveries release held rows, so use releases as a lookup and aggregate dumps only by day.
    releases = _count_backfill_sources(
        by_exit_date.filter(all_not_null(*VISIT_KEY)), VISIT_KEY
    )
    sales = skew_join(
        dumps.select(*VISIT_KEY, *_missing_field_flags()), releases, VISIT_KEY, "left"
    ).select("pull_date", _complete_pair_count().alias("valid"))
    entries = intervals.select(
        F.col("held_on").alias("pull_date"), F.col("held_rows").alias("change")
    )
    exits = by_exit_date.filter(all_not_null("pull_date")).select(
        "pull_date",
        (-F.col("held_rows")).alias("change"),
        F.when(all_not_null("sale_id"), F.col("copies")).alias("released"),
        F.when(~all_not_null("sale_id"), F.col("copies")).alias("lost"),
    )
    daily_totals = (
        sales.unionByName(entries, allowMissingColumns=True)
        .unionByName(exits, allowMissingColumns=True)
        .groupBy("pull_date")
        .agg(
            *(
                total(name).alias(name)
                for name in ("released", "lost", "valid", "change")
            )
        )
    )

    # The unpartitioned window sees one row per day, after a null-date row for the opening hold.
    date_window = Window.orderBy(F.asc_nulls_first("pull_date"))
    balances = daily_totals.withColumn(
        "closing_rows", F.sum("change").over(date_window)
    ).filter(all_not_null("pull_date"))
    opening_rows = F.coalesce(
        F.lag("closing_rows").over(date_window), hold.agg(F.count("*")).scalar()
    )
    return balances.select(
        "pull_date",
        opening_rows.alias("opening_rows"),
        F.col("released").alias("released_rows"),
        F.col("lost").alias("lost_rows"),
        F.col("valid").alias("valid_rows"),
        "closing_rows",
    )


def _count_backfill_sources_by_sale(hold: DataFrame) -> DataFrame:
    flags = {
        "has_quantity": all_not_null("quantity_sold"),
        "has_vendor": all_not_null("vendor_id"),
    }
    return _count_backfill_sources(
        hold.withColumns(flags | {"copies": F.lit(1)}), ["sale_id"]
    )


def _count_backfill_sources(held: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Count held rows per key: in total, with a quantity, with a vendor and with both."""
    has_quantity = F.col("has_quantity")
    has_vendor = F.col("has_vendor")
    copies = F.col("copies")
    return held.groupBy(*key_columns).agg(
        F.sum(copies).alias("hold_rows"),
        total(F.when(has_quantity, copies)).alias("with_quantity"),
        total(F.when(has_vendor, copies)).alias("with_vendor"),
        total(F.when(has_quantity & has_vendor, copies)).alias("with_both"),
    )


def _missing_field_flags() -> list[Column]:
    """Return one-hot columns for what a dump row is missing: nothing, quantity, vendor or both."""
    has_quantity = all_not_null("quantity_sold")
    has_vendor = all_not_null("vendor_id")
    conditions = {
        "need_nothing": has_quantity & has_vendor,
        "need_quantity": ~has_quantity & has_vendor,
        "need_vendor": has_quantity & ~has_vendor,
        "need_both": ~has_quantity & ~has_vendor,
    }
    return [condition.cast("int").alias(name) for name, condition in conditions.items()]


def _count_missing_fields(dump: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Count dump rows per key, in total and for each missing-field flag."""
    sums = (F.sum(flag).alias(flag) for flag in _BACKFILL_SOURCE_COLUMNS)
    return (
        dump.select(*key_columns, *_missing_field_flags())
        .groupBy(*key_columns)
        .agg(F.count("*").alias("dump_rows"), *sums)
    )


def _complete_pair_count() -> Column:
    """Return the valid sale count for missing-field counts left-joined to their backfill counts."""
    pair_count_sql = " + ".join(
        f"{flag} * {source}" for flag, source in _BACKFILL_SOURCE_COLUMNS.items()
    )
    return F.coalesce(F.expr(pair_count_sql), "need_nothing")
