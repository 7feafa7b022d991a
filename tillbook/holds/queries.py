"""Hold jobs that run on a directory of input tables and write any output tables to `out_dir`.

Jobs treat all landing rows as a single dump unless they process them day by day.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.dates import with_normalized_sale_date, with_sale_timestamp
from tillbook.functions.missing import all_not_null
from tillbook.holds import accounts, aging, resends, value
from tillbook.models import quantity, seller
from tillbook.operators.hold import backfill_all_pairs, still_held
from tillbook.operators.hold_replay import count_hold_intervals
from tillbook.plans.stages import DailyBatch
from tillbook.sources.inputs import Inputs
from tillbook.sources.scratch import Scratch, materialize, new_scratch_path
from tillbook.sources.tables import empty_dataframe


def backfill_from_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the dump's missing quantities and vendors from the hold, flagging filled values."""
    inputs = Inputs(spark, data_dir)
    pairs = backfill_all_pairs(with_sale_timestamp(inputs.landing), inputs.hold)
    return pairs.select(
        *schemas.LANDING.names,
        F.col("quantity_sold_filled").alias("quantity_filled"),
        F.col("vendor_id_filled").alias("vendor_filled"),
    )


def released_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the held sales that the dump releases, and whether they go straight back on hold."""
    inputs = Inputs(spark, data_dir)
    return accounts.get_released_sales(inputs.landing, inputs.hold)


def still_held_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the held rows that were not resent in the dump and are carried forward."""
    inputs = Inputs(spark, data_dir)
    return with_sale_timestamp(still_held(inputs.hold, inputs.landing))


def run_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count at each pipeline stage without running the pipeline."""
    inputs = Inputs(spark, data_dir)
    return accounts.stage_row_counts(
        inputs.landing, inputs.hold, inputs.products, inputs.rates
    )


def hold_ledger_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of held rows that are released, dropped and carried forward."""
    inputs = Inputs(spark, data_dir)
    return accounts.build_daily_ledger(
        inputs.landing, inputs.hold, hold_history(spark, data_dir)
    )


def hold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's hold intervals, with their row counts and missing fields."""
    inputs = Inputs(spark, data_dir)
    dumps = with_normalized_sale_date(inputs.landing)
    hold = with_normalized_sale_date(inputs.hold)
    with Scratch(spark) as scratch:
        return materialize(count_hold_intervals(dumps, hold, scratch))


def hold_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report held sales by reason and age, with resend counts for each group."""
    inputs = Inputs(spark, data_dir)
    return aging.age_profile(inputs.hold, inputs.landing)


def held_revenue_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue still on hold per vendor, so that staff can prioritize follow-ups."""
    inputs = Inputs(spark, data_dir)
    unreleased = still_held(
        inputs.hold.filter(all_not_null("sale_id")),
        inputs.landing,
        keep_unidentified=True,
    )
    sales = resends.coalesce_sale_versions(
        unreleased, empty_dataframe(spark, schemas.LANDING)
    )
    models = (
        materialize(model.train(inputs.warehouse)) for model in (quantity, seller)
    )
    return value.estimate_held_value_by_vendor(
        sales, inputs.products, inputs.rates, *models
    )


def expire_old_hold_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive old held sales that were never resent, and return every row with its status."""
    inputs = Inputs(spark, data_dir)
    batch = DailyBatch(spark, out_dir or new_scratch_path(spark))
    # Write the new hold where a daily batch under `out_dir` reads it for the first dump.
    opening_hold_date = (
        inputs.landing.agg(F.date_sub(F.min("pull_date"), 1)).first()[0] or date.min
    )
    archive = batch.hold_archive()
    new_hold = batch.hold(opening_hold_date)
    aging.archive_expired_rows(inputs.hold, inputs.landing, archive, new_hold)
    expired = archive.read().withColumn("status", F.lit("expired"))
    return with_sale_timestamp(
        expired.union(new_hold.read().withColumn("status", F.lit("kept")))
    )


def resend_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find held sales that were resent with different values, which a run silently accepts."""
    inputs = Inputs(spark, data_dir)
    return resends.detect_changed_fields(inputs.hold, inputs.landing)


def time_to_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each initially incomplete sale took to receive its missing values."""
    return resends.compute_repair_times(Inputs(spark, data_dir).landing)


def consolidate_sale_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each sale's held and delivered versions into one record of latest non-null values."""
    inputs = Inputs(spark, data_dir)
    return resends.coalesce_sale_versions(inputs.hold, inputs.landing)
