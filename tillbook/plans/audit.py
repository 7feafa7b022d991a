"""Audited runs that record an outcome for every input line to detect silent data loss.

quarantined   the line could not be parsed
reference     a product, vendor or rate record
loaded        a sale that produced at least one final row
dropped       a complete or backfilled sale with no matching product or currency
held          a sale that is still incomplete, or a row that remains on hold
released      a held row whose sale was redelivered
lost          a held row without a sale id, discarded by the run
"""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.missing import all_not_null
from tillbook.functions.money import sum_revenue
from tillbook.functions.numbers import total
from tillbook.operators.hold import backfill_complete_pairs, still_held
from tillbook.operators.pricing import convert_to_usd, price_sales
from tillbook.plans.runs import run_day
from tillbook.plans.stages import DELIVERY_FORMATS, DailyBatch
from tillbook.session import run_concurrently
from tillbook.sources import folders
from tillbook.sources.lines import Delivery, validate_lines, read_lines
from tillbook.sources.scratch import Scratch
from tillbook.sources.tables import Table, empty_dataframe
from tillbook.sources.warehouse import Warehouse

_LINE_KEY = ["file_path", "line_no"]


def run_audited(batch: DailyBatch, pull_date: date, warehouse: Warehouse) -> Table:
    """Run a pull date, store its raw input lines, and return a table with each line's `fate`.

    Dump lines also get a `final_rows` count and `revenue_usd`. Empty lines and headers are
    excluded. A hold written by the batch itself is not a delivery and contributes no lines.
    """
    if batch.multiline:
        raise ValueError("lines can be accounted for only if every line is one record")
    run_day(batch, pull_date, warehouse)
    audit_dir = batch.path(batch.layout.audit, pull_date)
    with Scratch(batch.spark) as scratch:
        read_tasks = (
            partial(_store_raw_lines, batch, kind, pull_date, scratch)
            for kind in DELIVERY_FORMATS
        )
        deliveries = dict(
            zip(
                DELIVERY_FORMATS,
                run_concurrently(batch.spark, *read_tasks),
                strict=True,
            )
        )
        dump_df, hold_df, products_df, rates_df, vendors_df = (
            delivery.records for delivery in deliveries.values()
        )
        batch.quarantine(pull_date, "vendors").replace(
            deliveries["vendors"].faulty_lines
        )

        is_internal_hold = batch.delivery_path("hold", pull_date) is None
        previous_hold_df = (
            batch.read("hold", pull_date, scratch).records
            if is_internal_hold
            else hold_df
        )
        valid_df = scratch.store(backfill_complete_pairs(dump_df, previous_hold_df))
        outcome_dfs = [
            _classify_dump_lines(
                dump_df,
                valid_df,
                convert_to_usd(price_sales(valid_df, products_df), rates_df),
            ),
            _classify_hold_lines(
                hold_df, still_held(hold_df, dump_df, batch.keep_unidentified)
            ),
            *(
                _assign_outcome("reference", df)
                for df in (products_df, rates_df, vendors_df)
            ),
            *(
                _assign_outcome("quarantined", delivery.faulty_lines)
                for delivery in deliveries.values()
            ),
        ]
        audit_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), outcome_dfs
        )
        audit_table = Table(batch.spark, f"{audit_dir}/fates")
        audit_table.replace(audit_df.fillna(0, ["final_rows", "revenue_usd"]))
    return audit_table


def _store_raw_lines(
    batch: DailyBatch, kind: str, pull_date: date, scratch: Scratch
) -> Delivery:
    """Store a delivery's raw lines, then parse the delivery from the stored copy."""
    spark = batch.spark
    path = batch.delivery_path(kind, pull_date)
    path_exists = path is not None and folders.exists(spark, path)
    raw_table = Table(
        spark, f"{batch.path(batch.layout.audit, pull_date)}/{kind}_lines"
    )
    lines_df = (
        read_lines(spark, path, scratch)
        if path_exists
        else empty_dataframe(spark, schemas.FILE_LINE)
    )
    raw_table.replace(lines_df)
    records_df, malformed_df = validate_lines(raw_table.read(), batch.file_format(kind))
    return Delivery(scratch.store(records_df), malformed_df)


def _assign_outcome(outcome: str, lines_df: DataFrame) -> DataFrame:
    return lines_df.select(*_LINE_KEY, F.lit(outcome).alias("fate"))


def _classify_dump_lines(
    dump_df: DataFrame, valid_df: DataFrame, final_df: DataFrame
) -> DataFrame:
    """Classify lines by the last stage reached. Valid and final rows are weighted by `copies`."""
    amount_usd = (F.col("sale_amount_usd") * F.col("copies")).alias("dollars")
    stages_df = (
        dump_df.select(*_LINE_KEY)
        .unionByName(
            valid_df.select(*_LINE_KEY, F.lit(True).alias("is_valid")),
            allowMissingColumns=True,
        )
        .unionByName(
            final_df.select(*_LINE_KEY, "copies", amount_usd), allowMissingColumns=True
        )
    )
    outcome = F.when(F.count("copies") > 0, "loaded").when(
        F.count("is_valid") > 0, "dropped"
    )
    return stages_df.groupBy(*_LINE_KEY).agg(
        outcome.otherwise("held").alias("fate"),
        total("copies").alias("final_rows"),
        sum_revenue("dollars").cast("double").alias("revenue_usd"),
    )


def _classify_hold_lines(hold_df: DataFrame, unreleased_df: DataFrame) -> DataFrame:
    removed_outcome = F.when(all_not_null("sale_id"), "released").otherwise("lost")
    joined_df = hold_df.join(_assign_outcome("held", unreleased_df), _LINE_KEY, "left")
    return joined_df.select(
        *_LINE_KEY, F.coalesce("fate", removed_outcome).alias("fate")
    )
