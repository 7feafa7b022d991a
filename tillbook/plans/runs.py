"""Orchestrate the daily batch so it can resume after an interruption at any point."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.functions.missing import all_not_null
from tillbook.plans.journal import Journal
from tillbook.plans.stages import DailyBatch, RowCounts
from tillbook.session import run_concurrently
from tillbook.sources.scratch import Scratch
from tillbook.sources.tables import empty_dataframe
from tillbook.sources.warehouse import Warehouse

STAGES = ("ingest", "price", "publish")

_StageRunners = dict[str, Callable[[date], RowCounts]]

_log = logging.getLogger(__name__)


def run_day(batch: DailyBatch, pull_date: date, warehouse: Warehouse) -> RowCounts:
    """Run the three stages for a pull date, from the first one that has not finished."""
    return run_stages(batch, pull_date, warehouse, STAGES)


def run_stages(
    batch: DailyBatch, pull_date: date, warehouse: Warehouse, stages: Sequence[str]
) -> RowCounts:
    """Run the given stages, skipping completed ones, and return the row counts of all of them.

    A stage interrupted between its writes and its journal entry is rerun. This is idempotent:
    outputs are overwritten, and the warehouse loads each pull date only once. The last stage
    reuses any outputs it already completed.
    """
    return _run_pending_stages(
        batch, pull_date, _build_stage_runners(batch, warehouse), stages
    )


def rerun_day(batch: DailyBatch, pull_date: date, warehouse: Warehouse) -> RowCounts:
    """Reprocess a pull date from the start after its dump has been redelivered.

    The date's lake outputs are overwritten. Other dates are unchanged, so later holds reflect the
    correction only once their dates are reprocessed too. A date already in the warehouse is not
    loaded again; use `correct_warehouse` to upsert the changes.
    """
    batch.refuse_overlap(pull_date)
    _open_journal(batch, pull_date).start_over()
    return run_day(batch, pull_date, warehouse)


def correct_warehouse(batch: DailyBatch, pull_date: date, warehouse: Warehouse) -> int:
    """Upsert a date's final sales into the warehouse by sale id and return their row count.

    The warehouse does not track which pull date loaded a row, so sales without an id and sales
    removed from the corrected dump are left unchanged.
    """
    if not _open_journal(batch, pull_date).is_finished(STAGES[-1]):
        raise ValueError(f"the run of {pull_date} has not finished")
    updates_df = batch.final(pull_date).read().filter(all_not_null("sale_id"))
    warehouse.upsert(updates_df)
    return updates_df.count()


def catch_up(
    batch: DailyBatch,
    warehouse: Warehouse,
    since: date = date.min,
    until: date = date.max,
) -> list[date]:
    """Process the pending dumps between two dates in order and return their pull dates.

    Each day depends only on the previous day's hold, so the stages are pipelined: one day is
    published while the next is priced and the one after that is ingested. A product list shared
    by several days is parsed once.
    """
    backlog = [day for day in get_pending_dates(batch) if since <= day <= until]
    with Scratch(batch.spark) as scratch:
        runners = _build_stage_runners(batch, warehouse) | {
            "price": _make_cached_price_stage(batch, scratch)
        }
        for step in range(len(backlog) + len(STAGES) - 1):
            stage_tasks = (
                partial(
                    _run_pending_stages, batch, backlog[step - offset], runners, [stage]
                )
                for offset, stage in enumerate(STAGES)
                if 0 <= step - offset < len(backlog)
            )
            run_concurrently(batch.spark, *stage_tasks)
    return backlog


def get_pending_dates(batch: DailyBatch) -> list[date]:
    """Return the pull dates whose dump is not fully processed, oldest first."""
    return [
        day
        for day in batch.dump_dates()
        if not _open_journal(batch, day).is_finished(STAGES[-1])
    ]


def get_completed_stages(batch: DailyBatch, pull_date: date) -> dict[str, RowCounts]:
    """Return the completed stages of a pull date with their output row counts."""
    journal = _open_journal(batch, pull_date)
    return {
        stage: journal.row_counts(stage)
        for stage in STAGES
        if journal.is_finished(stage)
    }


def read_ingest_output(batch: DailyBatch, pull_dates: Sequence[date]) -> DataFrame:
    """Read the dates' ingest output, adding `pull_date` and an `outcome` of valid or invalid."""
    valid_df = union_by_pull_date(
        batch.spark, schemas.SALE, {d: batch.valid(d).read() for d in pull_dates}
    )
    hold_df = union_by_pull_date(
        batch.spark, schemas.HOLD, {d: batch.hold(d).read() for d in pull_dates}
    )
    return hold_df.withColumn("outcome", F.lit("invalid")).unionByName(
        valid_df.withColumn("outcome", F.lit("valid")), allowMissingColumns=True
    )


def count_ingest_output(batch: DailyBatch, pull_dates: Sequence[date]) -> DataFrame:
    """Count rows and distinct sales per `pull_date` and `outcome` in the stored ingest output."""
    return (
        read_ingest_output(batch, pull_dates)
        .groupBy("pull_date", "outcome")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("sale_id").alias("sale_ids"),
        )
    )


def read_final_sales(batch: DailyBatch, pull_dates: Sequence[date]) -> DataFrame:
    """Read the final sales for the given dates, adding a `pull_date` column."""
    return union_by_pull_date(
        batch.spark, schemas.FINAL, {d: batch.final(d).read() for d in pull_dates}
    )


def union_by_pull_date(
    spark: SparkSession, schema: StructType, dfs_by_date: Mapping[date, DataFrame]
) -> DataFrame:
    """Union zero or more daily DataFrames, adding a `pull_date` column."""
    empty_df = empty_dataframe(spark, schema).withColumn(
        "pull_date", F.lit(None).cast("date")
    )
    daily_dfs = (
        df.withColumn("pull_date", F.lit(day)) for day, df in dfs_by_date.items()
    )
    return reduce(DataFrame.unionByName, daily_dfs, empty_df)


def _build_stage_runners(batch: DailyBatch, warehouse: Warehouse) -> _StageRunners:
    return {
        "ingest": batch.ingest,
        "price": batch.price,
        "publish": partial(batch.publish, warehouse=warehouse, resume=True),
    }


def _run_pending_stages(
    batch: DailyBatch, pull_date: date, work: _StageRunners, stages: Sequence[str]
) -> RowCounts:
    journal = _open_journal(batch, pull_date)
    row_counts = {}
    for stage in stages:
        if not journal.is_finished(stage):
            _log.info("%s: starting %s", pull_date, stage)
            journal.record(stage, work[stage](pull_date))
        row_counts |= journal.row_counts(stage)
    return row_counts


def _make_cached_price_stage(
    batch: DailyBatch, scratch: Scratch
) -> Callable[[date], RowCounts]:
    """Build a price stage runner that caches product lists by path across sequential calls."""
    products_cache = {}

    def run_price_stage(pull_date: date) -> RowCounts:
        if (path := batch.delivery_path("products", pull_date)) not in products_cache:
            products_cache[path] = batch.read("products", pull_date, scratch)
        return batch.price(pull_date, products_cache[path])

    return run_price_stage


def _open_journal(batch: DailyBatch, pull_date: date) -> Journal:
    return Journal(batch.spark, batch.path(batch.layout.journal, pull_date))
