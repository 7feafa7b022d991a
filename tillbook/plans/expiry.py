"""Retention policy that prevents unbounded growth of the daily batch's active hold."""

from datetime import timedelta

from tillbook.holds.aging import RETENTION_DAYS, archive_expired_rows
from tillbook.plans.snapshot import read_landed_sales
from tillbook.plans.stages import DailyBatch, RowCounts, read_stage_output
from tillbook.sources.scratch import Scratch


def expire_hold(batch: DailyBatch, retention_days: int = RETENTION_DAYS) -> RowCounts:
    """Move expired sales from the latest hold to the archive, so the next run skips them.

    A sale is retained if it is dated within `retention_days` of the latest dump or appears in a
    dump from that period. Call this between runs; retrying after an interruption is idempotent.
    """
    hold_date = batch.last_hold_date()
    if hold_date is None:
        return {"expired": 0, "kept": 0}
    batch.refuse_overlap(hold_date)
    hold_table = batch.hold(hold_date)
    cutoff_date = hold_date - timedelta(retention_days)
    original_df = read_stage_output(hold_table)
    with Scratch(batch.spark) as scratch:
        recent_df = read_landed_sales(
            batch, [d for d in batch.dump_dates() if d >= cutoff_date], scratch
        )
        archive_expired_rows(
            original_df, recent_df, batch.hold_archive(), hold_table, retention_days
        )
    retained_count = hold_table.read().count()
    return {"expired": original_df.count() - retained_count, "kept": retained_count}
