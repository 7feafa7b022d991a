"""Streaming hold queue for incomplete sales awaiting repair."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.dates import with_normalized_sale_date, with_sale_timestamp
from tillbook.functions.missing import all_not_null
from tillbook.operators.hold import REQUIRED_FIELDS, get_valid_sales
from tillbook.operators.hold_replay import (
    backfill_complete_pairs_by_day,
    build_hold_intervals,
)
from tillbook.sources.scratch import Scratch
from tillbook.sources.tables import Table
from tillbook.streaming.job import InOrderStreamJob


class HoldQueueJob(InOrderStreamJob):
    """Appends complete and repaired sales to `output`, and keeps pending sales in `hold`.

    A dump must not be split across micro-batches, because partial records of a sale within one dump
    do not repair each other; a micro-batch may contain any number of dumps. The hold is a table
    rather than per-key state, so it can be queried and a sale's rows need not fit in a single task.
    Rows without a `sale_id` remain on hold.
    """

    needs_whole_dumps = True

    def __init__(self, spark: SparkSession, job_dir: str, initial_hold_df: DataFrame):
        self.hold = Table(spark, f"{job_dir}/hold", schemas.HOLD)
        super().__init__(
            job_dir, output=Table(spark, f"{job_dir}/valid"), written_last=self.hold
        )
        self._opening_hold = with_normalized_sale_date(initial_hold_df)

    def advance(
        self, rows: DataFrame, batch_name: str, prev_date: date, max_date: date
    ) -> None:
        hold_df = self.hold.read() if self.hold.exists() else self._opening_hold
        with Scratch(rows.sparkSession) as scratch:
            intervals_df = build_hold_intervals(
                with_normalized_sale_date(rows),
                hold_df,
                scratch,
                keep_unidentified=True,
            )
            was_repaired = F.greatest(*(f"{name}_filled" for name in REQUIRED_FIELDS))
            valid_df = get_valid_sales(
                backfill_complete_pairs_by_day(rows, intervals_df, scratch)
            ).select(*rows.columns, was_repaired.alias("was_repaired"))
            self.output.append(with_sale_timestamp(valid_df), batch_name)
            # Update the hold table last, so a retried batch starts from the same snapshot.
            if max_date > prev_date:
                self.hold.replace(
                    intervals_df.filter(~all_not_null("left_on")), batch_name
                )
