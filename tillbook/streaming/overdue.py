"""Alerts for required fields that are still missing after a grace period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.missing import all_not_null
from tillbook.operators.hold import REQUIRED_FIELDS
from tillbook.sources.tables import Table
from tillbook.streaming.job import InOrderStreamJob, get_last_pull_date

GRACE_DAYS = 3


class OverdueRepairAlertJob(InOrderStreamJob):
    """Appends an alert to `output` for each sale, pull date and unresolved missing field.

    A missing field is resolved by any row of the same sale that has a value for it and was pulled
    within `grace_days` before or after. The alert is emitted with the first dump past the deadline.

    Field presence is recorded once per dump in a table, and only recent batches are read back. A
    sliding window would instead need a state entry for every day in the window.
    """

    def __init__(self, spark: SparkSession, job_dir: str, grace_days: int = GRACE_DAYS):
        alerts = Table(spark, f"{job_dir}/alerts", schemas.OVERDUE_ALERT)
        super().__init__(job_dir, output=alerts, written_last=alerts)
        self._supplied = Table(spark, f"{job_dir}/supplied")
        self._grace_days = grace_days

    def advance(
        self, rows: DataFrame, batch_name: str, prev_date: date, max_date: date
    ) -> None:
        self._supplied.append(_aggregate_field_presence(rows), batch_name)
        if max_date == prev_date:
            return
        recent_batches = [
            name
            for name in self._supplied.batches()
            if (prev_date - get_last_pull_date(name)).days <= 2 * self._grace_days
        ]
        unresolved_df = _find_unresolved_missing_fields(
            self._supplied.read_batches(recent_batches), self._grace_days
        )
        deadline = F.col("deadline")
        is_newly_overdue = (deadline >= prev_date.isoformat()) & (
            deadline < max_date.isoformat()
        )
        self.output.append(unresolved_df.filter(is_newly_overdue), batch_name)


def _aggregate_field_presence(df: DataFrame) -> DataFrame:
    """Flag whether each required field has any non-null value, per sale and pull date."""
    grouped = df.filter(all_not_null("sale_id")).groupBy("sale_id", "pull_date")
    return grouped.agg(
        *(F.bool_or(all_not_null(name)).alias(name) for name in REQUIRED_FIELDS)
    )


def _find_unresolved_missing_fields(
    presence_df: DataFrame, grace_days: int
) -> DataFrame:
    sale_window = Window.partitionBy("sale_id").orderBy(F.unix_date("pull_date"))
    grace_window = sale_window.rangeBetween(-grace_days, grace_days)
    return (
        presence_df.withColumns(
            {name: F.bool_or(name).over(grace_window) for name in REQUIRED_FIELDS}
        )
        .unpivot(
            ["sale_id", "pull_date"],
            list(REQUIRED_FIELDS),
            "missing_column",
            "is_closed",
        )
        .filter(~F.col("is_closed"))
        .select("sale_id", "pull_date", "missing_column")
        .distinct()
        .withColumn("deadline", F.date_add("pull_date", grace_days))
    )
