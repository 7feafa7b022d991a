"""Streaming validation, pricing and USD conversion of sales."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.operators.hold import is_complete, reason_invalid
from tillbook.operators.pricing import convert_to_usd, price_sales
from tillbook.session import run_concurrently
from tillbook.sources.tables import Table
from tillbook.streaming.job import StreamJob


class UsdConversionJob(StreamJob):
    """Appends final rows to `output`, and incomplete rows with a rejection reason to `quarantine`.

    The job does not use the hold table, so it is stateless and rows may arrive in any order.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, products: DataFrame, rates: DataFrame
    ):
        super().__init__(job_dir, Table(spark, f"{job_dir}/final"))
        self.quarantine = Table(spark, f"{job_dir}/quarantine")
        self._products = products
        self._rates = rates

    def store(self, rows: DataFrame, batch_name: str) -> bool:
        final_df = convert_to_usd(
            price_sales(rows.filter(is_complete()), self._products), self._rates
        )
        rejected_df = rows.filter(~is_complete()).withColumn(
            "reason_invalid", reason_invalid()
        )
        written = run_concurrently(
            rows.sparkSession,
            partial(
                self.output.append,
                final_df.select(*schemas.FINAL.names, "pull_date"),
                batch_name,
            ),
            partial(self.quarantine.append, rejected_df, batch_name),
        )
        return any(written)
