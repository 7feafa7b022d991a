"""Registry of the batch and streaming jobs that run on a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.catalog import queries as catalog
from tillbook.estimates import queries as estimates
from tillbook.holds import queries as holds
from tillbook.intake import queries as intake
from tillbook.loads import queries as loads
from tillbook.maintenance import queries as maintenance
from tillbook.models import queries as models
from tillbook.quality import queries as quality
from tillbook.revenue import queries as revenue
from tillbook.sources.inputs import Inputs
from tillbook.sources.scratch import temporary_tables
from tillbook.sources.tables import Table
from tillbook.streaming.conversion import UsdConversionJob
from tillbook.streaming.hold_queue import HoldQueueJob
from tillbook.streaming.job import StreamJob
from tillbook.streaming.overdue import OverdueRepairAlertJob
from tillbook.streaming.views import (
    SalesDeduplicationJob,
    HourlyTotalsJob,
    LatestSalesJob,
)

# Every public function in these modules takes `spark` and `data_dir` and returns a DataFrame.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        intake,
        holds,
        quality,
        catalog,
        maintenance,
        loads,
        revenue,
        estimates,
        models,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# Each factory builds a streaming job from the input tables and a dedicated output directory.
STREAMS: dict[str, Callable[[Inputs, str], StreamJob]] = {
    "sales_to_usd": lambda inputs, out_dir: UsdConversionJob(
        inputs.spark, out_dir, inputs.products, inputs.rates
    ),
    "hold_queue": lambda inputs, out_dir: HoldQueueJob(
        inputs.spark, out_dir, inputs.hold
    ),
    "dedupe_deliveries": lambda inputs, out_dir: SalesDeduplicationJob(
        inputs.spark, out_dir
    ),
    "hourly_sales_totals": lambda inputs, out_dir: HourlyTotalsJob(
        inputs.spark, out_dir
    ),
    "latest_sale_upsert": lambda inputs, out_dir: LatestSalesJob(inputs.spark, out_dir),
    "overdue_repairs": lambda inputs, out_dir: OverdueRepairAlertJob(
        inputs.spark, out_dir
    ),
}


def run_job(
    spark: SparkSession, name: str, data_dir: str, out_dir: str, **options: object
) -> Table:
    """Run one of `JOBS`, writing its tables to `out_dir` and its result to `results/<name>`."""
    job = JOBS[name]
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = out_dir
    result = Table(spark, f"{out_dir}/results/{name}")
    with temporary_tables():
        result.replace(job(spark, data_dir, **options))
    return result
