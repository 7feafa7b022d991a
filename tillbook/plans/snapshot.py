"""Snapshot the daily batch's files as input tables for reports and maintenance jobs."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.plans.layout import Layout, format_date_suffix
from tillbook.plans.runs import union_by_pull_date, read_final_sales
from tillbook.plans.stages import DailyBatch
from tillbook.session import run_concurrently
from tillbook.sources import folders
from tillbook.sources.inputs import Inputs
from tillbook.sources.lines import read_lines
from tillbook.sources.scratch import Scratch
from tillbook.sources.tables import empty_dataframe
from tillbook.sources.warehouse import Warehouse


def take_snapshot(
    batch: DailyBatch, warehouse: Warehouse, output_dir: str, since: date = date.min
) -> Inputs:
    """Write the dumps from `since` onward, the preceding hold and the other tables to a new folder.

    `file_lines` and `rate_file_lines` contain the raw text of deliveries with one record per line.
    The batch does not receive `product_updates` or `usd_rate_history`; add those tables to the
    snapshot separately for jobs that need them.
    """
    pull_dates = [day for day in batch.dump_dates() if day >= since]
    first_date = min(pull_dates, default=date.max)
    snapshot = Inputs(batch.spark, output_dir)
    with Scratch(batch.spark) as scratch:

        def read_raw_lines(*deliveries: tuple[str, date]) -> DataFrame:
            return reduce(
                DataFrame.union,
                (
                    _read_delivery_lines(batch, *delivery, scratch)
                    for delivery in deliveries
                ),
            )

        other_deliveries = [
            (kind, first_date) for kind in ("hold", "products", "vendors")
        ]
        tables = {
            "sales_landing": read_landed_sales(batch, pull_dates, scratch),
            "sales_hold": batch.read("hold", first_date, scratch).records,
            "warehouse_sales": warehouse.read(),
            "warehouse_loads": read_final_sales(batch, pull_dates),
            "product_list": batch.read("products", first_date, scratch).records,
            "usd_rates": batch.read("rates", first_date, scratch).records,
            "file_lines": read_raw_lines(
                *(("dump", day) for day in pull_dates), *other_deliveries
            ),
            "rate_file_lines": read_raw_lines(("rates", first_date)),
        }
        if folders.exists(batch.spark, batch.path(batch.layout.vendors)):
            tables["vendor_dump"] = batch.read("vendors", first_date, scratch).records
        write_tasks = (
            partial(df.write.parquet, snapshot.path(name))
            for name, df in tables.items()
        )
        run_concurrently(batch.spark, *write_tasks)
    return snapshot


def read_landed_sales(
    batch: DailyBatch, pull_dates: list[date], scratch: Scratch
) -> DataFrame:
    """Read the parseable sales from the given dates' dumps, adding a `pull_date` column."""
    dumps = run_concurrently(
        batch.spark, *(partial(batch.read, "dump", day, scratch) for day in pull_dates)
    )
    sales_by_date = {
        day: dump.records for day, dump in zip(pull_dates, dumps, strict=True)
    }
    return union_by_pull_date(batch.spark, schemas.SALE, sales_by_date)


def _read_delivery_lines(
    batch: DailyBatch, kind: str, pull_date: date, scratch: Scratch
) -> DataFrame:
    """Read raw lines, rewriting `file_path` to the default layout, which encodes kind and date."""
    path = batch.delivery_path(kind, pull_date)
    if path is None or kind in batch.multiline or not folders.exists(batch.spark, path):
        return empty_dataframe(batch.spark, schemas.FILE_LINE)
    delivery_date = (
        batch.last_hold_date(before=pull_date) if kind == "hold" else pull_date
    )
    default_dir = getattr(Layout(), kind).format(
        suffix=format_date_suffix(delivery_date)
    )
    # The path hash prevents collisions between files with the same name in different subfolders.
    name_parts = F.hex(F.xxhash64("file_path")), F.substring_index("file_path", "/", -1)
    return read_lines(batch.spark, path, scratch).withColumn(
        "file_path", F.format_string("%s/%s-%s", F.lit(default_dir), *name_parts)
    )
