"""Warehouse maintenance jobs that read from `data_dir` and write to `out_dir`."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.maintenance import archive, corrections, summary
from tillbook.sources.export import Export
from tillbook.sources.inputs import Inputs
from tillbook.sources.scratch import output_path
from tillbook.sources.warehouse import Warehouse, open_lake_warehouse


def warehouse_upsert_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected sales into the warehouse by sale id, and return the whole table."""
    inputs = Inputs(spark, data_dir)
    warehouse = _open_warehouse(inputs, out_dir)
    corrections.merge_corrections(
        warehouse, inputs.landing, inputs.products, inputs.rates
    )
    return warehouse.read()


def dedupe_warehouse_reruns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove duplicates left by load reruns, and return each row with its original count."""
    return corrections.deduplicate_warehouse(
        _open_warehouse(Inputs(spark, data_dir), out_dir)
    )


def export_final_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the CSV export with all loaded sales, and return the rows read back from it."""
    export = Export(spark, output_path(spark, out_dir, "export"), schemas.FINAL)
    export.replace(Inputs(spark, data_dir).verbatim("warehouse_sales"))
    return export.read()


def archive_warehouse_by_month(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the warehouse partitioned by sale month, and return each month's control totals."""
    sales = Inputs(spark, data_dir).verbatim("warehouse_sales")
    return archive.compute_control_totals(
        archive.archive_by_month(sales, output_path(spark, out_dir, "sales_archive"))
    )


def refresh_daily_product_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally merge new dumps into the summary of units per product and day."""
    inputs = Inputs(spark, data_dir)
    path = output_path(spark, out_dir, "daily_product_summary")
    table = summary.open_summary(spark, path, inputs.warehouse)
    summary.add_new_dumps(table, inputs.landing)
    return table.read()


def _open_warehouse(inputs: Inputs, out_dir: str | None) -> Warehouse:
    """Open the warehouse in `out_dir`, seeding it with the unmodified loaded sales on first use."""
    warehouse = open_lake_warehouse(
        inputs.spark, output_path(inputs.spark, out_dir, "warehouse")
    )
    if not warehouse.exists():
        warehouse.replace(inputs.verbatim("warehouse_sales"))
    return warehouse
