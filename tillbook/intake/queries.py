"""Ingestion jobs that read a directory of input tables and write any output tables to `out_dir`."""

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.functions.dates import with_sale_timestamp
from tillbook.intake.deliveries import (
    find_malformed_lines,
    load_folder,
    quarantine_lines,
    with_pull_date,
)
from tillbook.intake.landing import build_dump_calendar, parse_landing_dates
from tillbook.sources.inputs import Inputs
from tillbook.sources.scratch import output_path
from tillbook.sources.tables import PartitionedTable, Table

# Rate files are stored in a separate table.
_FILE_LINE_FOLDERS = ("landing/", "invalid/", "products/", "vendors/")


def read_sales_dump_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load raw sales dumps, parsing the pull date from each folder name."""
    return with_pull_date(
        with_sale_timestamp(_load(spark, data_dir, out_dir, "landing/"))
    )


def read_hold_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load raw hold files, including the stored rejection reason for each row."""
    return with_pull_date(
        with_sale_timestamp(_load(spark, data_dir, out_dir, "invalid/"))
    )


def read_product_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load raw product lists. Non-integer prices are rejected, never rounded."""
    return _load(spark, data_dir, out_dir, "products/")


def read_vendor_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load raw, headerless vendor dumps as strings to preserve leading zeros in ZIP codes."""
    return _load(spark, data_dir, out_dir, "vendors/")


def read_rate_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load raw rate files as strings to preserve each rate exactly as written."""
    lines = Inputs(spark, data_dir).verbatim("rate_file_lines")
    return load_folder(lines, "rates/", _quarantine_table(spark, out_dir))


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the malformed lines of every delivery, with their source and error reason."""
    quarantine = _quarantine_table(spark, out_dir)
    lines = Inputs(spark, data_dir).verbatim("file_lines")
    quarantine_lines(find_malformed_lines(lines, _FILE_LINE_FOLDERS), quarantine)
    return quarantine.read()


def normalize_landing_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dumps to a typed table partitioned by pull date, with missing values as null."""
    table = PartitionedTable(
        spark, output_path(spark, out_dir, "typed_landing"), "pull_date"
    )
    table.replace(parse_landing_dates(Inputs(spark, data_dir).landing))
    return table.read()


def delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's dump size, batch suffix and the previous dump that supplies its hold."""
    return build_dump_calendar(Inputs(spark, data_dir).landing)


def _load(
    spark: SparkSession, data_dir: str, out_dir: str | None, folder: str
) -> DataFrame:
    lines = Inputs(spark, data_dir).verbatim("file_lines")
    return load_folder(lines, folder, _quarantine_table(spark, out_dir))


def _quarantine_table(spark: SparkSession, out_dir: str | None) -> Table:
    return Table(spark, output_path(spark, out_dir, "quarantine"), schemas.FAULTY_LINE)
