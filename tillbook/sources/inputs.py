"""Parquet input tables for reports and maintenance jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.functions.missing import normalize_missing

TABLES = {
    "sales_landing": schemas.LANDING,
    "sales_hold": schemas.HOLD,
    "warehouse_sales": schemas.FINAL,
    "warehouse_loads": schemas.LOAD,
    "product_list": schemas.PRODUCT,
    "product_updates": schemas.PRODUCT,
    "vendor_dump": schemas.VENDOR,
    "usd_rates": schemas.RATE,
    "usd_rate_history": schemas.RATE,
    "file_lines": schemas.FILE_LINE,
    "rate_file_lines": schemas.FILE_LINE,
}


@dataclass(frozen=True)
class Inputs:
    """An input directory with one `<table>.parquet` file or directory per entry in `TABLES`.

    The properties return tables in the form all operators expect: missing values are normalized
    to null, and dates remain strings.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def verbatim(self, table: str) -> DataFrame:
        """Read a table as stored, without normalizing null markers."""
        return self.spark.read.schema(TABLES[table]).parquet(self.path(table))

    @property
    def landing(self) -> DataFrame:
        """Sales dumps in the landing table, with a `pull_date` on each row."""
        return normalize_missing(self.verbatim("sales_landing"))

    @property
    def hold(self) -> DataFrame:
        """Rejected records that were already on hold before the first landing dump."""
        return normalize_missing(self.verbatim("sales_hold"))

    @property
    def warehouse(self) -> DataFrame:
        """Sales loaded by previous runs."""
        return normalize_missing(self.verbatim("warehouse_sales"))

    @property
    def products(self) -> DataFrame:
        """The current price list."""
        return normalize_missing(self.verbatim("product_list"))

    @property
    def product_updates(self) -> DataFrame:
        """Product updates not yet applied to the price list."""
        return normalize_missing(self.verbatim("product_updates"))

    @property
    def vendors(self) -> DataFrame:
        """Vendor master data."""
        return normalize_missing(self.verbatim("vendor_dump"))

    @property
    def rates(self) -> DataFrame:
        """Current exchange rates."""
        return normalize_missing(self.verbatim("usd_rates"))

    @property
    def rate_history(self) -> DataFrame:
        """Published historical exchange rates."""
        return normalize_missing(self.verbatim("usd_rate_history"))
