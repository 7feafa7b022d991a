"""Storage-agnostic interface for the warehouse table used by the jobs."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.sources.tables import KeyedTable


class Warehouse(Protocol):
    """A table of final sales with atomic writes.

    A write with a `batch_name` is idempotent: it is applied once, and repeating it returns False.
    """

    def read(self) -> DataFrame:
        """Read all rows in the table."""

    def append(self, df: DataFrame, batch_name: str | None = None) -> bool:
        """Append `df`, creating the table if it does not exist."""

    def upsert(self, df: DataFrame, batch_name: str | None = None) -> bool:
        """Upsert `df` on `sale_id`, which must be non-null in every input row."""

    def replace(self, df: DataFrame, batch_name: str | None = None) -> bool:
        """Overwrite the table with `df`, which may be derived from the table itself."""


def open_lake_warehouse(spark: SparkSession, path: str) -> KeyedTable:
    """Open a Parquet-backed warehouse, for data too large for a single database server."""
    return KeyedTable(spark, path, ["sale_id"], schemas.FINAL)
