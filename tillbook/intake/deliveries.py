"""Loading of raw line tables. The top-level folder of each path determines the file format."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.dates import parse_folder_date
from tillbook.sources import delimited
from tillbook.sources.lines import Delivery, validate_lines
from tillbook.sources.tables import Table

FORMATS = {
    "landing/": delimited.DUMP_FILES,
    "invalid/": delimited.HOLD_FILES,
    "products/": delimited.PRODUCT_FILES,
    "vendors/": delimited.VENDOR_FILES,
    "rates/": delimited.RATE_FILES,
}


def load_folder(lines: DataFrame, folder: str, quarantine: Table) -> DataFrame:
    """Return the records under one of the `FORMATS` folders and quarantine its malformed lines."""
    delivery = _validate_folder(lines, folder)
    quarantine_lines(delivery.faulty_lines, quarantine)
    return delivery.records


def find_malformed_lines(
    lines: DataFrame, folders: Iterable[str] = tuple(FORMATS)
) -> DataFrame:
    """Return the malformed lines under the given `FORMATS` folders. Other paths are ignored."""
    return reduce(
        DataFrame.union,
        (_validate_folder(lines, name).faulty_lines for name in folders),
    )


def quarantine_lines(malformed_lines: DataFrame, quarantine: Table) -> None:
    """Append only the lines not already quarantined, so that reruns are idempotent."""
    quarantine.append(
        malformed_lines.join(quarantine.read(), schemas.FILE_LINE.names, "left_anti")
    )


def with_pull_date(records: DataFrame) -> DataFrame:
    """Add `pull_date`, parsed from the suffix of each record's folder name."""
    return records.withColumn("pull_date", parse_folder_date("file_path"))


def _validate_folder(lines: DataFrame, folder: str) -> Delivery:
    return validate_lines(
        lines.filter(F.col("file_path").startswith(folder)), FORMATS[folder]
    )
