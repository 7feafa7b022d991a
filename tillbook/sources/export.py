"""CSV export for external consumers that read directly from a fixed path."""

from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.sources import folders
from tillbook.sources.delimited import csv_reader, csv_writer

REPLACED_SUFFIX = "_replaced"


@dataclass(frozen=True)
class Export:
    """A directory containing only the CSV files of the latest export.

    Each export is staged and then renamed into place, so readers never see a mix of old and new
    rows. The previous export is archived in `<path>_replaced` for a retention policy to clean up.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def replace(self, df: DataFrame, version: str | None = None) -> None:
        """Replace the export with `df`. Safe to retry after a failure at any step.

        If given, `version` is added to the file names. The write is skipped if that version is
        the one currently published.
        """
        basename = f"part-v{version}" if version else "part"
        existing_files = folders.list_names(self.spark, self.path) if version else []
        if any(file.startswith(f"{basename}-") for file in existing_files):
            return
        export_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        archive_dir = f"{self.path.rstrip('/')}{REPLACED_SUFFIX}"
        writer = csv_writer(df.select(*self.schema.names))
        writer.option("mapreduce.output.basename", basename).save(
            staging_dir := f"{archive_dir}/draft-{export_id}"
        )
        if folders.exists(self.spark, self.path):
            folders.rename(self.spark, self.path, f"{archive_dir}/until-{export_id}")
        folders.rename(self.spark, staging_dir, self.path)

    def read(self) -> DataFrame:
        """Read the current export. The DataFrame is only valid until the next export."""
        return csv_reader(self.spark).schema(self.schema).load(self.path)
