"""Persistent record of the completed stages for a pull date."""

import json

from pyspark.sql import SparkSession

from tillbook.sources import folders


class Journal:
    """Track completed stages with one marker file each, containing the stage's row counts.

    Rerunning a date from the start creates a new numbered attempt; earlier attempts are
    retained.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._attempt = max(map(int, folders.list_names(spark, folder)), default=1)

    def start_over(self) -> None:
        """Start a new attempt with no completed stages."""
        self._attempt += 1
        folders.write_marker(self._spark, self._entry("started"), "{}")

    def is_finished(self, stage: str) -> bool:
        """Return whether the stage has completed in the current attempt."""
        return folders.exists(self._spark, self._entry(stage))

    def record(self, stage: str, row_counts: dict[str, int]) -> None:
        """Mark the stage as completed once all its outputs are written."""
        folders.write_marker(self._spark, self._entry(stage), json.dumps(row_counts))

    def row_counts(self, stage: str) -> dict[str, int]:
        """Return the row counts recorded for a completed stage."""
        return json.loads(folders.read_marker(self._spark, self._entry(stage)))

    def _entry(self, stage: str) -> str:
        return f"{self._folder}/{self._attempt:04d}/{stage}.json"
