"""Streaming source for the landing directory, and base classes for streaming jobs."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook import schemas
from tillbook.functions.missing import normalize_missing
from tillbook.session import configured
from tillbook.sources.scratch import temporary_tables
from tillbook.sources.tables import Table

_STATE_STORE_CONFIG = {
    # Use RocksDB because the state has one entry per sale and would outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from a directory, normalizing missing values to null."""
    reader = spark.readStream.schema(schemas.LANDING).options(
        recursiveFileLookup=True,
        # By default, Spark skips files more than a week older than the newest one.
        maxFileAge="36500d",
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return normalize_missing(reader.parquet(landing_dir))


class StreamJob:
    """A streaming job that stores its checkpoint and tables under one shared directory.

    On restart, Spark may replay the last micro-batch. Table writes are idempotent by batch name,
    so each row is written exactly once.
    """

    output_mode = "append"

    def __init__(self, job_dir: str, output: Table):
        self.folder = job_dir
        self.output = output

    def transform(self, landing_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""
        return landing_df

    def store(self, rows: DataFrame, batch_name: str) -> bool:
        """Write one transformed micro-batch. Return False if it was already committed."""
        return self.output.append(rows, batch_name)

    def start(
        self, landing_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "5 minutes", or else `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # A streaming query copies the session config when it starts.
        with configured(landing_df.sparkSession, _STATE_STORE_CONFIG):
            return (
                self.transform(landing_df)
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(self._take)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def drain(self, landing_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(landing_df).awaitTermination()

    def _take(self, rows: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            is_new = self.store(rows, f"batch{batch_id}")
        if not is_new:
            # Force evaluation: Spark commits a batch's state only when its rows are computed.
            rows.write.format("noop").mode("append").save()


class InOrderStreamJob(StreamJob, ABC):
    """A job that requires dumps in pull date order, and fails rather than dropping a late one.

    Each batch name includes its latest pull date, so the table written last tracks the job's
    progress.
    """

    needs_whole_dumps = False

    def __init__(self, job_dir: str, output: Table, written_last: Table):
        super().__init__(job_dir, output)
        self._written_last = written_last

    @abstractmethod
    def advance(
        self, rows: DataFrame, batch_name: str, prev_date: date, max_date: date
    ) -> None:
        """Write a batch that advances the latest pull date from `prev_date` to `max_date`."""

    def store(self, rows: DataFrame, batch_name: str) -> bool:
        committed_batches = self._written_last.batches()
        if committed_batches and committed_batches[-1].startswith(f"{batch_name}_"):
            return False
        prev_date = (
            get_last_pull_date(committed_batches[-1]) if committed_batches else date.min
        )
        min_date, max_date = rows.agg(F.min("pull_date"), F.max("pull_date")).first()
        if min_date is None:
            max_date = prev_date
        elif min_date < prev_date or (min_date == prev_date and self.needs_whole_dumps):
            raise ValueError(
                f"rows of {min_date} came after the dump of {prev_date} was run"
            )
        self.advance(rows, f"{batch_name}_{max_date}", prev_date, max_date)
        return True


def get_last_pull_date(batch_name: str) -> date:
    """Parse the latest pull date from an `InOrderStreamJob` batch name."""
    return date.fromisoformat(batch_name.rpartition("_")[2])
