"""Data lake tables with atomic writes.

Spark's overwrite mode deletes before it writes, so a failure loses the old rows and a job cannot
read the table it overwrites. Here every write is an ordinary Spark write to a new versioned
directory, and is committed only once its marker exists in `_finished`:

    sales/000001-replace/               full snapshot
    sales/000002-append-2024-03-07/     incremental batch
    sales/_finished/000001-replace      (000002 has no commit marker yet, so readers ignore it)

Nothing is ever deleted; `Table.superseded` lists the directories that a retention job may remove.
Each table supports only one writer at a time.
"""

import json
import re
from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.joins import skew_join
from tillbook.sources import folders
from tillbook.sources.delimited import GZIP_OPTIONS, csv_reader, csv_writer

_WRITE_NAME = re.compile(r"(\d+)-(replace|append|upsert|partition)(?:-([\w.-]+))?")


class _Write(NamedTuple):
    number: int
    kind: str
    batch: str | None

    @property
    def name(self) -> str:
        return f"{self.number:06d}-{self.kind}" + (
            f"-{self.batch}" if self.batch else ""
        )


class Table:
    """A Parquet table that supports atomic overwrite and append.

    Passing a `batch_name` makes a write idempotent: each name is committed only once, so a write
    with an unknown outcome is safe to retry. With a `schema`, a table that was never written reads
    as empty; without one, the table uses the schema of its latest write.

    A write may also declare the `pull_dates` it ingests. They are committed atomically with the
    data, so a job can tell exactly which dates it has processed, regardless of arrival order.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._finished())

    def is_begun(self) -> bool:
        """Return whether any write has been started, committed or not."""
        return bool(self._writes_in(self.path))

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [write.batch for write in self._finished() if write.batch]

    def pull_dates(self) -> set[date]:
        """Return the pull dates that committed writes have recorded as ingested."""
        markers = map(self._read_marker, self._finished()[-1:])
        return {
            date.fromisoformat(d)
            for marker in markers
            for d in marker.get("pull_dates", [])
        }

    def read(self) -> DataFrame:
        """Read a snapshot of the table; later writes do not affect the DataFrame."""
        if writes := self._current():
            return self._combine(writes)
        if self.schema is None:
            raise FileNotFoundError(f"{self.path} has no finished write")
        return empty_dataframe(self.spark, self.schema)

    def read_batches(self, batch_names: Sequence[str]) -> DataFrame:
        """Read one or more batches by name, without scanning the others."""
        return self._load(
            *(write for write in self._finished() if write.batch in batch_names)
        )

    def replace(self, df: DataFrame, batch_name: str | None = None) -> bool:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        return self._write_once(df, "replace", batch_name)

    def append(
        self,
        df: DataFrame,
        batch_name: str | None = None,
        pull_dates: Collection[date] = (),
    ) -> bool:
        """Append `df`. As with other writes, return False if the batch was already committed."""
        return self._write_once(df, "append", batch_name, pull_dates)

    def locations(self) -> list[str]:
        """Return the directories of the current snapshot, for external readers."""
        return [self._folder(write) for write in self._current()]

    def superseded(self) -> list[str]:
        """Return the directories of overwritten or aborted writes, which no new reader opens."""
        current = self._current()
        latest_version = current[-1].number if current else 0
        older = (
            write
            for write in self._writes_in(self.path)
            if write.number < latest_version
        )
        return [self._folder(write) for write in older if write not in current]

    def _write_once(
        self,
        df: DataFrame,
        kind: str,
        batch_name: str | None,
        pull_dates: Collection[date] = (),
    ) -> bool:
        if batch_name and batch_name in self.batches():
            return False
        self._write(df, kind, batch_name, pull_dates)
        return True

    def _write(
        self,
        df: DataFrame,
        kind: str,
        batch_name: str | None,
        pull_dates: Collection[date] = (),
    ) -> None:
        started_writes = self._writes_in(self.path)
        write = _Write(
            started_writes[-1].number + 1 if started_writes else 1, kind, batch_name
        )
        if not _WRITE_NAME.fullmatch(write.name):
            raise ValueError(
                f"{batch_name!r} may only have letters, digits, '_', '.' and '-'"
            )
        if self.schema is not None:
            if missing_columns := set(self.schema.names) - set(df.columns):
                raise ValueError(
                    f"the rows for {self.path} lack {sorted(missing_columns)}"
                )
            df = df.to(self.schema)
        self._writer(df).save(self._folder(write))
        ingested_dates = sorted(
            map(date.isoformat, self.pull_dates().union(pull_dates))
        )
        marker = df.schema.toNullable().jsonValue() | {"pull_dates": ingested_dates}
        folders.write_marker(self.spark, self._marker(write), json.dumps(marker))

    def _read_marker(self, write: _Write) -> dict:
        return json.loads(folders.read_marker(self.spark, self._marker(write)))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet").option("compression", "zstd")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet")

    def _combine(self, writes: Sequence[_Write]) -> DataFrame:
        return self._load(*writes)

    def _load(self, *writes: _Write) -> DataFrame:
        schema = self.schema or StructType.fromJson(self._read_marker(writes[-1]))
        df = (
            self._reader()
            .schema(schema)
            .load([self._folder(write) for write in writes])
        )
        return df.to(schema)

    def _current(self) -> list[_Write]:
        committed = self._finished()
        start = max(
            (write.number for write in committed if write.kind == "replace"), default=0
        )
        return [write for write in committed if write.number >= start]

    def _finished(self) -> list[_Write]:
        return self._writes_in(f"{self.path}/_finished")

    def _writes_in(self, path: str) -> list[_Write]:
        matches = map(_WRITE_NAME.fullmatch, folders.list_names(self.spark, path))
        writes = (
            _Write(int(match[1]), match[2], match[3]) for match in matches if match
        )
        return sorted(writes, key=lambda write: write.number)

    def _folder(self, write: _Write) -> str:
        return f"{self.path}/{write.name}"

    def _marker(self, write: _Write) -> str:
        return f"{self.path}/_finished/{write.name}"


class CsvTable(Table):
    """A table stored as UTF-8 CSV files with a header row, which round-trip losslessly.

    All representations of a missing value are written as empty fields. With `compress`, new files
    are gzipped; both compressed and uncompressed files can be read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        compress: bool = False,
    ):
        super().__init__(spark, path, schema)
        self.compress = compress

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return csv_writer(df).options(**(GZIP_OPTIONS if self.compress else {}))

    def _reader(self) -> DataFrameReader:
        return csv_reader(self.spark)


class PartitionedTable(Table):
    """A table partitioned by one column, so partitions can be read or overwritten individually."""

    def __init__(self, spark: SparkSession, path: str, partition_column: str):
        super().__init__(spark, path)
        self.column = partition_column

    def replace_partition(self, value: object, df: DataFrame) -> None:
        """Overwrite one non-null partition with its rows in `df`, even if there are none."""
        self._write(df.filter(F.col(self.column) == value), "partition", str(value))

    def replace_partitions(self, df: DataFrame) -> None:
        """Atomically overwrite every non-null partition present in `df`."""
        self._write(df.filter(F.col(self.column).isNotNull()), "partition", None)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(df).partitionBy(self.column)

    def _combine(self, writes: Sequence[_Write]) -> DataFrame:
        dfs, replaced_values = [], []
        for write in reversed(writes):
            is_replaced = (
                F.col(self.column).cast("string").isin(replaced_values).eqNullSafe(True)
            )
            dfs.append(self._load(write).filter(~is_replaced))
            if write.kind == "partition":
                replaced_values += (
                    [write.batch] if write.batch else self._values_in(write)
                )
        return reduce(DataFrame.unionByName, dfs)

    def _values_in(self, write: _Write) -> list[str]:
        names = folders.list_names(self.spark, self._folder(write))
        return [unquote(name.partition("=")[2]) for name in names]


class KeyedTable(Table):
    """A table that supports upserts, with null-safe key matching.

    Upserts are merge-on-read: only the new rows are written, and readers filter out superseded
    ones. The table is compacted after every `compact_after` upserts to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | None = None,
        compact_after: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.compact_after = compact_after

    def upsert(
        self,
        df: DataFrame,
        batch_name: str | None = None,
        pull_dates: Collection[date] = (),
    ) -> bool:
        """Atomically upsert `df`, replacing all existing rows with a matching key."""
        written = self._write_once(df, "upsert", batch_name, pull_dates)
        if (
            sum(write.kind == "upsert" for write in self._current())
            >= self.compact_after
        ):
            self.replace(self.read())
        return written

    def _combine(self, writes: Sequence[_Write]) -> DataFrame:
        upserts = [write for write in writes[1:] if write.kind == "upsert"]
        if not upserts:
            return self._load(*writes)
        last = writes.index(upserts[-1])
        versions_df = (
            self._numbered(upserts)
            .groupBy("_key")
            .agg(F.max("_write").alias("_upsert"))
        )
        older_df = skew_join(self._numbered(writes[:last]), versions_df, "_key", "left")
        live_df = older_df.filter(
            F.col("_upsert").isNull() | (F.col("_upsert") <= F.col("_write"))
        )
        return live_df.drop("_key", "_write", "_upsert").unionByName(
            self._load(*writes[last:])
        )

    def _numbered(self, writes: Sequence[_Write]) -> DataFrame:
        """Load rows tagged with their key and version. Writes between upserts share one scan."""
        groups = groupby(
            writes, lambda write: write.number if write.kind == "upsert" else None
        )
        dfs = []
        for _, (first, *rest) in groups:
            metadata_columns = {
                "_key": F.struct(*self.key),
                "_write": F.lit(first.number),
            }
            dfs.append(self._load(first, *rest).withColumns(metadata_columns))
        return reduce(DataFrame.unionByName, dfs)


def filter_new_pull_dates(df: DataFrame, table: Table) -> tuple[DataFrame, list[date]]:
    """Return the rows whose `pull_date` the table has not ingested, and those dates in order."""
    new_df = df.filter(~F.col("pull_date").isin(*table.pull_dates()))
    return new_df, sorted(
        day for (day,) in new_df.select("pull_date").distinct().collect()
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.range(1).select().limit(0).to(schema.toNullable())
