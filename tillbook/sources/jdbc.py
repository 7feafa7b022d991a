"""A warehouse table in a relational database.

Spark's JDBC writer commits each partition separately. A failed job leaves a partial batch, and a
task retried after its commit inserts duplicates. To avoid both, tasks write to a staging table, and
a single database transaction then publishes one task attempt per partition.

Tables created by this module have two internal columns in addition to the sale columns.
`read_bucket` is indexed and distributes rows evenly, so any table can be read in parallel.
`sale_key`, indexed on the first upsert, is the SHA-256 of the sale ID, because database string
comparisons may ignore case, trailing spaces or the end of a long value.
"""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Literal
from uuid import uuid4

import pandas as pd
from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructType

from tillbook import schemas
from tillbook.functions.numbers import is_finite
from tillbook.sources.tables import empty_dataframe

SETTINGS_PREFIX = "spark.tillbook.warehouse."

_DEFAULT_PROPERTIES = {"batchsize": "10000", "fetchsize": "10000"}
_INTERNAL_COLUMNS = ("sale_key", "read_bucket")
_READ_BUCKETS = 1024
# Sentinel key for a null sale ID. In some dialects Spark cannot write null to a VARCHAR.
_NULL_KEY = "-"


@dataclass(frozen=True)
class JdbcWarehouse:
    """A warehouse table accessed over JDBC. `url` must be reachable from every executor.

    `properties` are Spark JDBC options, such as `user` and `password`. `connections` limits how
    many tasks access the database concurrently. Loaded batch names are tracked in `<table>_loads`.

    Externally created tables without the internal columns support append, replace and read. Their
    reads are range-partitioned on the numeric `split_column`, which should be indexed.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    split_column: str = "sale_amount_usd"

    def read(self) -> DataFrame:
        """Read the full table in parallel, using range partitions of roughly equal size."""
        df = self.spark.read.jdbc(
            self.url, self.table, predicates=self._ranges(), properties=self._options
        )
        return df.select(
            *(F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.FINAL)
        )

    def append(self, rows: DataFrame, batch: str | None = None) -> bool:
        """Append `rows`, creating the table if needed. NaN and infinity are stored as null."""
        return self._load(rows, batch, replacing="nothing")

    def upsert(self, rows: DataFrame, batch: str | None = None) -> bool:
        """Upsert `rows`, replacing all existing rows with an exactly matching `sale_id`."""
        return self._load(rows, batch, replacing="same ids")

    def replace(self, rows: DataFrame, batch: str | None = None) -> bool:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        return self._load(rows, batch, replacing="everything")

    @property
    def _options(self) -> dict[str, str]:
        return {**_DEFAULT_PROPERTIES, **self.properties}

    def _load(
        self,
        rows: DataFrame,
        batch: str | None,
        replacing: Literal["nothing", "same ids", "everything"],
    ) -> bool:
        if not self._exists(self.table):
            self._create(
                self.table, _with_internal_columns(_nullify_non_finite(rows)).schema
            )
            self._index("read_bucket")
        target_columns = self._columns(self.table)
        if replacing == "same ids":
            if "sale_key" not in target_columns:
                raise ValueError(
                    f"{self.table} has no sale_key; append its rows to a new table"
                )
            self._index("sale_key")
        if batch and self._is_loaded(batch):
            return False
        with self._staged(_nullify_non_finite(rows)) as staging_table:
            source_columns = self._columns(staging_table)
            column_names = [
                *schemas.FINAL.names,
                *(name for name in _INTERNAL_COLUMNS if name in target_columns),
            ]
            with self._transaction() as conn:
                if batch:
                    _execute(conn, f"INSERT INTO {self.table}_loads VALUES (?)", batch)
                if replacing == "everything":
                    _execute(conn, f"DELETE FROM {self.table}")
                elif replacing == "same ids":
                    target_key = target_columns["sale_key"]
                    source_key = source_columns["sale_key"]
                    _execute(
                        conn,
                        f"DELETE FROM {self.table} WHERE {target_key} <> '{_NULL_KEY}'"
                        f" AND {target_key} IN (SELECT DISTINCT {source_key} FROM {staging_table})",
                    )
                attempt = source_columns["load_attempt"]
                partition = source_columns["load_partition"]
                _execute(
                    conn,
                    f"INSERT INTO {self.table} ({', '.join(map(target_columns.get, column_names))})"
                    f" SELECT {', '.join(map(source_columns.get, column_names))} FROM {staging_table} WHERE {attempt}"
                    f" IN (SELECT MAX({attempt}) FROM {staging_table} GROUP BY {partition})",
                )
        return True

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        """Write `rows`, tagged by task attempt, to a temporary staging table and yield its name."""
        staging_table = f"{self.table}_{uuid4().hex[:12]}"
        staging_df = (
            _with_internal_columns(rows.repartition(self.connections))
            .sortWithinPartitions("read_bucket")
            .withColumn("load_partition", F.spark_partition_id())
            .withColumn("load_attempt", _task_attempt(F.col("load_partition")))
        )
        self._create(staging_table, staging_df.schema)
        try:
            staging_df.write.jdbc(self.url, staging_table, "append", self._options)
            yield staging_table
        finally:
            with self._transaction() as conn:
                _execute(conn, f"DROP TABLE {staging_table}")

    def _create(self, table: str, schema: StructType) -> None:
        options = {**self._options, "createTableColumnTypes": "sale_key VARCHAR(64)"}
        empty_dataframe(self.spark, schema).write.jdbc(
            self.url, table, "errorifexists", options
        )

    def _index(self, name: str) -> None:
        """Create an index on a column, unless one is already recorded in `<table>_loads`."""
        if not self._is_loaded(index_marker := f"index on {name}"):
            column = self._columns(self.table)[name]
            table_name = self.table.rpartition(".")[2]
            with self._transaction() as conn:
                _execute(
                    conn, f"INSERT INTO {self.table}_loads VALUES (?)", index_marker
                )
                _execute(
                    conn, f"CREATE INDEX {table_name}_{name} ON {self.table} ({column})"
                )

    def _exists(self, table: str) -> bool:
        try:
            return bool(self._columns(table))
        except Py4JJavaError:
            return False

    def _is_loaded(self, batch: str) -> bool:
        loads_table = f"{self.table}_loads"
        if not self._exists(loads_table):
            with self._transaction() as conn:
                _execute(
                    conn,
                    f"CREATE TABLE {loads_table} (batch_name VARCHAR(200) PRIMARY KEY)",
                )
        with self._transaction() as conn:
            return _execute(
                conn, f"SELECT 1 FROM {loads_table} WHERE batch_name = ?", batch
            ).next()

    def _ranges(self) -> list[str]:
        """Build predicates that split all rows into disjoint partitions of roughly equal size."""
        columns = self._columns(self.table)
        if column := columns.get("read_bucket"):
            bounds = [
                _READ_BUCKETS * n // self.connections
                for n in range(1, self.connections)
            ]
        else:
            column = columns[self.split_column.lower()]
            bounds = self._even_bounds(column)
        if not bounds:
            return ["1 = 1"]
        return [
            f"{column} IS NULL",
            f"{column} < {bounds[0]}",
            *(
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(bounds)
            ),
            f"{column} >= {bounds[-1]}",
        ]

    def _even_bounds(self, column: str) -> list[float]:
        """Estimate a column's quantile boundaries from a histogram computed in the database.

        Amounts are long-tailed, so Spark's evenly spaced bounds would assign nearly all rows to one
        task. Logarithmic buckets keep the histogram small at any table size.
        """
        bucket_expr = f"SIGN({column}) * FLOOR(16 * {{fn LOG(ABS({column}) + 1)}})"
        histogram = self.spark.read.jdbc(
            self.url,
            f"(SELECT MIN(amount) AS lowest, COUNT(*) AS members FROM"
            f" (SELECT {column} AS amount, {bucket_expr} AS bucket FROM {self.table}"
            f" WHERE {column} IS NOT NULL) bucketed GROUP BY bucket) histogram",
            properties=self._options,
        ).collect()

        rows_per_partition = (
            sum(row_count for _, row_count in histogram) / self.connections
        )
        bounds, cumulative_count = [], 0
        for bucket_min, row_count in sorted(histogram):
            if cumulative_count >= rows_per_partition * (len(bounds) + 1):
                bounds.append(bucket_min)
            cumulative_count += row_count
        return bounds

    def _columns(self, table: str) -> dict[str, str]:
        """Map the table's lowercase column names to their quoted database identifiers."""
        with self._transaction() as conn:
            quote = conn.getMetaData().getIdentifierQuoteString().strip()
            metadata = _execute(
                conn, f"SELECT * FROM {table} WHERE 1 = 0"
            ).getMetaData()
            column_names = map(
                metadata.getColumnName, range(1, metadata.getColumnCount() + 1)
            )
            return {name.lower(): f"{quote}{name}{quote}" for name in column_names}

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        if class_name := self.properties.get("driver"):
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                class_name
            )
        conn_properties = jvm.java.util.Properties()
        conn_properties.putAll(dict(self.properties))
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, conn_properties)
        ) as conn:
            conn.setAutoCommit(False)
            try:
                yield conn
            except BaseException:
                conn.rollback()
                raise
            conn.commit()


def get_configured_warehouse(spark: SparkSession) -> JdbcWarehouse | None:
    """Return the warehouse defined in the session config, or None if no URL is set.

    Reads `spark.tillbook.warehouse.url` and `.table`. Any other setting with that prefix, such
    as `.user`, `.password` or `.driver`, is passed through as a JDBC option.
    """
    settings = {
        key.removeprefix(SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(SETTINGS_PREFIX)
    }
    if "url" not in settings:
        return None
    return JdbcWarehouse(
        spark, settings.pop("url"), settings.pop("table", "final_sales"), settings
    )


def _execute(database: JavaObject, sql: str, *parameters: str) -> JavaObject:
    """Execute a statement and return its result set, if any. Both close with the connection."""
    statement = database.prepareStatement(sql)
    for position, parameter in enumerate(parameters, start=1):
        statement.setString(position, parameter)
    statement.execute()
    return statement.getResultSet()


def _with_internal_columns(rows: DataFrame) -> DataFrame:
    read_bucket = F.pmod(F.hash(F.monotonically_increasing_id()), _READ_BUCKETS)
    sale_key = F.coalesce(F.sha2("sale_id", 256), F.lit(_NULL_KEY))
    return rows.withColumns({"sale_key": sale_key, "read_bucket": read_bucket})


def _nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null, because most databases reject them."""
    fractional_columns = [
        f.name for f in schemas.FINAL if isinstance(f.dataType, FractionalType)
    ]
    finite_columns = {
        name: F.when(is_finite(name), F.col(name)) for name in fractional_columns
    }
    return (
        rows.withColumns(finite_columns).select(*schemas.FINAL.names).to(schemas.FINAL)
    )


def _task_attempt(dummy_column: Column) -> Column:
    @F.pandas_udf("long")
    def get_attempt_id(values: pd.Series) -> pd.Series:
        return pd.Series(TaskContext.get().taskAttemptId(), index=values.index)

    return get_attempt_id.asNondeterministic()(dummy_column)
