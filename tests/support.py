"""Helpers for building test inputs and comparing results."""

import csv
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import partial
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.definitions import expand_sql
from tillbook.session import run_concurrently
from tillbook.sources.delimited import FileFormat
from tillbook.sources.inputs import TABLES


class Stop(Exception):
    """Raised to simulate a job being killed."""


class Scenario(NamedTuple):
    """The Spark session and input folder passed to a job."""

    spark: SparkSession
    folder: str


def check_scenarios(
    scenarios: Sequence[Scenario], check: Callable[[SparkSession, str], None]
) -> None:
    """Run a check on all scenarios concurrently, adding the input folder to any exception."""

    def run_check(scenario: Scenario) -> None:
        try:
            check(*scenario)
        except Exception as exc:
            exc.add_note(f"on the tables in {scenario.folder}")
            raise

    run_concurrently(
        scenarios[0].spark, *(partial(run_check, scenario) for scenario in scenarios)
    )


def data_folder(name: str) -> str:
    """Return the path of a sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def march(day: int) -> date:
    """Return the given day of March 2024."""
    return date(2024, 3, day)


def sale(
    sale_id: str | None, quantity: float | None, vendor: str | None, **overrides: object
) -> dict:
    """Build a sale row with a default product, date and currency unless overridden."""
    defaults = {
        "product_id": "P1",
        "sale_date": "2024-03-01 00:00:00",
        "sale_currency": "USD",
    }
    return (
        {"sale_id": sale_id, "quantity_sold": quantity, "vendor_id": vendor}
        | defaults
        | overrides
    )


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the folder. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_delimited(
    path: str, file_format: FileFormat, rows: Iterable[Mapping], line_end: str = "\r\n"
) -> None:
    """Write a delimited input file the way a non-Spark upstream system would."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file,
            file_format.schema.names,
            delimiter=file_format.separator,
            lineterminator=line_end,
        )
        if file_format.header:
            writer.writeheader()
        writer.writerows(rows)


def read_file_contents(folder: str) -> dict[Path, bytes]:
    """Map each file under a folder to its bytes, for asserting that nothing changed."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in rows.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def bag(rows: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(map(tuple, (rows.select(*columns) if columns else rows).collect()))


def collect_rows_utc(rows: DataFrame) -> Counter:
    """Collect rows like `bag`, with naive UTC timestamps regardless of the local time zone."""
    return Counter(_to_tuples(_strip_timezones(rows.toArrow())))


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a statement in DuckDB over a folder of input tables."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def select(sql: str, folder: str) -> list[tuple]:
    """Return the rows of a SELECT, which may use the shared relations of the SQL definitions."""
    return list(_to_tuples(run_sql(expand_sql(sql), folder)))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    actual_table = _strip_timezones(actual.toArrow())
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = Counter(_to_tuples(actual_table))
    expected_rows = Counter(_to_tuples(expected))
    extra_rows = sorted((actual_rows - expected_rows).elements(), key=_sort_key)
    missing_rows = sorted((expected_rows - actual_rows).elements(), key=_sort_key)
    assert len(extra_rows) == len(
        missing_rows
    ), f"surplus {extra_rows[:3]}, lacking {missing_rows[:3]}"
    for actual_row, expected_row in zip(extra_rows, missing_rows, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _strip_timezones(table: pa.Table) -> pa.Table:
    naive_type = pa.timestamp("us")
    fields = [
        (f.name, naive_type if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    def normalize_nan(value: object) -> object:
        return (
            "not a number" if isinstance(value, float) and math.isnan(value) else value
        )

    return zip(
        *(map(normalize_nan, column.to_pylist()) for column in table.columns),
        strict=True,
    )


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-12, abs_tol=1e-9)
    return value == other
