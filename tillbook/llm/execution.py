"""Spark execution helpers for corpus operators: bounded Arrow batches and materialized steps."""

import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tillbook.llm.words import sizes_to_offsets
from tillbook.operators.joins import has_hot_key
from tillbook.operators.ordered import number_across_blocks
from tillbook.session import configured, shuffle_partitions
from tillbook.sources import folders
from tillbook.sources.scratch import Scratch, new_scratch_path

BATCH_BYTES = 2**20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_supplied: WeakSet[SparkContext] = WeakSet()


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id`, cast to long, and the sanitized `text`."""
    return docs_df.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with temporary columns."""
    return F.struct(df["*"]).alias("row")


def batch_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of `texts` of at most `max_bytes`. A larger text gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, object]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func`, which returns columns by name, to batches of about `batch_bytes` of `text`."""
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_by_bytes(batch["text"], batch_bytes):
                yield pa.RecordBatch.from_pydict(func(batch[chunk]), arrow_schema)

    return df.mapInArrow(run, schema)


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `func` in order, buffering one batch in and one out."""
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk]
            for batch in batches
            for chunk in batch_by_bytes(batch["text"], BATCH_BYTES)
        )
        results, buffered_bytes = [], 0
        for result in func(row for chunk in chunks for row in chunk.to_pylist()):
            results.append(result)
            buffered_bytes += sum(map(sys.getsizeof, result.values()))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, buffered_bytes = [], 0
        if results:
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(run, schema)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to the sanitized `text`, in batches of about `batch_bytes`."""
    distribute_package(spark)

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in batch_by_bytes(texts, batch_bytes)]
        )

    return F.arrow_udf(run, return_type)(sanitize_text())


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Provide scratch space for materialized steps, with shuffle file cleanup after each step."""
    with configured(spark, _SHUFFLE_CLEANUP_CONF), Scratch(spark) as scratch:
        yield scratch


def with_group_aggregates(
    input_df: DataFrame, key: str, **aggregates: Column
) -> DataFrame:
    """Add per-`key` `aggregates` to each row of a materialized DataFrame. Keys must be non-null.

    Regular keys use a window, which takes one shuffle instead of two for a groupBy and join. Rows
    with hot keys are not shuffled. Their aggregates, at most two per partition, are broadcast.
    """
    is_hot = has_hot_key(input_df, [key])
    key_window = Window.partitionBy(key)
    regular_df = input_df.where(~is_hot).withColumns(
        {name: aggregate.over(key_window) for name, aggregate in aggregates.items()}
    )
    hot_df = input_df.where(is_hot)
    hot_aggregates_df = hot_df.groupBy(key).agg(
        *(aggregates[name].alias(name) for name in aggregates)
    )
    return regular_df.unionByName(hot_df.join(F.broadcast(hot_aggregates_df), key))


def with_group_row_number(
    df: DataFrame,
    key: str,
    id_cols: Sequence[str],
    output_col: str,
    n_blocks: Column | None = None,
) -> DataFrame:
    """Add `output_col`: a gapless, zero-based row number per `key`, determined by `id_cols`.

    Each key's rows are hashed into `n_blocks` blocks (by default one per shuffle partition) for
    numbering, so no single task has to process an entire key.
    """
    scratch = Scratch(df.sparkSession)
    n_blocks = (
        F.lit(shuffle_partitions(df.sparkSession)) if n_blocks is None else n_blocks
    )
    block_id = F.pmod(F.xxhash64(*id_cols), n_blocks)
    salted_df = df.select(
        row_struct(df), F.col(key).alias("key"), block_id.alias("block")
    )
    block_window = Window.partitionBy("key", "block").orderBy(
        *(f"row.{field}" for field in id_cols)
    )
    numbered_df = scratch.store(
        salted_df.withColumn("number", F.row_number().over(block_window))
    )
    positions_df = number_across_blocks(
        numbered_df, ["key"], "block", "number", scratch
    )
    numbered_row = F.col("row").withField(output_col, F.col("position") - 1)
    return positions_df.select(numbered_row.alias("row")).select("row.*")


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _supplied or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{new_scratch_path(spark)}.zip"
    folders.write_marker(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _supplied.add(spark.sparkContext)
