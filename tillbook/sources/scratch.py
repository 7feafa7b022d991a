"""Intermediate tables, materialized to shared storage so they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources import folders

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a one-machine session may leave it unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{get_shared_folder(spark)}/tillbook-{uuid4().hex}"


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return an output path under `out_dir`, or under a new scratch path if none is given."""
    return f"{out_dir or new_scratch_path(spark)}/{name}"


class Scratch:
    """A unique scratch directory for one job's intermediate tables.

    When used as a context manager, it deletes the directory on exit. Otherwise the directory is
    kept until the enclosing `temporary_tables` block exits, or indefinitely if there is none,
    because DataFrames that read from it are evaluated lazily.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark)
        if (stack := _cleanup_stack.get()) is not None:
            stack.push(self)

    def store(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize `rows` to truncate lineage and give Spark accurate size statistics."""
        path = f"{self._folder}/{uuid4().hex}"
        rows.write.parquet(path, compression=compression)
        return self._spark.read.schema(rows.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, hadoop_path = folders.resolve_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the block's scratch directories on exit. Results to keep must be written elsewhere."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to scratch storage that stays readable after the caller returns."""
    return Scratch(rows.sparkSession).store(rows)
