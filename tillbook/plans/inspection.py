"""Read-only inspection of a completed run's inputs and outputs, without rerunning any stage."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import with_sale_timestamp
from tillbook.plans.stages import DailyBatch, read_stage_output
from tillbook.session import run_concurrently
from tillbook.sources.scratch import Scratch, materialize

STAGE_TABLES = ("dump", "hold", "valid", "invalid", "enriched", "final")


def stage_rows(
    batch: DailyBatch, pull_date: date, stage: str, scratch: Scratch
) -> DataFrame:
    """Read one of `STAGE_TABLES`. `hold` is the run's input hold, and `invalid` its output hold.

    Sale dates are timestamps in the inputs and outputs of the ingest stage, which compares them,
    and strings in later stages.
    """
    if stage in ("dump", "hold"):
        return with_sale_timestamp(batch.read(stage, pull_date, scratch).records)
    if stage in ("valid", "invalid"):
        table = batch.valid(pull_date) if stage == "valid" else batch.hold(pull_date)
        return with_sale_timestamp(read_stage_output(table))
    return read_stage_output(
        {"enriched": batch.enriched, "final": batch.final}[stage](pull_date)
    )


def show_stage(batch: DailyBatch, pull_date: date, stage: str, rows: int = 20) -> None:
    """Print the schema and first rows of one of `STAGE_TABLES`."""
    with Scratch(batch.spark) as scratch:
        df = stage_rows(batch, pull_date, stage, scratch)
        df.printSchema()
        df.show(rows, truncate=40)


def profile_stages(
    batch: DailyBatch, pull_date: date, stages: tuple[str, ...] = STAGE_TABLES
) -> DataFrame:
    """Return the position, data type, row count and null count of each column in each stage."""
    with Scratch(batch.spark) as scratch:
        read_tasks = (
            partial(stage_rows, batch, pull_date, stage, scratch) for stage in stages
        )
        profiles = map(
            _profile_stage, stages, run_concurrently(batch.spark, *read_tasks)
        )
        return materialize(reduce(DataFrame.union, profiles))


def _profile_stage(stage: str, rows: DataFrame) -> DataFrame:
    column_stats = (
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(col_name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(col_name)).alias("missing_rows"),
        )
        for position, (col_name, dtype) in enumerate(rows.dtypes, start=1)
    )
    return rows.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
