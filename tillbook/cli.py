"""Daily sales processing on Spark. Each command prints its result as a final line of JSON."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from tillbook.holds.aging import RETENTION_DAYS
from tillbook.jobs import JOBS, STREAMS, run_job
from tillbook.plans import runs
from tillbook.plans.audit import run_audited
from tillbook.plans.expiry import expire_hold
from tillbook.plans.inspection import STAGE_TABLES, profile_stages, show_stage
from tillbook.plans.settings import load_settings
from tillbook.plans.snapshot import take_snapshot
from tillbook.session import build_session
from tillbook.sources.inputs import Inputs
from tillbook.streaming.job import read_landing_stream

_Command = Callable[[SparkSession, argparse.Namespace], dict]
_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    print(json.dumps(options.command(spark, options), default=str))


def _cmd_run(spark: SparkSession, options: argparse.Namespace) -> dict:
    batch, warehouse = load_settings(spark, options.settings)
    run = runs.rerun_day if options.again else runs.run_day
    return run(batch, options.date, warehouse)


def _cmd_stage(spark: SparkSession, options: argparse.Namespace) -> dict:
    batch, warehouse = load_settings(spark, options.settings)
    return runs.run_stages(batch, options.date, warehouse, [options.stage])


def _cmd_catch_up(spark: SparkSession, options: argparse.Namespace) -> dict:
    batch, warehouse = load_settings(spark, options.settings)
    return {"finished": runs.catch_up(batch, warehouse, options.since, options.until)}


def _cmd_correct(spark: SparkSession, options: argparse.Namespace) -> dict:
    batch, warehouse = load_settings(spark, options.settings)
    return {"merged": runs.correct_warehouse(batch, options.date, warehouse)}


def _cmd_audit(spark: SparkSession, options: argparse.Namespace) -> dict:
    batch, warehouse = load_settings(spark, options.settings)
    audit_table = run_audited(batch, options.date, warehouse)
    line_counts = dict(audit_table.read().groupBy("fate").count().collect())
    return {"lines": line_counts, "fates": audit_table.locations()}


def _cmd_inspect(spark: SparkSession, options: argparse.Namespace) -> dict:
    batch, _ = load_settings(spark, options.settings)
    show_stage(batch, options.date, options.stage, options.rows)
    column_profiles = (
        profile_stages(batch, options.date, (options.stage,)).sort("position").collect()
    )
    missing_counts = {
        profile.column_name: profile.missing_rows for profile in column_profiles
    }
    return {"rows": column_profiles[0].row_count, "missing": missing_counts}


def _cmd_expire(spark: SparkSession, options: argparse.Namespace) -> dict:
    batch, _ = load_settings(spark, options.settings)
    return expire_hold(batch, options.keep_days)


def _cmd_status(spark: SparkSession, options: argparse.Namespace) -> dict:
    batch, _ = load_settings(spark, options.settings)
    return {
        str(day): runs.get_completed_stages(batch, day) for day in batch.dump_dates()
    }


def _cmd_snapshot(spark: SparkSession, options: argparse.Namespace) -> dict:
    batch, warehouse = load_settings(spark, options.settings)
    return {
        "tables": take_snapshot(batch, warehouse, options.tables, options.since).folder
    }


def _cmd_job(spark: SparkSession, options: argparse.Namespace) -> dict:
    option_names = ("retrain", "last_training_day", "today")
    job_kwargs = {
        name: value for name in option_names if (value := getattr(options, name))
    }
    result = run_job(spark, options.name, options.tables, options.out, **job_kwargs)
    return {"result": result.locations()}


def _cmd_stream(spark: SparkSession, options: argparse.Namespace) -> dict:
    job = STREAMS[options.name](Inputs(spark, options.tables), options.out)
    landing_stream = read_landing_stream(
        spark, options.landing, options.files_per_batch
    )
    job.start(landing_stream, options.every).awaitTermination()
    return {"output": job.output.path, "batches": len(job.output.batches())}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_command(
        name: str, handler: _Command, help_text: str, **kwargs: object
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, **kwargs
        )
        subparser.set_defaults(command=handler)
        return subparser

    _add_batch_commands(add_command)
    _add_table_commands(add_command)
    return parser


def _add_batch_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    run = add_command(
        "run", _cmd_run, "run or resume the daily batch for one pull date"
    )
    stage = add_command(
        "stage", _cmd_stage, "run one stage of the daily batch, unless it has finished"
    )
    catch_up = add_command(
        "catch-up", _cmd_catch_up, "run all unfinished pull dates in order"
    )
    correct = add_command(
        "correct", _cmd_correct, "let a date's sales replace their loaded versions"
    )
    audit = add_command(
        "audit", _cmd_audit, "run a pull date and account for every delivered line"
    )
    inspect = add_command(
        "inspect", _cmd_inspect, "print the schema and some rows of a finished stage"
    )
    expire = add_command(
        "expire", _cmd_expire, "move old sales from the latest hold to the archive"
    )
    status = add_command(
        "status", _cmd_status, "show the finished stages of each dump, with row counts"
    )
    snapshot = add_command(
        "snapshot", _cmd_snapshot, "write the batch's data as input tables for the jobs"
    )

    for subparser in (
        run,
        stage,
        catch_up,
        correct,
        audit,
        inspect,
        expire,
        status,
        snapshot,
    ):
        subparser.add_argument(
            "settings", help="TOML file with the base folder and the warehouse"
        )
    for subparser in (run, stage, correct, audit, inspect):
        subparser.add_argument(
            "--date", default=date.today(), help="default: today", **_DATE_ARG_OPTIONS
        )
    for subparser in (catch_up, snapshot):
        subparser.add_argument(
            "--since",
            default=date.min,
            help="first pull date to take",
            **_DATE_ARG_OPTIONS,
        )
    catch_up.add_argument(
        "--until", default=date.max, help="last pull date to take", **_DATE_ARG_OPTIONS
    )
    run.add_argument(
        "--again", action="store_true", help="start over, for a corrected dump"
    )
    stage.add_argument("stage", choices=runs.STAGES)
    inspect.add_argument("stage", choices=STAGE_TABLES)
    inspect.add_argument(
        "--rows", type=int, default=20, help="how many to print; default: 20"
    )
    expire.add_argument(
        "--keep-days",
        type=int,
        default=RETENTION_DAYS,
        help=f"default: {RETENTION_DAYS}",
    )
    snapshot.add_argument("tables", help="new folder for the tables")


def _add_table_commands(add_command: Callable[..., argparse.ArgumentParser]) -> None:
    job = add_command(
        "job",
        _cmd_job,
        "run a report or an upkeep job",
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job.add_argument("name", choices=JOBS, metavar="name", help="one of the jobs below")
    job.add_argument(
        "--retrain", action="store_true", help="for jobs that keep a model"
    )
    job.add_argument("--last-training-day", help="for forecasts", **_DATE_ARG_OPTIONS)
    job.add_argument(
        "--today",
        help="for hold releases: the day that ages count from",
        **_DATE_ARG_OPTIONS,
    )

    stream = add_command("stream", _cmd_stream, "follow landed sales as a stream")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "landing", help="folder in which Parquet files of landed rows appear"
    )
    stream.add_argument("--every", help="go on at this interval, such as '5 minutes'")
    stream.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in smaller steps"
    )

    for subparser in (job, stream):
        subparser.add_argument("tables", help="folder of input tables")
        subparser.add_argument("out", help="folder for everything that the job keeps")
