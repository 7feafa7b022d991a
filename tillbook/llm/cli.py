"""Run a corpus job on a folder of Parquet tables, and print where its result is as JSON."""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillbook.llm import queries
from tillbook.session import build_session
from tillbook.sources.scratch import temporary_tables
from tillbook.sources.tables import Table

JOBS = {
    job.__name__: job
    for job in (
        queries.toxicity_scores,
        queries.repetition_quality,
        queries.license_notices,
        queries.near_duplicate_classes,
        queries.repeated_passages,
        queries.benchmark_leaks,
        queries.token_counts,
        queries.packed_pieces,
        queries.formatted_conversations,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job. The previous result remains current until the job completes."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    result_table = Table(spark, f"{args.out}/results/{args.name}")
    with temporary_tables():
        result_table.replace(JOBS[args.name](spark, args.tables))
    print(json.dumps({"result": result_table.locations()}))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tillbook.llm",
        description=__doc__,
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=JOBS, metavar="name", help="one of the jobs below"
    )
    parser.add_argument("tables", help="folder of input tables")
    parser.add_argument("out", help="folder for the result")
    return parser
