"""Tests that each report matches the hand-computed output for its example."""

from collections import Counter

import pytest

from tests.examples import EXAMPLES
from tests.support import collect_rows_utc, write_tables
from tillbook.jobs import JOBS, run_job


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_example_output(spark, tmp_path, name):
    tables, expected = EXAMPLES[name]
    assert collect_rows_utc(
        JOBS[name](spark, write_tables(tmp_path, **tables))
    ) == Counter(expected)


@pytest.mark.parametrize(
    "name", ["match_returns_to_sales", "product_revenue_concentration"]
)
def test_run_job_writes_result_and_cleans_up_scratch_files(spark, tmp_path, name):
    session, (tables, expected) = spark.newSession(), EXAMPLES[name]
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path / "scratch"))
    result = run_job(
        session, name, write_tables(tmp_path, **tables), str(tmp_path / "out")
    )
    assert collect_rows_utc(result.read()) == Counter(expected)
    assert not any((tmp_path / "scratch").iterdir())
