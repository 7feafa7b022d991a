"""Tests that jobs match their SQL definitions and use scalable physical plans."""

import re

import pytest

from tests.support import (
    assert_same_table,
    check_scenarios,
    data_folder,
    get_physical_plan,
    run_sql,
)
from tillbook.definitions import get_sql_definition
from tillbook.jobs import JOBS

_UNSCALABLE_OPERATORS = (
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ExistingRDD"
)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_sql_definition(job)]
)
def test_job_matches_sql_definition(name, scenarios):
    job = JOBS[name]

    def check(spark, folder):
        result_df = job(spark, folder)
        assert_same_table(result_df, run_sql(get_sql_definition(job), folder))
        assert not re.findall(_UNSCALABLE_OPERATORS, get_physical_plan(result_df))

    check_scenarios(scenarios, check)


def test_normalizing_all_columns_preserves_column_pruning(spark):
    calendar_df = JOBS["delivery_calendar"](spark, data_folder("sf0.001"))
    assert "ReadSchema: struct<pull_date:date>" in get_physical_plan(calendar_df)


def test_file_path_filter_is_pushed_down(spark):
    vendors_df = JOBS["read_vendor_files"](spark, data_folder("sf0.001"))
    assert "StringStartsWith(file_path,vendors/)" in get_physical_plan(vendors_df)


def test_exchange_rate_join_does_not_shuffle_sales(spark):
    converted_df = JOBS["convert_at_sale_date_rate"](spark, data_folder("sf0.001"))
    assert "hashpartitioning" not in get_physical_plan(converted_df)
