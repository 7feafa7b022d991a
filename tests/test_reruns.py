"""Tests that jobs that write tables are idempotent when rerun with the same output directory."""

import pytest

from tests.support import bag
from tillbook.jobs import JOBS

# Per job: columns to ignore because they describe the latest run rather than the stored data.
RUN_COLUMNS = {
    "quarantine_malformed_lines": [],
    "normalize_landing_table": [],
    "export_final_csv": [],
    "archive_warehouse_by_month": [],
    "recover_unlisted_product_sales": [],
    "refresh_daily_product_summary": [],
    "merge_product_updates": ["action"],
    "dedupe_warehouse_reruns": ["copies"],
}


@pytest.mark.parametrize("name", RUN_COLUMNS)
def test_rerun_is_idempotent(spark, odd_folder, tmp_path, name):
    def run_job():
        stored_df = JOBS[name](spark, odd_folder, str(tmp_path)).drop(
            *RUN_COLUMNS[name]
        )
        # Serialize rows to JSON so that NaN values compare equal.
        return bag(stored_df.selectExpr("to_json(struct(*))"))

    first_result = run_job()
    assert first_result and run_job() == first_result
