"""Tests for limits on materialized rows, shuffle volume and partition size."""

import math
import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    bag,
    make_df,
    max_partition_fraction,
    march,
    get_physical_plan,
    sale,
)
from tillbook import schemas
from tillbook.maintenance.corrections import get_latest_deliveries
from tillbook.models import quantity, surprise
from tillbook.operators import joins
from tillbook.operators.hold import (
    backfill_stored,
    build_next_hold,
    get_released_rows,
    get_valid_sales,
)
from tillbook.quality.profiles import profile_columns
from tillbook.session import configured
from tillbook.sources.delimited import RATE_FILES
from tillbook.sources.lines import read_records
from tillbook.sources.scratch import Scratch
from tillbook.streaming.hold_queue import HoldQueueJob

NUM_SALES = 5_000


@pytest.fixture
def stored(monkeypatch):
    """Record the row count of each intermediate table written by `Scratch.store`."""
    row_counts, original_store = [], Scratch.store

    def store_and_count(*args, **kwargs):
        df = original_store(*args, **kwargs)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(Scratch, "store", store_and_count)
    return row_counts


def make_dump_and_hold(spark):
    """Build a dump with 20 null-vendor sales, and a hold table with 10 of them plus many others."""
    id_expr = "string(id) AS sale_id"
    vendor_expr = "IF(id < 20, NULL, 'V1') AS vendor_id"
    dump_df = spark.range(NUM_SALES).selectExpr(
        id_expr, vendor_expr, "float(1) AS quantity_sold"
    )
    hold_df = spark.range(-NUM_SALES, 10).selectExpr(id_expr, "'V2' AS vendor_id")
    return dump_df.to(schemas.SALE), hold_df.to(schemas.HOLD)


def max_shuffle_rows(df):
    """Return the largest row count written by any shuffle. `df` must already be collected."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    row_counts = []
    for node in nodes:
        nodes += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return max(row_counts)


@pytest.mark.parametrize("max_blocks", [1, 1_000])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_blocks
):
    monkeypatch.setattr(joins, "_MAX_BLOCKS", max_blocks)
    df = spark.range(NUM_SALES).select(
        F.nullif(F.col("id") % 2_000, F.lit(0)).alias("key")
    )
    candidates, unmatched = map(
        bag, joins.split_by_bloom_filter(df, df.filter("key < 200"), "key")
    )
    assert candidates + unmatched == bag(df)
    assert all(key is None or key >= 200 for (key,) in unmatched)


def test_only_sales_in_both_dump_and_hold_are_joined(shuffling_spark, stored):
    dump_df, hold_df = make_dump_and_hold(shuffling_spark)
    with Scratch(shuffling_spark) as scratch:
        backfilled = backfill_stored(dump_df, hold_df, scratch)
        assert bag(get_valid_sales(backfilled), "vendor_id") == {
            ("V1",): NUM_SALES - 20,
            ("V2",): 10,
        }
        assert bag(build_next_hold(backfilled, hold_df), "vendor_id") == {
            ("V2",): NUM_SALES,
            (None,): 10,
        }
    assert max(stored) < NUM_SALES / 10


@pytest.mark.parametrize("is_released", [True, False])
def test_unmatched_held_sales_are_not_shuffled(shuffling_spark, is_released):
    dump_df, hold_df = make_dump_and_hold(shuffling_spark)
    with (
        configured(shuffling_spark, {"spark.sql.adaptive.enabled": "false"}),
        Scratch(shuffling_spark) as scratch,
    ):
        incoming_df, hold_df = scratch.store(
            dump_df.filter("vendor_id IS NULL")
        ), scratch.store(hold_df)
        if is_released:
            result_df, expected_ids = get_released_rows(hold_df, incoming_df), range(10)
        else:
            result_df, expected_ids = joins.bloom_anti_join(
                hold_df, incoming_df, "sale_id"
            ), range(-NUM_SALES, 0)
        assert sorted(int(row.sale_id) for row in result_df.collect()) == list(
            expected_ids
        )
        assert 0 < max_shuffle_rows(result_df) < NUM_SALES / 10


def test_files_without_multiline_records_are_materialized_once(
    shuffling_spark, tmp_path, stored
):
    (tmp_path / "plain.dat").write_text("name|code\n" * (NUM_SALES + 1))
    (tmp_path / "blank header.dat").write_text('\n"a ""b"""|AB\r\n\n')
    (tmp_path / "two lines.dat").write_text('name|code\n"c\nd"|CD\n')
    with Scratch(shuffling_spark) as scratch:
        records_df = read_records(shuffling_spark, str(tmp_path), RATE_FILES, scratch)
        assert bag(records_df, "currency") == {
            ("name",): NUM_SALES,
            ('a "b"',): 1,
            ("c\nd",): 1,
        }
    assert sum(stored) < 1.1 * NUM_SALES


def test_anomaly_ranking_materializes_sales_once(shuffling_spark, stored):
    normal_sales = [sale(f"S{n}", 1.0, "V1") for n in range(500)]
    night_sale = sale("late", 1.0, "V1", sale_date="2024-03-01 23:00:00")
    train_df = make_df(shuffling_spark, schemas.SALE, normal_sales)
    anomaly_model, quantity_model = (
        module.train(train_df).localCheckpoint() for module in (surprise, quantity)
    )
    landing_df = make_df(
        shuffling_spark, schemas.SALE, [*normal_sales, night_sale, night_sale]
    )
    first, *others = sorted(
        surprise.rank_anomalies(landing_df, anomaly_model, quantity_model).collect()
    )
    assert (first.sale_id, first.copies, first.main_reason) == ("late", 2, "time")
    assert first.time_surprise == pytest.approx(math.log(501 * 502 / 2))
    assert [row.review_rank for row in others] == list(range(2, 502))
    assert sum(stored) < 1.1 * len(normal_sales)


def test_profiling_partition_count_scales_with_row_count(shuffling_spark, monkeypatch):
    monkeypatch.setattr(joins, "_ROWS_PER_PART", NUM_SALES // 10)
    dump_df, _ = make_dump_and_hold(shuffling_spark)
    profile_df = profile_columns(dump_df.withColumn("pull_date", F.lit(march(1))))
    assert re.search(
        r"hashpartitioning\(.*value#\d+, 11\)", get_physical_plan(profile_df)
    )
    actual = bag(
        profile_df, "column_name", "null_rows", "distinct_values", "top_value_rows"
    )
    assert {
        ("sale_id", 0, NUM_SALES, 1),
        ("vendor_id", 20, 1, NUM_SALES - 20),
    } <= actual.keys()


def test_hold_queue_materializes_only_hold_candidates(
    shuffling_spark, tmp_path, stored
):
    dump_df, hold_df = make_dump_and_hold(shuffling_spark)
    job = HoldQueueJob(
        shuffling_spark, str(tmp_path), hold_df.filter("int(sale_id) >= 0")
    )
    job.store(dump_df.withColumn("pull_date", F.lit(march(1))), "batch0")
    emitted = bag(job.output.read(), "vendor_id", "was_repaired")
    assert emitted == {("V1", False): NUM_SALES - 20, ("V2", True): 10}
    assert max(stored) < NUM_SALES / 10


def test_get_latest_deliveries_bounds_partition_size(shuffling_spark, monkeypatch):
    monkeypatch.setattr(joins, "_ROWS_PER_PART", 200)
    ids = [*map(str, range(1_000)), *["hot"] * 1_000]
    rows = [
        sale(sale_id, float(day), "V1", pull_date=march(day))
        for sale_id in ids
        for day in (1, 2)
    ]
    latest_df = get_latest_deliveries(make_df(shuffling_spark, schemas.LANDING, rows))
    assert bag(latest_df, "sale_id", "quantity_sold") == {
        (sale_id, 2.0): 1 for sale_id in ids
    }
    assert max_partition_fraction(latest_df) < 0.1
