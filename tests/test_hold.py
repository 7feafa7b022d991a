"""Tests for the hold rules, using individual cases and a day-by-day reference implementation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.odd_rows import generate_edge_case_tables
from tests.support import bag, make_df, march, sale, write_tables
from tillbook import schemas
from tillbook.functions.dates import with_sale_timestamp
from tillbook.holds import queries
from tillbook.holds.accounts import get_released_sales
from tillbook.operators.hold import (
    backfill,
    build_next_hold,
    still_held,
    get_valid_sales,
)
from tillbook.operators.hold_replay import build_hold_intervals
from tillbook.quality.queries import dropped_sales_report
from tillbook.sources.inputs import Inputs
from tillbook.sources.scratch import Scratch
from tillbook.streaming.hold_queue import HoldQueueJob

NO_QUANTITY = "Quantity Sold Missing"
NO_VENDOR = "Vendor ID Missing"
COMPARED_COLUMNS = ("sale_id", "quantity_sold", "vendor_id")


def split(spark, dump, hold, **options):
    hold = make_df(spark, schemas.HOLD, hold)
    backfilled_df = backfill(make_df(spark, schemas.SALE, dump), hold)
    next_hold_df = build_next_hold(backfilled_df, hold, **options)
    return bag(get_valid_sales(backfilled_df), *COMPARED_COLUMNS), bag(
        next_hold_df, *COMPARED_COLUMNS, "reason_invalid"
    )


def test_daily_split_backfills_rejects_and_carries_over_rows(spark):
    hold = [
        sale("gets quantity", None, "V1", reason_invalid=NO_QUANTITY),
        sale("gets vendor", 2.0, None, reason_invalid=NO_VENDOR),
        sale("corrected", 9.0, None, reason_invalid=NO_VENDOR),
        sale("no better", 3.0, None, reason_invalid="typed by hand"),
        sale("not sent", None, "V4", reason_invalid="typed by hand"),
    ]
    dump = [
        sale("gets quantity", 5.0, None),
        sale("gets vendor", None, "V2"),
        sale("corrected", 1.0, "V3"),
        sale("no better", None, None),
        *[sale("new", 4.0, "V5"), sale("blank", None, None)] * 2,
    ]
    valid_rows, held_rows = split(spark, dump, hold)
    assert valid_rows == {
        ("gets quantity", 5.0, "V1"): 1,
        ("gets vendor", 2.0, "V2"): 1,
        ("corrected", 1.0, "V3"): 1,
        ("new", 4.0, "V5"): 2,
    }
    assert held_rows == {
        ("no better", 3.0, None, NO_VENDOR): 1,
        ("not sent", None, "V4", "typed by hand"): 1,
        ("blank", None, None, NO_QUANTITY): 1,
    }


def test_each_dump_row_joins_every_matching_held_row(spark):
    hold = [sale("S1", None, "V1"), sale("S1", None, "V1"), sale("S1", None, "V2")]
    valid_rows, held_rows = split(spark, [sale("S1", 1.0, None)] * 2, hold)
    assert valid_rows == {("S1", 1.0, "V1"): 4, ("S1", 1.0, "V2"): 2}
    assert not held_rows


@pytest.mark.parametrize(
    ("sent_id", "keep_unidentified", "carried"),
    [
        ("S1", False, []),
        ("S1", True, [None]),
        ("S2", False, [None, "S1"]),
        (None, False, [None, "S1"]),
    ],
)
def test_null_id_rows_are_retained_until_a_release(
    spark, sent_id, keep_unidentified, carried
):
    hold_df = make_df(
        spark, schemas.HOLD, [sale(None, None, "V1"), sale("S1", None, "V1")]
    )
    dump_df = make_df(spark, schemas.SALE, [sale(sent_id, 1.0, "V1")])
    unreleased_df = still_held(hold_df, dump_df, keep_unidentified)
    assert bag(unreleased_df, "sale_id") == {(sale_id,): 1 for sale_id in carried}


def test_required_fields_are_configurable(spark):
    required = {"sale_currency": "Currency Missing"}
    hold_df = make_df(
        spark, schemas.HOLD, [sale("S1", None, None, sale_currency="EUR")]
    )
    dump = [sale(sale_id, None, None, sale_currency=None) for sale_id in ("S1", "S2")]
    backfilled_df = backfill(
        make_df(spark, schemas.SALE, dump), hold_df, required=required
    )
    assert bag(get_valid_sales(backfilled_df, required), "sale_currency") == {
        ("EUR",): 1
    }
    next_hold_df = build_next_hold(backfilled_df, hold_df, required)
    assert bag(next_hold_df, "sale_id", "reason_invalid") == {
        ("S2", "Currency Missing"): 1
    }


def test_no_join_explosion_for_duplicates_on_both_sides(shuffling_spark):
    size = 300_000
    duplicates_df = shuffling_spark.range(size).select(F.lit("S1").alias("sale_id"))
    dump_df = duplicates_df.to(schemas.SALE)
    hold_df = duplicates_df.to(schemas.HOLD)
    assert build_next_hold(backfill(dump_df, hold_df), hold_df).count() == 1
    assert bag(get_released_sales(dump_df, hold_df)) == {("S1", size, size, 0, True): 1}


def test_no_join_explosion_for_rows_missing_same_field(spark):
    size = 100_000
    df = spark.range(size).selectExpr("'S1' AS sale_id", "string(id) AS vendor_id")
    backfilled_df = backfill(df.to(schemas.SALE), df.to(schemas.HOLD))
    assert bag(backfilled_df.groupBy("copies").count()) == {(size, size): 1}


def test_no_join_explosion_for_duplicate_incomplete_rows_and_distinct_held_rows(
    spark, tmp_path
):
    size = 100_000
    incomplete_row = sale("S1", None, None, pull_date=march(1))
    held_rows = [sale("S1", None, f"V{n}") for n in range(size)]
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path, sales_landing=[incomplete_row] * size, sales_hold=held_rows
        ),
    )
    assert bag(backfill(inputs.landing, inputs.hold).groupBy("copies").count()) == {
        (size, size): 1
    }
    assert dropped_sales_report(spark, inputs.folder).isEmpty()

    queue = HoldQueueJob(spark, f"{tmp_path}/queue", inputs.hold)
    queue.store(inputs.landing, "batch0")
    assert (queue.output.read().count(), queue.hold.read().count()) == (0, size)


def reference_next_hold(dump, hold):
    """Compute the next day's hold row by row in plain Python."""
    released_ids = {row[0] for row in dump} & {row[0] for row in hold} - {None}
    next_hold = {
        row
        for row in hold
        if row[0] not in released_ids and (row[0] or not released_ids)
    }
    for sale_id, product, dump_quantity, dump_vendor, *rest in dump:
        backfill_values = [
            row[2:4] for row in hold if sale_id and row[0] == sale_id
        ] or [(None, None)]
        for held_quantity, held_vendor in backfill_values:
            quantity = held_quantity if dump_quantity is None else dump_quantity
            vendor = dump_vendor or held_vendor
            if quantity is None or vendor is None:
                reason = NO_QUANTITY if quantity is None else NO_VENDOR
                next_hold.add((sale_id, product, quantity, vendor, *rest, reason))
    return next_hold


@pytest.mark.parametrize("seed", [5, 6])
def test_hold_intervals_match_daily_replay_and_history_counts(spark, tmp_path, seed):
    inputs = Inputs(
        spark, write_tables(tmp_path, **generate_edge_case_tables(seed, size=900))
    )
    dumps_df = with_sale_timestamp(inputs.landing)
    initial_hold_df = with_sale_timestamp(inputs.hold)
    intervals = build_hold_intervals(
        dumps_df, initial_hold_df, Scratch(spark)
    ).collect()
    dump_rows = dumps_df.collect()
    hold = set(map(tuple, initial_hold_df.collect()))

    for day in sorted({row.pull_date for row in dump_rows}):
        hold = reference_next_hold(
            [row[:-1] for row in dump_rows if row.pull_date == day], hold
        )
        started = (
            interval
            for interval in intervals
            if not interval.held_on or interval.held_on <= day
        )
        active = (
            interval
            for interval in started
            if not interval.left_on or interval.left_on > day
        )
        assert Counter(interval[: len(schemas.HOLD)] for interval in active) == Counter(
            hold
        )

    def get_group_key(interval):
        non_null_flags = (
            interval.quantity_sold is not None,
            interval.vendor_id is not None,
        )
        return interval.sale_id, interval.held_on, interval.left_on, *non_null_flags

    history = queries.hold_history(spark, inputs.folder).collect()
    assert {row[:5]: row.held_rows for row in history} == Counter(
        map(get_group_key, intervals)
    )
    expanded_keys = (
        get_group_key(interval)
        for interval in intervals
        for _ in range(interval.copies)
    )
    assert {row[:5]: row.copies for row in history} == Counter(expanded_keys)


def test_ledger_counts_hold_too_large_to_materialize(spark, tmp_path):
    size = 50_000
    incomplete_rows = [
        sale("S1", None, None, sale_amount=n, pull_date=march(1)) for n in range(size)
    ]
    held_rows = [sale("S1", None, f"V{n}") for n in range(size)]
    folder = write_tables(tmp_path, sales_landing=incomplete_rows, sales_hold=held_rows)
    ledger_df = queries.hold_ledger_by_day(spark, folder)
    assert bag(ledger_df) == {(march(1), size, size, 0, 0, size * size): 1}


def test_null_id_rows_are_lost_on_first_day_with_any_release(spark, tmp_path):
    null_id_row = sale(None, None, "V1")
    dumps = {
        1: [sale("new", 1.0, "V1")],
        2: [sale("whole resend", 1.0, "V1"), null_id_row],
        3: [sale("blank resend", None, None), null_id_row],
        4: [sale("blank resend", 1.0, "V1")],
    }
    folder = write_tables(
        tmp_path,
        sales_hold=[
            null_id_row,
            sale("whole resend", None, "V1"),
            sale("blank resend", None, "V1"),
        ],
        sales_landing=[
            row | {"pull_date": march(day)} for day in dumps for row in dumps[day]
        ],
    )
    lost_counts = bag(
        queries.hold_ledger_by_day(spark, folder), "pull_date", "lost_rows"
    )
    assert lost_counts == Counter(
        [(march(1), 0), (march(2), 1), (march(3), 1), (march(4), 1)]
    )


def test_hold_expiry_is_idempotent(spark, tmp_path):
    old_sale = sale("old", None, "V1", sale_date="2023-01-01")
    folder = write_tables(
        tmp_path,
        sales_hold=[old_sale, old_sale, sale("young", None, "V1")],
        sales_landing=[sale("other", 1.0, "V1", pull_date=march(2))],
    )
    for _ in range(2):
        result_df = queries.expire_old_hold_rows(spark, folder, str(tmp_path / "out"))
        assert bag(result_df, "sale_id", "status") == {
            ("old", "expired"): 2,
            ("young", "kept"): 1,
        }
