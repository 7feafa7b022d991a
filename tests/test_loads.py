"""Tests for incremental load jobs with out-of-order batches, replays and mid-run failures."""

from collections import Counter

import pytest

from tests.examples import landed, loaded, product, rate
from tests.support import (
    Stop,
    bag,
    check_scenarios,
    read_file_contents,
    make_df,
    march,
    select,
    write_tables,
)
from tillbook import schemas
from tillbook.definitions import get_sql_definition
from tillbook.jobs import JOBS
from tillbook.loads.bookings import BookingJournal
from tillbook.loads.queries import load_sales_star_schema, revalue_warehouse_loads
from tillbook.loads.star import DIMENSION_NATURAL_KEYS, StarSchema
from tillbook.maintenance.summary import add_new_dumps, open_summary
from tillbook.sources.tables import KeyedTable


def load(day, amount_usd, **overrides):
    return loaded(amount_usd, pull_date=march(day), **overrides)


def test_out_of_order_and_replayed_dumps_are_counted_once(spark, tmp_path):
    units = {2: 10.0, 3: 1.0, 4: 100.0}
    summary = open_summary(spark, str(tmp_path), make_df(spark, schemas.FINAL, []))
    summary.compact_after = 1
    for days, is_new in (([3], True), ([2, 4], True), ([2, 3, 4], False)):
        dumps_df = make_df(
            spark, schemas.LANDING, [landed("S1", units[day], day=day) for day in days]
        )
        assert add_new_dumps(summary, dumps_df) == is_new
    assert bag(summary.read()) == {(march(1), "P1", 3, 111.0): 1}


def test_correction_creates_reversal_and_rebooking(spark, tmp_path):
    journal = BookingJournal(spark, str(tmp_path))
    first = [load(1, 5.0), load(1, 4.0), load(2, 5.0), load(2, 9.0, sale_id="nan")]
    second = [*first, load(4, None), load(5, 5.0)]
    added = [
        journal.add(make_df(spark, schemas.LOAD, rows))
        for rows in (first, second, second)
    ]
    assert added == [True, True, False]
    entries = bag(
        journal.entries.read(), "pull_date", "entry", "quantity_sold", "sale_amount_usd"
    )
    assert entries == {
        (march(1), "booking", 1.0, 5.0): 1,
        (march(4), "reversal", -1.0, -5.0): 1,
        (march(4), "rebooking", 1.0, None): 1,
        (march(5), "reversal", -1.0, None): 1,
        (march(5), "rebooking", 1.0, 5.0): 1,
    }
    assert bag(journal.unidentified.read(), "sale_id") == {("nan",): 1}
    with pytest.raises(ValueError, match="came after that of 2024-03-05"):
        journal.add(make_df(spark, schemas.LOAD, [load(3, 1.0)]))


def test_revaluation_rewrites_only_partitions_with_corrected_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        warehouse_loads=[
            *[load(2, None, exchange_rate="0"), load(2, 7.0, exchange_rate="nan")],
            load(2, None, product_price=10, exchange_rate="4"),
            load(1, None, exchange_rate="1"),
        ],
        product_updates=[
            product("P1", 201, "2024-03-02 23:59:59"),
            product("P1", 9, "2024-03-03"),
        ],
        usd_rate_history=[
            rate("USD", "200"),
            rate("USD", "200.0"),
            rate("USD", "1", "2024-03-03"),
        ],
    )
    columns = ("product_price", "exchange_rate", "sale_amount_usd")
    output_dir = str(tmp_path / "out")
    corrected_rows = [(201, "200.0", 1.01), (10, "4", 2.5)]
    expected = Counter([*corrected_rows, (None, "nan", 7.0), (None, "1", None)])
    assert (
        bag(revalue_warehouse_loads(spark, data_dir, output_dir), *columns) == expected
    )
    rewritten = [
        path.name for path in tmp_path.glob("out/loads/*-partition/pull_date=*")
    ]
    assert rewritten == ["pull_date=2024-03-02"]
    files_before_rerun = read_file_contents(output_dir)
    assert (
        bag(revalue_warehouse_loads(spark, data_dir, output_dir), *columns) == expected
    )
    assert read_file_contents(output_dir) == files_before_rerun


def test_facts_are_latest_versions_and_surrogate_keys_match_natural_keys(scenarios):
    products_sql = get_sql_definition(JOBS["merge_product_updates"])
    sql = f"""
        SELECT
            sale_id, sale_date::DATE, product_id, product_name, vendor_id, vendor_name,
            vendor_add_country, quantity_sold, sale_amount_usd, pull_date
        FROM (FROM load_versions QUALIFY pull_date = max(pull_date) OVER (PARTITION BY sale_id))
        LEFT JOIN ({products_sql}) USING (product_id)
        LEFT JOIN (
            SELECT DISTINCT ON (vendor_id) * FROM vendors
            ORDER BY updated_at DESC, vendor_name DESC, vendor_add_street DESC,
                vendor_add_city DESC, vendor_add_state DESC, vendor_add_country DESC
        ) USING (vendor_id)
    """

    def check(spark, data_dir):
        facts = load_sales_star_schema(spark, data_dir).collect()
        assert Counter((row[0], *row[4:]) for row in facts) == Counter(
            select(sql, data_dir)
        )
        for dimension, natural_key in DIMENSION_NATURAL_KEYS.items():
            pairs = {(row[f"{dimension}_key"], row[natural_key]) for row in facts}
            assert (
                len(pairs)
                == len(dict(pairs).keys() - {None})
                == len(set(dict(pairs).values()))
            )

    check_scenarios(scenarios, check)


def test_surrogate_keys_are_stable_across_batches_crashes_and_late_loads(
    spark, tmp_path, monkeypatch
):
    star = StarSchema(spark, str(tmp_path))
    products_df = make_df(spark, schemas.PRODUCT, []).select("product_id")
    vendors_df = make_df(spark, schemas.VENDOR, []).select("vendor_id")

    def load_batch(*rows):
        star.load(make_df(spark, schemas.LOAD, rows), products_df, vendors_df)
        return set(
            bag(star.read(), "sale_id", "vendor_key", "vendor_id", "sale_amount_usd")
        )

    def simulate_crash(*args, **kwargs):
        raise Stop

    first_batch = load(2, 1.0), load(2, 2.0, sale_id="S2")
    assert load_batch(*first_batch) == {("S1", 1, "V1", 1), ("S2", 1, "V1", 2)}
    second_batch = load(3, 3.0, vendor_id="V0"), load(1, 9.0, sale_id="S2")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(KeyedTable, "upsert", simulate_crash)
        load_batch(*second_batch)
    assert load_batch(*second_batch) == {("S1", 2, "V0", 3), ("S2", 1, "V1", 2)}
