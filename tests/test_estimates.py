"""Tests that approximate queries stay within their error bounds against exact results."""

from bisect import bisect_left, bisect_right
from pathlib import Path

import pytest

from tests.support import Scenario, check_scenarios, data_folder, select
from tillbook.estimates import queries


@pytest.fixture(scope="module")
def inputs(spark, scenarios):
    """Return the standard scenarios plus one too large for the sketches to be exact."""
    return [Scenario(spark, data_folder("sf0.1")), *scenarios]


def test_distinct_counts_are_within_five_percent(inputs):
    exact_sql = """
        SELECT
            CASE WHEN day NOT NULL THEN 'day' WHEN month NOT NULL THEN 'month' ELSE 'all' END,
            coalesce(day, month),
            count(*), count(DISTINCT sale_id), count(DISTINCT product_id), count(DISTINCT vendor_id)
        FROM warehouse, (SELECT sold_at::DATE, date_trunc('month', sold_at)::DATE) p(day, month)
        WHERE day NOT NULL
        GROUP BY ROLLUP (month, day)
    """

    def check(spark, folder):
        periods_df = queries.approx_distinct_by_period(spark, folder)
        actual = {row[:2]: row[2:] for row in periods_df.collect()}
        expected = {row[:2]: row[2:] for row in select(exact_sql, folder)}
        assert actual.keys() == expected.keys()
        for period, (row_count, *distinct_counts) in expected.items():
            assert actual[period][0] == row_count
            assert actual[period][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)

    check_scenarios(inputs, check)


def test_quantiles_are_within_rank_error_bounds(inputs):
    exact_sql = """
        SELECT date_trunc('month', sold_at)::DATE, sale_currency, list_sort(list(sale_amount_usd))
        FROM warehouse WHERE isfinite(sale_amount_usd) GROUP BY ALL
    """

    def check(spark, folder):
        groups = {row[:2]: row[2] for row in select(exact_sql, folder)}
        for row in queries.approx_sale_value_quantiles(spark, folder).collect():
            values = groups.pop(row[:2])
            assert row.row_count == len(values)
            for quantile, estimate in {
                0.5: row.p50,
                0.9: row.p90,
                0.99: row.p99,
            }.items():
                assert estimate in values
                assert bisect_right(values, estimate) >= (quantile - 0.002) * len(
                    values
                )
                assert bisect_left(values, estimate) <= (quantile + 0.002) * len(values)
        assert not groups

    check_scenarios(inputs, check)


def test_heavy_hitters_include_all_frequent_values_and_no_rare_values(inputs):
    exact_sql = """
        SELECT 'product_id', product_id, count(*) FROM landing GROUP BY ALL
        UNION ALL
        SELECT 'vendor_id', vendor_id, count(*) FROM landing GROUP BY ALL
    """

    def check(spark, folder):
        counts = {row[:2]: row[2] for row in select(exact_sql, folder)}
        total_rows = sum(counts.values()) // 2
        actual = queries.approx_dominant_products_and_vendors(spark, folder).collect()
        heavy_hitters = {
            key
            for key, count in counts.items()
            if key[1] and count >= 0.002 * total_rows
        }
        assert heavy_hitters <= {row[:2] for row in actual}
        for row in actual:
            assert row.key_value and row.total_rows == total_rows
            assert counts[row[:2]] >= 0.001 * total_rows
            assert abs(row.estimated_rows - counts[row[:2]]) <= 0.0005 * total_rows

    check_scenarios(inputs, check)


def test_already_loaded_has_no_false_negatives_and_few_false_positives(inputs):
    exact_sql = """
        SELECT sale_id, count(*), (sale_id IN (SELECT sale_id FROM warehouse)) IS TRUE
        FROM landing WHERE sale_id IS NOT NULL GROUP BY sale_id
    """

    def check(spark, folder):
        actual = queries.approx_already_loaded(spark, folder).collect()
        expected = select(exact_sql, folder)
        assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
        flagged_ids, loaded_ids = (
            {row[0] for row in rows if row[2]} for rows in (actual, expected)
        )
        assert loaded_ids <= flagged_ids
        assert (
            len(flagged_ids - loaded_ids)
            <= 0.02 * (len(expected) - len(loaded_ids)) + 5
        )

    check_scenarios(inputs, check)


def test_loaded_id_sketch_uses_under_three_bytes_per_id(spark, tmp_path):
    folder = data_folder("sf0.1")
    queries.approx_already_loaded(spark, folder, str(tmp_path))
    ((id_count,),) = select("SELECT count(DISTINCT sale_id) FROM warehouse", folder)
    assert (
        sum(file.stat().st_size for file in Path(tmp_path).rglob("*.parquet"))
        < 3 * id_count
    )
