"""Unit tests for column expressions."""

from datetime import UTC, date, datetime

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType

from tests.odd_rows import INF, NAN, INVALID_RATES
from tests.support import make_df
from tillbook import schemas
from tillbook.functions import dates, money
from tillbook.functions.missing import EXTENDED_NULL_MARKERS, normalize_missing
from tillbook.functions.numbers import parse_number


def make_single_column_df(spark, column_name, data_type, values):
    return make_df(
        spark,
        StructType().add(column_name, data_type),
        [{column_name: value} for value in values],
    )


def assert_expression_results(spark, expression, expected, column_name="text"):
    input_df = make_single_column_df(spark, column_name, StringType(), expected)
    assert dict(input_df.select(column_name, expression).collect()) == expected


def normalize_values(spark, data_type, values, **options):
    normalized_df = normalize_missing(
        make_single_column_df(spark, "value", data_type, values), **options
    )
    return [row.value for row in normalized_df.collect()]


def test_null_markers_require_exact_match(spark):
    non_markers = ["NA", "NAN", " ", " nan", "null"]
    assert (
        normalize_values(spark, StringType(), [None, "", "NaN", "nan", *non_markers])
        == [None] * 4 + non_markers
    )


def test_extended_null_markers_are_opt_in(spark):
    actual = normalize_values(
        spark, StringType(), ["NA", "#N/A", "NAN"], missing=EXTENDED_NULL_MARKERS
    )
    assert actual == [None, None, "NAN"]


def test_nan_is_missing_but_zero_and_infinity_are_not(spark):
    assert normalize_values(spark, DoubleType(), [NAN, 0.0, -INF]) == [None, 0.0, -INF]


def test_dates_are_parsed_strictly(spark):
    valid_dates = {
        "2024-02-29": "2024-02-29 00:00:00",
        "2024-03-01 23:59:59": "2024-03-01 23:59:59",
    }
    invalid_dates = [
        "2023-02-29",
        "04/01/2024",
        "2024-3-1",
        "2024-03-01\n",
        "2024-03-01 24:00:00",
        "",
    ]
    assert_expression_results(
        spark,
        dates.normalize_timestamp_string("text"),
        valid_dates | dict.fromkeys(invalid_dates),
    )


def test_timestamps_parse_as_utc_regardless_of_session_time_zone(shuffling_spark):
    # This time does not exist in the session time zone: it falls in the daylight saving gap.
    expected = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30, tzinfo=UTC).timestamp()
    }
    assert_expression_results(
        shuffling_spark, F.unix_seconds(dates.parse_timestamp("text")), expected
    )


def test_pull_date_is_parsed_from_folder_name_only(spark):
    expected = {
        "landing/dump_01032024/a.dat": date(2024, 3, 1),
        "landing/dump_30022024/a.dat": None,
        "landing/dump_01032024/late/02032024.dat": None,
    }
    assert_expression_results(spark, dates.parse_folder_date("text"), expected)


def test_integer_parsing_never_rounds_or_truncates(spark):
    expected = {
        "007": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "7.0": None,
        "19.99": None,
    }
    assert_expression_results(
        spark, parse_number(F.col("text"), IntegerType()), expected
    )


def test_invalid_rates_return_null_instead_of_failing(spark):
    expected = {"200": 1.01, " -2e2 ": -1.01} | dict.fromkeys([None, *INVALID_RATES])
    assert_expression_results(
        spark,
        money.to_usd(F.lit(201.0), money.parse_exchange_rate()),
        expected,
        "exchange_rate",
    )


def test_large_prices_do_not_lose_precision(spark):
    df = make_df(
        spark, schemas.ENRICHED, [{"product_price": 16_777_217, "quantity_sold": 1.0}]
    )
    assert df.select(money.list_amount()).first()[0] == 16_777_217


def test_revenue_is_an_exact_sum_of_cents(spark):
    amounts_df = make_single_column_df(
        spark, "usd", DoubleType(), [0.1, 0.2, 1.005, INF, NAN, None]
    )
    assert str(amounts_df.agg(money.sum_revenue("usd")).first()[0]) == "1.31"
