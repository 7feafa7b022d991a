"""Restate warehouse sales at historical or current exchange rates instead of the booked rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_month, with_sale_timestamp
from tillbook.functions.missing import all_not_null
from tillbook.functions.money import to_usd
from tillbook.functions.numbers import is_finite
from tillbook.operators.as_of import look_up_as_of
from tillbook.operators.pricing import get_current_rates, rates_by_currency


def restate_at_sale_date_rates(sales: DataFrame, rate_history: DataFrame) -> DataFrame:
    """Restate sales at the latest valid rate as of sale time, forward-filling weekends and gaps."""
    valid_rates = (
        rates_by_currency(rate_history)
        .filter(all_not_null("sale_currency", "rate_date", "rate"))
        .groupBy("sale_currency", "rate_date")
        .agg(F.max("rate").alias("rate"))
    )
    timestamped = with_sale_timestamp(sales)
    return look_up_as_of(
        timestamped, valid_rates, "sale_currency", "sale_date", "rate_date"
    ).select(
        "sale_id",
        "sale_date",
        "sale_currency",
        "sale_amount",
        F.col("sale_amount_usd").alias("booked_usd"),
        "rate",
        "rate_date",
        to_usd("sale_amount", "rate").alias("restated_usd"),
    )


def restate_at_current_rates(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Restate revenue per month and currency at current rates for constant-currency comparison."""
    monthly_totals = (
        sales.filter(is_finite("sale_amount") & is_finite("sale_amount_usd"))
        .groupBy(parse_month("sale_date").alias("sale_month"), "sale_currency")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("sale_amount_usd").alias("booked_usd"),
            F.sum("sale_amount").alias("local"),
        )
    )
    return monthly_totals.join(
        get_current_rates(rates), "sale_currency", "left"
    ).select(
        "sale_month",
        "sale_currency",
        "row_count",
        "booked_usd",
        "current_rate",
        (F.col("local") / F.col("current_rate")).alias("current_usd"),
    )
