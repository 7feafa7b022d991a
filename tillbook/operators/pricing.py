"""Price valid sales and convert their amounts to US dollars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_timestamp
from tillbook.functions.missing import all_not_null
from tillbook.functions.money import to_usd, list_amount, parse_exchange_rate
from tillbook.operators.joins import skew_join_many_to_many, skew_join
from tillbook.operators.latest import max_row_per_key


def price_sales(sales_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Enrich sales with product name and price, and set `sale_amount` to price times quantity.

    The amount reported by the till and the price's currency are ignored. The inner join drops
    sales with no matching product, and duplicate product rows produce duplicate sales.
    """
    lookup_df = products_df.select("product_id", "product_name", "product_price")
    priced_df = skew_join_many_to_many(sales_df, lookup_df, "product_id").withColumn(
        "sale_amount", list_amount()
    )
    return priced_df.select(*sales_df.columns, "product_name", "product_price")


def convert_to_usd(sales_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Add the raw `exchange_rate` and `sale_amount_usd`, which is null if the rate is invalid.

    Sales with no matching currency are dropped, and duplicate currencies produce duplicate sales.
    """
    lookup_df = rates_by_currency(rates_df).select(
        "sale_currency", "exchange_rate", "rate"
    )
    return skew_join(sales_df, lookup_df, "sale_currency").select(
        *sales_df.columns,
        "exchange_rate",
        to_usd("sale_amount", "rate").alias("sale_amount_usd")
    )


def get_current_prices(products_df: DataFrame) -> DataFrame:
    """Return the latest `product_price` per `product_id`, breaking ties by highest price."""
    priced_df = products_df.filter(all_not_null("product_id", "product_price"))
    dated_df = priced_df.withColumn("as_of", parse_timestamp("product_updated_date"))
    return max_row_per_key(dated_df, ["product_id"], ["as_of", "product_price"]).drop(
        "as_of"
    )


def rates_by_currency(rates_df: DataFrame) -> DataFrame:
    """Return rates with the `sale_currency` join key and the parsed `rate` and `rate_date`."""
    return rates_df.select(
        F.col("currency_code").alias("sale_currency"),
        "exchange_rate",
        parse_exchange_rate().alias("rate"),
        parse_timestamp("currency_updated_date").alias("rate_date"),
    )


def get_current_rates(rates_df: DataFrame) -> DataFrame:
    """Return each currency's latest valid rate as `current_rate`, breaking ties by highest rate."""
    valid_df = rates_by_currency(rates_df).filter(all_not_null("sale_currency", "rate"))
    latest = F.max(F.struct("rate_date", "rate"))
    return valid_df.groupBy("sale_currency").agg(latest["rate"].alias("current_rate"))
