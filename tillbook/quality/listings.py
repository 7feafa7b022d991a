"""Validate landing sales against the product, exchange rate and vendor reference tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_date
from tillbook.functions.missing import all_not_null
from tillbook.functions.money import list_amount, parse_exchange_rate
from tillbook.functions.numbers import is_finite
from tillbook.operators.hold import (
    backfill_complete_pairs,
    is_complete,
    get_valid_sales,
)
from tillbook.operators.joins import (
    skew_join_many_to_many,
    mark_listed,
    mark_mostly_listed,
)
from tillbook.operators.pricing import get_current_rates, rates_by_currency
from tillbook.sources.scratch import materialize

# A stated amount may differ by one cent or a fraction of the computed amount, whichever is larger.
ABSOLUTE_TOLERANCE = 0.01
RELATIVE_TOLERANCE = 0.001


def find_dropped_sales(
    batch: DataFrame, hold: DataFrame, products: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return the valid sales that produce no output row, with their `drop_reason`.

    Product and currency are never backfilled from the hold table, so rows can be filtered first
    and only the unmatched ones need backfilling.
    """
    drop_reason = F.when(~F.col("product_listed"), "unknown_product").when(
        ~F.col("currency_listed"), "unknown_currency"
    )
    unmatched = (
        _with_lookup_flags(batch, products, rates)
        .select(*batch.columns, drop_reason.alias("drop_reason"))
        .filter(all_not_null("drop_reason"))
    )
    return get_valid_sales(
        materialize(backfill_complete_pairs(unmatched, hold))
    ).select(*unmatched.columns)


def find_invalid_keys(
    products: DataFrame, rates: DataFrame, landing: DataFrame
) -> DataFrame:
    """Find null, duplicate or unusable product and currency keys, and count the affected sales.

    `extra_rows` is the number of rows that duplicate keys would add to a run through join fan-out.
    """
    invalid_product_keys = _check_lookup_keys(
        "product_list",
        products,
        "product_id",
        F.col("product_price"),
        landing.select("product_id"),
    )
    invalid_rate_keys = _check_lookup_keys(
        "usd_rates",
        rates,
        "currency_code",
        parse_exchange_rate(),
        landing.select("sale_currency"),
    )
    return invalid_product_keys.union(invalid_rate_keys)


def find_currency_mismatches(
    landing: DataFrame, products: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compare booked and expected USD totals where the price and sale currencies differ."""
    sales_totals = (
        landing.filter(is_complete())
        .groupBy("product_id", "sale_currency")
        .agg(F.count("*").alias("rows"), F.sum("quantity_sold").alias("quantity_sold"))
    )
    prices = (
        products.filter(all_not_null("product_price"))
        .groupBy("product_id", "product_price_currency", "product_price")
        .agg(F.count("*").alias("listings"))
    )
    mismatches = (
        sales_totals.join(prices, "product_id")
        .filter(F.col("product_price_currency") != F.col("sale_currency"))
        .groupBy("product_price_currency", "sale_currency")
        .agg(
            F.sum(F.col("rows") * F.col("listings")).alias("pair_rows"),
            F.sum(list_amount() * F.col("listings")).alias("amount"),
        )
    )
    sale_rates = get_current_rates(rates)
    price_rates = sale_rates.toDF("product_price_currency", "price_rate")
    return (
        mismatches.join(sale_rates, "sale_currency", "left")
        .join(price_rates, "product_price_currency", "left")
        .select(
            *mismatches.columns,
            (F.col("amount") / F.col("current_rate")).alias("usd_as_booked"),
            (F.col("amount") / F.col("price_rate")).alias("usd_as_priced"),
        )
    )


def find_amount_variances(landing: DataFrame, products: DataFrame) -> DataFrame:
    """Find sales whose amount differs from list price times quantity beyond both tolerances."""
    sales = landing.filter(is_finite("quantity_sold") & is_finite("sale_amount"))
    prices = products.select("product_id", "product_price").dropna()
    variances = skew_join_many_to_many(sales, prices, "product_id").select(
        "sale_id",
        "product_id",
        "vendor_id",
        "pull_date",
        F.col("sale_amount").alias("stated_amount"),
        list_amount().alias("computed_amount"),
        (F.col("sale_amount") - list_amount()).alias("difference"),
    )
    tolerance = F.greatest(
        F.lit(ABSOLUTE_TOLERANCE), RELATIVE_TOLERANCE * F.abs("computed_amount")
    )
    return variances.filter(F.abs("difference") > tolerance)


def build_vendor_scorecard(
    landing: DataFrame, products: DataFrame, rates: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Return each vendor's failure count per quality check and the share of rows failing any."""
    failure_conditions = {
        "no_quantity": ~all_not_null("quantity_sold"),
        "unknown_product": ~F.col("product_listed"),
        "unknown_currency": ~F.col("currency_listed"),
        "undated": parse_date("sale_date").isNull(),
    }
    scores = (
        _with_lookup_flags(landing, products, rates)
        .withColumns(failure_conditions)
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(check).alias(f"{check}_rows") for check in failure_conditions),
            (F.count_if(F.greatest(*failure_conditions)) / F.count("*")).alias(
                "faulty_share"
            ),
        )
    )
    return mark_listed(scores, vendors, "vendor_id", "is_listed", sample_from=vendors)


def _with_lookup_flags(
    sales: DataFrame, products: DataFrame, rates: DataFrame
) -> DataFrame:
    flagged = mark_mostly_listed(sales, products, "product_id", "product_listed")
    return mark_listed(
        flagged, rates_by_currency(rates), "sale_currency", "currency_listed", sales
    )


def _check_lookup_keys(
    source: str, lookup: DataFrame, key: str, value: Column, sale_keys: DataFrame
) -> DataFrame:
    key_counts = lookup.groupBy(F.col(key).alias("key_value")).agg(
        F.count("*").alias("reference_rows"),
        F.count_if(value.isNull()).alias("unusable_rows"),
    )
    is_invalid = (
        ~all_not_null("key_value")
        | (F.col("reference_rows") > 1)
        | (F.col("unusable_rows") > 0)
    )
    sale_counts = (
        sale_keys.toDF("key_value")
        .groupBy("key_value")
        .agg(F.count("*").alias("sale_rows"))
    )
    invalid_keys = (
        key_counts.filter(is_invalid)
        .join(sale_counts, "key_value", "left")
        .fillna({"sale_rows": 0})
    )
    extra_rows = F.col("sale_rows") * (F.col("reference_rows") - 1)
    return invalid_keys.select(
        F.lit(source).alias("source"), "*", extra_rows.alias("extra_rows")
    )
