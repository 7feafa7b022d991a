"""Backfill USD amounts for sales whose price or exchange rate was unavailable at load time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import utc_midnight
from tillbook.functions.missing import all_not_null
from tillbook.functions.money import to_usd, list_amount, parse_exchange_rate
from tillbook.functions.numbers import is_finite
from tillbook.operators.as_of import join_as_of, look_up_as_of
from tillbook.operators.pricing import rates_by_currency
from tillbook.sources.scratch import materialize, temporary_tables
from tillbook.sources.tables import PartitionedTable


def revalue_loads(
    table: PartitionedTable, prices: DataFrame, rate_history: DataFrame
) -> int:
    """Atomically overwrite partitions with rows that can be revalued; return the partition count.

    `prices` holds price versions. Only rows with a missing amount go through the joins.
    """
    loads = table.read()
    is_amount_missing = F.col("sale_amount_usd").isNull() | F.isnan("sale_amount_usd")
    with temporary_tables():
        results = materialize(
            revalue_rows(
                materialize(loads.filter(is_amount_missing)), prices, rate_history
            )
        )
        affected_dates = [
            day
            for (day,) in results.filter("is_mended")
            .select("pull_date")
            .distinct()
            .collect()
        ]
        if affected_dates:
            all_rows = loads.filter(~is_amount_missing).unionByName(
                results.drop("is_mended")
            )
            affected_loads = all_rows.filter(F.col("pull_date").isin(affected_dates))
            table.replace_partitions(affected_loads.hint("rebalance", "pull_date"))
    return len(affected_dates)


def revalue_rows(
    unvalued: DataFrame, prices: DataFrame, rate_history: DataFrame
) -> DataFrame:
    """Revalue rows as of the end of their pull date, flagging successes in `is_mended`.

    Existing prices and valid exchange rates are preserved. A row that still has no price, rate or
    finite quantity is returned unchanged.
    """
    rates = (
        rates_by_currency(rate_history)
        .filter(all_not_null("sale_currency", "rate_date", "rate"))
        .groupBy("sale_currency", "rate_date")
        .agg(
            F.max(F.struct("rate", "exchange_rate"))["exchange_rate"].alias("rate_then")
        )
    )
    end_of_day = utc_midnight(F.date_add("pull_date", 1)) - F.expr("INTERVAL 1 SECOND")
    with_as_of = unvalued.withColumn("as_of", end_of_day)
    prices = prices.withColumnRenamed("product_price", "price_then")
    with_prices = join_as_of(with_as_of, prices, "product_id", "as_of", "price_date")
    with_rates = look_up_as_of(
        materialize(with_prices), rates, "sale_currency", "as_of", "rate_date"
    )

    existing_rate = F.when(parse_exchange_rate().isNotNull(), F.col("exchange_rate"))
    revalued = (
        with_rates.withColumn("stored", F.struct(*unvalued.columns))
        .withColumn("product_price", F.coalesce("product_price", "price_then"))
        .withColumn("exchange_rate", F.coalesce(existing_rate, "rate_then"))
        .withColumn("sale_amount", list_amount())
        .withColumn("sale_amount_usd", to_usd("sale_amount", parse_exchange_rate()))
        .withColumn(
            "is_mended", all_not_null("sale_amount_usd") & is_finite("quantity_sold")
        )
    )
    row = F.when(F.col("is_mended"), F.struct(*unvalued.columns)).otherwise(
        F.col("stored")
    )
    return revalued.select(row.alias("row"), "is_mended").select("row.*", "is_mended")
