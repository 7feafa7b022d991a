"""Validate returns, which the pipeline loads like any other sale, against prior sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import with_sale_timestamp
from tillbook.functions.missing import all_not_null
from tillbook.functions.numbers import is_positive
from tillbook.operators.as_of import join_as_of
from tillbook.operators.joins import skew_join
from tillbook.sources.scratch import Scratch

_MATCH_KEY = ("product_id", "vendor_id")


def match_returns(landing: DataFrame, warehouse: DataFrame) -> DataFrame:
    """As-of join each return in the landing table to the vendor's latest sale of that product.

    Sales come from both the landing and warehouse tables. `status` is `no_sale` if there is none
    at or before the return, `exceeds_sale` if the returned quantity exceeds that sale's, and
    `matched` otherwise. Timestamp ties are broken by the largest quantity. Returns missing a
    product, vendor or date cannot be matched and get `no_sale`.
    """
    scratch = Scratch(landing.sparkSession)
    join_key = F.when(all_not_null(*_MATCH_KEY), F.struct(*_MATCH_KEY))
    returns = scratch.store(
        with_sale_timestamp(landing.filter(F.col("quantity_sold") < 0)).withColumn(
            "item", join_key
        )
    )
    sales = landing.unionByName(warehouse, allowMissingColumns=True).filter(
        is_positive("quantity_sold")
    )
    candidate_sales = skew_join(
        sales, returns.select(*_MATCH_KEY).distinct(), _MATCH_KEY, "left_semi"
    )
    sales_history = scratch.store(
        with_sale_timestamp(candidate_sales)
        .groupBy(join_key.alias("item"), F.col("sale_date").alias("last_sale_date"))
        .agg(F.max("quantity_sold").alias("last_quantity"))
        .filter(all_not_null("last_sale_date"))
    )
    status = (
        F.when(~all_not_null("last_quantity"), "no_sale")
        .when(-F.col("quantity_sold") > F.col("last_quantity"), "exceeds_sale")
        .otherwise("matched")
    )
    return join_as_of(
        returns, sales_history, "item", "sale_date", "last_sale_date"
    ).select(
        *landing.columns, "last_sale_date", "last_quantity", status.alias("status")
    )
