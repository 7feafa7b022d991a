"""Approximate quantiles of sale amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_month
from tillbook.functions.numbers import is_finite

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is about 1 / _ACCURACY.
_ACCURACY = 10_000


def sale_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 USD sale amounts per month and currency, without interpolation."""
    estimates = F.percentile_approx(
        "sale_amount_usd", list(_QUANTILES.values()), _ACCURACY
    )
    return (
        sales.filter(is_finite("sale_amount_usd"))
        .groupBy(parse_month("sale_date").alias("sale_month"), "sale_currency")
        .agg(
            F.count("*").alias("row_count"),
            *(estimates[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
