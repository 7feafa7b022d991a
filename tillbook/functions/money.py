"""Sale amounts, currency conversion and exact revenue aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from tillbook.functions.numbers import is_finite, parse_number, total

_MONEY_TYPE = DecimalType(38, 2)


def list_amount() -> Column:
    """Multiply price by quantity as doubles, since floats lose integer precision above 2^24."""
    return F.col("product_price").cast("double") * F.col("quantity_sold").cast("double")


def parse_exchange_rate() -> Column:
    """Parse `exchange_rate` as units per US dollar, returning null if it is zero or non-numeric."""
    return F.nullif(parse_number(F.col("exchange_rate"), DoubleType()), F.lit(0.0))


def to_usd(amount: Column | str, rate: Column | str) -> Column:
    """Convert an amount to US dollars, rounding half away from zero to cents (1.005 -> 1.01)."""
    return F.round(F.try_divide(amount, rate), 2)


def sum_revenue(col_name: str = "sale_amount_usd") -> Column:
    """Sum the finite amounts, each rounded to cents, returning 0 if there are none.

    Decimal arithmetic keeps the sum exact and independent of partitioning. An amount or sum of
    10^36 dollars or more overflows and fails the job.
    """
    return total(F.when(is_finite(col_name), F.col(col_name).cast(_MONEY_TYPE)))
