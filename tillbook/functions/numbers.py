"""Numeric string parsing and floating-point predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

# A plain cast would also accept "2d", "0x1p3" and "Infinity", or truncate "19.99" to 19.
_DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_INTEGER_PATTERN = r"^[+-]?\d++\z"
# Representations of infinity emitted by CSV writers.
_INFINITY_PATTERN = r"^-?(?:Infinity|inf)\z"


def parse_number(col: Column, dtype: DataType, allow_infinite: bool = False) -> Column:
    """Parse a string as a number of type `dtype`, returning null if invalid or out of range."""
    pattern = _INTEGER_PATTERN if isinstance(dtype, IntegralType) else _DECIMAL_PATTERN
    if allow_infinite:
        pattern += f"|{_INFINITY_PATTERN}"
    return F.when(col.rlike(pattern), col.try_cast(dtype))


def is_finite(col_name: str) -> Column:
    """Return true where the value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return (F.col(col_name) > float("-inf")) & (F.col(col_name) < float("inf"))


def is_positive(col_name: str) -> Column:
    """Return true where the value is finite and greater than zero."""
    return (F.col(col_name) > 0) & (F.col(col_name) < float("inf"))


def total(col: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(col), F.lit(0))
