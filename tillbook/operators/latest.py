"""Deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each key with the `order_cols` of its greatest row in that order; nulls sort lowest.

    Unlike a ranking window, this partially aggregates before the shuffle, so hot keys cause no skew.
    It also works on streaming DataFrames.
    """
    max_rows = rows.groupBy(*keys).agg(F.max(F.struct(*order_cols)).alias("_winner"))
    return max_rows.select(*keys, "_winner.*")
