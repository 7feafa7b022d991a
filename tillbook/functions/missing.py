"""Normalize missing values so that downstream code only has to check for null."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Strings that represent a missing value.
NULL_MARKERS = ("", "NaN", "nan")

# Adds markers written by spreadsheets and DataFrame tools. Opt-in, since "NA" can be a real code.
EXTENDED_NULL_MARKERS = (
    *NULL_MARKERS,
    *("NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A"),
    *("NULL", "null", "None"),
    *("-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)


def normalize_missing(
    rows: DataFrame,
    missing: Sequence[str] = NULL_MARKERS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Replace NaN and exact matches of the `missing` strings with null in `columns` (default: all).

    As a result, rows with missing keys no longer join on the string "NaN", and rows that differ
    only in their null markers become equal.
    """
    dtypes = {
        name: dtype for name, dtype in rows.dtypes if columns is None or name in columns
    }
    if string_columns := [name for name, dtype in dtypes.items() if dtype == "string"]:
        rows = rows.replace(list(missing), None, string_columns)
    if float_columns := [
        name for name, dtype in dtypes.items() if dtype in ("float", "double")
    ]:
        rows = rows.replace(math.nan, None, float_columns)
    return rows


def all_not_null(first_col: str, *other_cols: str) -> Column:
    """Return true where all of the named columns are non-null."""
    condition = F.col(first_col).isNotNull()
    for name in other_cols:
        condition &= F.col(name).isNotNull()
    return condition
