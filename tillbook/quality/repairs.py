"""Suggest corrections for invalid but recoverable values. The source data is not modified."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_date
from tillbook.functions.missing import all_not_null
from tillbook.operators.joins import skew_join, mark_listed
from tillbook.operators.latest import max_row_per_key
from tillbook.sources.scratch import materialize

_DATE_PARTS_PATTERN = r"^ *(\d{1,4})[-/.](\d{1,2})[-/.](\d{1,4})(?:[ T]|\z)"
# Date orders used by POS systems (YMD, DMY, MDY), as regex group indices for year, month and day.
_DATE_ORDERS = ((1, 2, 3), (3, 2, 1), (3, 1, 2))


def recover_dates(landing: DataFrame) -> DataFrame:
    """Return the row count and likely `recovered_day` per batch and unparseable date string.

    `readings` counts the possible interpretations, such as day-first and month-first. A sale
    cannot postdate its batch and most arrive a day later, so the latest candidate on or before
    the pull date is chosen.
    """
    malformed = landing.filter(
        all_not_null("sale_date") & parse_date("sale_date").isNull()
    )
    counts = malformed.groupBy("pull_date", "sale_date").agg(
        F.count("*").alias("row_count")
    )
    parsed_dates = F.array_distinct(
        F.array(*(_parse_date_parts(*order) for order in _DATE_ORDERS))
    )
    candidates = F.filter(parsed_dates, lambda day: day <= F.col("pull_date"))
    return counts.withColumns(
        {"readings": F.size(candidates), "recovered_day": F.array_max(candidates)}
    )


def suggest_currencies(
    landing: DataFrame, rates: DataFrame, other_codes: DataFrame
) -> DataFrame:
    """Return the row count and a suggested code per vendor and unmatched or missing currency.

    A code is known if it appears in `rates` or `other_codes`, such as codes from historical rates
    and product prices. `basis` is the first rule that applies:

    - `spelling`: trimming and uppercasing the code gives a different, known code.
    - `rate_missing`: the code is known but must be added to the rate file; nothing is suggested.
    - `vendor`: the vendor's most frequent currency is a known code.
    """
    rate_codes = rates.select("currency_code")
    known_codes = materialize(rate_codes.union(other_codes).distinct())
    counts = landing.groupBy("vendor_id", "sale_currency").agg(
        F.count("*").alias("sale_rows")
    )
    counts = materialize(counts)
    top_currencies = max_row_per_key(
        counts.filter(all_not_null("sale_currency")),
        ["vendor_id"],
        ["sale_rows", "sale_currency"],
    ).select("vendor_id", F.col("sale_currency").alias("vendor"))

    candidates = skew_join(counts, top_currencies, "vendor_id", "left").withColumn(
        "spelling", F.upper(F.trim("sale_currency"))
    )
    candidates = skew_join(
        candidates, rate_codes.toDF("sale_currency"), "sale_currency", "left_anti"
    )
    for name in ("sale_currency", "spelling", "vendor"):
        candidates = mark_listed(
            candidates, known_codes.toDF(name), name, f"{name}_is_real"
        )
    needs_normalization = F.col("spelling") != F.col("sale_currency")
    basis = (
        F.when(needs_normalization & F.col("spelling_is_real"), "spelling")
        .when(F.col("sale_currency_is_real"), "rate_missing")
        .when(F.col("vendor_is_real"), "vendor")
    )
    suggested = F.coalesce(
        *(F.when(basis == name, F.col(name)) for name in ("spelling", "vendor"))
    )
    return candidates.select(
        *counts.columns, suggested.alias("suggested_currency"), basis.alias("basis")
    )


def _parse_date_parts(*group_indices: int) -> Column:
    year, month, day = (
        F.regexp_extract("sale_date", _DATE_PARTS_PATTERN, idx) for idx in group_indices
    )
    padded = (
        F.when(F.length(part) <= 2, F.lpad(part, 2, "0")) for part in (month, day)
    )
    return parse_date(F.concat_ws("-", year, *padded))
