"""Vendor master data: latest records, sales enrichment and duplicate detection."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_timestamp
from tillbook.functions.missing import all_not_null
from tillbook.operators.components import connected_components
from tillbook.operators.joins import skew_join
from tillbook.operators.latest import max_row_per_key

DETAIL_COLUMNS = (
    "vendor_name",
    "vendor_add_street",
    "vendor_add_city",
    "vendor_add_state",
    "vendor_add_country",
    "vendor_add_zip",
)
_ADDRESS_COLUMNS = ("vendor_add_street", "vendor_add_zip", "vendor_add_country")


def get_latest_vendors(
    vendors: DataFrame, detail_columns: Sequence[str] = DETAIL_COLUMNS
) -> DataFrame:
    """Return each vendor's latest details, breaking ties by `detail_columns` descending."""
    timestamped = vendors.filter(all_not_null("vendor_id")).withColumn(
        "as_of", parse_timestamp("vendor_updated_date")
    )
    return max_row_per_key(timestamped, ["vendor_id"], ["as_of", *detail_columns]).drop(
        "as_of"
    )


def with_vendor_details(sales: DataFrame, vendors: DataFrame) -> DataFrame:
    """Add the current vendor name, address and `is_listed`. No sale is dropped or duplicated."""
    latest_vendors = get_latest_vendors(vendors).withColumn("is_listed", F.lit(True))
    joined = skew_join(sales, latest_vendors, "vendor_id", "left").fillna(
        {"is_listed": False}
    )
    return joined.select(*sales.columns, *DETAIL_COLUMNS, "is_listed")


def find_duplicate_groups(vendors: DataFrame) -> DataFrame:
    """Group vendor ids that are linked, directly or transitively, by a shared name or address.

    `group_id` is the smallest id in the group. Each id is linked only to the smallest id with the
    same name or address, so the edge count stays linear even if millions of rows share a name.
    """
    valid_vendors = vendors.filter(all_not_null("vendor_id"))
    normalized = valid_vendors.withColumns(
        {name: _normalize_text(name) for name in ("vendor_name", *_ADDRESS_COLUMNS)}
    )
    name_key = F.when(all_not_null("vendor_name"), F.array("vendor_name"))
    address_key = F.when(all_not_null(*_ADDRESS_COLUMNS), F.array(*_ADDRESS_COLUMNS))
    match_keys = normalized.select(
        "vendor_id", F.explode(F.array(name_key, address_key)).alias("trait")
    ).dropna()
    min_id_per_key = match_keys.groupBy("trait").agg(
        F.min("vendor_id").alias("first_id")
    )
    components = connected_components(
        skew_join(match_keys, min_id_per_key, "trait").drop("trait")
    )

    members = (
        valid_vendors.select("vendor_id")
        .distinct()
        .join(components.withColumnRenamed("node", "vendor_id"), "vendor_id", "left")
        .select("vendor_id", F.coalesce("root", "vendor_id").alias("group_id"))
    )
    group_ids = components.select(F.col("root").alias("group_id"))
    group_sizes = group_ids.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    joined = skew_join(members, group_sizes, "group_id", "left", sample_from=group_ids)
    return joined.fillna({"group_size": 1}).select(
        "vendor_id", "group_id", "group_size"
    )


def _normalize_text(col_name: str) -> Column:
    """Lowercase ASCII letters, then collapse and trim spaces. Empty results become null."""
    lowercased = F.translate(col_name, string.ascii_uppercase, string.ascii_lowercase)
    return F.nullif(F.trim(F.regexp_replace(lowercased, " {2,}", " ")), F.lit(""))
