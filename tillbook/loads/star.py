"""A star schema for reporting: one fact per sale, with day, product and vendor dimensions.

Dimension members get a surrogate key when first seen and are never deleted or rekeyed. Dimensions
are written before facts, so referential integrity holds even if a load is interrupted.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.dates import to_utc_date
from tillbook.loads.versions import get_latest_versions, set_unidentified_aside
from tillbook.operators.joins import skew_join
from tillbook.operators.ordered import rank_globally
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize, temporary_tables
from tillbook.sources.tables import KeyedTable, Table, filter_new_pull_dates

# The natural key column of each dimension.
DIMENSION_NATURAL_KEYS = {
    "day": "sale_day",
    "product": "product_id",
    "vendor": "vendor_id",
}

_MEASURES = ("quantity_sold", "sale_amount_usd", "pull_date")
_SURROGATE_KEYS = [f"{name}_key" for name in DIMENSION_NATURAL_KEYS]


class StarSchema:
    """The `facts`, `dimensions` (by name) and `unidentified` tables, stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.facts = KeyedTable(spark, f"{folder}/facts", ["sale_id"])
        self.dimensions = {
            name: Table(spark, f"{folder}/{name}") for name in DIMENSION_NATURAL_KEYS
        }
        self.unidentified = Table(spark, f"{folder}/unidentified", schemas.LOAD)

    def load(self, loads: DataFrame, products: DataFrame, vendors: DataFrame) -> bool:
        """Ingest new loads, each passed in full, in any order. Return False if there are none.

        `products` and `vendors` have one row per id, and their other columns become attributes.
        Unmatched and null ids become dimension members with null attributes.
        """
        loads, new_dates = filter_new_pull_dates(loads, self.facts)
        if not new_dates and self.facts.exists():
            return False
        attributes = {"day": None, "product": products, "vendor": vendors}
        with temporary_tables():
            sales = materialize(
                get_latest_versions(loads).withColumn(
                    "sale_day", to_utc_date("sale_date")
                )
            )
            dimension_tasks = (
                partial(self._extend, name, sales, attributes[name])
                for name in DIMENSION_NATURAL_KEYS
            )
            quarantine_task = partial(set_unidentified_aside, loads, self.unidentified)
            run_concurrently(loads.sparkSession, quarantine_task, *dimension_tasks)
            return self.facts.upsert(
                self._unless_outdated(self._keyed(sales)), pull_dates=new_dates
            )

    def read(self) -> DataFrame:
        """Return the facts with their surrogate keys, joined to all three dimensions."""
        facts = joined = self.facts.read()
        dimension_columns = []
        for surrogate_key, dimension in zip(
            _SURROGATE_KEYS, self.dimensions.values(), strict=True
        ):
            members = dimension.read()
            joined = skew_join(joined, members, surrogate_key, sample_from=facts)
            dimension_columns += members.drop(surrogate_key).columns
        return joined.select(
            "sale_id", *_SURROGATE_KEYS, *dimension_columns, *_MEASURES
        )

    def _extend(
        self, name: str, sales: DataFrame, attributes: DataFrame | None
    ) -> None:
        """Assign surrogate keys to new dimension members and refresh all members' attributes."""
        table = self.dimensions[name]
        natural_key = DIMENSION_NATURAL_KEYS[name]
        surrogate_key = f"{name}_key"
        incoming = sales.select(
            F.lit(0).cast("long").alias(surrogate_key), natural_key
        ).distinct()
        existing = (
            table.read().select(surrogate_key, natural_key)
            if table.exists()
            else incoming.limit(0)
        )
        keys_match = F.col(natural_key).eqNullSafe(F.col("known"))
        new_members = incoming.join(
            existing.select(F.col(natural_key).alias("known")), keys_match, "left_anti"
        )
        with_keys = rank_globally(new_members, [F.col(natural_key)]).withColumn(
            surrogate_key, F.col("position") + existing.count()
        )
        members = existing.union(with_keys.drop("position"))
        if attributes is not None:
            members = members.join(attributes, natural_key, "left")
        table.replace(members)

    def _keyed(self, sales: DataFrame) -> DataFrame:
        # Wrap the join keys in structs to make the joins null-safe.
        null_safe_keys = {
            natural_key: F.struct(natural_key)
            for natural_key in DIMENSION_NATURAL_KEYS.values()
        }
        facts = sample_source = sales.withColumns(null_safe_keys)
        for name, natural_key in DIMENSION_NATURAL_KEYS.items():
            key_lookup = (
                self.dimensions[name]
                .read()
                .select(null_safe_keys[natural_key].alias(natural_key), f"{name}_key")
            )
            facts = skew_join(facts, key_lookup, natural_key, sample_from=sample_source)
        return facts.select("sale_id", *_SURROGATE_KEYS, *_MEASURES)

    def _unless_outdated(self, facts: DataFrame) -> DataFrame:
        if not self.facts.exists():
            return facts
        existing = self.facts.read().select(
            "sale_id", F.col("pull_date").alias("stored_on")
        )
        is_newer = F.col("stored_on").isNull() | (
            F.col("stored_on") < F.col("pull_date")
        )
        return (
            facts.join(existing, "sale_id", "left").filter(is_newer).drop("stored_on")
        )
