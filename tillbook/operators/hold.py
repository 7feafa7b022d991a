"""The hold table quarantines sales missing a required field until a later dump supplies it.

All functions expect missing values to be normalized to null. A null `sale_id` never matches anything.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.missing import all_not_null
from tillbook.operators.joins import (
    fits_broadcast,
    skew_join_many_to_many,
    skew_join,
    repeat_rows,
    split_by_bloom_filter,
    bloom_anti_join,
)
from tillbook.sources.scratch import Scratch

# Required fields and their rejection reasons. The first missing field determines the reason.
REQUIRED_FIELDS = {
    "quantity_sold": "Quantity Sold Missing",
    "vendor_id": "Vendor ID Missing",
}


def is_complete(required: Mapping[str, str] = REQUIRED_FIELDS) -> Column:
    """Return a predicate that is true when every required field is non-null."""
    return all_not_null(*required)


def reason_invalid(required: Mapping[str, str] = REQUIRED_FIELDS) -> Column:
    """Return the reason a sale is held, or null if it is complete."""
    return F.coalesce(
        *(F.when(~all_not_null(name), reason) for name, reason in required.items())
    )


def backfill(
    dump: DataFrame,
    hold: DataFrame,
    join_keys: Sequence[str] = ("sale_id",),
    required: Mapping[str, str] = REQUIRED_FIELDS,
    copies: Column | int = 1,
) -> DataFrame:
    """Join each dump row to every held row of its sale and fill in missing required fields.

    Dump values take precedence, and an unmatched row is kept once. Duplicate incomplete dump rows
    and held rows with the same fill values are aggregated before the join; `copies` is the number
    of pairs each result represents. `was_held` indicates whether the row matched, and
    `<field>_filled` whether a required field came from the held row.
    """
    complete = dump.filter(is_complete(required)).withColumn("_sent", F.lit(1))
    incomplete = dump.filter(~is_complete(required)).groupBy(*dump.columns).count()
    incoming = complete.union(incomplete)
    candidates = _build_fill_candidates(hold, join_keys, required, copies)
    filled = _fill_by_missing_fields(incoming, candidates, join_keys, required)
    return filled.withColumn("copies", F.col("copies") * F.col("_sent")).drop("_sent")


def backfill_stored(dump: DataFrame, hold: DataFrame, scratch: Scratch) -> DataFrame:
    """Run `backfill` on a materialized dump and hold table, returning a result that is cheap to reread.

    Few sales are in both, so only rows that may match are joined and materialized again.
    """
    is_small = fits_broadcast(dump)
    if not is_small:
        maybe_matched, unmatched = split_by_bloom_filter(dump, hold, "sale_id")
        dump = scratch.store(maybe_matched)
    held_rows = (
        hold if fits_broadcast(hold) else scratch.store(get_released_rows(hold, dump))
    )
    backfilled = scratch.store(backfill(dump, held_rows))
    return backfilled if is_small else backfilled.unionByName(mark_unmatched(unmatched))


def mark_unmatched(dump: DataFrame) -> DataFrame:
    """Add the `backfill` output columns to rows known to be unmatched, without deduplicating."""
    flags = {f"{name}_filled": F.lit(False) for name in REQUIRED_FIELDS}
    return dump.withColumns(
        flags | {"was_held": F.lit(False), "copies": F.lit(1).cast("long")}
    )


def backfill_complete_pairs(
    dump: DataFrame,
    hold: DataFrame,
    join_keys: Sequence[str] = ("sale_id",),
    copies: Column | int = 1,
) -> DataFrame:
    """Return only complete `backfill` results, without joining pairs that would stay incomplete."""
    coverage_mask = _presence_bitmask(REQUIRED_FIELDS) + F.col("_not_needed")
    candidates = _build_fill_candidates(
        hold, join_keys, REQUIRED_FIELDS, copies
    ).filter(coverage_mask == 2 ** len(REQUIRED_FIELDS) - 1)
    return _fill_by_missing_fields(dump, candidates, join_keys, REQUIRED_FIELDS).filter(
        is_complete()
    )


def backfill_all_pairs(dump: DataFrame, hold: DataFrame) -> DataFrame:
    """Return unaggregated `backfill` results: one row per pair, complete or not."""
    return _join_and_fill(
        dump, hold.withColumn("copies", F.lit(1)), ["sale_id"], REQUIRED_FIELDS
    ).drop("copies")


def get_valid_sales(
    backfilled: DataFrame, required: Mapping[str, str] = REQUIRED_FIELDS
) -> DataFrame:
    """Expand complete `backfill` results to one row per pair. The input should be materialized."""
    return repeat_rows(backfilled.filter(is_complete(required)))


def get_released_rows(hold: DataFrame, dump: DataFrame) -> DataFrame:
    """Return the held rows whose sale is in the dump, which are the only ones `backfill` needs."""
    dump_ids = dump.select("sale_id").distinct()
    if fits_broadcast(dump_ids):
        return skew_join(hold, dump_ids, "sale_id", "left_semi").select(*hold.columns)
    maybe_matched, _ = split_by_bloom_filter(hold, dump, "sale_id")
    return skew_join(maybe_matched, dump_ids, "sale_id", sample_from=hold).select(
        *hold.columns
    )


def still_held(
    hold: DataFrame, dump: DataFrame, keep_unidentified: bool = False
) -> DataFrame:
    """Return the held rows whose sale is not in the dump, preserving duplicates.

    Rows with a null id can never be repaired. Following SQL NOT IN semantics, they are dropped by
    the first dump that releases any sale, unless `keep_unidentified` is set. NOT IN itself is
    avoided because Spark always broadcasts its subquery.
    """
    released_ids = _get_released_ids(hold, dump)
    unreleased = skew_join(hold, released_ids, "sale_id", "left_anti").select(
        *hold.columns
    )
    return _carry_forward(unreleased, released_ids, keep_unidentified)


def build_next_hold(
    backfilled: DataFrame,
    hold: DataFrame,
    required: Mapping[str, str] = REQUIRED_FIELDS,
    keep_unidentified: bool = False,
) -> DataFrame:
    """Return the deduplicated union of incomplete `backfill` results and rows still on hold.

    A resent sale is released even if it is still incomplete. It then re-enters the hold table with
    the dump's values and a new reason.
    """
    rejected = backfilled.filter(~is_complete(required)).withColumn(
        "reason_invalid", reason_invalid(required)
    )
    released_ids = backfilled.filter("was_held").select("sale_id")
    retained = _carry_forward(
        bloom_anti_join(hold, released_ids, "sale_id"), released_ids, keep_unidentified
    )
    return rejected.select(*hold.columns).unionByName(retained).distinct()


def _build_fill_candidates(
    hold: DataFrame,
    join_keys: Sequence[str],
    required: Mapping[str, str],
    copies: Column | int,
) -> DataFrame:
    """Return distinct held values and their `copies` per key, for each subset of required fields."""
    field_subsets = [
        subset
        for size in range(len(required) + 1)
        for subset in combinations(required, size)
    ]
    return hold.groupingSets(
        [[*join_keys, *subset] for subset in field_subsets], *join_keys, *required
    ).agg(F.sum(F.lit(copies)).alias("copies"), F.grouping_id().alias("_not_needed"))


def _presence_bitmask(required: Mapping[str, str]) -> Column:
    """Return a bitmask of non-null required fields. As in `grouping_id`, the last field is bit 0."""
    bits = (
        F.when(all_not_null(name), 2**bit).otherwise(0)
        for bit, name in enumerate(reversed(required))
    )
    return sum(bits).cast("long")


def _fill_by_missing_fields(
    dump: DataFrame,
    candidates: DataFrame,
    join_keys: Sequence[str],
    required: Mapping[str, str],
) -> DataFrame:
    dump_with_mask = dump.withColumn("_not_needed", _presence_bitmask(required))
    return _join_and_fill(
        dump_with_mask, candidates, [*join_keys, "_not_needed"], required
    ).drop("_not_needed")


def _join_and_fill(
    dump: DataFrame,
    candidates: DataFrame,
    join_keys: Sequence[str],
    required: Mapping[str, str],
) -> DataFrame:
    held = candidates.filter(all_not_null(*join_keys)).select(
        *join_keys, *(F.col(name).alias(f"held_{name}") for name in required), "copies"
    )
    fill_exprs = {
        name: F.coalesce(name, f"held_{name}").alias(name) for name in required
    }
    return skew_join_many_to_many(dump, held, join_keys, keep_unpaired=True).select(
        *(fill_exprs.get(name, name) for name in dump.columns),
        *(
            (~all_not_null(name) & all_not_null(f"held_{name}")).alias(f"{name}_filled")
            for name in required
        ),
        all_not_null("copies").alias("was_held"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )


def _get_released_ids(hold: DataFrame, dump: DataFrame) -> DataFrame:
    held_ids, dump_ids = (
        df.select("sale_id").dropna().distinct() for df in (hold, dump)
    )
    return dump_ids.join(held_ids, "sale_id", "left_semi")


def _carry_forward(
    unreleased: DataFrame, released_ids: DataFrame, keep_unidentified: bool
) -> DataFrame:
    return (
        unreleased
        if keep_unidentified
        else unreleased.filter(all_not_null("sale_id") | ~released_ids.exists())
    )
