"""Replay the hold table over many dumps in a single pass instead of one job per day.

Processing days sequentially rewrites the whole hold table each day. But whether a row goes on hold
depends only on which fields its sale's held rows are still missing, which is a two-bit state per
sale. Folding that state over the sale's visits (the pull dates on which it was delivered)
classifies all its rows at once:

    row is missing    nothing is held    a held row is missing it too       otherwise
    one field         held unchanged     held unchanged                     repaired
    both fields       held unchanged     held per partial fill candidate    repaired

Every visit releases all held rows of the sale, so a hold interval always ends at the next visit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.missing import all_not_null
from tillbook.operators.hold import (
    REQUIRED_FIELDS,
    mark_unmatched,
    backfill_complete_pairs,
    is_complete,
    reason_invalid,
)
from tillbook.operators.joins import (
    fits_broadcast,
    skew_join_many_to_many,
    skew_join,
    split_by_bloom_filter,
)
from tillbook.sources.scratch import Scratch

VISIT_KEY = ("sale_id", "pull_date")

_CHAIN_KEY = ("sale_id", "chain")
_FILL_FIELDS = tuple(REQUIRED_FIELDS)
_OTHER_FIELDS = tuple(
    name for name in schemas.SALE_FIELDS if name not in ("sale_id", *_FILL_FIELDS)
)

_MISSING_QUANTITY = 1
_MISSING_VENDOR = 2
_MISSING_BOTH = _MISSING_QUANTITY | _MISSING_VENDOR
# All bits are set: with nothing on hold, no missing field can be filled.
_NOTHING_HELD = -1


def build_hold_intervals(
    dumps: DataFrame, hold: DataFrame, scratch: Scratch, keep_unidentified: bool = False
) -> DataFrame:
    """Return each distinct row's hold intervals, as if `build_next_hold` ran in `pull_date` order.

    `held_on` is the date of the run that put the row on hold, or null for the initial `hold`.
    `left_on` is the date it was released (or dropped, if it has no id), or null while still held.
    `copies` is the row's count at the end of the interval: duplicates in the initial hold table
    last only until the first run.
    """
    classified = scratch.store(_classify_hold_entries(dumps, hold))
    inherited = _fill_blank_rows(
        _get_blank_rows(classified), _get_partial_candidates(classified)
    )
    entries = _get_unfilled_entries(classified, keep_unidentified).unionByName(
        inherited.withColumn("reason_invalid", reason_invalid()),
        allowMissingColumns=True,
    )
    return scratch.store(_deduplicate_intervals(entries, dumps))


def count_hold_intervals(
    dumps: DataFrame, hold: DataFrame, scratch: Scratch
) -> DataFrame:
    """Count `build_hold_intervals` rows by sale, `held_on`, `left_on`, `has_quantity` and `has_vendor`.

    `held_rows` is the interval count and `copies` the sum of their copies. To avoid joining blank rows
    to partial candidates row by row, this multiplies their counts and subtracts pairs already in a dump.
    """
    classified = scratch.store(_classify_hold_entries(dumps, hold))
    blanks = _get_blank_rows(classified)
    candidates = _get_partial_candidates(classified)
    flags = {
        "has_quantity": all_not_null("quantity_sold"),
        "has_vendor": all_not_null("vendor_id"),
    }
    inherited = _fill_blank_rows(
        blanks.groupBy(*_CHAIN_KEY, "pull_date", "left_on").agg(
            F.count("*").alias("blanks")
        ),
        candidates.withColumns(flags)
        .groupBy(*_CHAIN_KEY, "since", *flags)
        .agg(F.count("*").alias("offers")),
    ).withColumn("held_rows", F.col("blanks") * F.col("offers"))
    duplicates = _find_inherited_duplicates(classified, blanks, candidates).withColumns(
        flags | {"held_rows": F.lit(-1)}
    )
    pairs = inherited.unionByName(duplicates, allowMissingColumns=True).withColumns(
        {"held_on": F.col("pull_date"), "copies": F.col("held_rows")}
    )
    return (
        _deduplicate_intervals(
            _get_unfilled_entries(classified, keep_unidentified=False), dumps
        )
        .withColumns(flags | {"held_rows": F.lit(1)})
        .unionByName(pairs, allowMissingColumns=True)
        .groupBy("sale_id", "held_on", "left_on", *flags)
        .agg(*(F.sum(name).alias(name) for name in ("held_rows", "copies")))
    )


def backfill_complete_pairs_by_day(
    dumps: DataFrame, intervals: DataFrame, scratch: Scratch
) -> DataFrame:
    """Run `backfill_complete_pairs` for each dump against the hold table as of its pull date.

    The pairs are materialized. In large dumps, rows that release nothing skip the shuffle and write.
    """
    released = intervals.withColumnRenamed("left_on", "pull_date").filter(
        all_not_null(*VISIT_KEY)
    )
    if fits_broadcast(dumps):
        return scratch.store(
            backfill_complete_pairs(dumps, released, VISIT_KEY, copies=F.col("copies"))
        )
    maybe_matched, unmatched = split_by_bloom_filter(dumps, released, VISIT_KEY)
    pairs = backfill_complete_pairs(
        scratch.store(maybe_matched), released, VISIT_KEY, copies=F.col("copies")
    )
    return scratch.store(pairs).unionByName(
        mark_unmatched(unmatched.filter(is_complete()))
    )


def _initial_hold_date() -> Column:
    """Return the sentinel pull date, before year 1, assigned to the initial hold table."""
    return F.expr("DATE '0000-01-01'")


def _classify_hold_entries(dumps: DataFrame, hold: DataFrame) -> DataFrame:
    """Return the rows that go on hold, with visit details and whether each `inherits` held values."""
    quantity_bit = F.when(all_not_null("quantity_sold"), 0).otherwise(_MISSING_QUANTITY)
    vendor_bit = F.when(all_not_null("vendor_id"), 0).otherwise(_MISSING_VENDOR)
    rows = (
        hold.withColumn("pull_date", _initial_hold_date())
        .unionByName(dumps.withColumn("reason_invalid", reason_invalid()))
        .withColumn("lacks", quantity_bit + vendor_bit)
    )
    missing_mask = F.col("lacks")
    held_missing_mask = F.coalesce("held_lacks", F.lit(_NOTHING_HELD))
    # Rows in the initial hold table count as held even if they are complete.
    may_be_held = (missing_mask != 0) | (F.col("pull_date") == _initial_hold_date())
    # Most sales are never held, so skip sorting and aggregating their visits.
    affected_ids = (
        rows.filter(may_be_held & all_not_null("sale_id")).select("sale_id").distinct()
    )
    affected_rows = skew_join(rows, affected_ids, "sale_id", "left_semi")
    visits = _summarize_visits(affected_rows).filter(may_be_held).drop("lacks")
    return (
        skew_join(rows.filter(may_be_held), visits, VISIT_KEY, "left")
        .filter(
            (held_missing_mask == _NOTHING_HELD)
            | (missing_mask.bitwiseAND(held_missing_mask) != 0)
        )
        .withColumn(
            "inherits",
            (held_missing_mask != _NOTHING_HELD) & (missing_mask == _MISSING_BOTH),
        )
        .drop("lacks", "held_lacks")
    )


def _summarize_visits(rows: DataFrame) -> DataFrame:
    """Return each visit with the fields its held rows were missing, the next visit date and a chain id.

    A blank row (one missing both fields) inherits the fill candidates on hold and propagates them to
    the next visit. A chain is a sequence of consecutive visits linked in that way.
    """
    visits = (
        rows.filter(all_not_null("sale_id"))
        .groupBy(*VISIT_KEY)
        .agg(
            F.bit_or("lacks").alias("lacks"),
            F.bool_or(F.col("lacks") == _MISSING_BOTH).alias("has_blank"),
        )
    )

    def update_missing_mask(held_missing_mask: Column, visit: Column) -> Column:
        still_missing = held_missing_mask.bitwiseAND(visit.lacks)
        is_any_held = (still_missing != 0) | (visit.pull_date == _initial_hold_date())
        return F.when(is_any_held, still_missing).otherwise(_NOTHING_HELD)

    # A sale has at most one visit per day, so window size is bounded by the number of days.
    sale_window = Window.partitionBy("sale_id").orderBy("pull_date")
    preceding_window = sale_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = sale_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prior_visits = F.collect_list(F.struct("pull_date", "lacks")).over(preceding_window)
    return visits.select(
        *VISIT_KEY,
        "lacks",
        F.aggregate(prior_visits, F.lit(_NOTHING_HELD), update_missing_mask).alias(
            "held_lacks"
        ),
        F.lead("pull_date").over(sale_window).alias("left_on"),
        F.count_if(~F.col("has_blank")).over(sale_window).alias("chain"),
        F.bool_or("has_blank").over(full_window).alias("sale_has_blank"),
    )


def _get_unfilled_entries(classified: DataFrame, keep_unidentified: bool) -> DataFrame:
    """Return rows held unchanged. Unless kept, null-id rows expire on the next day with any release."""
    unfilled = classified.filter("NOT inherits")
    if keep_unidentified:
        return unfilled
    release_days = classified.agg(F.collect_set("left_on")).scalar()
    later_releases = F.filter("release_days", lambda day: day > F.col("pull_date"))
    left_on = F.when(all_not_null("sale_id"), F.col("left_on")).otherwise(
        F.array_min(later_releases)
    )
    return unfilled.withColumn("release_days", release_days).withColumn(
        "left_on", left_on
    )


def _get_blank_rows(classified: DataFrame) -> DataFrame:
    """Return the distinct blank rows that match a partial fill candidate."""
    blanks = classified.filter("inherits")
    return blanks.select(*_CHAIN_KEY, "pull_date", "left_on", *_OTHER_FIELDS).distinct()


def _get_partial_candidates(classified: DataFrame) -> DataFrame:
    """Return the incomplete values blank rows can inherit; `since` is their first date in the chain."""
    incomplete = classified.filter("sale_has_blank AND NOT inherits").filter(
        ~is_complete()
    )
    return incomplete.groupBy(*_CHAIN_KEY, *_FILL_FIELDS).agg(
        F.min("pull_date").alias("since")
    )


def _fill_blank_rows(blanks: DataFrame, candidates: DataFrame) -> DataFrame:
    return skew_join_many_to_many(blanks, candidates, _CHAIN_KEY).filter(
        "since < pull_date"
    )


def _find_inherited_duplicates(
    classified: DataFrame, blanks: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the distinct rows held unchanged that duplicate a blank row filled with inherited values."""
    # Wrap the join keys in structs to make the comparison null-safe.
    row_key = F.struct(*VISIT_KEY, *_OTHER_FIELDS).alias("rest")
    candidate_key = F.struct(*_CHAIN_KEY, *_FILL_FIELDS).alias("offer")
    unfilled = classified.filter("sale_has_blank AND NOT inherits")
    keyed = unfilled.select(
        *VISIT_KEY, *_FILL_FIELDS, "left_on", row_key, candidate_key
    )
    matched = skew_join(keyed, blanks.select(row_key), "rest", "left_semi").distinct()
    return skew_join(
        matched, candidates.select(candidate_key, "since"), "offer"
    ).filter("since < pull_date")


def _deduplicate_intervals(entries: DataFrame, dumps: DataFrame) -> DataFrame:
    intervals = entries.groupBy(*schemas.HOLD.names, "left_on").agg(
        F.nullif(F.min("pull_date"), _initial_hold_date()).alias("held_on"),
        F.count("*").alias("copies"),
    )
    first_day = dumps.agg(F.min("pull_date")).scalar()
    copies = F.when(F.col("left_on").eqNullSafe(first_day), F.col("copies")).otherwise(
        1
    )
    return intervals.select(
        *schemas.HOLD.names, "held_on", "left_on", copies.alias("copies")
    )
