"""Anomaly scoring of landing sales against previously loaded sales.

Each aspect of a sale gets a surprisal: its negative log probability, conditioned on the product or
vendor. The score is their sum, and the largest contributor is reported so staff know what to review.
"""

import math
from collections import defaultdict
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_date
from tillbook.functions.missing import all_not_null, normalize_missing
from tillbook.functions.numbers import is_finite, total
from tillbook.models import quantity
from tillbook.operators.joins import (
    fits_broadcast,
    has_hot_key,
    skew_join,
    estimate_partitions,
)
from tillbook.operators.ordered import rank_globally
from tillbook.session import shuffle_partitions
from tillbook.sources.scratch import Scratch

# Maps each aspect to its (conditioning column, scored column).
_ASPECTS = {
    "vendor": ("product_id", "vendor_id"),
    "currency": ("product_id", "sale_currency"),
    "time": ("vendor_id", "time_of_day"),
}
_SURPRISE_COLUMNS = {aspect: f"{aspect}_surprise" for aspect in (*_ASPECTS, "quantity")}
_CONTEXT_COLUMNS = ("product_id", "vendor_id", "sale_currency", "time_of_day")
_COMBINATION_KEY = ("product_id", "vendor_id", "sale_currency")
_TIME_BUCKETS = ["", *(f"{hour:02d}" for hour in range(24))]
_MARGINAL_KEYS = {
    "pair_rows": ["aspect", "given", "judged"],
    "given_rows": ["aspect", "given"],
    "judged_rows": ["aspect", "judged"],
    "all_rows": ["aspect"],
}
# Smooths products and vendors with few sales toward the overall distribution.
_PRIOR_WEIGHT = 2.0
# The absolute log error in quantity that adds one unit of surprisal.
_QUANTITY_SCALE = 0.35
_QUANTITY_KINDS = ("sale", "return", "zero", "infinite")


def train(sales: DataFrame) -> DataFrame:
    """Count sales by `aspect`, `given` and `judged`; a null marks a subtotal over all values."""
    pairs = _explode_aspects(
        _with_time_of_day(sales).groupBy(*_CONTEXT_COLUMNS).count()
    )
    marginals = pairs.filter(all_not_null("given", "judged")).groupingSets(
        list(_MARGINAL_KEYS.values()), *_MARGINAL_KEYS["pair_rows"]
    )
    kinds = sales.filter(all_not_null("quantity_sold")).groupBy(
        _classify_quantity().alias("judged")
    )
    return marginals.agg(F.sum("count").alias("rows")).unionByName(
        kinds.agg(F.lit("quantity").alias("aspect"), F.count("*").alias("rows")),
        allowMissingColumns=True,
    )


def rank_anomalies(
    landing: DataFrame, frequencies: DataFrame, quantity_model: DataFrame
) -> DataFrame:
    """Return distinct landing rows with `copies`, surprisals, `score` and a 1-based `review_rank`.

    Missing values do not add to the score; the hold table handles them.
    """
    kind_surprise = _quantity_kind_surprise(frequencies)
    with Scratch(landing.sparkSession) as scratch:
        combinations = scratch.store(_distinct_combinations(landing))
        predicted = quantity.predict(combinations, quantity_model)
        scored = scratch.store(
            _score_combinations(predicted, frequencies, sample_from=combinations),
            "zstd",
        )
        # Derived columns are added afterwards to avoid carrying them through the sort.
        sales = _join_combination_scores(landing, scored)
        score = sum(_surprise_by_aspect(kind_surprise).values())
        ranked = rank_globally(sales, [score.desc(), *map(F.asc, landing.columns)])
    output_cols = [
        *landing.columns,
        "copies",
        *_SURPRISE_COLUMNS.values(),
        "predicted_quantity",
        "main_reason",
    ]
    rank = F.col("position").alias("review_rank")
    return _with_score(ranked, kind_surprise).select(rank, "score", *output_cols)


def _distinct_combinations(sales: DataFrame) -> DataFrame:
    """Return distinct product/vendor/currency combinations with a `times` bitmask of time buckets."""
    bucket_index = (
        F.array_position(F.lit(_TIME_BUCKETS), F.col("time_of_day")).cast("int") - 1
    )
    time_mask = F.bit_or(F.call_function("shiftleft", F.lit(1), bucket_index))
    return (
        _with_time_of_day(sales)
        .groupBy(*_COMBINATION_KEY)
        .agg(time_mask.alias("times"))
    )


def _join_combination_scores(landing: DataFrame, scored: DataFrame) -> DataFrame:
    """Deduplicate landing rows, counting their `copies`, and join their combination scores.

    The aggregation and the join share one shuffle on the combination key. Rows with one of the few
    hot keys are partitioned by all columns instead, and their scores are broadcast. If the landing
    table is small, all scores are broadcast.
    """
    # Replace null keys with a sentinel to make the join null-safe.
    sales, scores = (
        df.fillna("NaN", list(_COMBINATION_KEY)) for df in (landing, scored)
    )
    is_hot = (
        F.lit(True) if fits_broadcast(landing) else has_hot_key(sales, _COMBINATION_KEY)
    )
    # With fewer partitions than the session setting, the join would shuffle the sales again.
    num_partitions = max(
        estimate_partitions(landing), shuffle_partitions(landing.sparkSession)
    )
    join_inputs = (
        (sales.filter(~is_hot).repartition(num_partitions, *_COMBINATION_KEY), scores),
        (sales.filter(is_hot), F.broadcast(scores.filter(is_hot))),
    )
    non_hot, hot = (
        df.groupBy(*landing.columns)
        .agg(F.count("*").alias("copies"))
        .join(lookup, list(_COMBINATION_KEY))
        for df, lookup in join_inputs
    )
    time_surprise = F.try_element_at("time_surprise", "time_of_day")
    return (
        _with_time_of_day(normalize_missing(non_hot.union(hot)))
        .withColumn("time_surprise", F.coalesce(time_surprise, F.lit(0.0)))
        .drop("time_of_day")
    )


def _surprise_by_aspect(kind_surprise: Column) -> dict[str, Column]:
    log_error = F.abs(F.log(F.abs("quantity_sold") / F.col("predicted_quantity")))
    scaled_error = (
        F.coalesce(F.when(is_finite("quantity_sold"), log_error), F.lit(0.0))
        / _QUANTITY_SCALE
    )
    return {name: F.col(_SURPRISE_COLUMNS[name]) for name in _ASPECTS} | {
        "quantity": scaled_error + kind_surprise
    }


def _with_score(scored: DataFrame, kind_surprise: Column) -> DataFrame:
    contributions = (
        F.struct(F.col(column).alias("size"), F.lit(aspect).alias("aspect"))
        for aspect, column in _SURPRISE_COLUMNS.items()
    )
    quantity_surprise = _surprise_by_aspect(kind_surprise)["quantity"]
    return scored.withColumn("quantity_surprise", quantity_surprise).withColumns(
        {
            "score": sum(map(F.col, _SURPRISE_COLUMNS.values())),
            "main_reason": F.greatest(*contributions).aspect,
        }
    )


def _classify_quantity() -> Column:
    """Classify the quantity into `_QUANTITY_KINDS`, which log error alone cannot distinguish."""
    quantity_sold = F.col("quantity_sold")
    return (
        F.when(~is_finite("quantity_sold"), "infinite")
        .when(quantity_sold < 0, "return")
        .when(quantity_sold == 0, "zero")
        .when(quantity_sold > 0, "sale")
    )


def _quantity_kind_surprise(frequencies: DataFrame) -> Column:
    """Return the surprisal of the quantity kind, based on its smoothed frequency in loaded sales."""
    kind_counts = dict(
        frequencies.filter(F.col("aspect") == "quantity")
        .select("judged", "rows")
        .collect()
    )
    smoothed_total = sum(kind_counts.values()) + len(_QUANTITY_KINDS)
    surprises = (
        F.when(
            _classify_quantity() == kind,
            math.log(smoothed_total / (kind_counts.get(kind, 0) + 1)),
        )
        for kind in _QUANTITY_KINDS
    )
    return F.coalesce(*surprises, F.lit(0.0))


def _with_time_of_day(sales: DataFrame) -> DataFrame:
    """Add `time_of_day`: the two-digit hour, or empty for the date-only values some tills send."""
    hour = F.when(parse_date("sale_date").isNotNull(), F.substring("sale_date", 12, 2))
    return sales.withColumn("time_of_day", hour)


def _explode_aspects(rows: DataFrame) -> DataFrame:
    aspects = (
        F.struct(
            F.lit(name).alias("aspect"),
            F.col(given_col).alias("given"),
            F.col(scored_col).alias("judged"),
        )
        for name, (given_col, scored_col) in _ASPECTS.items()
    )
    return rows.select("*", F.inline(F.array(*aspects)))


def _score_combinations(
    combinations: DataFrame, frequencies: DataFrame, sample_from: DataFrame
) -> DataFrame:
    """Replace `times` with per-aspect surprisals. `time_surprise` is a map keyed by `time_of_day`."""
    marginals_by_keys = defaultdict(list)
    for aspect in _ASPECTS:
        for marginal in _MARGINAL_KEYS:
            counts = _get_marginal_counts(frequencies, aspect, marginal)
            marginals_by_keys[tuple(counts.columns[:-1])].append(counts)
    totals = {
        counts.columns[0]: counts.scalar() for counts in marginals_by_keys.pop(())
    }
    with_counts = combinations
    for keys, tables in marginals_by_keys.items():
        lookup = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tables
        )
        if len(tables) > 1:
            count_cols = lookup.columns[len(keys) :]
            agg_exprs = (
                F.first(name, ignorenulls=True).alias(name) for name in count_cols
            )
            lookup = lookup.groupBy(*keys).agg(*agg_exprs)
        with_counts = skew_join(with_counts, lookup, keys, "left", sample_from)

    times = F.filter(
        F.lit(_TIME_BUCKETS), lambda _, index: F.bit_get("times", index) == 1
    )
    time_entries = F.transform(
        times, lambda time: F.struct(time, _surprise("time", time))
    )
    return with_counts.withColumns(totals).select(
        *(name for name in combinations.columns if name != "times"),
        *(
            _surprise(name).alias(_SURPRISE_COLUMNS[name])
            for name in ("vendor", "currency")
        ),
        F.map_from_entries(time_entries).alias("time_surprise"),
    )


def _get_marginal_counts(
    frequencies: DataFrame, aspect: str, marginal: str
) -> DataFrame:
    """Return a marginal's grouping columns, then its count. Counts by time are collected into a map."""
    keys = _MARGINAL_KEYS[marginal]
    count_col = f"{aspect}_{marginal}"
    is_marginal = (all_not_null("given") == ("given" in keys)) & (
        all_not_null("judged") == ("judged" in keys)
    )
    roles = zip(("given", "judged"), _ASPECTS[aspect], strict=True)
    counts = frequencies.filter(is_marginal & (F.col("aspect") == aspect)).select(
        *(F.col(role).alias(column) for role, column in roles if role in keys),
        F.col("rows").alias(count_col),
    )
    if "time_of_day" not in counts.columns:
        return counts
    counts_by_time = F.map_from_entries(
        F.collect_list(F.struct("time_of_day", count_col))
    )
    return counts.groupBy(*counts.columns[:-2]).agg(counts_by_time.alias(count_col))


def _surprise(aspect: str, time: Column | None = None) -> Column:
    """Compute an aspect's surprisal from its marginal counts, or 0 if a key column it uses is null."""
    n_pair, n_given, n_value, n_total = (
        F.col(f"{aspect}_{marginal}") for marginal in _MARGINAL_KEYS
    )
    if time is not None:
        n_pair, n_value = F.try_element_at(n_pair, time), F.try_element_at(
            n_value, time
        )
    n_pair, n_given, n_value, n_total = (
        F.coalesce(count, F.lit(0)) for count in (n_pair, n_given, n_value, n_total)
    )
    probability = (n_pair + _PRIOR_WEIGHT * ((n_value + 1) / (n_total + 1))) / (
        n_given + _PRIOR_WEIGHT
    )
    has_keys = all_not_null(
        *(name for name in _ASPECTS[aspect] if name in _COMBINATION_KEY)
    )
    return F.when(has_keys, 0.0 - F.log(probability)).otherwise(0.0)
