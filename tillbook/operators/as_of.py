"""As-of joins that match each row to the version of its key in effect at the row's timestamp.

Both joins keep every row exactly once, with nulls where no version applies. `versions` must have one
row per non-null key and timestamp.
"""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import weeks_since_epoch
from tillbook.operators.joins import skew_join
from tillbook.operators.ordered import with_previous_value
from tillbook.sources.scratch import materialize

_NUM_PERIODS = 64
_MAX_LISTED_VERSIONS = 1_000


def join_as_of(
    rows: DataFrame, versions: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """As-of join for version tables that grow with the data, such as prices.

    Each key's versions are collected into an array and joined to the rows once. Keys with too many
    versions for an array use a timeline partitioned by week instead.
    """
    hot_keys = (
        versions.groupBy(key)
        .count()
        .filter(F.col("count") > _MAX_LISTED_VERSIONS)
        .select(key)
    )
    if hot_keys.isEmpty():
        return _join_via_arrays(rows, versions, key, at, since)
    hot_keys, results = materialize(hot_keys), []
    for join_fn, how in (
        (_join_via_arrays, "left_anti"),
        (_join_via_timeline, "left_semi"),
    ):
        subset = skew_join(rows, hot_keys, key, how).select(*rows.columns)
        results.append(
            join_fn(subset, skew_join(versions, hot_keys, key, how), key, at, since)
        )
    return results[0].unionByName(results[1])


def look_up_as_of(
    rows: DataFrame, versions: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """As-of join for low-cardinality keys, such as currencies.

    Time is bucketed into periods with roughly equal version counts, and a lookup table lists the
    versions in effect per key and period. As long as that table is small enough to broadcast, the
    rows are not shuffled.
    """
    payload = [since, *(name for name in versions.columns if name not in (key, since))]
    bucketizer = _fit_period_bucketizer(versions, since)
    end_period = F.lead("_period", default=len(bucketizer.getSplits()) - 2).over(
        Window.partitionBy(key).orderBy(since)
    )
    versions_by_period = materialize(
        _with_period(versions, since, bucketizer)
        .withColumn("_until", end_period)
        .withColumn("_period", F.explode(F.sequence("_period", "_until")))
        .groupBy(key, "_period")
        .agg(F.collect_list(F.struct(*payload)).alias("_versions"))
    )
    effective_version = F.array_max(
        F.filter("_versions", lambda version: version[since] <= F.col(at))
    )
    joined = skew_join(
        _with_period(rows, at, bucketizer), versions_by_period, [key, "_period"], "left"
    )
    return joined.withColumn("_found", effective_version).select(
        *rows.columns, "_found.*"
    )


def _join_via_arrays(
    rows: DataFrame, versions: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    payload = [name for name in versions.columns if name != key]
    version_struct = F.struct(since, *(name for name in payload if name != since))
    versions_by_key = versions.groupBy(key).agg(
        F.sort_array(F.collect_list(version_struct)).alias("_versions")
    )
    candidates = F.filter("_versions", lambda version: version[since] <= F.col(at))
    joined = skew_join(rows, materialize(versions_by_key), key, "left")
    # Wrapping the search in a generator evaluates it once instead of once per column.
    resolved = joined.select(
        *rows.columns, F.inline(F.array(F.try_element_at(candidates, F.lit(-1))))
    )
    return resolved.select(*rows.columns, *payload)


def _join_via_timeline(
    rows: DataFrame, versions: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """Forward-fill versions onto the rows' distinct timestamps, partitioned by key and week.

    Timestamps are whole seconds, so even a hot key's window is bounded by the seconds in a week.
    """
    payload = [name for name in versions.columns if name != key]
    changes = versions.select(
        key, F.col(since).alias(at), F.struct(*payload).alias("_version")
    )
    probes = rows.select(key, at).dropna().distinct()
    timeline = changes.unionByName(probes, allowMissingColumns=True)

    is_probe = F.col("_version").isNull()
    # A version's start time is inclusive, so it sorts before a probe row with the same timestamp.
    sort_key = F.unix_seconds(at) * 2 + is_probe.cast("int")
    resolved = with_previous_value(
        timeline, key, weeks_since_epoch(at), sort_key, F.col("_version"), "_found"
    ).filter(is_probe)
    joined = skew_join(rows, resolved.select(key, at, "_found.*"), [key, at], "left")
    return joined.select(*rows.columns, *payload)


def _fit_period_bucketizer(versions: DataFrame, since: str) -> Bucketizer:
    """Fit quantile buckets. Unlike weeks or months, their count stays small with year-9999 dates."""
    seconds = versions.select(F.unix_seconds(since).alias("_second"))
    quantiles = seconds.approxQuantile(
        "_second", [n / _NUM_PERIODS for n in range(_NUM_PERIODS)], 0.001
    )
    splits = [-math.inf, *sorted({0.0, *quantiles}), math.inf]
    return Bucketizer(splits=splits, inputCol="_second", outputCol="_period")


def _with_period(
    rows: DataFrame, timestamp_col: str, bucketizer: Bucketizer
) -> DataFrame:
    bucketed = bucketizer.transform(
        rows.withColumn("_second", F.unix_seconds(timestamp_col))
    )
    return bucketed.withColumn("_period", F.col("_period").cast("int"))
