"""Joins that keep partitions balanced when the join keys are skewed.

Spark splits a skewed join automatically only when both sides come directly from a shuffle. That
excludes a side just aggregated to one row per key, as most lookups here are.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillbook.functions.missing import all_not_null
from tillbook.session import shuffle_partitions
from tillbook.sources.scratch import materialize

_SAMPLE_FRACTION = 0.01
_MIN_HOT_KEY_SAMPLES = 10
_MIN_SALTS = 64
_COPIES_PER_CHUNK = 10_000
_ROWS_PER_PART = 1_000_000
_MIN_ROWS_PER_PARTITION = 50_000
# A key sets one bit per word of its Bloom filter block. The block limit caps the broadcast size.
_BLOOM_BLOCK_WORDS = 8
_BLOOM_KEYS_PER_BLOCK = 48
_MAX_BLOCKS = 500_000


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Compute `rows.join(lookup, on, how)` without sending a hot key in `rows` to a single task.

    A small lookup is broadcast. Otherwise hot keys are detected by sampling the join keys; their
    rows are salted across all partitions, and only their lookup rows are replicated. If `rows` is
    expensive to compute, pass a cheaper DataFrame with a similar key distribution as `sample_from`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the replicated lookup rows")
    keys = _validate_join_keys(rows, lookup, on)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)

    hot_hashes = _find_hot_key_hashes(
        rows if sample_from is None else sample_from, keys
    )
    if not hot_hashes:
        return rows.join(lookup, keys, how)
    is_hot = _key_hash_in(keys, hot_hashes)
    num_salts = max(shuffle_partitions(rows.sparkSession), _MIN_SALTS)
    # Unlike a random salt, this one is deterministic across task retries. Including the partition
    # id distributes even exact duplicates.
    row_hash = F.hash(
        F.spark_partition_id(),
        *(name for name, dtype in rows.dtypes if dtype == "string"),
    )
    salt = F.when(is_hot, F.pmod(row_hash, F.lit(num_salts))).otherwise(0)
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    replicated = lookup.withColumn("_salt", F.explode(all_salts))
    return (
        rows.withColumn("_salt", salt)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def skew_join_many_to_many(
    rows: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    keep_unpaired: bool = False,
) -> DataFrame:
    """Run an inner or left join like `skew_join`, where `right` may also have hot keys.

    The join sides are swapped for those keys, so that the rows of `right` stay evenly distributed.
    """
    keys = _validate_join_keys(rows, right, on)
    how = "left" if keep_unpaired else "inner"
    hot_hashes = _find_hot_key_hashes(right.filter(all_not_null(*keys)), keys)
    if not hot_hashes:
        return skew_join(rows, right, keys, how)

    is_hot = _key_hash_in(keys, hot_hashes)
    hot_left = rows.filter(is_hot)
    hot_right = right.filter(is_hot)
    joined = skew_join(rows.filter(~is_hot), right.filter(~is_hot), keys, how)
    joined = joined.unionByName(skew_join(hot_right, hot_left, keys))
    if not keep_unpaired:
        return joined
    # A key whose hash collides with a hot key's may still have no match.
    unmatched = skew_join(
        hot_left, hot_right.select(*keys).distinct(), keys, "left_anti"
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def split_by_bloom_filter(
    rows: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into (possible matches, definite non-matches) without shuffling them.

    Uses a Bloom filter on the keys of `right`, with a false positive rate of about 1%. Its size is
    capped, so the rate rises beyond about 24 million `right` rows, but there are no false negatives.
    Both inputs are read several times and should be materialized.

    Follow this with an inner or outer join. Spark pushes a semi or anti join below the filter,
    which shuffles all rows anyway.
    """
    keys = _validate_join_keys(rows, right, on)
    num_blocks = min(right.count() // _BLOOM_KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
    block = F.pmod(F.hash(*keys), F.lit(num_blocks))
    key_hash = F.xxhash64(*keys)
    bit_offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(_BLOOM_BLOCK_WORDS)
    )
    bits = {
        f"_word{n}": F.call_function(
            "shiftleft", F.lit(1).cast("long"), offset.cast("int")
        )
        for n, offset in enumerate(bit_offsets)
    }
    by_block = right.filter(all_not_null(*keys)).groupBy(block.alias("_filter_block"))
    bloom = by_block.agg(*(F.bit_or(bit).alias(word) for word, bit in bits.items()))
    may_match = all_not_null(*keys, "_filter_block")
    for word, bit in bits.items():
        may_match &= F.col(word).bitwiseAND(bit) != 0
    probed = rows.join(F.broadcast(bloom), block == F.col("_filter_block"), "left")
    return tuple(
        probed.filter(condition).select(*rows.columns)
        for condition in (may_match, ~may_match)
    )


def bloom_anti_join(rows: DataFrame, listing: DataFrame, key: str) -> DataFrame:
    """Anti join optimized for removing a small fraction of rows. Definite non-matches skip the shuffle."""
    listed_keys = listing.select(key).distinct()
    if fits_broadcast(rows) or fits_broadcast(listed_keys):
        return skew_join(rows, listed_keys, key, "left_anti").select(*rows.columns)
    maybe_matched, unmatched = split_by_bloom_filter(rows, listing, key)
    marked = mark_listed(maybe_matched, listing, key, "_is_listed", sample_from=rows)
    return unmatched.unionByName(marked.filter(~F.col("_is_listed")).drop("_is_listed"))


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for keys that would fill at least half a partition, based on a sample."""
    hot_hashes = _find_hot_key_hashes(rows, keys)
    return _key_hash_in(keys, hot_hashes) if hot_hashes else F.lit(False)


def estimate_partitions(rows: DataFrame) -> int:
    """Estimate the number of shuffle partitions needed for at most a million rows per task.

    By default, Spark coalesces partitions by compressed size, which is a small fraction of the
    memory their rows need in a sort or a hash table.
    """
    row_count = rows.count()
    min_partitions = min(
        shuffle_partitions(rows.sparkSession), row_count // _MIN_ROWS_PER_PARTITION
    )
    return max(min_partitions, row_count // _ROWS_PER_PART + 1)


def mark_listed(
    rows: DataFrame,
    listing: DataFrame,
    key: str,
    flag: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add a `flag` column that is true if the key is non-null and in `listing`. Never duplicates rows."""
    listed_keys = listing.select(key).dropna().distinct().withColumn(flag, F.lit(True))
    return skew_join(rows, listed_keys, key, "left", sample_from).fillna({flag: False})


def mark_mostly_listed(
    rows: DataFrame, listing: DataFrame, key: str, flag: str
) -> DataFrame:
    """Like `mark_listed`, optimized for a `listing` that contains nearly all keys in `rows`.

    When it is too large to broadcast, the few unmatched keys usually are not. Joining against those
    instead avoids shuffling the rows.
    """
    listed_keys = listing.select(key).distinct()
    if fits_broadcast(listed_keys):
        return mark_listed(rows, listing, key, flag)
    unmatched_keys = materialize(
        rows.select(key).distinct().join(listed_keys, key, "left_anti")
    )
    return mark_listed(rows, unmatched_keys, key, flag).withColumn(
        flag, all_not_null(key) & ~F.col(flag)
    )


def repeat_rows(rows: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, then drop that column. `copies` must be positive.

    Large counts are first split into chunks and distributed across tasks. This scans the input a
    second time, which is nearly free if it is stored as Parquet.
    """
    is_large = F.col("copies") > _COPIES_PER_CHUNK
    remaining = F.explode(F.sequence("copies", F.lit(1), F.lit(-_COPIES_PER_CHUNK)))
    chunks = rows.filter(is_large).withColumn("copies", remaining)
    balanced = rows.filter(~is_large).union(
        chunks.repartition(shuffle_partitions(rows.sparkSession))
    )
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least("copies", F.lit(_COPIES_PER_CHUNK)))
    )
    return balanced.withColumn("copies", copy_index).drop("copies")


def _validate_join_keys(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> list[str]:
    """Return the join keys, requiring matching types because hot key hashes are type-dependent."""
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"the join keys {mismatched} must have the same type on both sides"
        )
    return keys


def _key_hash_in(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    """Build the IN predicate as one SQL string, because `isin` makes a JVM call per value."""
    columns = ", ".join(f"`{key}`" for key in keys)
    return F.expr(
        f"xxhash64({columns}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def _find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys that would each fill at least half a partition.

    There can be at most two such keys per partition, and all of them are returned. An input small
    enough to broadcast cannot overload a task and is not sampled.
    """
    if fits_broadcast(rows):
        return []
    max_hot_keys = 2 * shuffle_partitions(rows.sparkSession)
    sample_size, top_keys = _sample_top_keys(rows, keys, _SAMPLE_FRACTION, max_hot_keys)
    if sample_size < (min_sample_size := max_hot_keys * _MIN_HOT_KEY_SAMPLES):
        fraction = min(_SAMPLE_FRACTION * min_sample_size / max(sample_size, 1), 1.0)
        sample_size, top_keys = _sample_top_keys(rows, keys, fraction, max_hot_keys)
    return [
        key.hash
        for key in top_keys
        if key.seen >= max(_MIN_HOT_KEY_SAMPLES, sample_size / max_hot_keys)
    ]


def _sample_top_keys(
    rows: DataFrame, keys: Sequence[str], fraction: float, limit: int
) -> tuple[int, list[Row]]:
    """Return the sample size and the most frequent key hashes, with their counts in `seen`."""
    sample = rows.select(F.xxhash64(*keys).alias("hash")).sample(fraction, seed=0)
    counts = sample.rollup("hash").agg(F.count("*").alias("seen"))
    frequent = counts.filter(F.col("seen") >= _MIN_HOT_KEY_SAMPLES)
    top = frequent.orderBy(F.desc("seen"), F.asc_nulls_first("hash")).take(limit + 1)
    return (top[0].seen, top[1:]) if top else (0, [])
