"""Tests that skew joins match plain joins and distribute rows across partitions."""

import pytest
from pyspark.sql import functions as F

from tests.support import bag, max_partition_fraction, get_physical_plan
from tillbook.operators import joins

HOT_KEY = 7


def make_skewed_df(spark, id_column, num_rows=12_000):
    """Build a DataFrame where 75% of rows have the hot key and some have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 4 > 0, HOT_KEY).when(row_id % 100 > 0, row_id % 400)
    return spark.range(num_rows, numPartitions=8).select(
        key.alias("key"), row_id.alias(id_column)
    )


def make_uniform_df(spark, id_column):
    """Build a DataFrame covering half the key range, with two rows per key and one key nulled."""
    key = F.nullif(F.col("id") % 200, F.lit(4))
    return spark.range(400).select(key.alias("key"), F.col("id").alias(id_column))


@pytest.fixture(scope="module")
def wide_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(wide_spark, how):
    df = make_skewed_df(wide_spark, "row")
    lookup_df = make_uniform_df(wide_spark, "entry")
    joined_df = joins.skew_join(df, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(joined_df)
    assert bag(joined_df) == bag(df.join(lookup_df, "key", how))


def test_skew_join_splits_hot_key_across_partitions(wide_spark):
    df = make_skewed_df(wide_spark, "row")
    lookup_df = make_uniform_df(wide_spark, "entry")
    assert max_partition_fraction(df.join(lookup_df, "key")) > 0.75
    assert max_partition_fraction(joins.skew_join(df, lookup_df, "key")) < 0.4


def test_lookup_is_broadcast_only_if_small(spark, wide_spark):
    def is_broadcast(session):
        joined_df = joins.skew_join(
            make_skewed_df(session, "row"), make_uniform_df(session, "entry"), "key"
        )
        return "Broadcast" in get_physical_plan(joined_df)

    assert is_broadcast(spark)
    assert not is_broadcast(wide_spark)


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full join"):
        joins.skew_join(
            make_uniform_df(spark, "row"),
            make_uniform_df(spark, "entry"),
            "key",
            "full",
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_balances_skewed_right_side(wide_spark, how):
    left_df = make_uniform_df(wide_spark, "row")
    right_df = make_skewed_df(wide_spark, "partner")
    joined_df = joins.skew_join_many_to_many(
        left_df, right_df, "key", keep_unpaired=how == "left"
    )
    assert bag(joined_df) == bag(left_df.join(right_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.4


@pytest.mark.parametrize("mark", [joins.mark_listed, joins.mark_mostly_listed])
def test_membership_flag_never_duplicates_rows_or_matches_null_keys(wide_spark, mark):
    df = make_skewed_df(wide_spark, "row")
    lookup_df = make_uniform_df(wide_spark, "entry")
    lookup_keys = {key for key, _ in lookup_df.collect()} - {None}
    expected = {(key, row_id, key in lookup_keys): 1 for key, row_id in df.collect()}
    assert bag(mark(df, lookup_df, "key", "is_listed")) == expected


def test_repeat_rows_produces_requested_number_of_copies(spark):
    counts = [1, 2, 10_000, 10_001, 25_000]
    df = spark.range(1).select(F.explode(F.lit(counts)).alias("count"))
    repeated_df = joins.repeat_rows(df.withColumn("copies", F.col("count")))
    assert bag(repeated_df) == {(count,): count for count in counts}


def test_repeat_rows_distributes_large_count_across_partitions(wide_spark):
    df = wide_spark.range(1).withColumn("copies", F.lit(1_000_000))
    assert max_partition_fraction(joins.repeat_rows(df)) < 0.1


def test_skew_join_rejects_mismatched_key_types(wide_spark):
    lookup_df = make_uniform_df(wide_spark, "entry").withColumn(
        "key", F.col("key").cast("int")
    )
    with pytest.raises(TypeError, match="same type"):
        joins.skew_join(make_skewed_df(wide_spark, "row"), lookup_df, "key")


def test_salted_key_count_scales_with_partition_count(wide_spark, monkeypatch):
    monkeypatch.setattr(joins, "shuffle_partitions", lambda spark: 20_000)
    monkeypatch.setattr(joins, "_SAMPLE_FRACTION", 1.0)
    df = wide_spark.range(30_000).select((F.col("id") % 1_500).alias("key"))
    assert len(joins._find_hot_key_hashes(df, ["key"])) == 1_500
