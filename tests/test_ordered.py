"""Tests for ranks, medians, as-of joins and connected components against brute-force results."""

import random
import statistics
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import bag, make_df
from tillbook.operators.as_of import join_as_of, look_up_as_of
from tillbook.operators.components import connected_components
from tillbook.operators.ordered import (
    rank_globally,
    with_running_total,
    weighted_median,
)


def table(spark, schema_ddl, rows):
    schema = StructType.fromDDL(schema_ddl)
    return make_df(
        spark, schema, [dict(zip(schema.names, row, strict=True)) for row in rows]
    )


def test_ranks_and_running_totals_continue_across_blocks(shuffling_spark, monkeypatch):
    monkeypatch.setattr("tillbook.operators.ordered._ROWS_PER_BLOCK", 30)
    values = random.Random(1).choices(range(-50, 200), k=500)
    df = table(shuffling_spark, "id int, value int", enumerate(values))
    ranked_df = with_running_total(
        rank_globally(df, [F.desc("value"), F.asc("id")]), "value"
    )

    ids = sorted(range(len(values)), key=lambda row_id: -values[row_id])
    running_totals = accumulate(values[row_id] for row_id in ids)
    expected = zip(ids, range(1, len(ids) + 1), running_totals, strict=True)
    assert bag(ranked_df, "id", "position", "running") == Counter(expected)
    assert bag(ranked_df, "total") == {(sum(values),): len(values)}


def test_weighted_median_matches_median_of_repeated_values(shuffling_spark):
    rng = random.Random(2)
    choices = [0.0, 1e-30, 1.0, 1.001, 1.002, 2.0, 7.5, 1e30]
    rows = [
        (rng.randrange(30), rng.choice(choices), rng.randint(1, 4)) for _ in range(150)
    ]
    repeated = {}
    for key, value, weight in rows:
        repeated.setdefault(key, []).extend([value] * weight)

    df = table(shuffling_spark, "key int, value double, weight int", rows)
    expected = (
        (key, statistics.median(values), len(values))
        for key, values in repeated.items()
    )
    assert bag(weighted_median(df, "key", "value", "weight")) == Counter(expected)


@pytest.mark.parametrize("join", [join_as_of, look_up_as_of])
def test_as_of_join_matches_latest_version_at_or_before_timestamp(
    shuffling_spark, join, monkeypatch
):
    monkeypatch.setattr("tillbook.operators.as_of._MAX_LISTED_VERSIONS", 8)
    rng = random.Random(3)
    start = datetime(2024, 1, 1, tzinfo=UTC)
    timestamps = [start + timedelta(seconds=rng.randrange(10**7)) for _ in range(40)]
    timestamps += [datetime(1900, 1, 1, tzinfo=UTC), datetime(9999, 1, 1, tzinfo=UTC)]
    versions = {
        (rng.choice("abc"), rng.choice(timestamps)): price for price in range(30)
    }
    rows = [
        (n, rng.choice([*"abcd", None]), rng.choice([*timestamps, None]))
        for n in range(300)
    ]

    def get_price_as_of(key, ts):
        earlier = [
            version
            for version in versions
            if version[0] == key and ts and version[1] <= ts
        ]
        return versions[max(earlier)] if earlier else None

    joined_df = join(
        table(shuffling_spark, "id int, key string, at timestamp", rows * 2),
        table(
            shuffling_spark,
            "key string, since timestamp, price int",
            [(*version, price) for version, price in versions.items()],
        ),
        "key",
        "at",
        "since",
    )
    assert bag(joined_df, "id", "price") == {
        (n, get_price_as_of(key, ts)): 2 for n, key, ts in rows
    }


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = random.Random(4).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((199, leaf) for leaf in range(100, 199)),
        *[(200, 201), (201, 202), (202, 200), (202, 200), (300, 300)],
    ]
    non_root_nodes = [*range(1, 60), *range(101, 200), 201, 202]
    components_df = connected_components(table(spark, "one int, other int", edges))
    assert bag(components_df) == {
        (node, node // 100 * 100): 1 for node in non_root_nodes
    }
