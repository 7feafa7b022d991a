"""Test that resharding preserves all rows, balances shards by bytes and minimizes data movement."""

import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus_df,
    edge_case_rows,
    load_sample_rows,
)
from tests.support import bag, read_file_contents
from tillbook.llm.flow import Edge, min_cost_flow
from tillbook.llm.resharding import ShardedCorpus, plan_transfers, reshard


def sizes(corpus):
    return dict(corpus.read().groupBy("shard").sum("size").collect())


def get_shard_transfers(old, new):
    before_df, after_df = (
        corpus.read().select("row.doc_id", "size", "shard") for corpus in (old, new)
    )
    joined_df = before_df.join(
        after_df.toDF("doc_id", "size", "target"), ["doc_id", "size"]
    )
    transfers_df = (
        joined_df.filter("shard != target").groupBy("shard", "target").sum("size")
    )
    return {(source, target): size for source, target, size in transfers_df.collect()}


@pytest.mark.parametrize("seed", range(30))
def test_min_cost_flow_matches_brute_force_assignment(seed):
    rng = np.random.default_rng(seed)
    sources = rng.integers(0, 3, 5)
    targets = rng.integers(0, 4, 6)
    costs = rng.integers(0, 9, (3, 4))
    edges = [
        Edge(("from", a), ("to", b), 9, int(cost))
        for (a, b), cost in np.ndenumerate(costs)
    ]
    edges += [Edge("source", ("from", source), 1) for source in sources]
    edges += [Edge(("to", target), "sink", 1) for target in targets]
    flow = np.reshape(min_cost_flow(edges, "source", "sink")[: costs.size], costs.shape)
    assert (flow.sum(axis=1) == np.bincount(sources, minlength=3)).all()
    assert (flow.sum(axis=0) <= np.bincount(targets, minlength=4)).all()
    assert (flow * costs).sum() == min(
        costs[sources, assignment].sum() for assignment in permutations(targets, 5)
    )


def test_transfer_plan_moves_only_surplus_across_many_shards():
    shard_sizes = dict(
        enumerate(np.random.default_rng(1).integers(1, 1_000, 20_000).tolist())
    )
    transfers = plan_transfers(shard_sizes, [700] * 15_000, lambda shard: shard // 40)
    assigned_bytes = Counter()
    for shard, size in shard_sizes.items():
        assert transfers[shard].total() == size
        assert transfers[shard][shard] == (min(size, 700) if shard < 15_000 else 0)
        assigned_bytes.update(transfers[shard])
    assert max(assigned_bytes.values()) <= 700


def test_reshard_moves_only_surplus_and_reuses_unaffected_files(spark, tmp_path):
    docs_df = make_corpus_df(spark, load_sample_rows(spark, "sf0.01"))
    old = ShardedCorpus.write(
        docs_df, F.least(F.col("doc_id") % 10, F.lit(2)), f"{tmp_path}/old shards"
    )
    old_sizes = sizes(old)
    old_files = read_file_contents(f"{tmp_path}/old shards")
    reshard(old, [1, 1, 1, 2], f"{tmp_path}/new")
    new = ShardedCorpus.open(spark, f"{tmp_path}/new")
    unit_size = sum(old_sizes.values()) / 5

    assert sizes(new) == pytest.approx(
        {0: unit_size, 1: unit_size, 2: unit_size, 3: 2 * unit_size}, rel=0.01
    )
    assert sum(get_shard_transfers(old, new).values()) == pytest.approx(
        old_sizes[2] - unit_size, rel=0.01
    )
    assert set(old.files) & set(new.files) == {
        path for path in old.files if "=2/" not in path
    }
    assert read_file_contents(f"{tmp_path}/old shards") == old_files
    assert bag(new.read().select("row.*")) == bag(docs_df)


def test_removed_shards_transfer_data_within_same_zone(spark, tmp_path):
    docs_df = make_corpus_df(spark, ((n, f"text {n:04d}") for n in range(2_000)))
    old = ShardedCorpus.write(docs_df, F.col("doc_id") % 4, f"{tmp_path}/old")
    new = reshard(
        old,
        [1, 1],
        f"{tmp_path}/new",
        zone=["east", "west", "west", "east"].__getitem__,
    )
    assert get_shard_transfers(old, new) == {(2, 1): 5_000, (3, 0): 5_000}


def test_identical_texts_are_colocated_unless_they_exceed_shard_capacity(
    shuffling_spark, tmp_path
):
    rows = [
        (n, "hot text" if n % 3 == 0 else f"text{n // 6:04d}") for n in range(30_000)
    ]
    old = ShardedCorpus.write(
        make_corpus_df(shuffling_spark, rows), F.lit(0), f"{tmp_path}/old"
    )
    new = reshard(old, [1] * 8, f"{tmp_path}/new")
    assert sizes(new) == pytest.approx(
        dict.fromkeys(range(8), 9 * len(rows) / 8), rel=0.05
    )
    shard_counts_df = (
        new.read().select("row.text", "shard").distinct().groupBy("text").count()
    )
    assert bag(shard_counts_df.filter("count > 1"), "text") == {("hot text",): 1}


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "none"])
def test_index_assigns_a_slot_to_every_row(spark, tmp_path, rows):
    old = ShardedCorpus.write(make_corpus_df(spark, rows), F.lit(5), f"{tmp_path}/old")
    new = reshard(old, [1, 1, 1], f"{tmp_path}/new")
    index = new.index().collect()
    encoded = [(n, (text or "").encode()) for n, text in rows]
    expected = Counter((n, len(data) + 1, zlib.crc32(data)) for n, data in encoded)
    assert Counter(row[:3] for row in index) == expected
    counts = Counter(row.shard for row in index)
    assert {row[3:] for row in index} == {
        (s, n) for s in range(3) for n in range(counts[s])
    }
    assert_extra_columns_preserved(new.read().select("row.*"))
