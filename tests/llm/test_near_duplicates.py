"""Test near-duplicate clustering against a brute-force, all-pairs alignment."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus_df,
    replace_words,
    ngrams,
    edge_case_rows,
    generate_words,
    load_sample_rows,
)
from tests.support import bag
from tillbook.llm import alignment, near_duplicates
from tillbook.llm.near_duplicates import (
    NearDuplicateConfig,
    classify_near_duplicates,
    drop_near_duplicates,
)


def lcs_length(left, right):
    lengths = np.zeros(len(right) + 1, int)
    for element in left:
        diagonal = lengths[:-1] + (right == element)
        lengths[1:] = np.maximum.accumulate(np.maximum(lengths[1:], diagonal))
    return lengths[-1]


def brute_force_clusters(texts):
    tokenized = [text.lower().split() for text in texts]
    sequences = [
        np.array(list(map(hash, ngrams(words) or [tuple(words)])))
        for words in tokenized
    ]
    counts, cluster_ids = [Counter(seq.tolist()) for seq in sequences], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        total_length = len(sequences[i]) + len(sequences[j])
        if (
            cluster_ids[i] == cluster_ids[j]
            or 9 * (counts[i] & counts[j]).total() < 4 * total_length
        ):
            continue
        if 9 * lcs_length(sequences[i], sequences[j]) >= 4 * total_length:
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def get_cluster_ids(spark, texts, config=NearDuplicateConfig()):
    rows = sorted(
        classify_near_duplicates(
            make_corpus_df(spark, enumerate(texts)), config
        ).collect()
    )
    assert all(row.is_duplicate == (row.doc_id != row.class_id) for row in rows)
    return [row.class_id for row in rows]


@given(
    st.lists(st.integers(0, 3), max_size=30), st.lists(st.integers(0, 3), max_size=30)
)
def test_banded_alignment_matches_full_lcs(left, right):
    left, right = np.array(left), np.array(right)
    max_matches = lcs_length(left, right)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_STRIP_COLUMNS", 3)
        assert alignment.can_align(left, right, max_matches)
        assert not alignment.can_align(left, right, max_matches + 1)


def test_banded_alignment_handles_very_long_near_duplicate():
    sequence = np.arange(500_000)
    assert alignment.can_align(
        sequence, np.where(sequence % 50 == 0, -1, sequence)[100:], 450_000
    )


def test_order_minhash_is_sensitive_to_order_and_repetition():
    parts = [" ".join(generate_words(n, 200)) for n in range(6)]
    config = NearDuplicateConfig()
    texts = [
        " ".join(parts),
        " ".join(parts) + " more",
        " ".join(parts[::-1]),
        " ".join(parts * 3),
    ]
    sketches = alignment.compute_order_minhash(config.shingles(pa.array(texts)), 200, 3)
    extended, reordered, repeated = (sketches[1:] == sketches[0]).mean(axis=1)
    assert extended > 0.95 and reordered < 0.1 and repeated < 0.1


def test_clustering_is_threshold_inclusive_transitive_and_order_sensitive(spark):
    base = generate_words("start", 94)
    unrelated = generate_words("other", 400)
    texts = [
        base,
        replace_words(base, 10, 20),
        replace_words(base, 10, 20, 30, 40),
        replace_words(base, 60, 70, 93),
        [word.upper() for word in base],
        unrelated,
        unrelated[200:] + unrelated[:200],
    ]
    assert get_cluster_ids(spark, ["\n ".join(words) for words in texts]) == [
        0,
        0,
        0,
        3,
        0,
        5,
        6,
    ]


@pytest.mark.parametrize("block_texts", [192, 3])
def test_clusters_match_brute_force_across_block_sizes(shuffling_spark, block_texts):
    rng = random.Random(1)
    common = generate_words("common", 150)
    texts = []
    for i in range(150):
        template = common + generate_words(i % 3, 30)
        positions = rng.sample(range(len(template)), rng.randrange(9))
        texts += [
            replace_words(template, *positions, mark=i),
            common + generate_words((i, "own"), 50),
        ]
        texts += [
            replace_words(texts[-2], *rng.sample(range(len(template)), 2))
        ] * rng.randrange(3)
    rng.shuffle(texts)
    texts = [
        *map(" ".join, texts),
        *(text for _, text in load_sample_rows(shuffling_spark)),
    ]
    config = NearDuplicateConfig(block_texts=block_texts)
    assert get_cluster_ids(shuffling_spark, texts, config) == brute_force_clusters(
        texts
    )


def test_large_exact_and_near_duplicate_groups_each_form_one_cluster(shuffling_spark):
    original = generate_words("original", 120)
    variants = [
        " ".join(replace_words(original, n % 120, mark=n)) for n in range(2_000)
    ]
    assert (
        get_cluster_ids(shuffling_spark, variants + ["copy"] * 2_000)
        == [0] * 2_000 + [2_000] * 2_000
    )


@pytest.mark.parametrize("families", [3, 300])
def test_shared_boilerplate_does_not_cause_cross_cluster_comparisons(
    shuffling_spark, monkeypatch, families
):
    original_open_tiles = near_duplicates._open_tiles
    tile_counts = []

    def spy_open_tiles(marked_df):
        tiled_df = original_open_tiles(marked_df)
        tile_counts.extend(len(row.tiles) for row in tiled_df.collect())
        return tiled_df

    monkeypatch.setattr(near_duplicates, "_open_tiles", spy_open_tiles)
    pages = [
        generate_words("boilerplate", 150)
        + generate_words(n % families, 30)
        + [f"end{n}"]
        for n in range(600)
    ]
    cluster_ids = get_cluster_ids(
        shuffling_spark, list(map(" ".join, pages)), NearDuplicateConfig(block_texts=8)
    )
    assert cluster_ids == [n % families for n in range(600)]
    assert sum(tile_counts) <= len(pages)


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = edge_case_rows()
    deduplicated_df = drop_near_duplicates(
        make_corpus_df(spark, [*rows, (None, "ONE"), (3, "another text")])
    )
    expected = set(rows) - {rows[1], rows[2]} | {(3, "another text")}
    assert bag(deduplicated_df, "doc_id", "text") == Counter(expected)
    assert_extra_columns_preserved(deduplicated_df)


@pytest.mark.parametrize("operator", [classify_near_duplicates, drop_near_duplicates])
def test_empty_corpus_returns_no_rows(spark, operator):
    assert operator(make_corpus_df(spark, [])).collect() == []
