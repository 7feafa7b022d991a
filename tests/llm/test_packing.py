"""Test that sequence packing preserves all tokens and uses a near-optimal number of sequences."""

import math
import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import make_corpus_df, edge_case_rows, load_sample_rows, table
from tests.llm.test_tokens import library
from tests.support import bag
from tillbook.llm.configurations import solve_bounded_knapsack, pack_histogram
from tillbook.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from tillbook.llm.queries import TOKENIZER, build_packing_manifest

SMALL_INTS = st.integers(1, 4)


def count_packed_sequences(histogram, capacity):
    plan = pack_histogram(histogram, capacity)
    packed = Counter()
    for configuration, count in plan.items():
        assert sum(length * copies for length, copies in configuration) <= capacity
        packed.update({length: copies * count for length, copies in configuration})
    assert packed == histogram
    return plan.total()


def reference_chunks(rows, capacity):
    for doc_id, text in rows:
        token_ids = [*library(TOKENIZER)(text or ""), 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            yield doc_id, chunk_index, start, np.array(
                token_ids[start : start + capacity], "<u4"
            )


@settings(deadline=None, max_examples=40)
@given(
    st.dictionaries(
        st.integers(1, 30), st.integers(1, 5) | st.integers(1, 10**11), max_size=6
    )
)
def test_each_chunk_is_packed_exactly_once(histogram):
    count_packed_sequences(histogram, 30)


@given(
    st.dictionaries(
        st.integers(1, 20), st.tuples(SMALL_INTS, SMALL_INTS), min_size=1, max_size=4
    )
)
def test_bounded_knapsack_maximizes_total_value(items):
    lengths, (values, limits) = np.array(list(items)), np.array(list(items.values())).T
    selected, copies = solve_bounded_knapsack(lengths, values.astype(float), limits, 20)
    assert lengths[selected] @ copies <= 20 and (copies <= limits[selected]).all()
    feasible = (counts for counts in np.ndindex(*limits + 1) if lengths @ counts <= 20)
    assert values[selected] @ copies == max(values @ counts for counts in feasible)


def test_packing_beats_first_fit_decreasing_worst_case():
    # The optimum is 9,000 sequences; first-fit decreasing needs 11,000.
    assert (
        count_packed_sequences({51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}, 100)
        <= 9_100
    )


def test_repacking_split_sequences_is_near_optimal():
    rng, histogram = random.Random(1), Counter()
    for _ in range(20_000):
        histogram.update(
            np.diff([0, *sorted(rng.sample(range(1, 512), 2)), 512]).tolist()
        )
    assert count_packed_sequences(histogram, 512) <= 20_100


def test_packed_sequences_round_trip_document_tokens(shuffling_spark):
    rows = edge_case_rows() + load_sample_rows(shuffling_spark)
    chunks_df = tokenize_and_chunk(
        make_corpus_df(shuffling_spark, rows), TOKENIZER, end_id=1, capacity=300
    )
    actual = Counter()
    for sequence in assemble_sequences(pack_chunks(chunks_df, 300)).collect():
        offsets = [0, *accumulate(chunk.length for chunk in sequence.pieces)]
        assert [chunk.offset for chunk in sequence.pieces] == offsets[:-1]
        assert len(sequence.ids) == 4 * offsets[-1] <= 4 * 300
        for offset, length, doc_id, chunk_index in sequence.pieces:
            actual[
                doc_id,
                chunk_index,
                bytes(sequence.ids[4 * offset : 4 * (offset + length)]),
            ] += 1
    assert actual == Counter(
        (n, chunk_index, ids.tobytes())
        for n, chunk_index, _, ids in reference_chunks(rows, 300)
    )


def test_manifest_splits_only_oversized_documents_and_minimizes_sequences(spark):
    rows = [(-1, "a " * 4_095), (-2, "a " * 4_096), *load_sample_rows(spark)]
    manifest = build_packing_manifest(make_corpus_df(spark, rows)).collect()
    expected = [
        (*chunk_key, len(ids), zlib.crc32(ids))
        for *chunk_key, ids in reference_chunks(rows, 4_096)
    ]
    assert Counter(row[:5] for row in manifest) == Counter(expected)
    min_sequences = math.ceil(sum(row.length for row in manifest) / 4_096)
    assert len({row.sequence_id for row in manifest}) == min_sequences


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    rows = [(n, 1 + n % 7, "mine") for n in range(500)]
    chunks_df = table(spark, "row long, length long, offset string", rows)
    packed_df = pack_chunks(chunks_df, 16)
    assert packed_df.columns == ["row", "length", "sequence_id", "offset"]
    assert bag(packed_df) == bag(pack_chunks(chunks_df.repartition(5), 16))


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 16"):
        pack_chunks(table(spark, "length long", [(length,), (3,)]), 16)


def test_empty_corpus_returns_no_sequences(spark):
    assert build_packing_manifest(make_corpus_df(spark, [])).collect() == []
