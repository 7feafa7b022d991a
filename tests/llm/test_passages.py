"""Test passage deduplication on synthetic cases and against a brute-force reference."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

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
from tillbook.llm.compact_windows import build_compact_windows, compute_signature_runs
from tillbook.llm.passages import remove_repeated_passages, report_repeated_passages
from tillbook.llm.words import (
    RaggedArray,
    mix_hashes,
    hash_multipliers,
    sizes_to_offsets,
    concat_ranges,
)

TOKENS = st.lists(st.lists(st.integers(0, 12), max_size=40), min_size=1, max_size=4)


def hash_tokens(texts):
    values = np.array([token for text in texts for token in text], np.int64)
    return RaggedArray(mix_hashes(values), sizes_to_offsets(list(map(len, texts))))


def get_deduplicated_words(spark, texts):
    docs_df = make_corpus_df(spark, enumerate(" ".join(words) for words in texts))
    return [
        row.text.split() for row in sorted(report_repeated_passages(docs_df).collect())
    ]


@given(TOKENS, st.integers(1, 8))
def test_each_long_passage_maps_to_one_window_centered_on_its_minhash(texts, width):
    tokens, (multiplier,) = hash_tokens(texts), hash_multipliers(1)
    ranks = tokens.values * multiplier
    actual = Counter(
        (start, end, ranks[center])
        for left, center, right in zip(
            *build_compact_windows(tokens, multiplier, width), strict=True
        )
        for start in range(left, center + 1)
        for end in range(max(center + 1, start + width), right + 1)
    )
    assert actual == Counter(
        (start, end, ranks[start:end].min())
        for start, doc_index in enumerate(tokens.owners)
        for end in range(start + width, tokens.offsets[doc_index + 1] + 1)
    )


@given(TOKENS, st.integers(1, 8))
def test_signatures_match_iff_all_minhashes_match(texts, width):
    tokens = hash_tokens(texts)
    band = hash_multipliers(3)
    runs = compute_signature_runs(tokens, band, width)
    run_lengths = runs.last - runs.first + 1
    starts = concat_ranges(tokens.offsets[:-1], np.maximum(tokens.sizes - width + 1, 0))
    assert concat_ranges(runs.first, run_lengths).tolist() == starts.tolist()
    minhashes = [
        tuple(np.outer(band, tokens.values[start : start + width]).min(axis=1))
        for start in starts
    ]
    pairs = set(zip(np.repeat(runs.signature, run_lengths), minhashes, strict=True))
    assert len(pairs) == len(set(minhashes)) == len(set(runs.signature))


def test_single_repeated_token_produces_few_windows():
    n_tokens = 1_000_000
    assert (
        len(
            build_compact_windows(
                hash_tokens([[7] * n_tokens]), hash_multipliers(1)[0], 46
            ).center
        )
        < n_tokens / 10
    )


def test_removes_50_word_duplicate_and_keeps_49_word_duplicate(spark):
    shared = generate_words("shared", 50)
    prefix = generate_words("before", 30)
    suffix = generate_words("after", 30)
    original = generate_words(0, 20) + shared
    short_match = generate_words(1, 20) + shared[1:] + generate_words(2, 20)
    texts = [original, prefix + shared + suffix, short_match, shared]
    assert get_deduplicated_words(spark, texts) == [
        original,
        prefix + suffix,
        short_match,
        [],
    ]


def test_removes_lightly_edited_passage_and_keeps_rewritten_passage(spark):
    original = generate_words("original", 120)
    unique_words = generate_words("own", 40)
    rewritten = replace_words(original, *range(0, 120, 12))
    texts = [
        original,
        unique_words + replace_words(original, 60, mark="light"),
        rewritten,
    ]
    assert get_deduplicated_words(spark, texts) == [original, unique_words, rewritten]


def test_detects_duplicate_when_earliest_candidate_is_a_partial_match(spark):
    texts, expected = [], []
    for seed in range(30):
        passage = generate_words(seed, 50)
        partial_match = passage[:46] + generate_words((seed, "tail"), 10)
        texts += [partial_match, passage, passage + ["end"]]
        expected += [partial_match, passage, ["end"]]
    assert get_deduplicated_words(spark, texts) == expected


def test_keeps_only_first_occurrence_of_frequent_passage(shuffling_spark):
    common = generate_words("common", 60)
    prefixes = [[*generate_words(n, 12), f"end{n}"] for n in range(3_000)]
    texts = [words + common for words in prefixes]
    assert get_deduplicated_words(shuffling_spark, texts) == [texts[0], *prefixes[1:]]


def test_removes_all_exact_and_most_near_duplicate_passages_in_sample(spark):
    rows = load_sample_rows(spark, "sf0.01")
    spans = dict(
        report_repeated_passages(make_corpus_df(spark, rows))
        .select("doc_id", "spans")
        .collect()
    )
    inverted_index = defaultdict(set)
    seen_passages = set()
    near_duplicate_hits = []
    for doc_id, text in rows:
        words = text.split()
        text_bytes = text.encode()
        removed_positions = set()
        grams = ngrams(words)
        for span in spans[doc_id]:
            word_offset = len(text_bytes[: span.start].split())
            assert len(text_bytes[span.start : span.end].split()) == span.n_words >= 50
            removed_positions.update(range(word_offset, word_offset + span.n_words))
        seen = [gram in inverted_index for gram in grams]
        candidate_starts = [
            i for i in range(len(grams) - 45) if sum(seen[i : i + 46]) >= 0.8 * 46
        ]
        assert removed_positions <= {
            i + offset for i in candidate_starts for offset in range(50)
        }
        for start, passage in enumerate(ngrams(words, 50)):
            assert passage not in seen_passages or removed_positions.issuperset(
                range(start, start + 50)
            )
        overlap_counts = Counter(
            other_id for gram in grams for other_id in inverted_index.get(gram, ())
        )
        for other_id in (
            other_id for other_id, count in overlap_counts.items() if count >= 41
        ):
            is_shared = [other_id in inverted_index.get(gram, ()) for gram in grams]
            for start in range(len(grams) - 45):
                if (
                    is_shared[start]
                    and is_shared[start + 45]
                    and sum(is_shared[start : start + 46]) >= 41
                ):
                    near_duplicate_hits.append(start + 25 in removed_positions)
        seen_passages.update(ngrams(words, 50))
        for gram in grams:
            inverted_index[gram].add(doc_id)
    assert len(near_duplicate_hits) > 1_000 and np.mean(near_duplicate_hits) >= 0.98


def test_preserves_remaining_bytes_and_columns_and_drops_emptied_rows(spark):
    shared = " ".join(generate_words("shared", 55))
    rows = [
        (-5, shared),
        (20, f"é  a\n{shared}\t b "),
        (21, f" {shared}"),
        (None, shared),
    ]
    docs_df = make_corpus_df(
        spark, [*rows, rows[0], rows[1], (20, "another text"), *edge_case_rows()]
    )
    deduplicated_df = remove_repeated_passages(
        docs_df.withColumn("chars", F.lit(-1)), length_column="chars"
    )
    unchanged_rows = [
        rows[0],
        rows[0],
        rows[3],
        (20, "another text"),
        *edge_case_rows(),
    ]
    expected = Counter((*row, -1) for row in unchanged_rows) + Counter(
        {(20, "é  a\n\t b ", 9): 2}
    )
    assert bag(deduplicated_df, "doc_id", "text", "chars") == expected
    assert_extra_columns_preserved(deduplicated_df.drop("chars"))


@pytest.mark.parametrize(
    "operator", [report_repeated_passages, remove_repeated_passages]
)
def test_empty_corpus_returns_no_rows(spark, operator):
    assert operator(make_corpus_df(spark, [])).collect() == []
