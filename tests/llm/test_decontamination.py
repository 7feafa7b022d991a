"""Tests for benchmark decontamination, checked against brute-force all-pairs containment."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus_df,
    replace_words,
    ngrams,
    edge_case_rows,
    generate_words,
    load_sample_rows,
    table,
)
from tests.support import bag, data_folder
from tillbook.llm.decontamination import (
    BenchmarkIndex,
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
    report_contamination,
)
from tillbook.llm.queries import read_table


def make_benchmark_df(spark, items):
    return table(spark, "item_id long, text string", items)


def brute_force_leaks(rows, items):
    def get_shingles(text):
        return set(ngrams(re.findall(r"[^\W_]+", text.lower())))

    shingles_by_item = {item_id: get_shingles(text) for item_id, text in items}
    for doc_id, text in rows:
        doc_shingles = get_shingles(text)
        for item_id, item_shingles in shingles_by_item.items():
            if (
                containment := len(item_shingles & doc_shingles) / len(item_shingles)
            ) >= 0.8:
                yield doc_id, item_id, containment


@pytest.mark.parametrize("block_bytes", [2**25, 40_000])
def test_matches_brute_force_with_single_or_multiple_blocks(spark, block_bytes):
    rng = random.Random(1)
    rows = load_sample_rows(spark, "sf0.01")
    items = list(
        map(tuple, read_table(spark, data_folder("sf0.01"), "benchmark").collect())
    )
    for item_id in range(1_000, 1_100):
        item_words = generate_words(item_id, rng.choice([5, 6, 13, 29, 37, 100, 400]))
        filler = generate_words((item_id, "host"), rng.choice([0, 50, 5_000]))
        mutated = replace_words(
            item_words, *rng.sample(range(len(item_words)), len(item_words) // 25)
        )
        split_index = len(item_words) // 2 if item_id % 2 else 0
        items.append((item_id, " ".join(item_words)))
        rows.append(
            (item_id, " ".join(mutated[split_index:] + filler + mutated[:split_index]))
        )
    config = ContaminationConfig(block_bytes=block_bytes)
    result = find_contamination(
        make_corpus_df(spark, rows), make_benchmark_df(spark, items), config
    )
    expected = Counter(brute_force_leaks(rows, items))
    assert len(expected) > 50 and bag(result.drop("text_hash")) == expected


def test_shared_template_causes_no_false_candidates_or_missed_leaks():
    template = generate_words("template", 40)
    questions = [template + generate_words(n, 14) for n in range(500)]
    items = [(n, " ".join(words)) for n, words in enumerate(questions)]
    rows = [
        (n, " ".join(generate_words((n, "host"), 90) + questions[n][: 40 + n % 15]))
        for n in range(90)
    ]
    index = BenchmarkIndex(
        pa.table(list(zip(*items)), names=["item_id", "text"]), ContaminationConfig()
    )
    texts = pa.array([text for _, text in rows])
    assert all(
        candidates <= {doc_index}
        for doc_index, _, candidates in index.candidates(texts)
    )
    expected = list(brute_force_leaks(rows, items))
    assert (4, 4, 0.8) in expected and sorted(index.search(texts)) == expected


def test_ignores_case_and_punctuation_and_threshold_is_inclusive(spark):
    item_words = generate_words("item", 14)
    texts = [
        "“" + "”, ".join(item_words).upper(),
        " ".join(item_words[:12]),
        " ".join(item_words[:11]),
    ]
    duplicate_items = make_benchmark_df(spark, [(7, " ".join(item_words))] * 2)
    report = report_contamination(
        make_corpus_df(spark, enumerate(texts)), duplicate_items
    )
    assert sorted(map(tuple, report.collect())) == [
        (0, True, 1.0, [(7, 1.0)]),
        (1, True, 0.8, [(7, 0.8)]),
        (2, False, 0.0, []),
    ]


@pytest.mark.parametrize("block_bytes", [2**25, 100])
def test_short_items_require_full_match_and_clean_rows_are_preserved(
    shuffling_spark, block_bytes
):
    items = make_benchmark_df(
        shuffling_spark, [(None, "blue whale"), (1, None), (2, ""), (3, "?!")]
    )
    clean_rows = [*edge_case_rows(), (20, "a blue sea whale")]
    docs = make_corpus_df(
        shuffling_spark,
        [*clean_rows, (None, "Blue whale."), (20, "the blue whale sings")],
    )
    result = drop_contaminated(
        docs, items, ContaminationConfig(block_bytes=block_bytes)
    )
    assert bag(result, "doc_id", "text") == Counter(clean_rows)
    assert_extra_columns_preserved(result)


def test_single_block_decontamination_avoids_shuffle(shuffling_spark, capsys):
    items = make_benchmark_df(shuffling_spark, [(1, "blue whale")])
    drop_contaminated(
        make_corpus_df(shuffling_spark, edge_case_rows()), items
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_empty_corpus_or_benchmark(spark):
    assert drop_contaminated(
        make_corpus_df(spark, edge_case_rows()), make_benchmark_df(spark, [])
    ).count() == len(edge_case_rows())
    assert (
        report_contamination(
            make_corpus_df(spark, []), make_benchmark_df(spark, [(1, "item")])
        ).collect()
        == []
    )
