"""Test repetition metrics against a reference implementation that compares n-grams directly."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    make_corpus_df,
    ngrams,
    edge_case_rows,
    generate_words,
    load_sample_rows,
)
from tests.support import bag
from tillbook.llm.repetition import THRESHOLDS, evaluate_repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text):
    words = WORD.findall(text)
    word_chars = sum(map(len, words))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_share": len(duplicate_lines) / max(len(lines), 1),
        "dup_line_char_share": len("".join(WORD.findall(" ".join(duplicate_lines))))
        / max(word_chars, 1),
    }
    for n in range(2, 11):
        grams = ngrams(words, n)
        counts = {gram: count for gram, count in Counter(grams).items() if count > 1}
        repeated_positions = {
            i + k for i, gram in enumerate(grams) if gram in counts for k in range(n)
        }
        if n < 5:
            count, gram_chars = max(
                ((c, len("".join(g))) for g, c in counts.items()), default=(0, 0)
            )
            metrics[f"top_{n}gram_share"] = min(
                count * gram_chars / max(word_chars, 1), 1
            )
        else:
            metrics[f"dup_{n}gram_share"] = sum(
                len(words[i]) for i in repeated_positions
            ) / max(word_chars, 1)
        if n == 5:
            metrics["n_repeat_words"] = len(repeated_positions)
    base_failed = len(words) < 10 or 100 * metrics["n_repeat_words"] > 20 * len(words)
    violations = ",".join(
        name for name, threshold in THRESHOLDS.items() if metrics[name] > threshold
    )
    return metrics | {
        "base_failed": base_failed,
        "kept": not (base_failed or violations),
        "broken_rules": violations,
    }


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "é ", "#|", "\n", "\r\n"], k=n)) for n in range(120)
    ]
    texts = [
        text for _, text in edge_case_rows() + load_sample_rows(spark)
    ] + repetitive_texts
    for row in evaluate_repetition(make_corpus_df(spark, enumerate(texts))).collect():
        expected = reference_metrics(texts[row.doc_id] or "") | {"doc_id": row.doc_id}
        assert row.asDict() == pytest.approx(expected)


def test_base_rules_fail_only_beyond_thresholds(spark):
    repeated_phrase = generate_words("refrain", 5)
    texts = {
        9: generate_words(9, 9),
        10: generate_words(10, 10),
        49: repeated_phrase + generate_words(49, 39) + repeated_phrase,
        50: repeated_phrase + generate_words(50, 40) + repeated_phrase,
    }
    docs_df = make_corpus_df(
        spark, ((n_words, " ".join(words)) for n_words, words in texts.items())
    )
    results = bag(evaluate_repetition(docs_df), "doc_id", "base_failed", "kept")
    assert set(results) == {(9, 1, 0), (10, 0, 1), (49, 1, 0), (50, 0, 0)}
    assert bag(evaluate_repetition(docs_df, limits={}).filter("kept"), "doc_id") == {
        (10,): 1,
        (50,): 1,
    }


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "none"])
def test_returns_one_result_per_input_row(spark, rows):
    assert bag(evaluate_repetition(make_corpus_df(spark, rows)), "doc_id") == Counter(
        row[:1] for row in rows
    )
