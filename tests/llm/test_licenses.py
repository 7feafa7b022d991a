"""Tests for license detection, checked against a naive search. Misspelled notices are synthetic."""

import random
import re
import string
from collections import Counter

from tests.llm.corpora import make_corpus_df, ngrams, edge_case_rows, load_sample_rows
from tests.support import bag
from tillbook.llm.licenses import BASE_PHRASES, Notice, scan_licenses, scan_text

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_base_metrics(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
    matches = {
        start: label
        for phrase, label in BASE_PHRASES.items()
        for start, ngram in enumerate(ngrams(words, len(phrase.split())))
        if " ".join(ngram) == phrase
    }
    position_bounds = min(matches, default=None), max(matches, default=None)
    return (
        len(words),
        len(matches),
        *position_bounds,
        ",".join(sorted(set(matches.values()))),
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_base_phrase_metrics_match_reference(spark):
    tricky_texts = [
        "CC-BY cc_by\ncc cc by by, ecc by, cc bye, cc by",
        "ALL\x00RIGHTS...reserved; all rights reservedé; all rights reserve",
        "Lesser General Public License general public license",
        "all rights reserved " * 2_000,
    ]
    rows = (
        edge_case_rows()
        + load_sample_rows(spark, "sf0.01")
        + list(enumerate(tricky_texts))
    )
    results = scan_licenses(make_corpus_df(spark, rows)).collect()
    assert Counter(row[:6] for row in results) == Counter(
        (n, *reference_base_metrics(t or "")) for n, t in rows
    )
    for row in results:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0.9 <= row.score <= 1 if row.labels else row.score == 0


def test_reports_misspelled_notices_with_edit_distances_and_spans(spark):
    text = "Éé \U0001f600: All rigts reserved! See the (Mozila Public\nLicence)."
    (row,) = scan_licenses(make_corpus_df(spark, [(1, text)])).collect()
    assert [(s.label, s.word, text[s.start : s.end], s.edits) for s in row.spans] == [
        ("reserved", 2, "All rigts reserved", 1),
        ("mpl", 7, "Mozila Public\nLicence", 2),
    ]
    assert (row.n_base, row.base_labels) == (0, "")
    assert (row.labels, row.score) == ("mpl,reserved", 1 - 1 / 19)


def test_distinguishes_similar_license_names(spark):
    texts = ["under the ISC License", "CC BY-ND 4.0", "Released under the MIT Licence."]
    actual = bag(
        scan_licenses(make_corpus_df(spark, enumerate(texts))), "doc_id", "labels"
    )
    assert set(actual) == {(0, ""), (1, "cc-by,cc-by-nd"), (2, "mit")}


def test_seed_filter_finds_all_matches_within_max_edit_distance():
    rng = random.Random(1)
    notice = Notice("licensed under the apache license", "apache", False, 3)
    for _ in range(400):
        chars = list(notice.phrase)
        for _ in range(rng.randrange(6)):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randrange(2)] = rng.choice(
                ["", "x", "e", " ", "é"]
            )
        words = f"some {''.join(chars)} more".split()
        candidates = (
            " ".join(ngram) for size in range(2, 9) for ngram in ngrams(words, size)
        )
        min_distance = min(
            edit_distance(candidate, notice.phrase) for candidate in candidates
        )
        distances = [span[5] for span in scan_text(" ".join(words), (notice,))[1]]
        assert distances == [min_distance] * (min_distance <= 3), words


def test_empty_corpus_returns_no_rows(spark):
    assert scan_licenses(make_corpus_df(spark, [])).collect() == []
