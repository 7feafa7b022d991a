"""Detect short license notices with typo-tolerant matching.

A notice that allows k edits is split into k + 1 seeds. At least one seed must be unedited, so a single
exact multi-pattern search finds every candidate position. The slow fuzzy match runs only on candidates.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import islice, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.execution import apply_text_udf
from tillbook.llm.words import ALPHANUMERIC

# Phrases whose exact matches are counted, mapped to their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Names and opening words of widely used licenses, mapped to their labels.
NOTICES = {
    "GNU Affero General Public License": "agpl",
    "Apache License, Version 2.0": "apache",
    "Licensed under the Apache License": "apache",
    "Redistribution and use in source and binary forms": "bsd",
    "under the BSD License": "bsd",
    "Creative Commons Attribution": "cc-by",
    "CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 1.0 Universal": "cc0",
    "Eclipse Public License": "epl",
    "GNU Free Documentation License": "gfdl",
    "GNU Lesser General Public License": "lgpl",
    "Permission is hereby granted, free of charge": "mit",
    "the MIT License": "mit",
    "Mozilla Public License": "mpl",
    "released into the public domain": "public-domain",
}

_WORD_PATTERN = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in bytes(range(256)).lower()
)
_SPAN_ARROW_TYPE = pa.struct(
    [("label", pa.string()), ("is_base", pa.bool_())]
    + [(name, pa.int64()) for name in ("word", "start", "end", "edits")]
    + [("similarity", pa.float64())]
)
_SCAN_ARROW_TYPE = pa.struct(
    [("n_words", pa.int64()), ("spans", pa.list_(_SPAN_ARROW_TYPE))]
)
_SCAN_SPARK_TYPE = (
    "struct<n_words: long, spans: array<struct<label: string, is_base: boolean,"
    " word: long, start: long, end: long, edits: long, similarity: double>>>"
)


class Notice(NamedTuple):
    """A normalized phrase and the maximum number of character edits allowed in a match."""

    phrase: str
    label: str
    is_base: bool
    max_edits: int


def scan_licenses(
    docs: DataFrame,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
    notices: Mapping[str, str] = NOTICES,
    chars_per_edit: int = 11,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, license notice `spans` and summary columns.

    Texts and phrases are normalized before matching: A-Z is lowercased, ASCII punctuation acts as a
    separator, and words are joined by single spaces. A match allows one edit per `chars_per_edit`
    characters of the phrase and must start and end on word boundaries. Each span has a `label`, the
    index of its first `word`, `start` and `end` code point offsets, `edits` and `similarity`.

    `n_base`, `first_word`, `last_word` and `base_labels` cover only exact matches of base phrases.
    `labels` covers all spans, and `score` is their maximum similarity. A null or empty text has no
    spans, no labels and a score of 0. Every row is scanned, including duplicates and rows with a
    null id, and no shuffle is needed.
    """
    catalog = tuple(
        Notice(normalized, label, is_base, len(normalized) // chars_per_edit)
        for is_base, phrases in ((True, base_phrases), (False, notices))
        for phrase, label in phrases.items()
        if (normalized := normalize_text(phrase))
    )

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(text, catalog) for text in texts.to_pylist()], _SCAN_ARROW_TYPE
        )

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")

    scanned = docs.select(
        "doc_id",
        apply_text_udf(docs.sparkSession, scan_batch, _SCAN_SPARK_TYPE).alias("scan"),
    )
    spans = F.col("scan.spans")
    base_spans = F.filter(spans, lambda span: span["is_base"])
    return scanned.select(
        "doc_id",
        "scan.n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["word"]).alias("first_word"),
        F.array_max(base_spans["word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        F.coalesce(F.array_max(spans["similarity"]), F.lit(0.0)).alias("score"),
        spans.alias("spans"),
    )


def normalize_text(text: str) -> str:
    """Lowercase A-Z and join the words of the text with single spaces."""
    return b" ".join(text.encode().translate(_NORMALIZATION_TABLE).split()).decode()


def scan_text(text: str, catalog: Sequence[Notice]) -> tuple[int, list[tuple]]:
    """Return the word count of a text and its notice spans, sorted by position."""
    normalized = f" {normalize_text(text)} "
    matches = sorted(_find_best_matches(normalized, catalog))
    word_ranges, word_index, cursor = [], 0, 1
    for start, end, *_ in matches:
        word_index = word_index + normalized.count(" ", cursor, start)
        cursor = start
        word_ranges.append((word_index, word_index + normalized.count(" ", start, end)))
    endpoints = {index for word_range in word_ranges for index in word_range}
    words = islice(_WORD_PATTERN.finditer(text), max(endpoints, default=-1) + 1)
    word_offsets = {
        index: match.span() for index, match in enumerate(words) if index in endpoints
    }
    spans = []
    for (first, last), (*_, edits, notice) in zip(word_ranges, matches, strict=True):
        bounds = (word_offsets[first][0], word_offsets[last][1])
        similarity = 1 - edits / len(notice.phrase)
        spans.append(
            (
                notice.label,
                notice.is_base and not edits,
                first,
                *bounds,
                edits,
                similarity,
            )
        )
    return normalized.count(" ") - 1 if normalized.strip(" ") else 0, spans


def _find_best_matches(
    normalized: str, catalog: Sequence[Notice]
) -> Iterator[tuple[int, int, int, Notice]]:
    """Yield all exact matches, and fuzzy matches that overlap no better match of the same notice."""
    candidates: dict[Notice, set[int]] = {}
    for last_index, seeds in (
        _build_seed_automaton(catalog).iter(normalized) if catalog else ()
    ):
        for notice, seed_end in seeds:
            candidates.setdefault(notice, set()).add(last_index + 1 - seed_end)
    for notice, starts in candidates.items():
        covered: set[int] = set()
        verified = {
            match
            for start in starts
            if (match := _verify_fuzzy_match(normalized, notice, start))
        }
        for edits, start, end in sorted(verified):
            if not edits or covered.isdisjoint(range(start, end)):
                covered.update(range(start, end))
                yield start, end, edits, notice


def _verify_fuzzy_match(
    normalized: str, notice: Notice, start: int
) -> tuple[int, int, int] | None:
    """Return (edits, start, end) for the match near `start` with the fewest edits, or None."""
    margin = notice.max_edits + 1
    window = max(start - margin, 0), start + len(notice.phrase) + margin
    for edits in range(notice.max_edits + 1):
        if match := _fuzzy_pattern(notice.phrase, edits).search(normalized, *window):
            return edits, match.start() + 1, match.end() - 1
    return None


@lru_cache(maxsize=4096)
def _fuzzy_pattern(phrase: str, edits: int) -> regex.Pattern:
    return regex.compile(f" (?:{regex.escape(phrase)}){{e<={edits}}} ")


@lru_cache(maxsize=1)
def _build_seed_automaton(catalog: Sequence[Notice]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton mapping each seed to its (notice, seed end offset) pairs."""
    automaton = ahocorasick.Automaton()
    for notice in catalog:
        n_seeds = notice.max_edits + 1
        for start, end in pairwise(
            len(notice.phrase) * i // n_seeds for i in range(n_seeds + 1)
        ):
            seed = notice.phrase[start:end]
            automaton.add_word(seed, [*automaton.get(seed, []), (notice, end)])
    automaton.make_automaton()
    return automaton
