"""Quality filters based on the fraction of a text made up of repeated n-grams and lines."""

from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.execution import apply_text_udf
from tillbook.llm.words import (
    RaggedArray,
    WordSpans,
    count_per_text,
    hash_spans,
    is_one_of,
    mix_hashes,
    sizes_to_offsets,
    extend_rolling_hashes,
)

# Maximum allowed value of each repetition metric, from Rae et al., "Scaling Language
# Models: Methods, Analysis & Insights from Training Gopher" (2021), table A1.
THRESHOLDS = {
    "dup_line_share": 0.30,
    "dup_line_char_share": 0.20,
    "top_2gram_share": 0.20,
    "top_3gram_share": 0.18,
    "top_4gram_share": 0.16,
    "dup_5gram_share": 0.15,
    "dup_6gram_share": 0.14,
    "dup_7gram_share": 0.13,
    "dup_8gram_share": 0.12,
    "dup_9gram_share": 0.11,
    "dup_10gram_share": 0.10,
}

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WORDS = 5
_MAX_NGRAM_LENGTH = 10


def evaluate_repetition(
    docs: DataFrame,
    limits: Mapping[str, float] = THRESHOLDS,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Return `doc_id`, repetition metrics and a `kept` flag for each row, without a shuffle.

    Words are delimited by ASCII whitespace, and characters are the code points within words.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, characters and `#*$%&|<>` symbols.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line. `dup_line_share` and
      `dup_line_char_share` are their fractions of all non-blank lines and of all characters.
    - `n_repeat_words`: words in repeated 5-grams, including the first occurrence.
    - `dup_Ngram_share`: fraction of characters in repeated N-grams, counting overlaps once.
    - `top_Ngram_share`: occurrences times characters of the most frequent repeated N-gram (the
      longest if tied), as a fraction of all characters, capped at 1.

    `base_failed` flags texts with too few words or too many repeated words. `broken_rules` lists
    the metrics that exceed their `limits`. Null text is treated as empty: all metrics are zero
    and it fails. Every row is evaluated, including duplicates and rows with a null id.
    """
    fields = [f"{name}: long" for name in _COUNT_COLUMNS] + [
        f"{name}: double" for name in THRESHOLDS
    ]
    metrics = apply_text_udf(
        docs.sparkSession, _compute_metrics, f"struct<{', '.join(fields)}>"
    )
    metrics_df = docs.select("doc_id", metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )

    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    violations = {name: F.col(name) > limit for name, limit in limits.items()}
    violated_rules = F.array(
        *(F.when(is_violated, name) for name, is_violated in violations.items())
    )
    return metrics_df.select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (
            ~reduce(
                lambda acc, condition: acc | condition, violations.values(), base_failed
            )
        ).alias("kept"),
        F.array_join(violated_rules, ",").alias("broken_rules"),
        *THRESHOLDS,
    )


def _compute_metrics(texts: pa.Array) -> pa.StructArray:
    words = WordSpans(texts)
    hashes = words.hashes()
    is_continuation_byte = is_one_of(words.data, bytes(range(0x80, 0xC0)))
    continuation_counts = count_per_text(
        is_continuation_byte, np.append(words.starts, len(words.data))
    )
    char_offsets = sizes_to_offsets(words.ends - words.starts - continuation_counts)
    char_counts = np.diff(char_offsets[words.offsets])

    def sum_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    def compute_share(
        counts: np.ndarray, totals: np.ndarray = char_counts
    ) -> np.ndarray:
        return np.minimum(counts / np.maximum(totals, 1), 1.0)

    line_text_indices, line_chars, is_duplicate = _compute_line_stats(
        words, char_offsets
    )
    dup_line_counts = sum_per_text(line_text_indices[is_duplicate])
    metrics = {
        "n_words": hashes.sizes,
        "word_chars": char_counts,
        "n_symbols": count_per_text(is_one_of(words.data, _SYMBOLS), words.bounds),
        "n_dup_lines": dup_line_counts,
        "dup_line_share": compute_share(
            dup_line_counts, sum_per_text(line_text_indices)
        ),
        "dup_line_char_share": compute_share(
            sum_per_text(line_text_indices, line_chars * is_duplicate)
        ),
    }
    for length, starts, occurrences in _find_repeated_ngrams(hashes):
        text_indices = hashes.owners[starts]
        if length < _REPEAT_WORDS:
            packed_max = np.zeros(len(texts), np.int64)
            ngram_chars = char_offsets[starts + length] - char_offsets[starts]
            np.maximum.at(packed_max, text_indices, occurrences * 2**32 + ngram_chars)
            metrics[f"top_{length}gram_share"] = compute_share(
                np.multiply(*np.divmod(packed_max, 2**32))
            )
            continue
        # Truncate each n-gram at the start of the next repeated one to count overlaps only once.
        ends = np.minimum(starts + length, np.append(starts[1:], len(hashes.values)))
        covered_chars = sum_per_text(
            text_indices, char_offsets[ends] - char_offsets[starts]
        )
        metrics[f"dup_{length}gram_share"] = compute_share(covered_chars)
        if length == _REPEAT_WORDS:
            metrics["n_repeat_words"] = sum_per_text(text_indices, ends - starts)
    field_names = [*_COUNT_COLUMNS, *THRESHOLDS]
    return pa.StructArray.from_arrays(
        [metrics[name] for name in field_names], field_names
    )


def _compute_line_stats(
    words: WordSpans, char_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each non-blank line's text index, character count and within-text duplicate flag."""
    line_offsets = np.append(0, np.flatnonzero(is_one_of(words.data, b"\n")) + 1)
    char_counts = np.diff(char_offsets[np.searchsorted(words.starts, line_offsets)])
    starts = line_offsets[:-1][char_counts > 0]
    ends = line_offsets[1:][char_counts > 0]
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    keys = extend_rolling_hashes(
        mix_hashes(text_indices), hash_spans(words.data, starts, ends)
    )
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return text_indices, char_counts[char_counts > 0], is_duplicate


def _find_repeated_ngrams(
    words: RaggedArray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, start positions, counts) of n-grams repeated within a text, from bigrams up.

    An n-gram can repeat only if its prefix does, so only those rolling hashes are extended.
    """
    starts = np.arange(len(words.values))
    text_ends = words.offsets[1:][words.owners]
    keys = extend_rolling_hashes(mix_hashes(words.owners), words.values)
    for length in range(2, _MAX_NGRAM_LENGTH + 1):
        in_bounds = starts + length <= text_ends[starts]
        starts = starts[in_bounds]
        keys = extend_rolling_hashes(keys[in_bounds], words.values[starts + length - 1])
        _, ngram_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        keys = keys[is_repeated]
        yield length, starts, counts[ngram_ids[is_repeated]]
