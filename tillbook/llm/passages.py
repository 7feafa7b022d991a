"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Compute MinHash signatures for every passage using compact windows, one per band of hash functions.
2. Treat passages whose signature occurs in multiple documents as candidates, and group them by the
   earliest of those documents, their `source`.
3. Within each group, find the earliest document containing each shingle. A candidate is verified
   if enough of its shingles first appear in an earlier document.

Step 3 checks each candidate against all earlier candidates in its group at once. This avoids
generating pairs without skipping any comparison, even if a third of the corpus shares one passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.compact_windows import compute_signature_runs
from tillbook.llm.execution import (
    with_group_aggregates,
    map_text_batches,
    select_texts,
    row_struct,
    sanitize_text,
    workspace,
)
from tillbook.llm.words import (
    SHINGLE_WORDS,
    RaggedArray,
    WordSpans,
    mix_hashes,
    hash_multipliers,
    sizes_to_offsets,
    extend_rolling_hashes,
    shingles,
)
from tillbook.sources.scratch import Scratch, materialize

_SPANS_TYPE = "array<struct<start: int, end: int, n_words: int, source_doc_id: long>>"


@dataclass(frozen=True)
class PassageDedupConfig:
    """Thresholds and search parameters for passage deduplication.

    A repeated passage has at least `min_words` words, and at least a `similarity` fraction of its
    shingles are repeated. It is a candidate if it matches another passage on all `band_hashes`
    MinHashes in any of the `bands`. Exact duplicates always do. With the defaults, recall is 98% for
    a 50-word passage with a Jaccard similarity of 0.8, and longer passages get more chances to match.
    """

    min_words: int = 50
    similarity: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 4
    band_hashes: int = 2

    def __post_init__(self) -> None:
        if not (0 < self.similarity <= 1 and 0 < self.shingle_words <= self.min_words):
            raise ValueError(
                "similarity must be in (0, 1], and a passage must hold a shingle"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def find_repeated_passages(
    docs: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return `doc_id`, `text_hash` and sorted `spans` for each text with repeated passages.

    Each span has UTF-8 byte offsets `start` and `end`, `n_words`, and its group's `source_doc_id`.
    Words are split on ASCII whitespace and compared exactly. Earlier means a smaller id, so the
    first occurrence is never reported, nor are repeats within a document or across rows with the
    same id. Rows with a null id and texts that are null or too short are ignored.
    """
    texts = select_texts(docs).filter(F.col("doc_id").isNotNull())
    with workspace(docs.sparkSession) as scratch:
        regions = _find_candidate_regions(texts, rule, scratch)
        hashed = texts.join(regions, "doc_id").withColumn(
            "text_hash", F.xxhash64("text")
        )
        candidates = scratch.store(hashed.dropDuplicates(["doc_id", "text_hash"]))
        postings = map_text_batches(
            candidates,
            partial(_emit_candidate_shingles, rule),
            "key long, doc_id long, leads boolean",
        )
        first_seen = postings.groupBy("key").agg(
            F.min("doc_id").alias("doc_id"), F.bool_or("leads").alias("leads")
        )
        not_in_source = first_seen.filter(~F.col("leads"))
        new_keys = not_in_source.groupBy("doc_id").agg(
            F.sort_array(F.collect_list("key")).alias("own")
        )
        has_earlier_source = F.array_min("regions.source") < F.col("doc_id")
        to_verify = candidates.filter(has_earlier_source).join(
            new_keys, "doc_id", "left"
        )
        schema = f"doc_id long, text_hash long, spans {_SPANS_TYPE}"
        verified = map_text_batches(
            to_verify, partial(_verify_candidates, rule), schema
        )
        return materialize(verified.filter(F.size("spans") > 0))


def report_repeated_passages(
    docs: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `has_repeats`, `removed_words`, `spans` and deduplicated `text`."""
    removed_words = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda total, span: total + span.n_words
    )
    return _remove_repeated_spans(docs, rule).select(
        "row.doc_id",
        (F.size("spans") > 0).alias("has_repeats"),
        removed_words.alias("removed_words"),
        "spans",
        "row.text",
    )


def remove_repeated_passages(
    docs: DataFrame,
    rule: PassageDedupConfig = PassageDedupConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Remove repeated passages from `text` and drop rows that lose all their words.

    Text outside the spans is preserved byte for byte, as are null and empty texts. In modified
    rows, `length_column` is set to the remaining character count.
    """
    row = F.col("row")
    is_unchanged = F.size("spans") == 0
    deduplicated = _remove_repeated_spans(docs, rule).filter(
        is_unchanged | row["text"].rlike(r"\S")
    )
    if length_column in docs.columns:
        length = F.when(is_unchanged, row[length_column]).otherwise(
            F.length(row["text"])
        )
        row = row.withField(length_column, length)
    return deduplicated.select(row.alias("row")).select("row.*")


def _remove_repeated_spans(docs: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Return each `row` with its text deduplicated, along with the removed `spans`."""
    keyed = docs.select(
        row_struct(docs), "doc_id", F.xxhash64(sanitize_text()).alias("text_hash")
    )
    # The spans scale with the corpus, so never broadcast them; a shuffle hash join avoids a sort.
    repeats = find_repeated_passages(docs, rule).hint("shuffle_hash")
    joined = keyed.join(repeats, ["doc_id", "text_hash"], "left")
    spans = F.col("spans")
    remaining_text = _text_outside_spans(sanitize_text("row.text"), spans)
    text = F.when(spans.isNull(), F.col("row.text")).otherwise(remaining_text)
    return joined.select(
        F.col("row").withField("text", text).alias("row"),
        F.coalesce(spans, F.array().cast(_SPANS_TYPE)).alias("spans"),
    )


def _text_outside_spans(text: Column, spans: Column) -> Column:
    """Concatenate the text before, between and after the spans."""

    def concat_gaps(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(text_bytes))
        segments = F.zip_with(
            starts, ends, lambda start, end: text_bytes.substr(start + 1, end - start)
        )
        return F.array_join(segments.cast("array<string>"), "")

    # Bind the text as a lambda argument so it is cast to binary once instead of once per span.
    return F.transform(F.array(text.cast("binary")), concat_gaps)[0]


def _find_candidate_regions(
    texts: DataFrame, rule: PassageDedupConfig, output_scratch: Scratch
) -> DataFrame:
    """Return each document's `regions`: ranges of passage starts whose signature another document shares."""
    with Scratch(texts.sparkSession) as scratch:
        schema = "signature long, doc_id long, first int, more int"
        runs = scratch.store(
            map_text_batches(texts, partial(_compute_signatures, rule), schema)
        )
        annotated = with_group_aggregates(
            runs, "signature", source=F.min("doc_id"), latest=F.max("doc_id")
        )
        shared_runs = annotated.filter(F.col("source") < F.col("latest"))
        regions = F.collect_set(F.struct("source", "first", "more")).alias("regions")
        return output_scratch.store(shared_runs.groupBy("doc_id").agg(regions))


def _compute_signatures(
    rule: PassageDedupConfig, batch: pa.RecordBatch
) -> dict[str, object]:
    """Emit one row per signature run, covering the passage at word `first` and the next `more` passages."""
    tokens = shingles(WordSpans(batch["text"]).hashes(), rule.shingle_words)
    bands = hash_multipliers(rule.bands * rule.band_hashes).reshape(rule.bands, -1)
    runs = [compute_signature_runs(tokens, band, rule.width) for band in bands]
    signature, first, last = map(np.concatenate, zip(*runs, strict=True))
    rows = tokens.owners[first]
    return {
        "signature": signature.view(np.int64),
        "doc_id": batch["doc_id"].take(rows),
        "first": first - tokens.offsets[rows],
        "more": last - first,
    }


def _merge_candidate_regions(
    rule: PassageDedupConfig, batch: pa.RecordBatch, words: WordSpans
) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Merge overlapping regions per row and source, yielding (row, source, first word, shingle keys).

    Each key is a shingle hash scoped to its source group.
    """
    tokens = shingles(words.hashes(), rule.shingle_words)
    rows = np.repeat(np.arange(len(batch)), batch["regions"].value_lengths().to_numpy())
    sources, starts, n_extra = (
        field.to_numpy() for field in batch["regions"].flatten().flatten()
    )
    order = np.lexsort((starts, sources, rows))
    # Drop out-of-bounds regions, which can come from a different text with the same id.
    order = order[(starts + n_extra + rule.width <= tokens.sizes[rows])[order]]
    if not len(order):
        return
    rows = rows[order]
    sources = sources[order]
    starts = starts[order]
    n_extra = n_extra[order]
    offsets = 2**32 * sizes_to_offsets(
        (rows[1:] != rows[:-1]) | (sources[1:] != sources[:-1])
    )
    heads, ends = _merge_intervals(
        offsets + starts, offsets + starts + n_extra + rule.width
    )
    source_hashes = mix_hashes(sources[heads])[:, None]
    for head, end, source_hash in zip(
        heads, ends - offsets[heads], source_hashes, strict=True
    ):
        keys = extend_rolling_hashes(
            source_hash, tokens[rows[head]][starts[head] : end]
        )
        yield rows[head], sources[head], starts[head], keys.view(np.int64)


def _emit_candidate_shingles(
    rule: PassageDedupConfig, batch: pa.RecordBatch
) -> dict[str, object]:
    """Emit one row per candidate shingle, with `leads` set if its document is the group's source."""
    regions = list(_merge_candidate_regions(rule, batch, WordSpans(batch["text"])))
    if not regions:
        return {"key": [], "doc_id": [], "leads": []}
    rows, sources, _, keys = zip(*regions, strict=True)
    doc_ids = batch["doc_id"].to_numpy()[list(rows)]
    sizes = list(map(len, keys))
    return {
        "key": np.concatenate(keys),
        "doc_id": np.repeat(doc_ids, sizes),
        "leads": np.repeat(doc_ids == sources, sizes),
    }


def _verify_candidates(
    rule: PassageDedupConfig, batch: pa.RecordBatch
) -> dict[str, object]:
    """Return each row's verified spans. `own` lists the shingle keys not seen in any earlier document."""
    words = WordSpans(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    new_keys = RaggedArray(
        batch["own"].values.to_numpy(), batch["own"].offsets.to_numpy()
    )
    matches: list[list[tuple[int, int, int]]] = [[] for _ in doc_ids]
    for row, source, first_word, keys in _merge_candidate_regions(rule, batch, words):
        if source == doc_ids[row]:
            continue
        is_repeated = new_keys[row].searchsorted(keys) == new_keys[row].searchsorted(
            keys, "right"
        )
        if np.count_nonzero(is_repeated) / rule.width >= rule.similarity:
            starts, ends = _find_dense_spans(rule, is_repeated)
            matches[row] += [
                (*span, source) for span in zip(first_word + starts, first_word + ends)
            ]
    spans = [
        _to_byte_spans(sorted(ranges), words, words.offsets[row])
        for row, ranges in enumerate(matches)
    ]
    return {"doc_id": doc_ids, "text_hash": batch["text_hash"], "spans": spans}


def _find_dense_spans(
    rule: PassageDedupConfig, is_repeated: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word ranges of passages that meet the similarity threshold, trimmed to repeated shingles."""
    repeated = np.flatnonzero(is_repeated)
    prefix_sums = sizes_to_offsets(is_repeated)
    repeat_ratios = (
        prefix_sums[rule.width :] - prefix_sums[: -rule.width]
    ) / rule.width
    dense = np.flatnonzero(repeat_ratios >= rule.similarity)
    starts = repeated[prefix_sums[dense]]
    heads, ends = _merge_intervals(
        starts, repeated[prefix_sums[dense + rule.width] - 1] + rule.shingle_words
    )
    meets_min_length = ends - starts[heads] >= rule.min_words
    return starts[heads][meets_min_length], ends[meets_min_length]


def _to_byte_spans(
    spans: list[tuple[int, int, int]], words: WordSpans, word_offset: int
) -> list[tuple]:
    """Merge the sorted word ranges of the text starting at `word_offset` and convert them to byte spans."""
    if not spans:
        return []
    starts, ends, sources = np.array(spans, np.int64).T
    heads, ends = _merge_intervals(starts, ends)
    text_start = words.bounds[
        np.searchsorted(words.bounds, words.starts[word_offset], "right") - 1
    ]
    start_bytes = words.starts[word_offset + starts[heads]]
    end_bytes = words.ends[word_offset + ends - 1]
    fields = (
        start_bytes - text_start,
        end_bytes - text_start,
        ends - starts[heads],
        sources[heads],
    )
    return list(zip(*(field.tolist() for field in fields), strict=True))


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping sorted intervals, returning each merged range's first input index and its end."""
    if not len(starts):
        return starts, ends
    heads = np.flatnonzero(
        np.append(True, starts[1:] >= np.maximum.accumulate(ends)[:-1])
    )
    return heads, np.maximum.reduceat(ends, heads)
