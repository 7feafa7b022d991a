"""Detection of benchmark contamination in training documents using size-partitioned MinHash.

A short item has near-zero Jaccard similarity with a long document that contains it. Following
Zhu et al., "LSH Ensemble" (2016), items are therefore partitioned by size, and each partition is
probed with the MinHash values of document windows as wide as its largest item. If a document
contains an item's minimum-hash shingle, that shingle is also the minimum of its window with
probability at least 1/3. Every candidate is verified against the whole document.

Items generated from the same template collide in oversized buckets. A document that hits such a
bucket is compared only with items it also shares a rare shingle with (prefix filtering). Each item
indexes one more rare shingle than a match may be missing, so this adds no false negatives.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.execution import (
    map_text_batches,
    apply_text_udf,
    select_texts,
    row_struct,
    sanitize_text,
)
from tillbook.llm.words import (
    ALPHANUMERIC,
    SHINGLE_WORDS,
    RaggedArray,
    WordSpans,
    hash_multipliers,
    sizes_to_offsets,
    concat_ranges,
    shingles,
)
from tillbook.sources.scratch import materialize

_NON_ASCII_PUNCTUATION = r"[^\pL\pM\pN\x00-\x7f]"
_ITEM_OVERHEAD_BYTES = 100
# Buckets above this size are oversized. The sentinel below represents all items in such buckets.
_MAX_BUCKET_ITEMS = 16
_OVERSIZED_BUCKET = -1


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for matching benchmark items against documents.

    A document matches an item if it has at least a `containment` fraction of the item's distinct
    shingles, ignoring case and punctuation. An item shorter than `shingle_words` words is a single
    shingle, and an item without words matches nothing. `miss_rate` bounds the false negative rate.
    Items are indexed in blocks of about `block_bytes`, with one pass over the corpus per block.
    """

    containment: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    miss_rate: float = 1e-4
    block_bytes: int = 32 * 2**20

    def __post_init__(self) -> None:
        if not 0 < self.containment <= 1:
            raise ValueError("containment must be in (0, 1]")

    @property
    def hash_functions(self) -> np.ndarray:
        """Enough hash multipliers to meet `miss_rate` for the worst-case item in a partition."""
        count = math.ceil(math.log(self.miss_rate) / math.log(1 - self.containment / 3))
        return hash_multipliers(count).astype(np.uint32)


class BenchmarkIndex:
    """Shingle and MinHash index over a block of benchmark items."""

    def __init__(self, items: pa.Table, config: ContaminationConfig):
        self.rule = config
        self.ids = items["item_id"].combine_chunks()
        self._shingles: dict[int, np.ndarray] = {}
        words = _hash_words(items["text"].combine_chunks())
        items_by_partition = defaultdict(list)
        widths = np.minimum(words.sizes, config.shingle_words)
        for width in np.unique(widths[widths > 0]).tolist():
            tokens = shingles(words, width)
            for item in np.flatnonzero(widths == width).tolist():
                self._shingles[item] = np.unique(tokens[item])
                items_by_partition[
                    width, 2 ** (len(self._shingles[item]) - 1).bit_length()
                ].append(item)

        # Shingle width -> window size -> sorted MinHash values and their items, per hash function.
        self._partitions: dict[int, dict[int, tuple[np.ndarray, np.ndarray]]] = (
            defaultdict(dict)
        )
        multipliers = config.hash_functions[:, None]
        oversized_bucket_items = set()
        for (width, window_size), item_indices in items_by_partition.items():
            truncated_hashes = (
                self._shingles[item].astype(np.uint32) for item in item_indices
            )
            minhashes = np.column_stack(
                [(multipliers * hashes).min(axis=1) for hashes in truncated_hashes]
            )
            sorted_hashes = np.sort(minhashes)
            sorted_items = np.array(item_indices)[np.argsort(minhashes)]
            self._partitions[width][window_size] = sorted_hashes, sorted_items
            for hashes, hash_items in zip(sorted_hashes, sorted_items, strict=True):
                oversized_bucket_items.update(
                    hash_items[
                        _find_equal_ranges(hashes, hashes)[1] > _MAX_BUCKET_ITEMS
                    ].tolist()
                )
        self._rare, self._rare_items = self._rarest_shingles(
            sorted(oversized_bucket_items)
        )

    def search(self, texts: pa.Array) -> list[tuple[int, int, float]]:
        """Return (text index, item index, containment) for every match."""
        matches = []
        for text_idx, text_shingles, items in self.candidates(texts):
            for item in items:
                item_shingles = self._shingles[item]
                is_found = (
                    text_shingles.take(
                        text_shingles.searchsorted(item_shingles), mode="clip"
                    )
                    == item_shingles
                )
                if (containment := is_found.mean()) >= self.rule.containment:
                    matches.append((text_idx, item, containment))
        return matches

    def candidates(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, set[int]]]:
        """Yield (text index, sorted text shingles, candidate items) for each shingle width."""
        words = _hash_words(texts)
        for width, partitions in self._partitions.items():
            tokens = shingles(words, width)
            candidates = defaultdict(set)
            for window_size, (minhashes, item_indices) in partitions.items():
                for text_idx, item in self._probe(
                    tokens, window_size, minhashes, item_indices
                ):
                    candidates[text_idx].add(item)
            for text_idx, items in candidates.items():
                text_shingles = np.sort(tokens[text_idx])
                if _OVERSIZED_BUCKET in items:
                    positions = concat_ranges(
                        *_find_equal_ranges(self._rare, np.unique(text_shingles))
                    )
                    items.update(self._rare_items[positions].tolist())
                yield text_idx, text_shingles, items - {_OVERSIZED_BUCKET}

    def _rarest_shingles(self, items: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted rare shingles and their items, enough that every match contains one."""
        sizes = np.array([len(self._shingles[item]) for item in items], np.int64)
        hashes = np.concatenate(
            [np.empty(0, np.uint64), *map(self._shingles.get, items)]
        )
        item_indices = np.repeat(np.array(items, np.int64), sizes)
        rarity_order = np.lexsort(
            (_find_equal_ranges(np.sort(hashes), hashes)[1], item_indices)
        )
        max_missing = np.floor(sizes * (1 - self.rule.containment) + 1e-6).astype(
            np.int64
        )
        selected = rarity_order[
            concat_ranges(
                sizes_to_offsets(sizes)[:-1], np.minimum(max_missing + 1, sizes)
            )
        ]
        selected = selected[np.argsort(hashes[selected])]
        return hashes[selected], item_indices[selected]

    def _probe(
        self,
        tokens: RaggedArray,
        window_size: int,
        minhashes: np.ndarray,
        item_indices: np.ndarray,
    ) -> set[tuple[int, int]]:
        """Return a partition's (text, item) pairs where a window shares a MinHash with the item."""
        text_indices = np.flatnonzero(
            tokens.sizes > self.rule.containment * window_size / 2
        )
        window_counts = -(-tokens.sizes[text_indices] // window_size)
        window_to_text = np.repeat(text_indices, window_counts)
        starts = tokens.offsets[window_to_text] + window_size * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        positions = np.minimum(
            starts + np.arange(window_size)[:, None],
            tokens.offsets[window_to_text + 1] - 1,
        )
        windows = tokens.values.astype(np.uint32)[positions]
        pairs = set()
        for multiplier, sorted_hashes, items in zip(
            self.rule.hash_functions, minhashes, item_indices, strict=True
        ):
            window_minhashes = (windows * multiplier).min(axis=0)
            bucket_starts = np.searchsorted(sorted_hashes, window_minhashes)
            hits = np.flatnonzero(
                sorted_hashes.take(bucket_starts, mode="clip") == window_minhashes
            )
            bucket_sizes = (
                np.searchsorted(sorted_hashes, window_minhashes[hits], "right")
                - bucket_starts[hits]
            )
            is_oversized = bucket_sizes > _MAX_BUCKET_ITEMS
            pairs.update(
                (text_idx, _OVERSIZED_BUCKET)
                for text_idx in window_to_text[hits[is_oversized]].tolist()
            )
            bucket_sizes[is_oversized] = 0
            candidate_items = items[
                concat_ranges(bucket_starts[hits], bucket_sizes)
            ].tolist()
            pairs.update(
                zip(
                    np.repeat(window_to_text[hits], bucket_sizes).tolist(),
                    candidate_items,
                    strict=True,
                )
            )
        return pairs


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `item_id` and exact `containment` for each row-item match.

    `benchmark_df` has an integer `item_id` and a `text`, and is deduplicated. Null texts on
    either side match nothing, and null IDs are reported as null. Documents are not shuffled.
    """
    return _search_blocks(docs_df, _split_benchmark(benchmark_df, config), config)


def report_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """For each row's `doc_id`, report a `contaminated` flag, max `containment` and its `items`."""
    matches_by_doc = find_contamination(docs_df, benchmark_df, config).groupBy(
        F.col("doc_id").alias("leaked_id")
    )
    summary_df = matches_by_doc.agg(
        F.max("containment").alias("containment"),
        F.sort_array(F.collect_set(F.struct("item_id", "containment"))).alias("items"),
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("leaked_id"))
    return (
        docs_df.select("doc_id")
        .join(summary_df, join_condition, "left")
        .select(
            "doc_id",
            F.col("items").isNotNull().alias("contaminated"),
            F.coalesce("containment", F.lit(0.0)).alias("containment"),
            F.coalesce("items", F.array()).alias("items"),
        )
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the uncontaminated rows unchanged, including those with null or empty text.

    The first block of items is applied as a filter during the scan. An anti join against the
    matches is only needed if the benchmark has more than one block.
    """
    first_block, *remaining_blocks = _split_benchmark(benchmark_df, config)
    index = docs_df.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(first_block.toArrow(), config)
    )

    def is_clean(texts: pa.Array) -> pa.Array:
        contaminated_indices = [text_idx for text_idx, *_ in index.value.search(texts)]
        return pa.array(
            np.isin(np.arange(len(texts)), contaminated_indices, invert=True)
        )

    filtered_df = docs_df.filter(
        apply_text_udf(docs_df.sparkSession, is_clean, "boolean")
    )
    return (
        _anti_join_contaminated(
            filtered_df, _search_blocks(docs_df, remaining_blocks, config)
        )
        if remaining_blocks
        else filtered_df
    )


def _anti_join_contaminated(docs_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    contaminated_keys_df = matches_df.select(
        F.struct("doc_id", "text_hash").alias("key")
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
    )
    keyed_df = docs_df.select(row_struct(docs_df), join_key.alias("key"))
    return keyed_df.join(contaminated_keys_df, "key", "left_anti").select("row.*")


def _split_benchmark(
    benchmark_df: DataFrame, config: ContaminationConfig
) -> list[DataFrame]:
    """Deduplicate items and split them into one or more blocks of about `config.block_bytes`."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = items_df.agg(
        F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / config.block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), n_blocks)
    return [items_df.filter(block_id == i) for i in range(n_blocks)]


def _search_blocks(
    docs_df: DataFrame, blocks: list[DataFrame], config: ContaminationConfig
) -> DataFrame:
    texts_df = select_texts(docs_df).withColumn("text_hash", F.xxhash64("text"))
    return reduce(
        DataFrame.union,
        (_search_block(texts_df, items_df, config) for items_df in blocks),
    )


def _search_block(
    texts_df: DataFrame, items_df: DataFrame, config: ContaminationConfig
) -> DataFrame:
    index = texts_df.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(items_df.toArrow(), config)
    )

    def search_batch(batch: pa.RecordBatch) -> dict[str, object]:
        matches = np.array(index.value.search(batch["text"])).reshape(-1, 3)
        row_indices, item_indices = matches[:, :2].astype(np.int64).T
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "text_hash": batch["text_hash"].take(row_indices),
            "item_id": index.value.ids.take(item_indices),
            "containment": matches[:, 2],
        }

    schema = "doc_id long, text_hash long, item_id long, containment double"
    try:
        return materialize(map_text_batches(texts_df, search_batch, schema))
    finally:
        index.destroy()


def _find_equal_ranges(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and occurrence count of each target in a sorted array."""
    starts = sorted_values.searchsorted(targets)
    return starts, sorted_values.searchsorted(targets, "right") - starts


def _hash_words(texts: pa.Array) -> RaggedArray:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    return WordSpans(normalized, ALPHANUMERIC).hashes()
