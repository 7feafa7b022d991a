"""Cluster near-duplicate documents using Order MinHash and banded alignment.

Exact copies are deduplicated first. Texts that share a sketch form a candidate group. All matches in
a group are found by comparing bounded-size tiles, each returning a spanning forest instead of pairs.
Groups too large for one tile are pruned in three ways, none of which loses a match:

- Texts with too many unique shingles cannot match and are dropped. This eliminates groups caused
  by shared boilerplate.
- Texts connected to the pivot, the group's most representative text, are not compared with each
  other. This resolves large clusters of duplicates.
- If many texts remain, a prefix filter splits them into subgroups with no rare shingles in common,
  each with its own pivot. This separates clusters that share the same boilerplate.

Only the unresolved texts are then compared with all others, block by block.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.alignment import (
    cluster_by_alignment,
    label_occurrences,
    compute_order_minhash,
)
from tillbook.llm.execution import (
    map_text_batches,
    row_struct,
    sanitize_text,
    workspace,
)
from tillbook.llm.words import SHINGLE_WORDS, RaggedArray, WordSpans, shingles
from tillbook.operators.components import connected_components
from tillbook.operators.joins import skew_join
from tillbook.sources.scratch import Scratch, materialize

_KEY_TYPE = "struct<id: long, text_hash: long>"
_NULL_ID_SENTINEL = 2**63 - 1
# A text with more shingles than this occupies more than one slot in a block.
_SHINGLES_PER_PLACE = 4096
# Up to this many blocks of unresolved texts, exhaustive comparison is cheaper than splitting the group.
_SMALL_GROUP_MAX_BLOCKS = 4


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Documents are lowercased, split on ASCII whitespace, converted to sequences of word shingles and
    aligned using insertions and deletions. `similarity` is the minimum fraction of alignment columns
    that must match. That fraction equals the Jaccard similarity of the shingles if their order is
    preserved, and is lower if sections were reordered.

    Two documents are candidates if any of their `sketches` agrees on all its `picks`. With the
    defaults, the false negative rate at the threshold is about 1 in 100,000. `block_texts` limits
    how much a task compares at once and does not affect recall.
    """

    similarity: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    sketches: int = 16
    picks: int = 3
    block_texts: int = 192

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be in (0, 1]")

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return the shingles of each text. A text with too few words yields a single shingle."""
        return shingles(
            WordSpans(pc.utf8_lower(texts)).hashes(), self.shingle_words, pad=True
        )


def classify_near_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each document's `doc_id`, its cluster's `class_id` and an `is_duplicate` flag.

    A cluster is a connected component of near-duplicates. Its document with the smallest id (nulls
    last) supplies the `class_id`, and the rest are duplicates. Null, empty and blank texts form one
    cluster. Documents are keyed by id and text, so duplicate rows count once and different texts
    with the same id count separately.
    """
    return _cluster_documents(docs, rule).select(
        F.nullif("key.id", F.lit(_NULL_ID_SENTINEL)).alias("doc_id"),
        F.nullif("root.id", F.lit(_NULL_ID_SENTINEL)).alias("class_id"),
        (F.col("key") != F.col("root")).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one unmodified row of each cluster's first document, chosen arbitrarily if it has several."""
    root_keys = (
        _cluster_documents(docs, rule)
        .filter(F.col("key") == F.col("root"))
        .select("key.*")
    )
    keyed = docs.select(row_struct(docs), _key()).select("row", "key.*")
    root_rows = keyed.join(
        root_keys.hint("shuffle_hash"), root_keys.columns, "left_semi"
    )
    return root_rows.dropDuplicates(root_keys.columns).select("row.*")


def _key() -> Column:
    """Build the composite key that identifies a document and orders it within its cluster."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    fields = doc_id.alias("id"), F.xxhash64(sanitize_text()).alias("text_hash")
    return F.struct(*fields).alias("key")


def _cluster_documents(docs: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Map each document's `key` to its `root`, the smallest key in its cluster."""
    texts = docs.select(_key(), sanitize_text().alias("text"))
    with workspace(docs.sparkSession) as scratch:
        hashed = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
        schema = f"key {_KEY_TYPE}, digest binary, size long, sketches array<long>"
        sketched = scratch.store(
            map_text_batches(hashed, partial(_sketch_batch, rule), schema)
        )
        first = F.min(F.struct("key", "size", "sketches")).alias("first")
        unique_docs = scratch.store(
            sketched.groupBy("digest").agg(first).select("digest", "first.*")
        )

        members = scratch.store(_find_candidate_groups(unique_docs, rule, scratch))
        edges = _find_duplicate_edges(
            members, scratch.store(_join_member_texts(texts, members)), rule, scratch
        )

        roots = connected_components(edges).withColumnRenamed("node", "key")
        clusters = unique_docs.join(roots, "key", "left").select(
            "digest", F.coalesce("root", "key").alias("root")
        )
        assignments = skew_join(
            sketched.select("key", "digest"), scratch.store(clusters), "digest"
        )
        return materialize(assignments.select("key", "root").distinct())


def _sketch_batch(
    rule: NearDuplicateConfig, batch: pa.RecordBatch
) -> dict[str, object]:
    sequences = rule.shingles(batch["text"])
    sketches = compute_order_minhash(sequences, rule.sketches, rule.picks).view(
        np.int64
    )
    offsets = np.arange(len(batch) + 1, dtype=np.int32) * rule.sketches
    return {
        "key": batch["key"],
        "digest": batch["digest"],
        "size": sequences.sizes,
        "sketches": pa.ListArray.from_arrays(offsets, sketches.ravel()),
    }


def _find_candidate_groups(
    unique_docs: DataFrame, rule: NearDuplicateConfig, scratch: Scratch
) -> DataFrame:
    """Group texts that share a sketch. Sketches with identical members collapse into one `group`."""
    entries = unique_docs.select("key", "size", F.explode("sketches").alias("sketch"))
    groups = entries.groupBy("sketch").agg(
        F.count("*").alias("texts"),
        F.bit_xor(F.xxhash64("key")).alias("group"),
        (_block_count(rule) > 1).alias("is_crowded"),
    )
    shared_sketches = scratch.store(groups.filter(F.col("texts") > 1).drop("texts"))
    return skew_join(entries, shared_sketches, "sketch").drop("sketch").distinct()


def _join_member_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per member: its text, small groups as `tiles`, and `is_crowded` if any is oversized.

    `members` scales with the corpus, so it is never broadcast. A shuffle hash join avoids sorting
    the many texts that have no candidate.
    """
    memberships = members.groupBy("key.id", "key.text_hash").agg(
        F.collect_list(F.when(~F.col("is_crowded"), F.col("group"))).alias("tiles"),
        F.bool_or("is_crowded").alias("is_crowded"),
    )
    join_keys = ["id", "text_hash"]
    joined = texts.select("key.*", "text").join(
        memberships.hint("shuffle_hash"), join_keys
    )
    return (
        joined.dropDuplicates(join_keys)
        .withColumn("key", F.struct(*join_keys))
        .drop(*join_keys)
    )


def _block_count(rule: NearDuplicateConfig, condition: Column | None = None) -> Column:
    """Build an aggregate counting the blocks a group's texts need, optionally filtered by `condition`."""
    slots = F.greatest(F.col("size") / _SHINGLES_PER_PLACE, F.lit(1))
    filtered_slots = (
        slots if condition is None else F.when(condition, slots).otherwise(0)
    )
    return F.ceil(F.sum(filtered_slots) / rule.block_texts)


def _find_duplicate_edges(
    members: DataFrame, texts: DataFrame, rule: NearDuplicateConfig, scratch: Scratch
) -> DataFrame:
    """Return verified edges from `key` to `root` that connect all near-duplicates within each group."""

    def compare_tiles(assigned: DataFrame) -> DataFrame:
        tiled = assigned.select(
            "key", "settled", "text", F.explode("tiles").alias("tile")
        )
        forests = tiled.groupBy("tile").applyInArrow(
            lambda tile: _find_tile_edges(rule, tile),
            f"key {_KEY_TYPE}, root {_KEY_TYPE}",
        )
        return scratch.store(forests)

    edges = compare_tiles(texts.withColumn("settled", F.lit(False)))
    oversized = members.filter("is_crowded")
    if oversized.isEmpty():
        return edges
    texts = texts.filter("is_crowded").select("key", "text")

    def match_pivots(pivot_groups: DataFrame) -> tuple[DataFrame, DataFrame]:
        pivot_groups = scratch.store(pivot_groups)
        matches = compare_tiles(
            _assign_pivot_tiles(pivot_groups, rule, scratch).join(texts, "key")
        )
        return matches, _flag_pivot_matches(pivot_groups, matches, rule, scratch)

    pivot_edges, marked = match_pivots(_assign_pivots(oversized, texts, rule, scratch))
    needs_split = F.col("open") > _SMALL_GROUP_MAX_BLOCKS
    if not (large_groups := marked.filter(needs_split)).isEmpty():
        subgroup_edges, subgroups = match_pivots(
            _split_by_prefix_filter(large_groups, texts, rule, scratch)
        )
        edges = edges.union(subgroup_edges)
        marked = marked.filter(~needs_split).unionByName(subgroups)
    return edges.union(pivot_edges).union(
        compare_tiles(_open_tiles(marked).join(texts, "key"))
    )


def _find_tile_edges(rule: NearDuplicateConfig, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by([("settled", "descending")])
    n_resolved = pc.sum(tile["settled"]).as_py()
    roots = cluster_by_alignment(
        rule.shingles(tile["text"].combine_chunks()), rule.similarity, n_resolved
    )
    matched = np.flatnonzero(roots != np.arange(len(roots)))
    matched = matched[matched >= n_resolved]
    return pa.table(
        {"key": tile["key"].take(matched), "root": tile["key"].take(roots[matched])}
    )


def _explode_shingles(texts: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Return one row per occurrence-labeled `shingle`, with the `id` and `hash` of its text."""

    def explode_batch(batch: pa.RecordBatch) -> dict[str, object]:
        labeled = label_occurrences(rule.shingles(batch["text"]))
        key_fields = batch["key"].take(labeled.owners).flatten()
        return {
            "shingle": labeled.values.view(np.int64),
            "id": key_fields[0],
            "hash": key_fields[1],
        }

    return map_text_batches(texts, explode_batch, "shingle long, id long, hash long")


def _select_pivot() -> Column:
    """Build an aggregate that selects the text with the highest fraction of shared shingles."""
    return F.min_by("key", F.struct(-F.col("shared"), "key")).alias("pivot")


def _assign_pivots(
    oversized: DataFrame, texts: DataFrame, rule: NearDuplicateConfig, scratch: Scratch
) -> DataFrame:
    """Prune texts that cannot match from oversized groups and pair the rest with each group's `pivot`.

    The pivot is the text with the lowest fraction of shingles that are unique across the texts of
    all oversized groups.
    """
    postings = _explode_shingles(texts, rule)
    doc_key = F.struct(F.min("id").alias("id"), F.min("hash").alias("text_hash")).alias(
        "key"
    )
    singletons = (
        postings.groupBy("shingle")
        .agg(doc_key, F.count("*").alias("texts"))
        .filter("texts = 1")
    )
    counted = oversized.join(
        singletons.groupBy("key").agg(F.count("*").alias("own")), "key", "left"
    )
    overlap = (F.col("size") - F.coalesce("own", F.lit(0))) / F.col("size")
    candidates = scratch.store(
        counted.withColumn("shared", overlap).filter(overlap >= rule.similarity)
    )
    pivots = scratch.store(
        candidates.groupBy("group").agg(
            _select_pivot(), F.min("size").alias("smallest")
        )
    )
    # Length filter: a text needs enough shared shingles to match at least its group's smallest text.
    n_shared = F.col("size") - F.coalesce("own", F.lit(0))
    may_match = n_shared + 1e-6 >= rule.similarity * (
        F.col("size") + F.col("smallest") - n_shared
    )
    is_pivot = F.col("key") == F.col("pivot")
    pivot_groups = skew_join(candidates, pivots, "group").filter(may_match | is_pivot)
    return pivot_groups.select("pivot", "key", "size", "shared").distinct()


def _split_by_prefix_filter(
    large_groups: DataFrame,
    texts: DataFrame,
    rule: NearDuplicateConfig,
    scratch: Scratch,
) -> DataFrame:
    """Split texts into smaller pivot groups such that no match crosses groups.

    Uses the prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection" (2008). With each text's shingles ranked by descending frequency, the overlap of two
    texts is at most the rank of their rarest shared shingle. Near-duplicates therefore share a
    high-ranking shingle, which meets a stricter bound in the shorter text (flagged as `leads`).
    """
    members = scratch.store(large_groups.select("key", "size", "shared").distinct())
    key = F.struct("id", F.col("hash").alias("text_hash")).alias("key")
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("count"), "shingle")
    )
    max_overlap = (F.col("rank") + 1e-6) / F.col("size")
    leads = (max_overlap >= 2 * rule.similarity / (1 + rule.similarity)).alias("leads")
    with Scratch(texts.sparkSession) as staging:
        postings = staging.store(
            _explode_shingles(texts.join(members, "key", "left_semi"), rule)
        )
        counts = staging.store(
            postings.groupBy("shingle").count().filter(F.col("count") > 1)
        )
        counted = skew_join(postings, counts, "shingle").select(key, "shingle", "count")
        ranked = counted.withColumn("rank", rank).join(members, "key")
        prefixes = staging.store(
            ranked.filter(max_overlap >= rule.similarity).select(
                "key", "shingle", leads
            )
        )
        leaders = (
            prefixes.filter("leads")
            .groupBy("shingle")
            .agg(F.min("key").alias("leader"))
        )
        candidate_edges = skew_join(prefixes, staging.store(leaders), "shingle").select(
            "key", "leader"
        )
        roots = connected_components(candidate_edges).withColumnRenamed("node", "key")
    subgroups = members.join(roots, "key", "left").withColumn(
        "root", F.coalesce("root", "key")
    )
    pivots = (
        subgroups.groupBy("root")
        .agg(_select_pivot(), F.count("*").alias("texts"))
        .filter("texts > 1")
    )
    return skew_join(subgroups, scratch.store(pivots), "root").select(
        "pivot", *members.columns
    )


def _assign_pivot_tiles(
    pivot_groups: DataFrame, rule: NearDuplicateConfig, scratch: Scratch
) -> DataFrame:
    """Assign each text to one tile of its pivot group and replicate the pivot to every tile."""
    sizes = scratch.store(
        pivot_groups.groupBy("pivot").agg(_block_count(rule).alias("blocks"))
    )
    is_pivot = F.col("key") == F.col("pivot")
    n_blocks = F.col("blocks")
    assigned_block = F.array(F.pmod(F.xxhash64("key"), n_blocks))
    block_ids = F.when(is_pivot, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
        assigned_block
    )
    tiles = F.transform(block_ids, lambda block: F.xxhash64("pivot", block))
    return skew_join(pivot_groups, sizes, "pivot").withColumns(
        {"settled": is_pivot, "tiles": tiles}
    )


def _flag_pivot_matches(
    pivot_groups: DataFrame,
    pivot_edges: DataFrame,
    rule: NearDuplicateConfig,
    scratch: Scratch,
) -> DataFrame:
    """Flag texts connected to their pivot as `settled` and return the groups with unresolved texts.

    `open` is a group's number of blocks of unresolved texts, and `shut` is that of resolved texts.
    """
    matches = pivot_edges.select(
        "key", F.col("root").alias("pivot"), F.lit(True).alias("settled")
    )
    is_resolved = F.coalesce("settled", F.col("key") == F.col("pivot"))
    marked = pivot_groups.join(matches.distinct(), ["key", "pivot"], "left")
    marked = scratch.store(marked.withColumn("settled", is_resolved))
    sizes = marked.groupBy("pivot").agg(
        _block_count(rule, ~F.col("settled")).alias("open"),
        _block_count(rule, F.col("settled")).alias("shut"),
    )
    return skew_join(marked, scratch.store(sizes.filter(F.col("open") > 0)), "pivot")


def _open_tiles(marked: DataFrame) -> DataFrame:
    """Pair each block of unresolved texts with every block in its pivot group."""
    key_hash = F.xxhash64("key")
    n_open = F.col("open")
    n_closed = F.col("shut")
    block = F.when(F.col("settled"), n_open + F.pmod(key_hash, n_closed)).otherwise(
        F.pmod(key_hash, n_open)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(F.col("settled"), n_open).otherwise(n_open + n_closed) - 1
    )
    tiles = F.transform(
        paired_blocks,
        lambda other: F.xxhash64(
            "pivot", F.least(block, other), F.greatest(block, other)
        ),
    )
    return marked.withColumn("tiles", tiles)
