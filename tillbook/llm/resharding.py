"""Reshard a corpus to a new shard count or size distribution with minimal data movement.

Spark groups each source shard's rows into blocks by text hash and computes their sizes. A
minimum-cost flow from source sizes to target capacities determines the transfers, and blocks are
assigned to them. Only files that lose a row are rewritten; all others are referenced in place.
"""

import heapq
import json
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.llm.execution import (
    with_group_row_number,
    row_struct,
    sanitize_text,
    workspace,
)
from tillbook.llm.flow import Edge, min_cost_flow
from tillbook.operators.joins import skew_join
from tillbook.sources import folders

_MANIFEST_FILE = "_manifest.json"
_SHARD_PATH_PATTERN = r"=(\d+)/[^/]+$"
_HASH_RANGE = 2**30
# A cross-zone move costs between one and two in-zone moves, so no extra bytes move to avoid it.
_MOVE_COST, _CROSSING_COST = 2, 3
# Split a block if it would exceed a transfer's quota by over this fraction of the mean shard size.
_BALANCE_TOLERANCE = 0.005


class Route(NamedTuple):
    """Assigns the rows of a block whose id hash is in [`low`, `high`) to the `target` shard."""

    shard: int
    block: int
    low: int
    high: int
    target: int


@dataclass(frozen=True)
class ShardedCorpus:
    """A corpus stored as Parquet files partitioned by shard."""

    spark: SparkSession
    schema: StructType
    files: Sequence[str]

    @classmethod
    def write(cls, docs: DataFrame, shard: Column, output_dir: str) -> Self:
        """Write rows to a new directory, partitioned by the zero-based `shard` expression."""
        assigned_df = docs.select(row_struct(docs), shard.alias("target"))
        return cls(
            docs.sparkSession, docs.schema, _write_files(assigned_df, output_dir)
        ).record(output_dir)

    @classmethod
    def open(cls, spark: SparkSession, corpus_dir: str) -> Self:
        """Load a corpus from the manifest in `corpus_dir`."""
        manifest = json.loads(
            folders.read_marker(spark, f"{corpus_dir}/{_MANIFEST_FILE}")
        )
        return cls(spark, StructType.fromJson(manifest["schema"]), manifest["files"])

    def record(self, output_dir: str) -> Self:
        """Commit the layout atomically by writing its manifest."""
        manifest = {"schema": self.schema.jsonValue(), "files": sorted(self.files)}
        folders.write_marker(
            self.spark, f"{output_dir}/{_MANIFEST_FILE}", json.dumps(manifest, indent=1)
        )
        return self

    def read(self) -> DataFrame:
        """Read each stored `row` as a struct, along with its `file`, `shard` and `size`.

        The size is the text's length in UTF-8 bytes (zero if null) plus one.
        """
        df = self.spark.read.schema(self.schema).parquet(*self.files)
        path = df.metadataColumn("_metadata")["file_path"]
        return df.select(
            row_struct(df),
            path.alias("file"),
            F.regexp_extract(path, _SHARD_PATH_PATTERN, 1).cast("int").alias("shard"),
            (F.octet_length(sanitize_text()).cast("long") + 1).alias("size"),
        )

    def index(self) -> DataFrame:
        """Return `doc_id`, `size`, `text_crc32`, `shard` and a zero-based in-shard row number, `slot`."""
        checksum = F.crc32(sanitize_text("row.text").cast("binary")).alias("text_crc32")
        index_df = self.read().select("row.doc_id", "size", checksum, "shard")
        return with_group_row_number(
            index_df, "shard", ["doc_id", "text_crc32", "size"], "slot"
        )


def reshard(
    corpus: ShardedCorpus,
    shard_weights: Sequence[float],
    output_dir: str,
    zone: Callable[[int], Hashable] = lambda shard: 0,
    blocks_per_shard: int = 256,
) -> ShardedCorpus:
    """Reshard into the new `output_dir`, with shard byte sizes proportional to `shard_weights`.

    Transfers stay within the source shard's `zone`, such as a rack or region, where possible.
    The plan has about `blocks_per_shard` entries per shard, regardless of the row count.

    Identical texts in a source shard stay co-located unless they would skew the shard sizes, in
    which case they are split by id. All rows and columns are preserved, including null, empty and
    duplicate rows. Source files are never modified and must be kept while the new layout is in use.
    """
    if not shard_weights or min(shard_weights) < 0 or not sum(shard_weights):
        raise ValueError("shares must not be negative, and one must be positive")
    num_source_shards = len(
        {path.rpartition("=")[2].partition("/")[0] for path in corpus.files}
    )
    num_blocks = blocks_per_shard * -(-len(shard_weights) // max(num_source_shards, 1))
    block = F.pmod(F.xxhash64(sanitize_text("row.text")), num_blocks).alias("block")
    size_aggs = F.sum("size").alias("size"), F.max("largest").alias("largest")
    with workspace(corpus.spark) as scratch:
        row_sizes_df = corpus.read().select(
            "file", "shard", block, "size", F.col("size").alias("largest")
        )
        file_blocks_df = scratch.store(
            row_sizes_df.groupBy("file", "shard", "block").agg(*size_aggs)
        )
        block_sizes = file_blocks_df.groupBy("shard", "block").agg(*size_aggs).toArrow()
        routes = np.array(
            list(plan_routes(block_sizes, shard_weights, zone)), np.int64
        ).reshape(-1, 5)
        routes_df = corpus.spark.createDataFrame(
            pa.table(list(routes.T), names=Route._fields)
        )
        routes_df = routes_df.withColumn("shard", F.col("shard").cast("int"))

        moves_df = routes_df.filter(F.col("target") != F.col("shard"))
        affected_df = skew_join(
            file_blocks_df, moves_df, ["shard", "block"], "left_semi"
        )
        affected_files = {
            unquote(path) for (path,) in affected_df.select("file").distinct().collect()
        }
        rewrite_df = (
            ShardedCorpus(corpus.spark, corpus.schema, sorted(affected_files))
            .read()
            .withColumn("block", block)
        )
        id_hash = F.pmod(F.xxhash64("row.doc_id"), _HASH_RANGE)
        routed_df = skew_join(rewrite_df, routes_df, ["shard", "block"])
        in_hash_range = (id_hash >= F.col("low")) & (id_hash < F.col("high"))
        new_files = _write_files(routed_df.filter(in_hash_range), output_dir)
    unchanged_files = [path for path in corpus.files if path not in affected_files]
    return ShardedCorpus(
        corpus.spark, corpus.schema, unchanged_files + new_files
    ).record(output_dir)


def plan_transfers(
    shard_sizes: Mapping[int, int],
    capacities: Sequence[int],
    zone: Callable[[int], Hashable],
) -> dict[int, Counter[int]]:
    """Compute the bytes each source shard sends to each target shard using minimum-cost flow.

    Bytes stay in place at no cost, or pass through their zone's hub or the costlier global hub.
    Using hubs instead of an edge per shard pair keeps the network linear in the shard count.
    """
    total_bytes, edges = sum(shard_sizes.values()), []
    if total_bytes > sum(capacities):
        raise ValueError(
            f"a capacity of {sum(capacities)} cannot take {total_bytes} bytes"
        )
    for shard, size in shard_sizes.items():
        edge_costs = {
            ("new", shard): 0,
            ("hub", zone(shard)): _MOVE_COST,
            ("hub",): _CROSSING_COST,
        }
        edges.append(Edge(("source",), ("old", shard), size))
        edges += [
            Edge(("old", shard), node, size, cost) for node, cost in edge_costs.items()
        ]
    for shard, capacity in enumerate(capacities):
        edges += [
            Edge(hub, ("new", shard), capacity)
            for hub in (("hub", zone(shard)), ("hub",))
        ]
        edges.append(Edge(("new", shard), ("sink",), capacity))

    # Edges into hubs come first, so a hub's inflows are recorded before its outflows consume them.
    transfers = defaultdict(Counter)
    hub_inflows = defaultdict(list)
    flow = min_cost_flow(edges, ("source",), ("sink",))
    for (tail, head, *_), amount in zip(edges, flow, strict=True):
        if amount and head[0] == "hub":
            hub_inflows[head].append((tail[1], amount))
        while amount and head[0] == "new":
            source_shard, available = (
                hub_inflows[tail].pop() if tail[0] == "hub" else (tail[1], amount)
            )
            if available > amount:
                hub_inflows[tail].append((source_shard, available - amount))
            transfers[source_shard][head[1]] += min(available, amount)
            amount -= min(available, amount)
    return transfers


def plan_routes(
    blocks: pa.Table, shard_weights: Sequence[float], zone: Callable[[int], Hashable]
) -> Iterator[Route]:
    """Route each (`shard`, `block`) by minimum-cost flow, given its `size` and `largest` row size.

    Blocks are assigned in descending size order to the transfer with the most remaining quota, so
    every transfer ends up within one small block of its quota.
    """
    sort_keys = [("shard", "ascending"), ("size", "descending"), ("block", "ascending")]
    columns = (
        blocks.sort_by(sort_keys)
        .select(["shard", "block", "size", "largest"])
        .to_pydict()
    )
    shard_sizes = Counter()
    for shard, size in zip(columns["shard"], columns["size"], strict=True):
        shard_sizes[shard] += size
    bytes_per_weight = (shard_sizes.total() + 1) / sum(shard_weights)
    transfers = plan_transfers(
        shard_sizes,
        [math.ceil(weight * bytes_per_weight) for weight in shard_weights],
        zone,
    )

    tolerance = _BALANCE_TOLERANCE * shard_sizes.total() / len(shard_weights)
    heaps = {
        shard: sorted((-quota, dest) for dest, quota in transfers[shard].items())
        for shard in shard_sizes
    }
    for shard, block, size, max_row_size in zip(*columns.values(), strict=True):
        assigned = 0
        while assigned < size:
            excess, target = heaps[shard][0]
            amount = (
                size - assigned
                if excess + size - assigned <= max(tolerance, max_row_size)
                else -excess
            )
            low, high = (
                bound * _HASH_RANGE // size for bound in (assigned, assigned + amount)
            )
            yield Route(shard, block, low, high, target)
            heapq.heapreplace(heaps[shard], (excess + amount, target))
            assigned += amount


def _write_files(df: DataFrame, output_dir: str) -> list[str]:
    """Write each `row` to its `target` shard's partition without a shuffle; return the file paths."""
    spark = df.sparkSession
    schema = df.schema["row"].dataType
    partition_col = "shard"
    while partition_col in map(str.lower, schema.names):
        partition_col += "_"
    df.select("row.*", F.col("target").alias(partition_col)).write.partitionBy(
        partition_col
    ).parquet(output_dir)
    paths = spark.read.schema(schema).parquet(output_dir).inputFiles()
    # Spark lists a local file as file:///a but reports it in row metadata as file:/a.
    return [unquote(path).replace(":///", ":/", 1) for path in paths]
