"""Pack tokenized documents into as few training sequences as possible.

Only the histogram of chunk lengths, with at most one entry per possible length, is collected to the
driver. The resulting packing plan reserves slots for each length, and each chunk is assigned a slot
by its rank among chunks of the same length.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.configurations import Configuration, pack_histogram
from tillbook.llm.execution import (
    map_text_batches,
    with_group_row_number,
    distribute_package,
    select_texts,
)
from tillbook.llm.tokens import (
    ENCODING_BATCH_BYTES,
    ID_TYPE,
    encoder_for,
    broadcast_vocabulary,
)
from tillbook.llm.words import sizes_to_offsets, concat_ranges
from tillbook.session import shuffle_partitions
from tillbook.sources.scratch import materialize

SEQUENCE_TOKENS = 4096

# Chunks are ranked in blocks, which are allocated to each length in proportion to its chunk count.
_BLOCKS_PER_PARTITION = 4


class PackingLayout:
    """A packing plan's slots for each chunk length, stored as runs over consecutive sequences."""

    def __init__(self, plan: Mapping[Configuration, int]):
        runs, sequence_id = [], 0
        for configuration, n_sequences in plan.items():
            offset = 0
            for length, n_chunks in configuration:
                runs.append(
                    (length, sequence_id, offset, n_chunks, n_sequences * n_chunks)
                )
                offset += length * n_chunks
            sequence_id += n_sequences
        table = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        self._lengths, self._sequences, self._offsets, self._copies, slot_counts = table
        self._seats_before = sizes_to_offsets(slot_counts)

    def seat(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence ids and in-sequence offsets for chunks with the given lengths and ranks."""
        slots = self._seats_before[np.searchsorted(self._lengths, lengths)] + ranks
        run = np.searchsorted(self._seats_before, slots, "right") - 1
        sequence_index, chunk_index = np.divmod(
            slots - self._seats_before[run], self._copies[run]
        )
        return (
            self._sequences[run] + sequence_index,
            self._offsets[run] + chunk_index * lengths,
        )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split the result only if it exceeds `capacity`.

    Each chunk has a `doc_id`, its index `piece`, its token offset `start`, its `length`, and its
    token `ids` as little-endian unsigned 32-bit integers. A null or empty text yields only the end
    token. Duplicate rows and rows with a null id are chunked like any other.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_file)

    def chunk_batch(batch: pa.RecordBatch) -> dict[str, object]:
        tokens = encoder_for(vocabulary.value).encode(batch["text"])
        ids = np.insert(tokens.values, tokens.offsets[1:], end_id).astype(
            ID_TYPE, copy=False
        )
        chunk_counts = tokens.sizes // capacity + 1
        rows = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        lengths = np.minimum(
            tokens.sizes[rows] + 1 - chunk_indices * capacity, capacity
        )
        return {
            "doc_id": batch["doc_id"].take(rows),
            "piece": chunk_indices,
            "start": chunk_indices * capacity,
            "length": lengths,
            "ids": [
                ids[start:end].tobytes()
                for start, end in pairwise(sizes_to_offsets(lengths))
            ],
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_batches(
        select_texts(docs), chunk_batch, schema, ENCODING_BATCH_BYTES
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack rows by `length`, assigning each a `sequence_id` and `offset`, both contiguous from 0.

    Existing columns with these two names are overwritten, and all others are preserved. The result
    is independent of row order and file partitioning.
    """
    spark = chunks.sparkSession
    stored = materialize(chunks.drop("sequence_id", "offset"))
    histogram = dict(stored.groupBy("length").count().take(capacity + 1))
    layout = spark.sparkContext.broadcast(
        PackingLayout(pack_histogram(histogram, capacity))
    )
    distribute_package(spark)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def assign_slots(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        positions = layout.value.seat(lengths.to_numpy(), ranks.to_numpy())
        return pa.StructArray.from_arrays(positions, ["sequence_id", "offset"])

    n_blocks = _block_count(
        histogram, capacity, _BLOCKS_PER_PARTITION * shuffle_partitions(spark)
    )
    ranked = with_group_row_number(stored, "length", stored.columns, "offset", n_blocks)
    packed = ranked.withColumn("offset", assign_slots("length", "offset"))
    return packed.select(*stored.columns, "offset.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `ids` in order per `sequence_id`, with the `pieces` metadata for attention masks."""
    chunk = F.struct("offset", "length", "doc_id", "piece", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(chunk)).alias("all")
    )
    return grouped.select(
        "sequence_id",
        F.aggregate("all.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("all", lambda x: x.dropFields("ids")).alias("pieces"),
    )


def _block_count(
    histogram: Mapping[int, int], capacity: int, total_blocks: int
) -> Column:
    """Return the number of blocks used to rank chunks of each row's `length`."""
    total_chunks = sum(histogram.values()) + 1
    counts = (histogram.get(length, 0) for length in range(capacity + 1))
    block_counts = ", ".join(
        str(count * total_blocks // total_chunks + 1) for count in counts
    )
    return F.expr(f"array({block_counts})[int(length)]")
