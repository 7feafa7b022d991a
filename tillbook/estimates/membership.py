"""A Bloom filter stored as a table so that it can scale beyond a single machine's memory.

This is a split block filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters",
2007): each id hashes to one row and sets one bit in each of that row's eight words. The filter is
built with an aggregation and probed with a join.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.missing import all_not_null
from tillbook.operators.joins import skew_join

_WORD_COLUMNS = tuple(f"word_{i}" for i in range(8))
# 12 bits per id gives a false positive rate of about 0.5%.
_IDS_PER_BLOCK = len(_WORD_COLUMNS) * 64 / 12


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of non-null `key` values, sized by their approximate distinct count."""
    non_null_rows = df.filter(all_not_null(key))
    num_blocks = (
        math.ceil(
            non_null_rows.agg(F.approx_count_distinct(key)).first()[0] / _IDS_PER_BLOCK
        )
        or 1
    )
    words = (
        F.bit_or(_bit_mask(key, word_col)).alias(word_col) for word_col in _WORD_COLUMNS
    )
    bloom_filter = non_null_rows.groupBy(
        _block_index(key, num_blocks).alias("block")
    ).agg(*words)
    return bloom_filter.withColumn("blocks", F.lit(num_blocks).cast("long"))


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is true for every key in the filter and for rare false positives."""
    first_block = bloom_filter.select("blocks").first()
    indexed = df.withColumn(
        "block", _block_index(key, first_block.blocks if first_block else 1)
    )
    is_member = all_not_null(key)
    for word_col in _WORD_COLUMNS:
        is_member &= F.col(word_col).bitwiseAND(_bit_mask(key, word_col)) != 0
    joined = skew_join(indexed, bloom_filter, "block", "left")
    return joined.select(*df.columns, is_member.eqNullSafe(True).alias(flag_col))


def _block_index(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bit_mask(key: str, word_col: str) -> Column:
    position = F.pmod(F.xxhash64(key, F.lit(word_col)), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)
