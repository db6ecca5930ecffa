"""Bloom filter semi-join that prefilters a large table at scan time when the join keys are too many to broadcast.

Spark only injects its own runtime Bloom filter when the keys' entire source is below session-wide size thresholds.
This implementation uses built-in functions, so it works at any size and stays within whole-stage codegen. It is a
split-block Bloom filter (Putze, Sanders and Singler, 2007): a key's hash selects a block, stored as one row, and one
bit in each of that block's words.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 32

# Caps the filter at 64 MB. The false positive rate is 0.1% at 33 million keys and 3% at twice that.
MAX_BLOCKS = 1 << 20


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, count: int) -> DataFrame:
    """Return the rows of ``df`` that match a key in ``keys_df``, plus a few false positives.

    Key columns are matched by name. ``count`` is the number of keys and determines the filter size.
    """
    num_blocks = min(count // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
    block_index, masks = _block_and_bit_masks(keys_df.columns, num_blocks)
    word_aggs = (bit_or(mask).alias(f"_word{i}") for i, mask in enumerate(masks))
    bloom_filter = keys_df.groupBy(block_index.alias("_block")).agg(*word_aggs)
    bit_checks = (
        col(f"_word{i}").bitwiseAND(mask) != 0 for i, mask in enumerate(masks)
    )
    join_condition = reduce(
        lambda a, b: a & b, bit_checks, block_index == col("_block")
    )
    return df.join(broadcast(bloom_filter), join_condition, "left_semi")


def _block_and_bit_masks(
    key_columns: Sequence[str], num_blocks: int
) -> tuple[Column, list[Column]]:
    key_hash = xxhash64(*(col(name).cast("string") for name in key_columns))
    bit_positions = (
        shiftrightunsigned(xxhash64(key_hash), 6 * i).bitwiseAND(63)
        for i in range(WORDS_PER_BLOCK)
    )
    return pmod(key_hash, num_blocks), [
        call_function("shiftleft", expr("1L"), bit.cast("int")) for bit in bit_positions
    ]
