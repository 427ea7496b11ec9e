"""A blocked Bloom filter stored as a DataFrame, built by aggregation and probed by broadcast join.

A key sets one bit in each of the eight words of a single 512-bit block, so a probe reads one row
(Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tillstream.storage import materialize, generate_unique_name

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of `size` blocks, with one (`block`, `words`) row per non-empty block."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls, keys_df: DataFrame, bits_per_key: int = 12, max_bytes: int = 64 * 2**20
    ) -> "BlockedBloomFilter":
        """Build a filter from a single-column DataFrame of keys.

        The bit array is capped at `max_bytes`, which makes it safe to broadcast. Exceeding its
        capacity only raises the false positive rate, which is about 0.4% at 12 bits per key.
        """
        required_blocks = math.ceil(keys_df.count() * bits_per_key / (8 * _BLOCK_BYTES))
        size = max(min(required_blocks, max_bytes // _BLOCK_BYTES), 1)
        key = keys_df[0]
        words = array(*(bit_or(mask) for mask in _bit_masks(key))).alias("words")
        return cls(
            materialize(
                keys_df.groupBy(_block_index(key, size).alias("block")).agg(words)
            ),
            size,
        )

    def flag(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add a boolean `output_col` that is false if `key` is null or definitely not in the filter."""
        block_col = f"block_{generate_unique_name()}"
        blocks = broadcast(self.blocks.select(struct("*").alias(block_col)))
        bit_checks = [
            col(block_col)["words"][i].bitwiseAND(mask) != 0
            for i, mask in enumerate(_bit_masks(key))
        ]
        return (
            df.join(
                blocks, col(block_col)["block"] == _block_index(key, self.size), "left"
            )
            .withColumn(
                output_col,
                reduce(and_, bit_checks, key.isNotNull() & col(block_col).isNotNull()),
            )
            .drop(block_col)
        )


def _block_index(key: Column, size: int) -> Column:
    return pmod(xxhash64(lit("block"), key), lit(size))


def _bit_masks(key: Column) -> list[Column]:
    """Return the key's single-bit mask for each word. Only a shift amount's low six bits are used."""
    shifts = [
        shiftright(xxhash64(key), 6 * i).bitwiseAND(63) for i in range(_WORDS_PER_BLOCK)
    ]
    one = lit(1).cast("long")
    return [call_function("shiftleft", one, shift.cast("int")) for shift in shifts]
