"""A size-capped blocked Bloom filter, built by aggregation, for dropping non-matching rows before a join.

Based on Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", WEA 2007: all bits for a key are in one 64-bit
block, so a lookup takes one memory read. Keys are already 64-bit hashes, so their bits select the block and bit mask.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_KEYS_PER_BLOCK = 2
# 32 MB. Exceeding this capacity raises the false positive rate but never causes false negatives.
_MAX_BLOCKS = 1 << 22
_BIT_SHIFTS = (0, 6, 12, 18)
_BLOCK_SHIFT = 24


@dataclass(frozen=True)
class BloomFilter:
    """A membership filter with no false negatives and a false positive rate of about 0.1%."""

    blocks: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key_col: str, key_count: int) -> "BloomFilter":
        """Build a filter sized for `key_count` keys from a non-null long column. Collects one row per block."""
        blocks = np.zeros(min(key_count // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS), np.int64)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({key_col}, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        block_index = expr(
            f"int(shiftrightunsigned({key_col}, {_BLOCK_SHIFT}) % {len(blocks)}) as block"
        )
        block_masks = (
            df.groupBy(block_index).agg(expr(f"bit_or({mask_sql}) as bits")).toArrow()
        )
        blocks[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
        return cls(blocks.view(np.uint64))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unsigned `keys` that may be in the filter."""
        masks = reduce(
            np.bitwise_or,
            (np.uint64(1) << (keys >> shift & 63) for shift in _BIT_SHIFTS),
        )
        return self.blocks[(keys >> _BLOCK_SHIFT) % len(self.blocks)] & masks == masks
