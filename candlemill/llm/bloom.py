"""Blocked Bloom filters over word keys, sharded by word length.

All bits of a key fall in one 64-bit block, so a probe is a single read. Shards are laid out contiguously, and their
blocks are aggregated in Spark. The driver collects a bounded range of blocks at a time, regardless of vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import lengths_to_offsets
from candlemill.session import materialize

# Words of this length or more share the last shard.
LAST_SHARD = 64

_BLOCK_BITS = 64
# Four random bit positions for each 16-bit value. Each key sets two of the resulting masks.
_BIT_POSITIONS = (
    np.random.RandomState(0).randint(_BLOCK_BITS, size=(4, 1 << 16)).astype(np.uint64)
)
_BIT_MASKS = np.bitwise_or.reduce(np.uint64(1) << _BIT_POSITIONS)


@dataclass(frozen=True)
class FilterPart:
    """A slice of the filter starting at block ``first``. Shard ``i`` spans blocks ``starts[i]:starts[i + 1]``."""

    starts: np.ndarray
    first: int
    blocks: np.ndarray

    @property
    def shards(self) -> tuple[int, int]:
        """The first and last shards that overlap this part."""
        low, high = (
            np.searchsorted(
                self.starts, [self.first, self.first + len(self.blocks) - 1], "right"
            )
            - 1
        )
        return int(low), int(high)

    def may_hold(self, lengths: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return True for every inserted key whose block is in this part. False positives are possible."""
        idx = _block_indices(self.starts, lengths, keys) - self.first
        masks = _key_bit_masks(keys)
        return (
            (idx >= 0)
            & (idx < len(self.blocks))
            & (self.blocks.take(idx, mode="clip") & masks == masks)
        )


def shard_for_length(length: Column) -> Column:
    return F.least(length, F.lit(LAST_SHARD))


def build_filter_parts(
    words: DataFrame, bits_per_word: int, max_bytes: int
) -> Iterator[FilterPart]:
    """Build Bloom filters from materialized (length, key) rows and yield them in parts of at most ``max_bytes``.

    Each word belongs to exactly one part.
    """
    shard_sizes = np.zeros(LAST_SHARD + 1, np.int64)
    for shard, count in (
        words.groupBy(shard_for_length(F.col("length"))).count().collect()
    ):
        shard_sizes[shard] = -(-count * bits_per_word // _BLOCK_BITS)
    starts = lengths_to_offsets(shard_sizes)

    @F.arrow_udf("block long, bits long")
    def locate_keys(lengths: pa.Array, keys: pa.Array) -> pa.Array:
        unsigned = keys.to_numpy().view(np.uint64)
        columns = _block_indices(starts, lengths.to_numpy(), unsigned), _key_bit_masks(
            unsigned
        ).view(np.int64)
        return pa.StructArray.from_arrays(columns, ["block", "bits"])

    key_masks = words.select(locate_keys("length", "key").alias("place")).select(
        "place.*"
    )
    merged_blocks = materialize(
        key_masks.groupBy("block").agg(F.bit_or("bits").alias("bits"))
    )
    total_blocks = int(starts[-1])
    blocks_per_part = max(1, max_bytes * 8 // _BLOCK_BITS)
    for offset in range(0, total_blocks, blocks_per_part):
        nonzero_blocks = merged_blocks.filter(
            F.col("block").between(offset, offset + blocks_per_part - 1)
        ).toArrow()
        blocks = np.zeros(min(blocks_per_part, total_blocks - offset), np.uint64)
        blocks[nonzero_blocks["block"].to_numpy() - offset] = (
            nonzero_blocks["bits"].to_numpy().view(np.uint64)
        )
        yield FilterPart(starts, offset, blocks)


def _block_indices(
    starts: np.ndarray, lengths: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each key to a block index by scaling its upper 32 bits to its shard's block range."""
    shards = np.minimum(lengths, LAST_SHARD)
    shard_sizes = np.diff(starts).astype(np.uint64)
    return starts[shards] + ((keys >> 32) * shard_sizes[shards] >> 32).view(np.int64)


def _key_bit_masks(keys: np.ndarray) -> np.ndarray:
    return (
        _BIT_MASKS[keys.astype(np.uint16)] | _BIT_MASKS[(keys >> 16).astype(np.uint16)]
    )
