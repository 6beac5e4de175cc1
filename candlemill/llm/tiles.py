"""Partition the pairwise comparisons within arbitrarily large groups into tiles of bounded size.

The ``host`` flag divides a group into hosts and guests. Host-host and host-guest pairs are compared; guest-guest pairs
are not. Both kinds of row are hash-partitioned into blocks, and a tile is a pair of blocks or a single host block.
Each pair is compared in exactly one tile, as a matrix entry, without being materialized as a row.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from candlemill.session import materialize, repartition_for_compute


def assign_blocks(members: DataFrame, block_fraction: Column) -> DataFrame:
    """Assign each (group, id, host) row to a block, dropping groups that have no pairs to compare.

    ``block_fraction`` is the fraction of a block that a row occupies. Host blocks are numbered before guest blocks.
    """
    is_host = F.col("host")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.least(block_fraction, F.lit(1.0))).otherwise(0.0))
        ).cast("int")

    block_counts = (
        members.groupBy("group")
        .agg(
            count_blocks(is_host).alias("host_blocks"),
            count_blocks(~is_host).alias("guest_blocks"),
            F.count("*").alias("n"),
        )
        .filter("host_blocks > 0 AND n > 1")
        .drop("n")
    )
    salt = F.xxhash64("id")
    host_blocks = F.col("host_blocks")
    block = F.when(is_host, F.pmod(salt, host_blocks)).otherwise(
        host_blocks + F.pmod(salt, "guest_blocks")
    )
    return members.join(materialize(block_counts), "group").withColumn(
        "block", block.cast("int")
    )


def group_by_tile(blocked_df: DataFrame, *columns: str) -> GroupedData:
    """Replicate ``assign_blocks`` rows to each tile of their block and group by tile, keeping id and ``columns``."""
    return group_by_block_pair(with_partner_blocks(blocked_df), *columns)


def with_partner_blocks(blocked_df: DataFrame) -> DataFrame:
    """Explode each ``assign_blocks`` row into one row per ``partner`` block that its block is compared with."""
    host_blocks = F.col("host_blocks")
    num_partners = F.when(F.col("host"), host_blocks + F.col("guest_blocks")).otherwise(
        host_blocks
    )
    return blocked_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )


def group_by_block_pair(replicated_df: DataFrame, *columns: str) -> GroupedData:
    """Group (group, block, partner) rows by the tile of their block pair, keeping id and ``columns``."""
    block_pair = F.least("block", "partner").alias("low_block"), F.greatest(
        "block", "partner"
    ).alias("high_block")
    key = "group", "low_block", "high_block"
    return repartition_for_compute(
        replicated_df.select("group", *block_pair, "block", "id", *columns), *key
    ).groupBy(*key)


def find_linked_rows(
    tile: pa.Table, compare: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, ...]:
    """Return the row indices of each linked pair in a tile. ``compare`` maps two index arrays to a match matrix."""
    blocks = tile["block"].to_numpy()
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    is_linked = compare(left, right)
    left_idx, right_idx = np.nonzero(
        np.triu(is_linked, 1) if low_block == high_block else is_linked
    )
    return left[left_idx], right[right_idx]
