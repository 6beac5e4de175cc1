"""Mix sources to target weights through a hypergeometric splitting tree, using only built-in functions.

Each source's documents are put in a seeded random order, repeated as needed to reach its target, and split into blocks
of roughly equal size. This determines the source's block quota. A binary tree over the shards then allocates the
quotas: each node assigns a multivariate hypergeometric sample of its blocks to its left child and the rest to its
right child. Shards thus get equal block counts and the source distribution of a global shuffle, without a global sort.
Each shard takes its own range of every source's permuted blocks and shuffles its documents locally.

A block is a contiguous range of its source's random order, so a document's hash and the block table determine its
shards, and texts are sent directly to them. Every random number is a hash of the seed and the item being sampled, so
reruns and task retries are deterministic.

There may be one source per host, so sources form a tree too. Each bundle of sources is allocated as if it were a
single source, and its allocation is then split among its members. No row or task holds more than one bundle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.columns import WORD, let, total, sanitize_text
from candlemill.llm.runtime import lookup_table
from candlemill.operators.ordering import (
    with_global_row_number,
    with_running_aggregates,
)
from candlemill.session import materialize, repartition_for_compute

Weights = Mapping[str | None, float] | Sequence[float] | DataFrame

# A prime larger than any quota, so that multiplying by it modulo the quota is a permutation.
_PRIME = 2**61 - 1
# Values further from the mean than this many times sqrt(mean + 1) have a probability below double precision.
_WINDOW_HALF_WIDTH = 20
# Binary levels per tier in both trees. One row splits up to _FAN_OUT sources among _FAN_OUT bins of shards.
_TIER_LEVELS = 6
_FAN_OUT = 1 << _TIER_LEVELS
# Exclusive upper bound on a document's rank, which is its sort key in the random order.
_RANK_SPACE_SIZE = 2**62
# Exclusive upper bound on the per-partition row counter in monotonically_increasing_id().
_ROWS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class MixPlan:
    """Sampling and sharding plan for a mix. ``source_id`` is a zero-based source index.

    - ``sources``: source_id, source, source_size, weight, target and quota (in blocks).
    - ``documents``: doc_id, source, rank, size and repeats (the number of identical input rows).
    - ``blocks``: source_id, epoch, first_rank, last_rank and shard, with one row per rank ``cell`` the block spans.
    """

    sources: DataFrame
    documents: DataFrame
    blocks: DataFrame
    shards: int
    seed: int

    def report(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken (words in all copies), copies and source per input row."""
        return (
            self._placed(
                self.documents.withColumn("has_words", F.col("size") > 0), "left"
            )
            .groupBy(*self.documents.columns, "source_size", "target")
            .agg(F.count("shard").alias("copies"))
            .withColumn("repeat", F.explode(F.sequence(F.lit(1), "repeats")))
            .selectExpr(
                "doc_id",
                "size",
                "source_size",
                "target",
                "size * copies AS taken",
                "copies",
                "source",
            )
        )

    def rows(self, docs: DataFrame, with_places: bool = True) -> DataFrame:
        """Return the mix: one row of ``docs`` per sampled copy, with one sorted partition per shard.

        ``with_places`` adds the columns epoch, shard and position, replacing existing columns with those names.
        """
        placement_cols = ["epoch", "shard", "position"] if with_places else []
        has_words = sanitize_text().rlike(WORD).alias("has_words")
        ranked = docs.drop(*placement_cols).select(
            *_ranked(self.seed), has_words, F.struct("*").alias("row")
        )
        sort_keys = F.xxhash64("rank", "epoch"), "rank", "epoch"
        return (
            self._placed(ranked, "inner")
            .repartitionById(self.shards, "shard")
            .sortWithinPartitions(*sort_keys)
            .withColumn(
                "position", F.monotonically_increasing_id() % _ROWS_PER_PARTITION
            )
            .select("row.*", *placement_cols)
        )

    def _placed(self, df: DataFrame, how: str) -> DataFrame:
        """Join rows (source, rank, has_words) to their source and to the block of each sampled copy."""
        in_block = F.expr(
            "source_id = block_source AND cell = block_cell AND rank >= first_rank AND rank <= last_rank"
        )
        blocks = self.blocks.withColumnsRenamed(
            {"source_id": "block_source", "cell": "block_cell"}
        )
        bucketed = _with_sources(df, self.sources).withColumn(
            "cell", _rank_bucket("rank", "cells")
        )
        return bucketed.join(blocks, in_block & F.col("has_words"), how)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 4096,
    shard_words: int = 1 << 25,
    min_shards: int = 64,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of whole documents (doc_id, text, source) sized at ``budget_share`` of their total word count.

    ``weights`` maps sources to weights, defaulting to 0. For many sources, pass a DataFrame (source, weight); if a
    source has several rows, the largest weight is used. A sequence of weights is assigned round-robin to the sources
    in code point order, nulls last. Targets are capped at ``max_epochs`` times the source size, and the excess is
    redistributed by weight among the other sources. Each source's sampled word count is within half a document of its
    target. There is one shard per ``shard_words`` words, with a minimum of ``min_shards``.

    Null is treated as a regular source. Null and empty texts have size 0 and are never sampled, and long texts are not
    truncated. Rows with the same id, text and source all count and are sampled equally often. Null ids are allowed,
    and other columns are ignored. Empty input produces an empty mix.
    """
    if isinstance(weights, DataFrame):
        values = [
            value or 0
            for value in weights.agg(F.min("weight"), F.max("weight")).first()
        ]
    else:
        values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(
        0 <= value < math.inf for value in [*values, budget_share]
    ):
        raise ValueError(
            "there must be weights, and they and the budget must be finite and not negative"
        )
    word_count = F.regexp_count(sanitize_text(), F.lit(WORD)).cast("long")
    doc_sizes = docs.select("doc_id", *_ranked(seed), word_count.alias("size"))
    documents = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("repeats"))
    )
    doc_totals = documents.withColumn("words", F.col("size") * F.col("repeats"))
    block_cols = {
        "quota": F.ceil(F.col("target") / block_words),
        "cells": F.expr(f"source_size div {block_words} + 1"),
    }
    sources = lookup_table(
        _compute_targets(doc_totals, weights, budget_share, max_epochs).withColumns(
            block_cols
        ),
        "128",
    )

    budget = sources.agg(F.sum("target")).first()[0] or 0
    num_shards = max(min_shards, math.ceil(budget / shard_words))
    blocks = (
        _copies(_with_sources(doc_totals, sources), block_words)
        .groupBy("source_id", "block", "epoch", "cells")
        .agg(F.min("rank").alias("first_rank"), F.max("rank").alias("last_rank"))
        .join(
            _assign_block_shards(
                split_quotas(sources, num_shards, seed), sources, seed
            ),
            ["source_id", "block"],
        )
        .withColumn(
            "cell",
            F.explode(
                F.sequence(
                    _rank_bucket("first_rank", "cells"),
                    _rank_bucket("last_rank", "cells"),
                )
            ),
        )
    )
    return MixPlan(
        sources,
        documents,
        lookup_table(blocks.drop("block", "cells"), "56"),
        num_shards,
        seed,
    )


def split_quotas(sources: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split the ``quota`` of each ``source_id`` (0, 1, ...) across shards whose totals differ by at most one.

    Returns shard, source_id, first_slot and slots. A source's slot ranges are disjoint and cover its quota.
    """
    total_blocks, max_source_id = (
        value or 0 for value in sources.agg(F.sum("quota"), F.max("source_id")).first()
    )
    shares = sources.filter("quota > 0").selectExpr(
        "0L AS node", "source_id AS id", "0L AS start", "quota AS blocks"
    )
    for tier in reversed(range(_count_tiers(num_shards - 1))):
        low, high = (
            f"{total_blocks}L * least((node * {_FAN_OUT} + {edge}) * {_FAN_OUT**tier}L, {num_shards}) div {num_shards}"
            for edge in ("bin", "bin + 1")
        )
        capacity = f"transform(sequence(0, {_FAN_OUT - 1}), bin -> named_struct('bin', bin, 'blocks', {high} - {low}))"
        allocated = _allocate_to_bins(
            shares, F.expr(capacity), _count_tiers(max_source_id), [seed, tier]
        )
        shares = materialize(
            allocated.selectExpr(
                f"node * {_FAN_OUT} + bin AS node", "id", "start", "blocks"
            )
        )
    return shares.selectExpr(
        "int(node) AS shard",
        "id AS source_id",
        "start AS first_slot",
        "blocks AS slots",
    )


def sample_hypergeometric(
    good: Column, bad: Column, draws: Column, uniform: Callable[[Column], Column]
) -> Column:
    """Sample the number of good items among ``draws`` items drawn without replacement.

    Uses the Gumbel-max trick: a single pass computes each candidate value's log-probability by recurrence, adds Gumbel
    noise and keeps the argmax. ``uniform`` must return an independent uniform random number for each value.
    """
    mean = draws.cast("double") * good / F.greatest(good + bad, F.lit(1))
    half_width = _WINDOW_HALF_WIDTH * F.sqrt(mean + 1)
    lower_bound = F.greatest(F.lit(0), draws - bad, F.floor(mean - half_width))
    upper_bound = F.least(good, draws, F.ceil(mean + half_width))

    def make_state(log_mass: Column, best_score: Column, value: Column) -> Column:
        return F.struct(
            log_mass.alias("log_mass"),
            best_score.alias("best"),
            value.cast("long").alias("value"),
        )

    def update_state(acc: Column, value: Column) -> Column:
        score = acc.log_mass - F.log(-F.log(uniform(value)))
        ratio = (
            (good - value) / (value + 1) * (draws - value) / (bad - draws + value + 1)
        )
        best_value = F.when(score > acc.best, value).otherwise(acc.value)
        return make_state(
            acc.log_mass + F.log(ratio), F.greatest(score, acc.best), best_value
        )

    return F.aggregate(
        F.sequence(lower_bound, upper_bound),
        make_state(F.lit(0.0), F.lit(-math.inf), lower_bound),
        update_state,
    ).value


def _ranked(seed: int) -> list[Column]:
    """Return the source and rank columns of a document. Identical rows get the same rank."""
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    return [
        F.col("source").cast("string"),
        F.pmod(doc_hash, F.lit(_RANK_SPACE_SIZE)).alias("rank"),
    ]


def _rank_bucket(rank_col: str, num_buckets_col: str) -> Column:
    """Return the index of the equal-width bucket that contains the rank."""
    return F.expr(f"{rank_col} div ({_RANK_SPACE_SIZE} div {num_buckets_col} + 1)")


def _with_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    return df.join(
        sources.withColumnRenamed("source", "name"), F.expr("source <=> name")
    ).drop("name")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``weight`` column to rows (source, source_id)."""
    source = F.col("source")
    if isinstance(weights, DataFrame):
        max_weights = weights.groupBy(source.cast("string").alias("name")).agg(
            F.max("weight").alias("weight")
        )
        sources = sources.join(max_weights, F.expr("source <=> name"), "left").drop(
            "name"
        )
        weight = F.col("weight")
    elif isinstance(weights, Mapping):
        map_args = [
            F.lit(part)
            for name, value in weights.items()
            if name is not None
            for part in (name, float(value))
        ]
        weight = F.when(source.isNull(), weights.get(None, 0)).otherwise(
            F.create_map(*map_args)[source] if map_args else 0
        )
    else:
        weight = F.lit([float(value) for value in weights])[
            F.col("source_id") % len(weights)
        ]
    return sources.withColumn("weight", F.zeroifnull(weight).cast("double"))


def _compute_targets(
    doc_totals: DataFrame, weights: Weights, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's weight and target word count.

    Sources reach their caps in ascending order of cap / weight. Capping the first k sources leaves the rest a number
    of words per unit of weight, and the maximum of that number over all k is the one that exhausts the budget.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    totals = doc_totals.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.expr("ceil(sqrt(count(*))) AS buckets")
    )
    numbered = with_global_row_number(
        totals, [F.col("source").asc_nulls_last()], "source_id"
    )
    sources = _with_weights(
        numbered.withColumn("source_id", F.col("source_id") - 1), weights
    )
    budget = (numbered.agg(F.sum("source_size")).first()[0] or 0) * float(budget_share)
    running_totals = with_running_aggregates(
        sources.filter(weight > 0).withColumn("reached_at", cap / weight),
        [],
        ["reached_at", "source_id"],
        earlier={"held": ("sum", cap)},
        later={"others": ("sum", weight)},
    )
    words_per_weight = running_totals.agg(
        F.max((budget - F.zeroifnull("held")) / (weight + F.zeroifnull("others")))
    ).first()[0]
    return sources.withColumn(
        "target", F.least(cap, weight * (words_per_weight or 0.0))
    )


def _copies(documents: DataFrame, block_words: int) -> DataFrame:
    """Select the copies (rank, epoch) that fall mostly within their source's target, with each one's starting block.

    A source with n documents is aggregated in about sqrt(n) buckets, limiting window partitions to about sqrt(n) rows.
    """
    bucketed = documents.filter("words > 0").withColumn(
        "bucket", _rank_bucket("rank", "buckets")
    )
    words, offset = F.col("words"), F.col("offset")

    def sum_preceding_words(partition_cols: list[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(words).over(window) - words

    bucket_keys = ["source_id", "bucket"]
    bucket_totals = bucketed.groupBy(*bucket_keys).agg(F.sum(words).alias("words"))
    bucket_offsets = bucket_totals.select(
        *bucket_keys, sum_preceding_words(["source_id"], "bucket").alias("bucket_start")
    )
    copy_offset = F.col("epoch") * F.col("source_size") + offset
    return (
        bucketed.join(bucket_offsets, bucket_keys)
        .withColumn(
            "offset", F.col("bucket_start") + sum_preceding_words(bucket_keys, "rank")
        )
        .withColumn(
            "epochs",
            F.ceil(
                F.try_divide(F.col("target") - offset - words / 2, "source_size")
            ).cast("int"),
        )
        .filter("epochs > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
        .select(
            "source_id",
            "cells",
            "rank",
            "epoch",
            F.floor(copy_offset / block_words).alias("block"),
        )
    )


def _count_tiers(max_leaf_id: int) -> int:
    """Return the number of tiers in a tree whose leaves are numbered from 0 to ``max_leaf_id``."""
    return max(1, -(-max_leaf_id.bit_length() // _TIER_LEVELS))


def _allocate_to_bins(
    shares: DataFrame, capacity: Column, num_tiers: int, seeds: list[int]
) -> DataFrame:
    """Split the ranges (node, id, start, blocks) among their node's bins, whose ``capacity`` they fill exactly.

    Each subrange is tagged with its ``bin``. With multiple id tiers, a bundle's capacity is its parent-tier allocation.
    """
    bundled = repartition_for_compute(
        shares.withColumn("bundle", F.shiftright("id", _TIER_LEVELS)), "node", "bundle"
    )
    urns = bundled.groupBy("node", "bundle").agg(
        F.sort_array(F.collect_list(F.struct("id", "start", "blocks"))).alias("shares"),
        F.sum("blocks").alias("held"),
    )
    if num_tiers > 1:
        urns = materialize(urns)
        allocated = _allocate_to_bins(
            urns.selectExpr("node", "bundle AS id", "0L AS start", "held AS blocks"),
            capacity,
            num_tiers - 1,
            seeds,
        )
        bundle_capacities = (
            allocated.groupBy("node", "id")
            .agg(F.collect_list(F.struct("bin", "blocks")))
            .toDF("node", "bundle", "room")
        )
        urns = repartition_for_compute(
            urns.join(materialize(bundle_capacities), ["node", "bundle"]),
            "node",
            "bundle",
        )
        capacity = F.col("room")
    urns = urns.select(
        "node",
        F.lit(0).alias("bin"),
        F.lit(_FAN_OUT).alias("width"),
        capacity.alias("room"),
        "shares",
    )
    halves = F.inline(_split_urn([*seeds, num_tiers]))
    for _ in range(_TIER_LEVELS):
        urns = urns.select("node", halves).filter("size(shares) > 0")
    return urns.select("node", "bin", F.inline("shares"))


def _split_urn(seeds: list[int]) -> Column:
    """Halve an urn whose ``shares`` go to ``width`` bins starting at ``bin``. Empty shares are dropped."""
    first_bin, capacity, shares = map(F.col, ("bin", "room", "shares"))
    half_width = F.shiftright("width", 1)
    left_capacity, right_capacity = (
        F.filter(
            capacity, lambda entry: (entry.bin < first_bin + half_width) == is_left
        )
        for is_left in (True, False)
    )

    def make_state(blocks: Column, draws: Column, left_counts: Column) -> Column:
        return F.struct(
            blocks.alias("blocks"), draws.alias("draws"), left_counts.alias("taken")
        )

    def sample_share(acc: Column, share: Column) -> Column:
        def hash_to_uniform(value: Column) -> Column:
            bits = F.shiftrightunsigned(
                F.xxhash64(
                    *map(F.lit, seeds), "node", first_bin, half_width, share.id, value
                ),
                12,
            )
            return (bits + 0.5) / 2.0**52

        remaining_blocks = acc.blocks - share.blocks
        return let(
            sample_hypergeometric(
                share.blocks, remaining_blocks, acc.draws, hash_to_uniform
            ),
            lambda drawn: make_state(
                remaining_blocks, acc.draws - drawn, F.concat(acc.taken, F.array(drawn))
            ),
        )

    def make_urn(
        start_bin: Column, child_capacity: Column, child_shares: Column
    ) -> Column:
        non_empty = F.filter(child_shares, lambda share: share.blocks > 0)
        return F.struct(
            start_bin.alias("bin"),
            half_width.alias("width"),
            child_capacity.alias("room"),
            non_empty.alias("shares"),
        )

    def slice_share(share: Column, offset: Column, blocks: Column) -> Column:
        return F.struct(
            share.id.alias("id"),
            (share.start + offset).alias("start"),
            blocks.alias("blocks"),
        )

    def split_shares(left_counts: Column) -> Column:
        left = F.zip_with(
            shares,
            left_counts,
            lambda share, drawn: slice_share(share, F.lit(0), drawn),
        )
        right = F.zip_with(
            shares,
            left_counts,
            lambda share, drawn: slice_share(share, drawn, share.blocks - drawn),
        )
        return F.array(
            make_urn(first_bin, left_capacity, left),
            make_urn(first_bin + half_width, right_capacity, right),
        )

    initial_state = make_state(
        total(shares.blocks), total(left_capacity.blocks), F.array().cast("array<long>")
    )
    return let(F.aggregate(shares, initial_state, sample_share).taken, split_shares)


def _assign_block_shards(
    slot_ranges: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Assign each block to a shard. Slots map to blocks by a seeded permutation of the source's quota."""
    first_slot = F.col("first_slot")
    quota = F.col("quota")
    stride = (F.lit(_PRIME) % quota).cast("decimal(18, 0)")
    shift = F.pmod(F.xxhash64("source_id", F.lit(seed)), quota)
    block = (F.col("slot").cast("decimal(18, 0)") * stride + shift) % quota
    return (
        repartition_for_compute(
            slot_ranges.join(sources.select("source_id", "quota"), "source_id"),
            "shard",
            "source_id",
        )
        .withColumn(
            "slot", F.explode(F.sequence(first_slot, first_slot + F.col("slots") - 1))
        )
        .select("source_id", block.cast("long").alias("block"), "shard")
        # Force a sort-merge join: Spark would estimate the exploded size from the few ranges and broadcast the blocks.
        .hint("merge")
    )
