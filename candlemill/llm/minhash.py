"""Detect near-duplicate documents with a multi-index Hamming join on b-bit MinHash signatures.

A signature has one eight-bit symbol per permutation and is split into chunks of eight symbols. By the pigeonhole
principle, two signatures that differ in fewer symbols than twice the number of chunks have a chunk with at most one
mismatch. Each document is therefore bucketed by every chunk, with each symbol masked in turn, so every pair below that
distance shares a bucket.

Similar signatures in a bucket form candidate clusters, whose links are then verified against the full shingle sets.
Both steps need only connectivity, so neither enumerates all pairs in a group: each member is compared with the group's
leader, and only those that don't match it are compared with the other members, in tiles (pairs of blocks).

In a chain, such as successive revisions of a page, few members match the leader. If the rest exceed one block, each is
compared with its nearest neighbours. If more than one block still remains outside the cluster's largest component, a
member is replicated only to the blocks where it shares a bucket with a member of another component. Only dense
clusters, where buckets would prune almost nothing, are compared in full. Cost is therefore linear in the size of groups
and chains of true duplicates, and no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    combine_hashes,
    fingerprints,
    lengths_to_offsets,
    to_python,
)
from candlemill.llm.columns import sanitize_text
from candlemill.llm.components import connected_components, smallest_reachable
from candlemill.llm.runtime import lookup_table, prepare_workers
from candlemill.llm.shingles import ShingleSets
from candlemill.llm.tiles import (
    assign_blocks,
    find_linked_rows,
    group_by_block_pair,
    with_partner_blocks,
)
from candlemill.schemas import BOOLEAN, LONG, build_schema
from candlemill.session import materialize, repartition_for_compute

# The target recall when the chunk count is derived, and the minimum recall allowed for an explicit count.
DERIVED_RECALL, MIN_RECALL = 0.99, 0.9

_CHUNK_COUNTS = range(12, 129)
_CHUNK_SYMBOLS = 8
_SYMBOL_BITS = 8
# One bit mask per position in a chunk, which clears that symbol and keeps the others.
_SYMBOL_CLEAR_MASKS = [
    ~np.uint64((2**_SYMBOL_BITS - 1) << pos * _SYMBOL_BITS)
    for pos in range(_CHUNK_SYMBOLS)
]
# Nominal set size: a block's capacity in shingles is its row limit times this value.
_SHINGLES_PER_ROW = 1024
# The number of nearest neighbours compared directly. This is only an optimization: tiles cover all the others.
_MAX_NEIGHBOURS = 4
# A cluster is dense if most of its members are in a bucket at least this fraction of the cluster's size.
_DENSITY_THRESHOLD = 0.25
_BUCKET_ENTRY_SCHEMA = build_schema(group=LONG, id=LONG, deputy=LONG, is_shared=BOOLEAN)
_REPLICA_COLUMNS = ["group", "id", "block", "partner"]
# A single host block can be compared with its whole cluster, at the cost of about two extra copies of the cluster.
_HAS_SINGLE_HOST_BLOCK = "host_blocks = 1"


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent``. Lower thresholds need more ``chunks``: by default 12 at 75 percent and above, about 40 at 60 and
    125 at 50. Raises ValueError if ``recall`` is below ``MIN_RECALL``. ``block_rows`` limits task size and does not
    affect the candidates.
    """

    min_percent: int = 80
    shingle_words: int = 5
    chunks: int | None = None
    block_rows: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")
        if self.chunks is None:
            sufficient_counts = (
                chunks
                for chunks in _CHUNK_COUNTS
                if self._recall_with(chunks) >= DERIVED_RECALL
            )
            object.__setattr__(
                self, "chunks", next(sufficient_counts, _CHUNK_COUNTS[-1])
            )
        if self.recall < MIN_RECALL:
            raise ValueError(
                f"{self.chunks} chunks find only {self.recall:.0%} of the pairs at {self.min_percent}%"
            )

    @property
    def recall(self) -> float:
        """The probability that a pair exactly at the threshold shares a bucket. It is higher for more similar pairs."""
        return self._recall_with(self.chunks)

    @property
    def symbols(self) -> int:
        return self.chunks * _CHUNK_SYMBOLS

    @property
    def guaranteed_distance(self) -> int:
        """The maximum Hamming distance, in symbols, at which a pair is guaranteed to be a candidate."""
        return 2 * self.chunks - 1

    @property
    def accepted_distance(self) -> int:
        """The maximum candidate distance within a bucket: five standard deviations above the mean at the threshold."""
        p_mismatch = 1 - self.min_percent / 100
        upper_bound = self.symbols * p_mismatch + 5 * math.sqrt(
            self.symbols * p_mismatch * (1 - p_mismatch)
        )
        return max(self.guaranteed_distance, math.ceil(upper_bound))

    def _recall_with(self, chunks: int) -> float:
        p_match = self.min_percent / 100
        p_at_most_one_mismatch = p_match ** (_CHUNK_SYMBOLS - 1) * (
            p_match + _CHUNK_SYMBOLS * (1 - p_match)
        )
        return 1 - (1 - p_at_most_one_mismatch) ** chunks


@dataclass(frozen=True)
class Candidates:
    """The result of the Hamming join.

    - ``clusters``: id, group, leader and is_dense, for each signature that is close to another.
    - ``buckets``: bucket and id, for buckets with more than one member.
    - ``neighbours``: id, other and distance, pairing each bucket's leader with the members close to it.
    """

    clusters: DataFrame
    buckets: DataFrame
    neighbours: DataFrame


def near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the smallest id in the connected component) and kept for each row.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than a shingle becomes a single
    shingle, and very long texts are not truncated. A pair exactly at ``min_percent`` is linked; pairs below it never
    are. With the defaults, the false negative rate is 1 in 4,000 at the threshold and 1 in 300,000 at 85 percent.

    Rows with no words, a null text or a null id are never linked and are kept. Other rows that share an id are treated
    as one document, which can link through any of its texts, and they all get its result. Other columns are ignored,
    and empty input produces empty output.
    """
    sketches = materialize(sketch(docs, config))
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    canonical_ids = materialize(
        sketches.filter(is_linkable).groupBy("digest").agg(F.min("doc_id").alias("id"))
    )
    signatures = materialize(
        sketches.withColumnRenamed("doc_id", "id")
        .join(canonical_ids, ["id", "digest"], "left_semi")
        .select("id", "signature")
    )
    links = _verify_candidate_links(docs, hamming_join(signatures, config), config)
    components = connected_components(
        links.union(_link_duplicate_ids(sketches.filter(is_linkable), canonical_ids))
    )

    sizes = sketches.select("doc_id", "n_shingles", "digest")
    clustered = sizes.filter(is_linkable).join(
        materialize(canonical_ids.join(components, "id", "left")), "digest"
    )
    component = F.coalesce("component_id", "id", "doc_id")
    return clustered.unionByName(
        sizes.filter(~is_linkable), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicates`` marks as kept, with all their columns."""
    duplicate_ids = lookup_table(
        near_duplicates(docs, config).filter("NOT kept").select("doc_id"), "16"
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def sketch(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return doc_id, n_shingles, a 128-bit digest of the shingle set, and the signature as one long per chunk."""
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("n_shingles long, digest binary, signature array<long>")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.of_texts(texts, config.shingle_words)
        digests = pa.array(
            map(xxhash.xxh3_128_digest, to_python(sets.pack())), pa.binary()
        )
        offsets = pa.array(
            lengths_to_offsets(np.full(len(texts), config.chunks)), pa.int32()
        )
        chunks = pa.ListArray.from_arrays(
            offsets, sets.signatures(config.symbols).view(np.int64).ravel()
        )
        return pa.StructArray.from_arrays(
            [sets.sizes, digests, chunks], ["n_shingles", "digest", "signature"]
        )

    sketches = docs.select(
        F.col("doc_id").cast("long"), sketch_texts(sanitize_text()).alias("sketch")
    )
    return sketches.select("doc_id", "sketch.*")


def hamming_join(signatures: DataFrame, config: MinHashConfig) -> Candidates:
    """Self-join rows (id, signature) by Hamming distance.

    A cluster's leader is the member with the most bucket collisions, as it is the most likely to match all the others.
    """
    prepare_workers(signatures.sparkSession)
    entries = materialize(_find_shared_buckets(signatures, config))
    buckets = materialize(
        entries.groupBy("group").agg(
            F.min("id").alias("leader"), F.count("*").alias("size")
        )
    )
    bucket_members = materialize(entries.join(buckets, "group"))
    items = signatures.select(
        "id",
        F.col("signature").alias("item"),
        F.lit(1 / config.block_rows).alias("load"),
    )
    matcher = _HammingMatcher(config)
    neighbours, assignments = _link_to_leaders(bucket_members, items, matcher)
    components = connected_components(
        neighbours.select("id", "other").union(
            _forests(_all_partner_blocks(assignments), items, matcher)
        )
    )

    members = components.select(
        F.explode(F.array("id", "component_id")).alias("id"),
        F.col("component_id").alias("group"),
    )
    collision_stats = bucket_members.groupBy("id").agg(
        F.sum("size").alias("company"), F.max("size").alias("widest")
    )
    members = materialize(members.distinct().join(collision_stats, "id"))
    groups = members.groupBy("group").agg(
        F.max_by("id", F.struct("company", -F.col("id"))).alias("leader"),
        (
            F.percentile_approx("widest", 0.5, 100) >= F.count("*") * _DENSITY_THRESHOLD
        ).alias("is_dense"),
    )
    clusters = materialize(
        members.join(materialize(groups), "group").select(
            "id", "group", "leader", "is_dense"
        )
    )
    return Candidates(
        clusters, entries.withColumnRenamed("group", "bucket"), neighbours
    )


def _find_shared_buckets(signatures: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return (group, id) for buckets with more than one member. This is the only shuffle of all the bucket keys.

    Within a batch, a bucket's first member is the representative (``deputy``) of any others, and they are all flagged
    as shared. Only representatives are counted together, so a bucket of any size adds one row per batch to that count.
    """
    seeds = fingerprints([b"bucket %d" % index for index in range(config.symbols)])

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            chunks = (
                batch["signature"]
                .flatten()
                .to_numpy()
                .view(np.uint64)
                .reshape(-1, config.chunks)
            )
            for seed, (chunk, clear_mask) in zip(
                seeds, product(chunks.T, _SYMBOL_CLEAR_MASKS)
            ):
                keys = combine_hashes(chunk & clear_mask, seed).view(np.int64)
                _, first_idx, inverse, sizes = np.unique(
                    keys, return_index=True, return_inverse=True, return_counts=True
                )
                representatives = pa.array(
                    ids[first_idx][inverse], mask=ids[first_idx][inverse] == ids
                )
                yield pa.record_batch(
                    [keys, ids, representatives, sizes[inverse] > 1],
                    _BUCKET_ENTRY_SCHEMA.names,
                )

    entry_count = F.count("*").over(Window.partitionBy("group", "deputy"))
    entries = (
        repartition_for_compute(signatures, "id")
        .mapInArrow(assign_buckets, _BUCKET_ENTRY_SCHEMA)
        .withColumn("company", entry_count)
    )
    return entries.filter("is_shared OR company > 1").select("group", "id")


def _link_duplicate_ids(sketches: DataFrame, canonical_ids: DataFrame) -> DataFrame:
    """Link each id that has multiple distinct texts to the canonical document for each text."""
    id_flags = sketches.groupBy("doc_id").agg(
        F.expr("min(xxhash64(digest)) <> max(xxhash64(digest)) AS differ")
    )
    multi_text_ids = lookup_table(id_flags.filter("differ").select("doc_id"), "16")
    return (
        sketches.join(multi_text_ids, "doc_id")
        .join(canonical_ids, "digest")
        .select("id", F.col("doc_id").alias("other"))
    )


def _verify_candidate_links(
    docs: DataFrame, candidates: Candidates, config: MinHashConfig
) -> DataFrame:
    """Verify links by Jaccard similarity. Only candidate texts are re-shingled, and only their sets are shuffled."""

    @F.arrow_udf("binary")
    def shingle_texts(texts: pa.Array) -> pa.Array:
        return ShingleSets.of_texts(texts, config.shingle_words).pack()

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sets = _filter_to_members(texts, candidates.clusters).select(
        "id", shingle_texts(sanitize_text()).alias("item")
    )
    row_weight = F.greatest(
        F.octet_length("item") / (8 * _SHINGLES_PER_ROW), F.lit(1.0)
    )
    sets = materialize(sets.withColumn("load", row_weight / config.block_rows))
    matcher = _JaccardMatcher(config)
    leader_links, assignments = _link_to_leaders(candidates.clusters, sets, matcher)
    links = leader_links.select("id", "other")
    replicas = _all_partner_blocks(assignments.filter(_HAS_SINGLE_HOST_BLOCK))
    large_clusters = materialize(
        assignments.filter(f"NOT {_HAS_SINGLE_HOST_BLOCK}").select(
            "group", "id", "load", "host", "is_dense"
        )
    )
    if not large_clusters.isEmpty():
        nearest = _get_nearest_neighbours(
            candidates.neighbours.join(large_clusters.filter("host"), "id", "left_semi")
        )
        neighbour_links = _verdicts(
            nearest, _filter_to_members(sets, large_clusters), matcher
        ).filter("linked")
        links = connected_components(
            links.union(neighbour_links.select("id", "other"))
        ).toDF("id", "other")
        assignments = materialize(
            assign_blocks(
                _with_components_and_hosts(large_clusters, links), F.col("load")
            )
        )
        compare_all = F.expr(_HAS_SINGLE_HOST_BLOCK) | F.col("is_dense")
        pruned_replicas = _unresolved_partner_blocks(
            assignments.filter(~compare_all), candidates.buckets
        )
        replicas = replicas.union(
            _all_partner_blocks(assignments.filter(compare_all))
        ).union(pruned_replicas)
    return links.union(_forests(replicas, sets, matcher))


def _all_partner_blocks(assignments: DataFrame) -> DataFrame:
    return with_partner_blocks(assignments).select(*_REPLICA_COLUMNS)


def _filter_to_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    return rows.join(lookup_table(members.select("id"), "16"), "id", "left_semi")


def _get_nearest_neighbours(neighbours: DataFrame) -> DataFrame:
    """Return the nearest neighbours of each id. An id has at most one neighbour per bucket."""
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "other"))
    return (
        neighbours.withColumn("place", rank)
        .filter(F.col("place") <= _MAX_NEIGHBOURS)
        .select("id", "other")
    )


def _with_components_and_hosts(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component`` from ``links``, and flag members outside their cluster's largest component as ``host``."""
    labelled = (
        members.join(links, "id", "left")
        .withColumn("component", F.coalesce("other", "id"))
        .drop("other")
    )
    sizes = labelled.groupBy("group", "component").count()
    largest = sizes.groupBy("group").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest")
    )
    return labelled.join(materialize(largest), "group").withColumn(
        "host", F.expr("component <> largest")
    )


def _unresolved_partner_blocks(assignments: DataFrame, buckets: DataFrame) -> DataFrame:
    """Pair each member with the ``partner`` blocks where it shares a bucket with a member of another component."""
    entries = materialize(
        buckets.join(assignments.select("group", "id", "block", "component"), "id")
    )
    blocks = entries.groupBy("bucket", "group", F.col("block").alias("partner")).agg(
        F.min("component").alias("lowest"), F.max("component").alias("highest")
    )
    unresolved = entries.join(materialize(blocks), ["bucket", "group"]).filter(
        "component <> lowest OR component <> highest"
    )
    return unresolved.select(*_REPLICA_COLUMNS).distinct()


@dataclass(frozen=True)
class _HammingMatcher:
    """Matches signatures by Hamming distance: the number of symbols in which they differ."""

    join: MinHashConfig

    def _symbols(self, signatures: pa.Array) -> np.ndarray:
        return (
            signatures.flatten()
            .to_numpy()
            .view(np.uint8)
            .reshape(-1, self.join.symbols)
        )

    def _distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # Compare fixed-size slices so that memory per tile doesn't grow with signature length.
        step = _CHUNK_COUNTS[0] * _CHUNK_SYMBOLS
        slices = (
            np.s_[..., start : start + step]
            for start in range(0, self.join.symbols, step)
        )
        return sum(
            np.bitwise_count((left[part] != right[part]).view(np.uint64)).sum(
                -1, np.int64
            )
            for part in slices
        )

    def row_by_row(
        self, left: pa.Array, right: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        distances = self._distances(self._symbols(left), self._symbols(right))
        return distances, distances <= self.join.accepted_distance

    def within(self, items: pa.Array) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        symbols = self._symbols(items)
        max_distance = self.join.accepted_distance
        return (
            lambda left, right: self._distances(
                symbols[left, None], symbols[None, right]
            )
            <= max_distance
        )


@dataclass(frozen=True)
class _JaccardMatcher:
    """Matches shingle sets by Jaccard similarity, in integer arithmetic. Distance is the symmetric difference size."""

    join: MinHashConfig

    def _similar(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.join.min_percent * (total_size - overlap)

    def row_by_row(
        self, left: pa.Array, right: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        left_sets = ShingleSets.unpack(left)
        right_sets = ShingleSets.unpack(right)
        intersections = (
            np.intersect1d(left_sets[row], right_sets[row], assume_unique=True)
            for row in range(len(left))
        )
        overlap = np.fromiter(map(len, intersections), np.int64)
        total_size = left_sets.sizes + right_sets.sizes
        return total_size - 2 * overlap, self._similar(overlap, total_size)

    def within(self, items: pa.Array) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        sets = ShingleSets.unpack(items)
        return lambda left, right: self._similar(
            sets.overlaps(left, right), sets.sizes[left, None] + sets.sizes[right]
        )


_Matcher = _HammingMatcher | _JaccardMatcher


def _link_to_leaders(
    members: DataFrame, items: DataFrame, test: _Matcher
) -> tuple[DataFrame, DataFrame]:
    """Return links from members (group, id, leader) to their leaders, and block assignments for unresolved groups.

    ``items`` has the columns id, item and load (the fraction of a block that the item occupies).
    """
    leader_pairs = members.filter("id <> leader").withColumnRenamed("leader", "other")
    comparisons = _verdicts(leader_pairs.select("id", "other").distinct(), items, test)
    # Members that match the leader are already connected, so they are not hosts and are never compared with each other.
    flagged = leader_pairs.join(comparisons, ["id", "other"]).withColumn(
        "host", ~F.col("linked")
    )
    return comparisons.filter("linked").select(
        "id", "other", "distance"
    ), assign_blocks(flagged, F.col("load"))


def _verdicts(pairs: DataFrame, items: DataFrame, test: _Matcher) -> DataFrame:
    """Compare pairs (id, other) and materialize them with the first item's load, their distance and ``linked``."""

    @F.arrow_udf("distance long, linked boolean")
    def compare_items(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            test.row_by_row(left, right), ["distance", "linked"]
        )

    item_pairs = pairs.join(items.hint("merge"), "id").join(
        _select_items_for_join(items).toDF("other", "other_item"), "other"
    )
    comparisons = item_pairs.withColumn("verdict", compare_items("item", "other_item"))
    return materialize(comparisons.select("id", "other", "load", "verdict.*"))


def _forests(copies: DataFrame, items: DataFrame, test: _Matcher) -> DataFrame:
    """Return a forest of links (id, other) per tile of ``copies``, with the same connectivity as its matching pairs."""

    def build_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        ids = tile["id"].to_numpy()
        roots = ids[
            smallest_reachable(
                len(ids),
                *find_linked_rows(tile, test.within(tile["item"].combine_chunks())),
            )
        ]
        return pa.table({"id": ids[ids != roots], "other": roots[ids != roots]})

    return group_by_block_pair(
        copies.join(_select_items_for_join(items), "id"), "item"
    ).applyInArrow(build_forest, "id long, other long")


def _select_items_for_join(items: DataFrame) -> DataFrame:
    # Force a sort-merge join: stored near-duplicate sets compress so well that Spark would wrongly broadcast them.
    return items.select("id", "item").hint("merge")
