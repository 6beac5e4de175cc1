"""Merkle manifests for datasets: one root hash that covers every document, and a short inclusion proof for each.

Each source has a tree over its documents, ordered by id, and a root tree over the sources' subroots produces the root.
While a level has multiple nodes, each group of ``arity`` consecutive nodes (the last may be smaller) gets a parent: the
SHA-256 of their concatenated hex digests.

Documents are never sorted. A rank query on the source's id bitmap (``id_bitmaps``) gives each leaf its position, which
determines its page and slot. A page collects its slots into an array and reduces several levels at once, and its digest
fills a slot in the next tier. Proofs are propagated down from page to page, and are expanded per document only after
the last shuffle. Texts are therefore never shuffled, and no task holds more than one page, regardless of source size.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.id_bitmaps import build_bitmaps, with_ranks
from candlemill.operators.ordering import with_global_row_number
from candlemill.session import WRITE_OPTIONS, materialize
from candlemill.sources.files import Folder

_MANIFEST_FILE = "manifest.json"
# One step per level from a node upward, holding its left and right siblings.
_PROOF_TYPE = "array<struct<before: array<string>, after: array<string>>>"


@dataclass(frozen=True)
class TreeShape:
    """The columns hashed into each leaf and the branching factor. ``page_levels`` does not affect any digest."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    arity: int = 3
    page_levels: int = 5

    def __post_init__(self) -> None:
        if not self.fields or self.arity < 2 or self.page_levels < 1:
            raise ValueError(
                "a tree needs fields, at least two children to a node and at least one level to a page"
            )

    @property
    def slots(self) -> int:
        return self.arity**self.page_levels


@dataclass(frozen=True)
class Manifest:
    """A Merkle manifest stored in a folder. ``root`` is None if it contains no documents."""

    spark: SparkSession
    folder: str
    root: str | None
    shape: TreeShape

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Manifest:
        metadata = json.loads(Folder(spark, folder).read_text(_MANIFEST_FILE))
        return cls(spark, folder, metadata["root"], TreeShape(**metadata["shape"]))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify documents against the manifest, returning one row per input row.

        Columns: doc_id and source; the recorded leaf, subroot, root and proof; folded_root (the root recomputed from
        the proof and the row's current values); and verified (whether folded_root equals root).

        A row that the manifest doesn't list under its source, such as one with a null id, gets only the root and fails
        verification. Duplicate rows are verified individually, other columns are ignored, and empty input produces
        empty output.
        """
        bitmaps, pages = (
            self.spark.read.parquet(f"{self.folder}/{name}")
            for name in ("bitmaps", "pages")
        )
        leaf_proofs = _with_proofs(
            with_ranks(_build_leaves(docs, self.shape), bitmaps), pages, self.shape
        )
        return leaf_proofs.select(
            F.col("id").alias("doc_id"),
            "group.source",
            F.col("recorded").alias("leaf"),
            "subroot",
            F.lit(self.root).cast("string").alias("root"),
            "proof",
            compute_root_from_proof(F.col("digest"), F.col("proof")).alias(
                "folded_root"
            ),
        ).withColumn("verified", F.expr("(folded_root = root) IS TRUE"))


def write_manifest(
    docs: DataFrame, folder: str, shape: TreeShape = TreeShape()
) -> Manifest:
    """Write a manifest for ``docs`` to a new folder. Sources are sorted in byte order, nulls first.

    Rows are deduplicated to one leaf per source and id. If duplicates differ, the smallest digest is recorded and the
    others fail verification. Rows with a null id are skipped. Null, empty and very long values are hashed as described
    in ``leaf_digest``, and other columns are ignored. The manifest cannot be opened until it is fully written.
    """
    spark = docs.sparkSession
    build_bitmaps(_build_leaves(docs, shape)).write.options(**WRITE_OPTIONS).parquet(
        f"{folder}/bitmaps"
    )
    bitmaps = spark.read.parquet(f"{folder}/bitmaps")
    ranked = with_ranks(_build_leaves(docs, shape).filter("id IS NOT NULL"), bitmaps)
    leaves = ranked.groupBy("group", "rank", "total").agg(
        F.min("digest").alias("digest")
    )
    tiers = _build_tiers(leaves, bitmaps.agg(F.max("total")).first()[0] or 0, shape)
    root, subroot_proofs = _build_root_tree(_get_subroots(tiers), shape)
    _propagate_proofs(tiers, subroot_proofs, shape).write.options(
        **WRITE_OPTIONS
    ).parquet(f"{folder}/pages")
    Folder(spark, folder).create_text(
        _MANIFEST_FILE, json.dumps({"root": root, "shape": asdict(shape)})
    )
    return Manifest(spark, folder, root, shape)


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash the given columns, encoding each as ``<byte length>:<text>``, or as ``-`` if it is null."""
    values = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return _digest(*(F.coalesce(encoded, F.lit("-")) for encoded in length_prefixed))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof, leaf, lambda node, step: _digest(step.before, node, step.after)
    )


def flatten_proof(proof: Column) -> Column:
    """Flatten a proof into an array of digests, ordered by level and then from left to right."""
    return F.flatten(F.transform(proof, lambda step: F.concat(step.before, step.after)))


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat_ws("", *parts), 256)


def _build_leaves(docs: DataFrame, shape: TreeShape) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    group = F.struct(F.col("source").cast("string").alias("source"))
    return docs.select(
        group, F.col("doc_id").cast("long"), leaf_digest(shape.fields)
    ).toDF("group", "id", "digest")


def _build_tiers(
    nodes: DataFrame, max_group_size: int, shape: TreeShape
) -> list[DataFrame]:
    """Build the page tiers over nodes (group, rank, total, digest), given at most ``max_group_size`` per group."""
    pages = materialize(_build_pages(nodes, shape))
    if max_group_size <= shape.slots:
        return [pages]
    return [
        pages,
        *_build_tiers(
            pages.filter("total > 1"), -(-max_group_size // shape.slots), shape
        ),
    ]


def _build_pages(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Group nodes into pages. Each page is a node in the next tier and stores the ``levels`` below its digest."""
    arity = shape.arity
    slots = F.col("slots")
    levels = F.col("levels")

    def add_level(acc: Column, _: Column) -> Column:
        children = F.element_at(acc, -1)
        starts = F.sequence(F.lit(1), F.size(children), F.lit(arity))
        parents = F.transform(
            starts, lambda start: _digest(F.slice(children, start, arity))
        )
        # A single node is still rehashed if other pages have nodes on the same level.
        return F.when(
            (F.col("total") > 1) | (F.size(children) > 1), F.array_append(acc, parents)
        ).otherwise(acc)

    page_exprs = (
        f"rank div {shape.slots} AS page",
        f"(total - 1) div {shape.slots} + 1 AS pages",
    )
    slots_by_page = nodes.groupBy("group", *map(F.expr, page_exprs)).agg(
        F.expr(f"map_from_entries(collect_list((int(rank % {shape.slots}), digest)))")
    )
    bottom_level = F.transform(
        F.sequence(F.lit(0), F.size(slots) - 1), lambda slot: slots[slot]
    )
    return (
        slots_by_page.toDF("group", "rank", "total", "slots")
        .withColumn(
            "levels",
            F.aggregate(
                F.sequence(F.lit(1), F.lit(shape.page_levels)),
                F.array(bottom_level),
                add_level,
            ),
        )
        .withColumns(
            {
                "digest": F.element_at(levels, -1)[0],
                "levels": F.slice(levels, 1, F.size(levels) - 1),
            }
        )
        .drop("slots")
    )


def _get_subroots(tiers: list[DataFrame]) -> DataFrame:
    """Return the ``subroot`` of each group."""
    return (
        reduce(DataFrame.union, tiers)
        .filter("total = 1")
        .selectExpr("group", "digest AS subroot")
    )


def _build_root_tree(
    subroots: DataFrame, shape: TreeShape
) -> tuple[str | None, DataFrame]:
    """Build the tree over the subroots, and return its root hash and each subroot with its proof."""
    ordered = with_global_row_number(
        subroots, [F.col("group.source").asc_nulls_first()]
    )
    count = ordered.count()
    nodes = ordered.selectExpr(
        "group AS own",
        "0 AS group",
        "position - 1 AS rank",
        f"{count}L AS total",
        "subroot AS digest",
    )
    tiers = _build_tiers(nodes, count, shape)
    root_node = _get_subroots(tiers).withColumn("proof", F.array().cast(_PROOF_TYPE))
    proofs = _with_proofs(nodes, _propagate_proofs(tiers, root_node, shape), shape)
    return root_node.first().subroot if count else None, proofs.selectExpr(
        "own AS group", "digest AS subroot", "proof"
    )


def _propagate_proofs(
    tiers: list[DataFrame], subroot_proofs: DataFrame, shape: TreeShape
) -> DataFrame:
    """Propagate each group's subroot and proof down the tiers, and return the pages of the lowest tier."""
    pages, *upper_tiers = tiers
    root_pages = pages.filter("total = 1").join(subroot_proofs, "group")
    if not upper_tiers:
        return root_pages
    child_pages = _with_proofs(
        pages.filter("total > 1"),
        _propagate_proofs(upper_tiers, subroot_proofs, shape),
        shape,
    )
    return root_pages.unionByName(child_pages.drop("recorded"))


def _with_proofs(nodes: DataFrame, pages: DataFrame, shape: TreeShape) -> DataFrame:
    """Add the subroot, proof and stored slot digest (``recorded``) to each node (group, rank, ...)."""
    slot = (F.col("rank") % shape.slots).cast("int")
    subtree_sizes = F.lit([shape.arity**height for height in range(shape.page_levels)])

    def build_proof_step(level: Column, height: Column) -> Column:
        pos = (slot / subtree_sizes[height]).cast("int")
        child_index = pos % shape.arity
        return F.struct(
            F.slice(level, pos - child_index + 1, child_index).alias("before"),
            F.slice(level, pos + 2, shape.arity - child_index - 1).alias("after"),
        )

    page_lookup = pages.selectExpr(
        "group",
        "rank AS page",
        "levels AS held",
        "digest AS top",
        "proof AS onward",
        "subroot",
    )
    joined = nodes.withColumn("page", F.expr(f"rank div {shape.slots}")).join(
        page_lookup, ["group", "page"], "left"
    )
    return joined.select(
        *nodes.columns,
        F.coalesce(F.get(F.get("held", 0), slot), "top").alias("recorded"),
        "subroot",
        F.concat(F.transform("held", build_proof_step), "onward").alias("proof"),
    )
