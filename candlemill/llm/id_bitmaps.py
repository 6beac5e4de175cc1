"""Compressed per-group id bitmaps for computing an id's rank within its group without sorting the ids.

A container covers 4,096 consecutive ids with 64 words of 64 bits. It stores only the non-zero ``words``, flags them in
the ``present`` bitmask, and has a ``directory`` with the number of set bits before each word. Empty containers are
omitted. A multi-level prefix sum then gives each container the number of ids in its group that come ``before`` it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.session import materialize

# Each level of the prefix sum aggregates up to 2**DIRECTORY_BITS entries per parent.
DIRECTORY_BITS = 14


def build_bitmaps(ids: DataFrame) -> DataFrame:
    """Build bitmap containers from (group, id) rows, each with its group's ``total``. Ignores duplicate and null ids.

    Bits are aggregated map-side before the shuffle, and groups of any size are distributed by container to avoid skew.
    """
    words = (
        ids.filter("id IS NOT NULL")
        .groupBy(
            "group",
            F.expr("shiftright(id, 12) AS container"),
            F.expr("int(shiftright(id, 6) & 63) AS word"),
        )
        .agg(F.expr("bit_or(shiftleft(1L, int(id & 63))) AS bits"))
    )
    merged = words.groupBy("group", "container").agg(
        F.expr("bit_or(shiftleft(1L, word)) AS present"),
        F.expr("map_from_entries(collect_list((word, bits))) AS by_place"),
        F.expr("sum(bit_count(bits)) AS size"),
    )
    prefix_popcount = "aggregate(slice(words, 1, place), 0, (so_far, bits) -> so_far + bit_count(bits))"
    containers = materialize(
        merged.withColumn(
            "words",
            F.expr("array_compact(transform(sequence(0, 63), word -> by_place[word]))"),
        )
        .withColumn(
            "directory", F.expr(f"transform(words, (word, place) -> {prefix_popcount})")
        )
        .drop("by_place")
    )
    span = containers.agg(F.max("container") - F.min("container")).first()[0] or 0
    return _with_prefix_counts(containers, span).drop("size")


def with_ranks(df: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add the id's zero-based ``rank`` (null if not in the bitmap) and group ``total`` to (group, id, ...) rows."""
    word = "int(shiftright(id, 6) & 63)"
    bit = "int(id & 63)"
    compact_idx = _count_bits_below_sql("present", word)
    bits = f"get(words, {compact_idx})"
    rank = (
        f"before + get(directory, {compact_idx}) + {_count_bits_below_sql(bits, bit)}"
    )
    joined = df.withColumn("container", F.shiftright("id", 12)).join(
        bitmaps, ["group", "container"], "left"
    )
    return joined.selectExpr(
        *df.columns,
        f"IF(getbit(present, {word}) = 1 AND getbit({bits}, {bit}) = 1, {rank}, NULL) AS rank",
        "total",
    )


def _count_bits_below_sql(bits: str, position: str) -> str:
    return f"bit_count({bits} & ~shiftleft(-1L, {position}))"


def _with_prefix_counts(entries: DataFrame, span: int) -> DataFrame:
    """Add ``before`` and ``total`` to (group, container, size) rows whose container ids differ by at most ``span``."""
    if span >> DIRECTORY_BITS:
        key_cols = ["group", "parent"]
        entries = entries.withColumn(
            "parent", F.shiftright("container", DIRECTORY_BITS)
        )
        parent_sizes = entries.groupBy("group", F.col("parent").alias("container")).agg(
            F.sum("size").alias("size")
        )
        parents = _with_prefix_counts(parent_sizes, (span >> DIRECTORY_BITS) + 1)
        entries = entries.join(
            parents.selectExpr("group", "container AS parent", "before", "total"),
            key_cols,
        )
    else:
        key_cols = ["group"]
        entries = entries.withColumns(
            {
                "before": F.lit(0),
                "total": F.sum("size").over(Window.partitionBy(*key_cols)),
            }
        )
    running_total = F.sum("size").over(
        Window.partitionBy(*key_cols).orderBy("container")
    )
    return entries.withColumn(
        "before", F.col("before") + running_total - F.col("size")
    ).drop("parent")
