"""Presence bitmaps that record which slots of a regular time grid contain a candle.

Sixty consecutive slots (one hour at minute resolution) are packed into one bitmap word. Setting a bit is
idempotent, so duplicates and off-grid rows need no separate pass, and candles are aggregated before the
shuffle. Even a heavily skewed key reduces to at most 8,784 words per year of minute data, and only those
words are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.times import MINUTE, from_epoch, minute_offset, to_epoch

BITS_PER_WORD = 60


def with_slots(rows: DataFrame, step: timedelta = MINUTE) -> DataFrame:
    """Add the grid ``slot`` of each row's timestamp, and its ``word`` and ``bit`` index in the bitmap."""
    return rows.withColumn("slot", to_epoch("timestamp", step)).selectExpr(
        "*",
        f"(slot - pmod(slot, {BITS_PER_WORD})) div {BITS_PER_WORD} AS word",
        f"CAST(pmod(slot, {BITS_PER_WORD}) AS INT) AS bit",
    )


def bitmask_agg(condition: str = "true") -> Column:
    """Return an aggregate expression that sets the bit of each row matching the SQL ``condition``."""
    return F.expr(f"bit_or(IF({condition}, shiftleft(1L, bit), 0L))")


def build_presence_bitmap(
    rows: DataFrame, key: Sequence[str], *extra_aggs: Column, step: timedelta = MINUTE
) -> DataFrame:
    """Return the ``mask`` of present slots per key and non-empty ``word``, plus any ``extra_aggs``."""
    return (
        with_slots(rows, step)
        .groupBy(*key, "word")
        .agg(bitmask_agg().alias("mask"), *extra_aggs)
    )


def build_exact_presence_bitmap(
    rows: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Apply ``build_presence_bitmap`` per offset within the minute, so each distinct timestamp has its own bit."""
    return build_presence_bitmap(
        rows.withColumn("_offset", minute_offset("timestamp")),
        [*key, "_offset"],
        *extra_aggs,
    ).drop("_offset")


def bitmap_anti_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Anti-join ``left`` with ``right`` on key and exact timestamp. ``right`` is shuffled only as bitmap words."""
    offset_column = {"_offset": minute_offset("timestamp")}
    bitmap_key = [*key, "_offset"]
    bitmap = build_presence_bitmap(
        right.select(*key, "timestamp").withColumns(offset_column), bitmap_key
    )
    joined = with_slots(left.withColumns(offset_column)).join(
        bitmap, [*bitmap_key, "word"], "left"
    )
    return joined.filter("mask IS NULL OR getbit(mask, bit) = 0").select(*left.columns)


def count_distinct_timestamps(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct timestamps (``candles``) and the ``max_timestamp`` per key."""
    bitmap = build_exact_presence_bitmap(rows, key, F.max("timestamp").alias("latest"))
    return bitmap.groupBy(*key).agg(
        F.expr("sum(bit_count(mask)) AS candles"),
        F.max("latest").alias("max_timestamp"),
    )


def find_present_runs(bitmap: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per run of consecutive set bits in each word, keeping the input columns.

    ``first_slot`` and ``last_slot`` bound the run, ``previous_slot`` is the key's last present slot before
    it, and ``is_final`` marks the key's last run.
    """
    window = Window.partitionBy(*key).orderBy("word")
    helper_columns = {
        "_carried": F.lag(
            F.expr(f"word * {BITS_PER_WORD} + length(bin(mask)) - 1")
        ).over(window),
        "_last_word": F.lead("word").over(window).isNull(),
        "_starts": F.expr("mask & ~shiftleft(mask, 1)"),
    }
    # Only scan from the lowest to the highest bit that starts a run; most words have a single run.
    candidate_bits_sql = (
        "sequence(bit_count((_starts & -_starts) - 1), length(bin(_starts)) - 1)"
    )
    candidate_starts = bitmap.withColumns(helper_columns).selectExpr(
        "*", f"explode({candidate_bits_sql}) AS _bit"
    )
    lower_bits_sql = "(mask & (shiftleft(1L, _bit) - 1))"
    upper_bits_sql = "shiftright(mask, _bit)"
    return candidate_starts.filter("getbit(_starts, _bit) = 1").selectExpr(
        *bitmap.columns,
        f"word * {BITS_PER_WORD} + _bit AS first_slot",
        f"word * {BITS_PER_WORD} + _bit + bit_count({upper_bits_sql} ^ ({upper_bits_sql} + 1)) - 2 AS last_slot",
        f"IF({lower_bits_sql} = 0, _carried, word * {BITS_PER_WORD} + length(bin({lower_bits_sql})) - 1) AS previous_slot",
        "_last_word AND shiftright(_starts, _bit) = 1 AS is_final",
    )


def find_gaps(bitmap: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each gap between two present slots as an inclusive range from ``first_absent`` to ``last_absent``."""
    runs = find_present_runs(bitmap, key).filter("first_slot - previous_slot > 1")
    return runs.selectExpr(
        *key, "previous_slot + 1 AS first_absent", "first_slot - 1 AS last_absent"
    )


def gap_columns(step: timedelta = MINUTE) -> dict[str, Column]:
    """Return columns that convert ``first_absent`` and ``last_absent`` to an inclusive time range and a slot count."""
    return {
        "gap_start": from_epoch("first_absent", step),
        "gap_end": from_epoch("last_absent", step),
        "missing_points": F.expr("last_absent - first_absent + 1"),
    }
