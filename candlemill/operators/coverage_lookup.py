"""Point-in-time lookup of an index series' latest candle and year-to-date coverage.

Candles are aggregated into one row of bitmasks per series and hour, with year-to-date running totals. Each request
is as-of joined to the latest hourly row, and candles after the request timestamp are masked out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.keys import price_index_from_symbol
from candlemill.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    elapsed,
    from_epoch,
    minute_offset,
    to_epoch,
    year_start,
)
from candlemill.operators.asof import asof_lookup
from candlemill.operators.presence import BITS_PER_WORD, build_presence_bitmap
from candlemill.schemas import SERIES_KEY
from candlemill.session import materialize

_MINUTE_MICROS = MINUTE // MICROSECOND


def _series_key() -> Column:
    return F.to_json(F.array(*SERIES_KEY)).alias("series")


def _count_run_starts(mask: Column) -> Column:
    """Count the runs of present minutes that start in an hour. ``entering`` is 1 if the preceding minute is present."""
    return F.bit_count(
        mask.bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1) + F.col("entering")))
    )


def _build_hourly_bitmaps(index_data: DataFrame) -> DataFrame:
    """Build one row per series and non-empty hour, with a mask per sub-minute offset and prior year-to-date totals."""
    candles = index_data.withColumn("offset", minute_offset("timestamp"))
    bitmap = build_presence_bitmap(
        candles, [*SERIES_KEY, "offset"], F.max("timestamp").alias("latest")
    )
    hourly_bitmaps = bitmap.groupBy(*SERIES_KEY, "word").agg(
        F.collect_list(F.struct("offset", "mask")).alias("masks"),
        F.bit_or("mask").alias("mask"),
        F.max("latest").alias("latest"),
    )
    word = F.col("word")
    mask = F.col("mask")
    start = from_epoch("word", HOUR)
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(word)
    year_window = Window.partitionBy(*SERIES_KEY, "hour_year").orderBy(word)
    preceding_window = year_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_bit = F.when(
        F.lag(word).over(year_window) == word - 1,
        F.shiftright(F.lag(mask).over(year_window), BITS_PER_WORD - 1),
    )
    return (
        hourly_bitmaps.withColumns(
            {
                "hour_start": start,
                "hour_year": F.year(start),
                "earlier": F.lag("latest").over(series_window),
            }
        )
        .withColumns(
            {
                "entering": F.zeroifnull(carry_bit),
                "is_first": start == year_start("hour_year"),
            }
        )
        .withColumns(
            {
                "minutes_before": F.zeroifnull(
                    F.sum(F.bit_count(mask)).over(preceding_window)
                ),
                "runs_before": F.zeroifnull(
                    F.sum(_count_run_starts(mask)).over(preceding_window)
                ),
                "opened_before": F.zeroifnull(
                    F.max(F.when(F.col("is_first"), mask % 2)).over(preceding_window)
                ),
            }
        )
        .drop("word", "mask", "latest")
    )


def get_coverage_as_of(requests: DataFrame, index_data: DataFrame) -> DataFrame:
    """Return coverage as of ``ts`` for each request (request_id, price_index, ts) and each series of its underlying.

    ``last_timestamp`` is the latest candle at or before ``ts``, and ``lag_minutes`` is its age. ``missing_points``
    counts the minutes with no candle as of ``ts``, from the start of the year through the minute containing ``ts``.
    ``gaps`` counts the consecutive runs of those minutes.
    """
    hourly_bitmaps = materialize(_build_hourly_bitmaps(index_data))
    series = materialize(
        hourly_bitmaps.select(
            *SERIES_KEY, price_index_from_symbol("index_name").alias("price_index")
        ).distinct()
    )
    matched = requests.filter("ts IS NOT NULL").join(series, "price_index")
    series_requests = matched.select("request_id", *SERIES_KEY, "ts", _series_key())
    joined = asof_lookup(
        series_requests,
        hourly_bitmaps.select("*", _series_key()).drop(*SERIES_KEY),
        "series",
        "ts",
        "hour_start",
    )

    def first_slot_micros(entry: Column) -> Column:
        return to_epoch("hour_start", MICROSECOND) + entry["offset"]

    def mask_future_candles(entry: Column) -> Column:
        elapsed_slots = (
            F.floor(
                (to_epoch("ts", MICROSECOND) - first_slot_micros(entry))
                / _MINUTE_MICROS
            )
            + 1
        )
        cutoff_mask = (
            F.call_function(
                "shiftleft",
                F.lit(1).cast("long"),
                F.least(elapsed_slots, F.lit(BITS_PER_WORD)).cast("int"),
            )
            - 1
        )
        return entry.withField("mask", entry["mask"].bitwiseAND(cutoff_mask))

    def get_last_timestamp(entry: Column) -> Column:
        last_bit = F.length(F.bin(entry["mask"])).cast("long") - 1
        return F.when(
            entry["mask"] > 0,
            from_epoch(
                first_slot_micros(entry) + last_bit * _MINUTE_MICROS, MICROSECOND
            ),
        )

    def zero_if_prior_year(count: Column) -> Column:
        return F.when(F.col("hour_year") == F.year("ts"), count).otherwise(0)

    mask = F.col("mask")
    last_timestamp = F.col("last_timestamp")
    request_minute = to_epoch("ts", MINUTE)
    expected_minutes = request_minute - to_epoch(year_start(F.year("ts")), MINUTE) + 1
    year_start_bit = F.when(F.col("is_first"), mask % 2).otherwise(
        F.col("opened_before")
    )
    ends_in_gap = (~to_epoch(last_timestamp, MINUTE).eqNullSafe(request_minute)).cast(
        "int"
    )
    return (
        joined.withColumn("masks", F.transform("masks", mask_future_candles))
        .withColumn(
            "mask", F.expr("aggregate(masks, 0L, (bits, entry) -> bits | entry.mask)")
        )
        .withColumn(
            "last_timestamp",
            F.coalesce(
                F.array_max(F.transform("masks", get_last_timestamp)), "earlier"
            ),
        )
        .select(
            "request_id",
            *SERIES_KEY,
            F.year("ts").alias("year"),
            last_timestamp,
            F.floor(elapsed(last_timestamp, "ts", MINUTE)).alias("lag_minutes"),
            (
                expected_minutes
                - zero_if_prior_year(F.col("minutes_before") + F.bit_count(mask))
            ).alias("missing_points"),
            (
                zero_if_prior_year(
                    F.col("runs_before") + _count_run_starts(mask) - year_start_bit
                )
                + ends_in_gap
            ).alias("gaps"),
        )
    )
