"""Gap detection, outage detection and coverage reports for stored series."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    day_of,
    floor_time,
    from_epoch,
    timestamp_lit,
    interval_lit,
    to_epoch,
    year_start,
)
from candlemill.operators.lookups import look_up
from candlemill.operators.periods import partition_by_day
from candlemill.operators.presence import (
    BITS_PER_WORD,
    build_exact_presence_bitmap,
    gap_columns,
    find_gaps,
    build_presence_bitmap,
    find_present_runs,
    with_slots,
)
from candlemill.schemas import INDEX_KEY, OHLC, RANGE_COLUMNS, SERIES_KEY

_MINUTES_PER_DAY = DAY // MINUTE


def find_yearly_gaps(
    index_data: DataFrame, step: timedelta = MINUTE, include_tail: bool = True
) -> DataFrame:
    """Find each series' missing ranges for every year in which it has data.

    ``kind`` is 'head' from the start of the year to the first candle, 'tail' from the last candle to the end of the
    year, and 'interior' otherwise. ``step`` is the candle interval and must divide a day evenly.
    """
    if DAY % step:
        raise ValueError("the grid must divide a day")
    key = [*SERIES_KEY, "year"]
    runs = find_present_runs(
        build_presence_bitmap(
            index_data.withColumn("year", F.year("timestamp")), key, step=step
        ),
        key,
    )
    bounds = {
        "year_first": to_epoch(year_start("year"), step),
        "year_last": to_epoch(year_start(F.col("year") + 1), step) - 1,
    }
    adjacent_gaps_sql = """
        stack(2,
              IF(previous_slot IS NULL, 'head', 'interior'), coalesce(previous_slot + 1, year_first), first_slot - 1,
              'tail', IF(is_final, last_slot + 1, NULL), year_last
        ) AS (kind, first_absent, last_absent)
    """
    gaps = (
        runs.withColumns(bounds)
        .selectExpr(*key, adjacent_gaps_sql)
        .filter("first_absent <= last_absent")
    )
    if not include_tail:
        gaps = gaps.filter("kind != 'tail'")
    return gaps.withColumns(gap_columns(step)).select(
        *SERIES_KEY, "gap_start", "year", "kind", "gap_end", "missing_points"
    )


def find_interior_gaps(index_data: DataFrame) -> DataFrame:
    """Find missing ranges between each series' first and last candle, without splitting at year boundaries."""
    gaps = find_gaps(build_presence_bitmap(index_data, SERIES_KEY), SERIES_KEY)
    return gaps.withColumns(gap_columns()).drop("first_absent", "last_absent")


def find_empty_ranges(bitmap: DataFrame) -> DataFrame:
    """Find each series' empty ranges in a presence bitmap: interior gaps and everything before the first candle."""
    runs = find_present_runs(bitmap, SERIES_KEY).filter(
        "previous_slot IS NULL OR first_slot - previous_slot > 1"
    )
    start = F.coalesce(
        from_epoch(F.col("previous_slot") + 1, MINUTE), timestamp_lit(datetime.min)
    )
    return runs.select(
        *SERIES_KEY, start, from_epoch("first_slot", MINUTE) - interval_lit(MICROSECOND)
    ).toDF(*SERIES_KEY, *RANGE_COLUMNS)


def expand_to_whole_minutes(gaps: DataFrame) -> DataFrame:
    """Expand gaps to cover their first and last minutes in full, dropping null, empty and duplicate ranges."""
    end = floor_time("gap_end", MINUTE) + interval_lit(MINUTE - MICROSECOND)
    ranges = gaps.select(*SERIES_KEY, floor_time("gap_start", MINUTE), end).toDF(
        *SERIES_KEY, *RANGE_COLUMNS
    )
    return ranges.dropna().filter("range_start <= range_end").distinct()


def filter_bars_in_gaps(
    bars: DataFrame, bitmap: DataFrame, marks: DataFrame
) -> DataFrame:
    """Return bars before their series' high-water mark whose minute, added as ``slot``, is missing from ``bitmap``."""
    before_mark = look_up(bars, marks, key=SERIES_KEY).filter("timestamp < mark")
    joined = with_slots(before_mark).join(bitmap, [*SERIES_KEY, "word"], "left")
    return joined.filter("mask IS NULL OR getbit(mask, bit) = 0").select(
        *bars.columns, "slot"
    )


def find_gaps_in_ranges(ranges: DataFrame, bitmap: DataFrame) -> DataFrame:
    """Find the gaps in a presence bitmap within each of the given ranges."""
    slot_bounds = {
        "first": to_epoch("range_start", MINUTE),
        "last": to_epoch("range_end", MINUTE),
    }
    hours = F.expr(
        f"explode(sequence(floor((first - 1) / {BITS_PER_WORD}), floor((last + 1) / {BITS_PER_WORD})))"
    )
    before_start_mask, through_end_mask = (
        f"~shiftleft(-1L, int(least(greatest({slot} - word * {BITS_PER_WORD}, 0), {BITS_PER_WORD})))"
        for slot in ("first", "last + 1")
    )
    # Treat minutes outside the range as present so gaps are clipped at the range boundaries.
    mask = F.expr(
        f"(coalesce(mask, 0) | {before_start_mask} | ~{through_end_mask}) & {2**BITS_PER_WORD - 1}"
    )
    range_bitmap = (
        ranges.withColumns(slot_bounds)
        .withColumn("word", hours)
        .join(bitmap, [*SERIES_KEY, "word"], "left")
    )
    gaps = find_gaps(
        range_bitmap.withColumn("mask", mask).filter("mask != 0"),
        [*SERIES_KEY, *RANGE_COLUMNS],
    )
    return gaps.withColumns(gap_columns()).drop("first_absent", "last_absent")


def find_exchange_outages(index_data: DataFrame) -> DataFrame:
    """Find periods in which an exchange has no candles, and count the series present just before and after each."""
    series_bitmap = build_presence_bitmap(index_data, SERIES_KEY)
    exchange_bitmap = series_bitmap.groupBy("exchange", "word").agg(
        F.bit_or("mask").alias("mask")
    )
    outage_key = ["exchange", "first_absent", "last_absent"]
    boundaries = find_gaps(exchange_bitmap, ["exchange"]).selectExpr(
        "*",
        "stack(2, true, first_absent - 1, false, last_absent + 1) AS (is_before, edge)",
    )
    boundaries = with_slots(
        boundaries.withColumn("timestamp", from_epoch("edge", MINUTE))
    )
    series_status = (
        series_bitmap.join(boundaries, ["exchange", "word"])
        .filter("getbit(mask, bit) = 1")
        .groupBy(*outage_key, "index_name")
        .agg(
            F.expr("any(is_before) AS was_up"), F.expr("any(NOT is_before) AS came_up")
        )
    )
    counts = series_status.groupBy(*outage_key).agg(
        F.expr("count_if(was_up) AS series_before"),
        F.expr("count_if(came_up) AS series_after"),
        F.expr("count_if(was_up AND came_up) AS series_resumed"),
    )
    return counts.withColumns(gap_columns()).selectExpr(
        "exchange",
        "gap_start AS outage_start",
        "gap_end AS outage_end",
        "missing_points AS minutes",
        "series_before",
        "series_after",
        "series_resumed",
    )


def compute_daily_coverage(index_data: DataFrame) -> DataFrame:
    """Compute each series' completeness metrics for every day from its first candle to its last."""
    bitmap = build_exact_presence_bitmap(
        index_data, SERIES_KEY, F.count("*").alias("stored")
    )
    hours = range(DAY // HOUR)
    masks = [
        F.expr(f"bit_or(IF(pmod(word, {len(hours)}) = {hour}, mask, 0L)) AS h{hour}")
        for hour in hours
    ]
    daily_stats = bitmap.groupBy(
        *SERIES_KEY, day_of(from_epoch("word", HOUR)).alias("stored_day")
    ).agg(F.expr("sum(stored - bit_count(mask)) AS repeats"), *masks)
    day_bits_sql = f"concat({', '.join(f'lpad(bin(h{hour}), {BITS_PER_WORD}, 0)' for hour in reversed(hours))})"
    daily_stats = daily_stats.selectExpr(
        *SERIES_KEY,
        "stored_day",
        "repeats",
        f"{' + '.join(f'bit_count(h{hour})' for hour in hours)} AS present",
        f"length(array_max(split({day_bits_sql}, '1+'))) AS longest",
    )
    end_day = F.coalesce(
        F.lead("stored_day").over(Window.partitionBy(*SERIES_KEY).orderBy("stored_day"))
        - 1,
        "stored_day",
    )
    calendar = daily_stats.withColumn("until", end_day).selectExpr(
        "*", "explode(sequence(stored_day, until)) AS day"
    )
    return calendar.selectExpr(
        *SERIES_KEY,
        "day",
        "IF(day = stored_day, present, 0) AS present_minutes",
        f"{_MINUTES_PER_DAY} - IF(day = stored_day, present, 0) AS missing_minutes",
        f"IF(day = stored_day, longest, {_MINUTES_PER_DAY}) AS longest_gap",
        "IF(day = stored_day, repeats, 0) AS repeated_rows",
    )


def compute_option_coverage(
    instruments: DataFrame, market_data: DataFrame
) -> DataFrame:
    """Report each instrument's candle time range and gaps, and validate its ``is_complete`` flag against the data."""
    key = ["instrument_id"]
    bitmap = build_presence_bitmap(
        market_data,
        key,
        F.min("timestamp").alias("earliest"),
        F.max("timestamp").alias("latest"),
    )
    runs = find_present_runs(bitmap, key).withColumn(
        "absent", F.expr("first_slot - previous_slot - 1")
    )
    stats = runs.groupBy(*key).agg(
        F.min("earliest").alias("min_timestamp"),
        F.max("latest").alias("max_timestamp"),
        F.expr("sum(last_slot - first_slot + 1) AS minutes"),
        F.expr("count_if(absent > 0) AS gaps"),
        F.max("absent").alias("longest_gap"),
    )
    reaches_expiry = "coalesce(max_timestamp >= expiration_timestamp, false)"
    report = instruments.join(stats, key, "left").selectExpr(
        *stats.columns,
        f"{reaches_expiry} AS reaches_expiry",
        f"is_complete <=> true AND NOT {reaches_expiry} AS flag_wrong",
    )
    return report.fillna(0)


def forward_fill_gaps(index_data: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Resample each series to whole minutes, forward-filling gaps of up to ``max_gap`` with the previous close."""
    valid_candles = index_data.filter("close IS NOT NULL").select(*INDEX_KEY, *OHLC)
    partitioned = partition_by_day(
        valid_candles, SERIES_KEY, after=max_gap + MINUTE, whole=True
    )
    candles = partitioned.withColumn("minute", to_epoch("timestamp", MINUTE))
    gap_minutes = (
        F.lead("minute").over(
            Window.partitionBy(*SERIES_KEY, "day").orderBy("timestamp")
        )
        - F.col("minute")
        - 1
    )
    # A negative gap means there is a later row in the same minute.
    latest = candles.withColumn("hole", gap_minutes).filter(
        "is_own AND (hole IS NULL OR hole >= 0)"
    )
    offsets_sql = f"sequence(0, IF(hole <= {max_gap // MINUTE}, int(hole), 0))"
    grid = latest.selectExpr("*", f"explode({offsets_sql}) AS age_minutes")
    return grid.withColumn(
        "minute_start", from_epoch(F.expr("minute + age_minutes"), MINUTE)
    ).selectExpr(
        *SERIES_KEY,
        "minute_start",
        *(f"IF(age_minutes = 0, {name}, close) AS {name}" for name in OHLC),
        "age_minutes > 0 AS filled",
        "age_minutes",
    )
