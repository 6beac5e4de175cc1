"""Parse collector log lines into typed entries and compute runtime, throughput and memory statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from candlemill.functions.payloads import evaluate_once, parse_json_strict
from candlemill.functions.times import day_of
from candlemill.operators.ordering import with_running_aggregates
from candlemill.schemas import DOUBLE, STRING
from candlemill.sources.run_log import FIELDS, HEADER

LINE_KEY = ["log_file", "line_no"]
SESSION_KEY = ["log_file", "session_start"]

_TIMESTAMP_PATTERN = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"
)
_DURATION_PATTERN = (
    "^([0-9]{1,9} days?, )?[0-9]{1,9}:[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?$"
)


def _parse_timestamp_sql(text: str) -> str:
    return f"IF({text} RLIKE '{_TIMESTAMP_PATTERN}', try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def _parse_duration_sql(text: str) -> str:
    days = f"IF(contains({text}, ','), substring_index({text}, ' ', 1), '0')"
    hours, minutes, seconds = (
        f"split_part(substring_index({text}, ' ', -1), ':', {part})"
        for part in (1, 2, 3)
    )
    multipliers = {days: 86400, hours: 3600, minutes: 60, seconds: 1}
    total_seconds_sql = " + ".join(
        f"try_cast({part} AS DOUBLE) * {multiplier}"
        for part, multiplier in multipliers.items()
    )
    return (
        f"IF({text} RLIKE '{_DURATION_PATTERN}', round({total_seconds_sql}, 6), NULL)"
    )


def _parse_counter_sql(text: str) -> str:
    return f"IF({text} RLIKE '^[0-9]+$', try_cast({text} AS BIGINT), NULL)"


# Maps each typed column to its source field and parser.
_COLUMN_PARSERS = {
    "log_timestamp": ("log_timestamp", _parse_timestamp_sql),
    "session_start": ("session_start", _parse_timestamp_sql),
    "iteration_start": ("iteration_start", _parse_timestamp_sql),
    "iteration_end": ("iteration_end", _parse_timestamp_sql),
    "running_seconds": ("running_time", _parse_duration_sql),
    "duration_seconds": ("iteration_duration", _parse_duration_sql),
    "data_written": ("data_written", _parse_counter_sql),
    "data_failed": ("data_failed", _parse_counter_sql),
}
_STAGES_SQL = """
    IF(forall(map_values(usage), cost -> array_size(cost) <=> 2 AND array_size(array_compact(cost)) = 2),
       sort_array(transform(map_entries(usage),
                            e -> struct(e.key AS stage, e.value[0] AS mib, e.value[1] AS seconds))),
       NULL)
"""


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns. ``damage`` holds the parse error, or null if the line is valid."""
    raw_columns = (
        f"get(fields, {index}) AS raw_{name}" for index, name in enumerate(FIELDS)
    )
    split_lines = evaluate_once(lines, "fields", F.split("line", r"\|")).selectExpr(
        *LINE_KEY, "line", "size(fields) AS width", *raw_columns
    )
    split_lines = evaluate_once(
        split_lines,
        "usage",
        parse_json_strict("raw_memory_usage", MapType(STRING, ArrayType(DOUBLE))),
    )
    typed_columns_sql = ", ".join(
        f"{parser(f'raw_{field}')} AS {name}"
        for name, (field, parser) in _COLUMN_PARSERS.items()
    )
    null_checks_sql = " ".join(
        f"WHEN entry.{name} IS NULL THEN 'bad_{field}'"
        for name, (field, _) in _COLUMN_PARSERS.items()
    )
    parse_error_sql = (
        f"CASE WHEN trim(line) = '' THEN 'blank' WHEN width != {len(FIELDS)} THEN 'field_count' {null_checks_sql} "
        "WHEN entry.stages IS NULL THEN 'bad_memory_usage' END AS damage"
    )
    parsed = evaluate_once(
        split_lines,
        "entry",
        F.expr(f"struct({typed_columns_sql}, {_STAGES_SQL} AS stages)"),
    )
    return parsed.selectExpr(*LINE_KEY, "line", "entry.*", parse_error_sql)


def parse_log_entries(lines: DataFrame) -> DataFrame:
    """Parse valid lines into entries with MiB and seconds per stage, keeping a line's first occurrence per file."""
    deduplicated_lines = lines.groupBy("log_file", "line").agg(
        F.min("line_no").alias("line_no")
    )
    return (
        _parse_lines(deduplicated_lines).filter("damage IS NULL").drop("line", "damage")
    )


def find_rejected_lines(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the non-header lines missing from ``entries``, each with its rejection reason."""
    unmatched_lines = lines.filter(F.col("line") != HEADER).join(
        entries, LINE_KEY, "left_anti"
    )
    return _parse_lines(unmatched_lines).selectExpr(
        *LINE_KEY, "line", "coalesce(damage, 'repeated') AS reason"
    )


def compute_iteration_stats(entries: DataFrame) -> DataFrame:
    """Compute each iteration's throughput and memory usage, and the session's running totals including it."""
    increments = {
        "iteration": F.lit(1),
        "total_seconds": F.col("duration_seconds"),
        "total_written": F.col("data_written"),
        "total_failed": F.col("data_failed"),
    }
    memory_mib = F.expr("aggregate(stages, 0D, (total, stage) -> total + stage.mib)")
    prior_totals = with_running_aggregates(
        entries.withColumn("memory_mib", memory_mib).drop("stages"),
        SESSION_KEY,
        ["iteration_start", "line_no"],
        earlier={name: ("sum", value) for name, value in increments.items()},
    )
    return prior_totals.withColumns(
        {name: F.coalesce(name, F.lit(0)) + value for name, value in increments.items()}
    ).selectExpr(
        *LINE_KEY,
        "session_start",
        "iteration",
        "duration_seconds",
        "memory_mib",
        "total_seconds",
        "total_written",
        "total_failed",
        "total_seconds / 60 / iteration AS average_minutes",
        "try_divide(60D * data_written, duration_seconds) AS rows_per_minute",
        "try_divide(60D * total_written, total_seconds) AS session_rows_per_minute",
    )


def compute_stage_cost(entries: DataFrame) -> DataFrame:
    """Compute runtime and memory usage per day and stage, and each stage's share of that day's runtime."""
    stage_stats = (
        entries.select(day_of("iteration_start").alias("day"), F.inline("stages"))
        .groupBy("day", "stage")
        .agg(
            F.count("*").alias("iterations"),
            F.sum("seconds").alias("total_seconds"),
            F.min("seconds").alias("min_seconds"),
            F.avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
            F.avg("mib").alias("mean_mib"),
            F.max("mib").alias("max_mib"),
        )
    )
    daily_total_seconds = F.sum("total_seconds").over(Window.partitionBy("day"))
    return stage_stats.withColumn(
        "time_share", F.try_divide("total_seconds", daily_total_seconds)
    )
