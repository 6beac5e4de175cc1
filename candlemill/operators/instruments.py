"""Instrument lifecycle management: listed, active, expired, fully loaded or delisted."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.times import day_start, timestamp_lit
from candlemill.operators.lookups import look_up
from candlemill.schemas import EXCHANGE_FIELDS, TIMESTAMP_NTZ


def filter_by_state(
    instruments: DataFrame, is_active: bool = True, is_complete: bool = False
) -> DataFrame:
    """Filter instruments by ``is_active`` and ``is_complete``. Null flags never match."""
    return instruments.filter(
        (F.col("is_active") == is_active) & (F.col("is_complete") == is_complete)
    )


def filter_incomplete(instruments: DataFrame) -> DataFrame:
    """Return the instruments, active or expired, that still have candles to fetch."""
    return instruments.filter("NOT is_complete AND is_active IS NOT NULL")


def new_instruments(
    instruments: DataFrame, listed: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Return listed instruments that aren't stored yet, extracting ``extra_fields`` from ``extras`` as columns."""
    tracking_columns = F.lit(None).cast(TIMESTAMP_NTZ).alias("not_found"), F.lit(
        False
    ).alias("is_complete")
    extra_columns = (F.col("extras")[F.lit(name)].alias(name) for name in extra_fields)
    new_records = listed.join(
        instruments.select("instrument_id"), "instrument_id", "left_anti"
    )
    return new_records.select(*EXCHANGE_FIELDS.names, *tracking_columns, *extra_columns)


def get_new_or_changed(instruments: DataFrame, listed: DataFrame) -> DataFrame:
    """Return listed instruments that are new or have changed exchange fields, preserving not_found and is_complete."""
    fields_sql = f"struct({', '.join(EXCHANGE_FIELDS.names)})"
    existing = instruments.selectExpr(
        "instrument_id", "not_found", "is_complete", f"{fields_sql} AS stored"
    )
    return (
        listed.join(existing, "instrument_id", "left")
        .filter(f"NOT stored <=> {fields_sql}")
        .selectExpr(
            *EXCHANGE_FIELDS.names,
            "not_found",
            "IF(stored IS NULL, false, is_complete) AS is_complete",
        )
    )


def changed_flags(
    instruments: DataFrame, change: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``change`` and return the id and new flags of each instrument whose flags changed."""
    flags = "is_active", "is_complete", "not_found"
    attributes = "instrument_id", "instrument_name", "expiration_timestamp"
    updated = change(
        instruments.select(*attributes, *flags, F.struct(*flags).alias("before"))
    )
    return updated.filter(~F.struct(*flags).eqNullSafe(F.col("before"))).select(
        "instrument_id", *flags
    )


def with_current_status(
    instruments: DataFrame, marks: DataFrame, as_of: date
) -> DataFrame:
    """Deactivate instruments that expired before the ``as_of`` date, and mark those loaded up to expiry as complete.

    ``marks`` are the options' high-water marks. Ids that share a name refer to the same contract on the exchange, so
    they are marked complete together. Neither flag is ever reverted.
    """
    completed = (
        instruments.join(marks, "instrument_id")
        .filter("max_timestamp >= expiration_timestamp")
        .selectExpr("instrument_name", "true AS finished")
        .distinct()
    )
    is_expired = F.col("expiration_timestamp") < timestamp_lit(
        datetime.combine(as_of, time.min)
    )
    flags = {
        "is_active": F.when(is_expired, False).otherwise(F.col("is_active")),
        "is_complete": F.coalesce("finished", "is_complete"),
    }
    return (
        instruments.join(completed, "instrument_name", "left")
        .withColumns(flags)
        .drop("finished")
    )


def deactivate_not_found(
    instruments: DataFrame, not_found_errors: DataFrame
) -> DataFrame:
    """Deactivate instruments the exchange reported as not found, recording the date of the latest error."""
    flags = {
        "is_active": F.when(F.col("refused_at").isNull(), F.col("is_active")).otherwise(
            False
        ),
        "not_found": F.coalesce(day_start("refused_at"), "not_found"),
    }
    error_times = not_found_errors.select("instrument_name", "refused_at")
    return (
        instruments.join(error_times, "instrument_name", "left")
        .withColumns(flags)
        .drop("refused_at")
    )


def with_steps_as_json(instruments: DataFrame) -> DataFrame:
    """Serialize tick_size_steps to JSON for readers that don't support nested types. Nulls are preserved."""
    return instruments.withColumn(
        "tick_size_steps", F.to_json("tick_size_steps", {"ignoreNullFields": "false"})
    )


def with_canonical_price_index(
    candles: DataFrame, instruments: DataFrame, *extra_columns: str
) -> DataFrame:
    """Overwrite each candle's price_index with its instrument's, if set, and add the instrument's ``extra_columns``."""
    instrument_lookup = instruments.select(
        "instrument_id", F.col("price_index").alias("_true_index"), *extra_columns
    )
    joined = look_up(candles, instrument_lookup, "left")
    return joined.withColumn(
        "price_index", F.coalesce("_true_index", "price_index")
    ).drop("_true_index")


def find_price_index_mismatches(
    candles: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Return candles whose price_index differs from their instrument's, which is added as ``new_price_index``."""
    instrument_lookup = instruments.selectExpr(
        "instrument_id", "price_index AS new_price_index"
    )
    return look_up(candles, instrument_lookup).filter("price_index != new_price_index")
