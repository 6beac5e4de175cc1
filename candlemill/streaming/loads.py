"""Streams that load raw API responses into the store.

All state is kept in the target tables, so late responses are never dropped and replaying a batch is
idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from candlemill.functions.payloads import allow_duplicate_json_keys
from candlemill.jobs.loading import get_new_candles
from candlemill.jobs.option_candles import first_offers
from candlemill.jobs.targets import StoreTarget
from candlemill.operators import index_pages, listings, option_responses
from candlemill.operators.instruments import get_new_or_changed
from candlemill.schemas import (
    FETCH_ORDER,
    INDEX_DATA,
    INDEX_KEY,
    INT,
    LONG,
    OPTION_KEY,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from candlemill.session import cached, run_concurrently
from candlemill.sources.layouts import INSTRUMENTS, bucket_layout, yearly_layout
from candlemill.sources.store import Store
from candlemill.streaming.sinks import foreach_batch_writer

# Store the fetch order with each row so that a late-arriving response can't overwrite a newer one.
_FETCH_METADATA_SCHEMA = build_schema(
    response_id=LONG, fetched_at=TIMESTAMP_NTZ, position=INT
)
CURRENT_INDEX_CANDLES = yearly_layout(
    "current_index_candles", build_schema(INDEX_DATA, _FETCH_METADATA_SCHEMA)
)
LISTING_TIMES = bucket_layout(
    "listing_times",
    build_schema(build_schema(instrument_id=STRING), _FETCH_METADATA_SCHEMA),
)


def load_option_batch(store: Store, raw_candles: DataFrame) -> None:
    """Append candles that are not yet stored for known instruments, regardless of the instruments' status flags."""
    table = store.market_data
    instruments = store.instruments.read().select(
        "instrument_id", "instrument_name", "price_index"
    )
    responses = (
        option_responses.parse_responses(raw_candles)
        .join(
            instruments.selectExpr("instrument_id", "true AS is_known"),
            "instrument_id",
            "left",
        )
        .withColumn(
            "reason",
            F.expr("coalesce(reason, IF(is_known, NULL, 'unknown_instrument'))"),
        )
    )

    def append_new_candles() -> None:
        with cached(
            first_offers(
                option_responses.explode_candles(responses).drop("instrument_name")
            )
        ) as candidates:
            new_candles = get_new_candles(table.read(), candidates, OPTION_KEY)
            table.append(
                option_responses.to_market_data(
                    new_candles.join(instruments, "instrument_id")
                )
            )

    with cached(responses):
        run_concurrently(
            store.spark,
            append_new_candles,
            lambda: store.set_aside("raw_candles", option_responses.rejects(responses)),
        )


def load_option_candles(raw_candles: DataFrame, store: Store) -> DataStreamWriter:
    """Load option candles as responses arrive, writing each candle exactly once."""
    return foreach_batch_writer(
        raw_candles,
        store,
        "load_option_candles",
        lambda batch, _: load_option_batch(store, batch),
    )


def upsert_index_batch(store: Store, raw_klines: DataFrame) -> None:
    """Upsert kline pages into the current index candles, keeping the most recently fetched version."""
    table = store.table(CURRENT_INDEX_CANDLES)
    pages = index_pages.parse_pages(raw_klines)
    with cached(pages), cached(
        index_pages.last_versions(index_pages.explode_bars(pages, "1m"))
    ) as latest:
        run_concurrently(
            store.spark,
            lambda: store.set_aside("raw_klines", index_pages.rejects(pages)),
            lambda: table.upsert(
                latest, INDEX_KEY, resolve=index_pages.last_versions, time="timestamp"
            ),
        )


def upsert_index_candles(raw_klines: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert index candles from a stream of pages, which may arrive out of order."""
    return foreach_batch_writer(
        raw_klines,
        store,
        "upsert_index_candles",
        lambda batch, _: upsert_index_batch(store, batch),
    )


def upsert_listing_batch(store: Store, raw_instruments: DataFrame) -> None:
    """Upsert each instrument's contract terms from its latest listing, preserving the fields set by the collector.

    Only the buckets of the listed instruments are read. A listing with unchanged terms updates only the listing
    time, and a duplicate or stale listing writes nothing.
    """
    allow_duplicate_json_keys(store.spark)
    key = ["instrument_id"]
    fetch_order = F.struct(*FETCH_ORDER)
    listing_times = store.table(LISTING_TIMES)
    with cached(
        listings.get_latest_records(
            listings.read_listings(raw_instruments.filter("kind = 'option'"))
        )
    ) as records:
        buckets = [
            bucket
            for bucket, in records.selectExpr(*INSTRUMENTS.filing).distinct().collect()
        ]
        bucket_filter = F.col("p_bucket").isin(buckets)
        applied = (
            listing_times.read()
            .filter(bucket_filter)
            .select(*key, fetch_order.alias("applied"))
        )
        updates = records.join(applied, key, "left").filter(
            F.col("applied").isNull() | (fetch_order > F.col("applied"))
        )
        # Write listing times last, so a batch that fails between the merges still sees its records as newer on replay.
        store.instruments.merge(
            lambda existing: get_new_or_changed(
                existing.filter(bucket_filter), updates
            ),
            key,
        )
        listing_times.merge(lambda _: updates.select(*LISTING_TIMES.schema.names), key)


def upsert_instruments(raw_instruments: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert instruments from a stream of listings, which may arrive out of order."""
    return foreach_batch_writer(
        raw_instruments,
        store,
        "upsert_instruments",
        lambda batch, _: upsert_listing_batch(store, batch),
    )


def read_listed_instruments(store: Store) -> DataFrame:
    """Return the instruments table with each instrument's latest listing time."""
    listing_times = (
        store.table(LISTING_TIMES)
        .read()
        .selectExpr("instrument_id", "fetched_at AS listed_at")
    )
    return StoreTarget(store).instruments().join(listing_times, "instrument_id", "left")
