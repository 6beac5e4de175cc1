"""Parse each landed response once and archive it so that jobs can look up past responses without a full scan.

Responses are partitioned by fetch date, which is used to detect duplicates. Responses with candles also record their
first and last candle times, and are further partitioned by the last candle's date and an upper bound on their span in
days: zero, one, or a power of eight. This allows partition pruning by time range, and a single response that spans
years doesn't widen the scan of the other partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from operator import or_
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from candlemill.functions.times import day_of, timestamp_lit
from candlemill.operators import index_pages, listings, option_responses
from candlemill.operators.overlaps import overlapping
from candlemill.schemas import (
    INT,
    LONG,
    TABLE_SCHEMAS,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from candlemill.session import cached, materialize, create_empty_df, run_concurrently
from candlemill.sources.layouts import TableLayout
from candlemill.sources.pruning import collect_distinct_days, collect_covering_ranges
from candlemill.sources.store import Store
from candlemill.sources.summaries import refresh_summary
from candlemill.sources.table import Table, Transform, TableVersion

Result = TypeVar("Result")

TIME_BOUND_COLUMNS = ["first_time", "last_time"]

_SPAN_DAYS_SQL = "coalesce(datediff(date(last_time), date(first_time)), 0)"
_FETCH_DATE_PARTITIONS = {"p_fetched": (DateType(), "date(fetched_at)")}
_EVENT_TIME_PARTITIONS = {
    "p_last_day": (DateType(), "date(coalesce(last_time, fetched_at))"),
    "p_reach": (
        INT,
        f"IF({_SPAN_DAYS_SQL} < 2, {_SPAN_DAYS_SQL}, shiftleft(1, 3 * length(conv(string({_SPAN_DAYS_SQL} - 1), 10, 8))))",
    ),
}


@dataclass(frozen=True)
class Source:
    """A landing table with its parser, quarantine logic and SQL predicate for retaining raw payloads.

    ``key`` lists the string columns that identify the entity a response refers to.
    """

    name: str
    parse: Transform
    rejects: Transform
    needs_payload: str
    key: tuple[str, ...] = ()

    def archive(self, store: Store) -> Table:
        """Return the archive table of parsed responses."""
        return self._table(
            store,
            self.parse(create_empty_df(store.spark, TABLE_SCHEMAS[self.name])).schema,
        )

    def feed(
        self,
        store: Store,
        raw_df: DataFrame,
        process_batch: Callable[[ResponseBatch], Result],
    ) -> tuple[Result, int]:
        """Archive responses while ``process_batch`` runs on them. Return its result and the number of new rejects."""
        parsed_df, duplicates_df = self.parse(raw_df), None
        table = self._table(store, parsed_df.schema)
        version, is_empty = table.version(), False
        if version.paths:
            fetch_dates, min_id, max_id = raw_df.agg(
                F.collect_set(day_of("fetched_at")),
                F.min("response_id"),
                F.max("response_id"),
            ).first()
            is_empty = not fetch_dates
            if fetch_dates:
                existing_df = _filter_by_fetch_date(
                    table.read(version), fetch_dates
                ).filter(F.col("response_id").between(min_id, max_id))
                duplicates_df = existing_df.join(raw_df, "response_id", "left_semi")
                parsed_df = self.parse(
                    raw_df.join(existing_df, "response_id", "left_anti")
                )
        parsed_df = parsed_df.withColumn(
            "payload", F.expr(f"IF({self.needs_payload}, payload, NULL)")
        )

        def quarantine_and_archive() -> int:
            # Quarantine first, so a failure between the two writes only causes the responses to be parsed again.
            quarantined_count = store.set_aside(self.name, self.rejects(parsed_df))
            table.append(parsed_df)
            return quarantined_count

        batch = ResponseBatch(self, store, table, version, parsed_df, duplicates_df)
        if is_empty:
            return process_batch(batch), 0
        with cached(parsed_df):
            result, quarantined_count = run_concurrently(
                store.spark, lambda: process_batch(batch), quarantine_and_archive
            )
        return result, quarantined_count

    def _table(self, store: Store, schema: StructType) -> Table:
        partitions = (
            _FETCH_DATE_PARTITIONS | _EVENT_TIME_PARTITIONS
            if TIME_BOUND_COLUMNS[0] in schema.names
            else _FETCH_DATE_PARTITIONS
        )
        return store.table(
            TableLayout(
                f"archive/{self.name}", schema, partitions, order=["response_id"]
            )
        )


@dataclass(frozen=True)
class ResponseBatch:
    """Parsed responses split into ``new`` and ``repeated`` (already archived), with the pre-batch archive version."""

    source: Source
    store: Store
    archive: Table
    version: TableVersion
    new: DataFrame
    repeated: DataFrame | None

    @cached_property
    def earlier(self) -> DataFrame:
        """All responses archived before this batch."""
        return self.archive.read(self.version)

    @property
    def given(self) -> DataFrame:
        """All responses in this batch, including those already archived."""
        return self.new if self.repeated is None else self.including(self.repeated)

    def including(self, archived_df: DataFrame) -> DataFrame:
        """Union the new responses with ``archived_df``."""
        return self.new.union(archived_df.select(*self.new.columns))

    def earlier_near(self, ranges_df: DataFrame) -> DataFrame:
        """Return a superset of the archived responses overlapping any (range_start, range_end), with partition pruning."""
        covering_ranges = (
            [
                (timestamp_lit(start), timestamp_lit(end))
                for start, end in collect_covering_ranges(ranges_df)
            ]
            if self.version.paths
            else []
        )
        if not covering_ranges:
            return create_empty_df(self.store.spark, self.archive.layout.schema)
        last_day, (first_time, last_time) = F.col("p_last_day"), map(
            F.col, TIME_BOUND_COLUMNS
        )
        partition_filters = (
            (last_day >= day_of(start))
            & (F.date_sub(last_day, "p_reach") <= day_of(end))
            for start, end in covering_ranges
        )
        time_filters = (
            (last_time >= start) & (first_time <= end) for start, end in covering_ranges
        )
        return self.earlier.filter(reduce(or_, partition_filters)).filter(
            reduce(or_, time_filters)
        )

    def overlapping(self, ranges_df: DataFrame) -> DataFrame:
        """Return new and archived responses that overlap a range with the same key. ``ranges_df`` is evaluated twice.

        The range join uses only IDs, keys and time bounds.
        """
        candidates_df = self.including(self.earlier_near(ranges_df))
        key_cols = self.source.key
        matched_df = overlapping(
            candidates_df.select("response_id", *key_cols, *TIME_BOUND_COLUMNS),
            ranges_df,
            key_cols,
            *TIME_BOUND_COLUMNS,
        )
        return candidates_df.join(
            materialize(matched_df.select("response_id")), "response_id", "left_semi"
        )

    def with_latest(self, extract_keys: Transform, filter_keys: Transform) -> DataFrame:
        """Return the new responses plus the latest archived response for each key selected by ``filter_keys``.

        ``extract_keys`` maps archived responses to the keys they reference.
        """
        if not self.version.paths:
            return self.new
        key_cols = self.source.key
        order_cols = ["fetched_at", "response_id"]
        schema = build_schema(
            **dict.fromkeys(key_cols, STRING),
            fetched_at=TIMESTAMP_NTZ,
            response_id=LONG,
        )
        latest_df = refresh_summary(
            self.store.table(TableLayout(f"archive/{self.source.name}_latest", schema)),
            self.archive,
            lambda df: extract_keys(df).select(*schema.names),
            lambda df: df.groupBy(*key_cols)
            .agg(F.max(F.struct(*order_cols)).alias("last"))
            .select(*key_cols, "last.*"),
            self.version,
        )
        selected_df = filter_keys(latest_df).select(*order_cols)
        if not (fetch_dates := collect_distinct_days(selected_df, "fetched_at")):
            return self.new
        return self.including(
            _filter_by_fetch_date(self.earlier, fetch_dates).join(
                selected_df, "response_id", "left_semi"
            )
        )


def _filter_by_fetch_date(
    archived_df: DataFrame, fetch_dates: Iterable[date]
) -> DataFrame:
    date_literals = ", ".join(f"DATE '{fetch_date}'" for fetch_date in fetch_dates)
    return archived_df.filter(f"p_fetched IN ({date_literals})")


CURRENCY_LISTS = Source(
    "raw_currencies",
    listings.read_listings,
    listings.currency_rejects,
    "records IS NULL",
)
LISTINGS = Source(
    "raw_instruments",
    listings.read_listings,
    listings.listing_rejects,
    "true",
    ("kind", "currency", "instrument_id"),
)
OPTION_RESPONSES = Source(
    "raw_candles",
    option_responses.read_timed_responses,
    option_responses.rejects,
    "reason IS NOT NULL",
    ("instrument_id",),
)
INDEX_PAGES = Source(
    "raw_klines",
    index_pages.read_timed_pages,
    index_pages.rejects,
    "reason IS NOT NULL",
    ("index_name", "exchange", "bar_interval"),
)
SOURCES = (CURRENCY_LISTS, LISTINGS, OPTION_RESPONSES, INDEX_PAGES)
