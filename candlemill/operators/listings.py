"""Parse currency lists and instrument listings from the options exchange: ``{"result": [{...}, ...]}``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.payloads import (
    allow_duplicate_json_keys,
    variant_to_map_sql,
    evaluate_once,
    parse_result_records,
    record_field_sql,
    string_field_sql,
)
from candlemill.operators.ordering import last_per_key, with_running_aggregates
from candlemill.operators.responses import to_quarantine_rows, deduplicate_responses
from candlemill.schemas import EXCHANGE_FIELDS, FETCH_ORDER
from candlemill.session import materialize

# A change to any of these fields starts a new version in an instrument's history.
TRACKED_FIELDS = [
    "is_active",
    "tick_size",
    "taker_commission",
    "maker_commission",
    "expiration_timestamp",
]

_REQUEST_COLUMNS = ["currency", "kind", "expired"]
_EXPECTED_FIELDS_SQL = f"array{tuple(EXCHANGE_FIELDS.names)}"
_ID, _NAME, _CURRENCY = (
    string_field_sql("record", name)
    for name in ("instrument_id", "instrument_name", "currency")
)
_HAS_ID_AND_NAME_SQL = f"{_ID} IS NOT NULL AND {_NAME} IS NOT NULL"


class SchemaDriftError(ValueError):
    """Raised when the exchange's listings no longer match the instruments table schema."""


def read_listings(landed: DataFrame) -> DataFrame:
    """Deduplicate responses and parse each payload into ``records``, which is null if there is no result list."""
    allow_duplicate_json_keys(landed.sparkSession)
    return evaluate_once(
        deduplicate_responses(landed), "records", parse_result_records("payload")
    )


def get_current_currencies(currency_lists: DataFrame) -> DataFrame:
    """Return the currencies from the latest response that contains a result list."""
    latest = currency_lists.filter("records IS NOT NULL").agg(
        F.expr(
            f"max_by(transform(records, record -> {_CURRENCY}), (fetched_at, response_id)) AS names"
        )
    )
    return latest.selectExpr(
        "explode(array_distinct(array_compact(names))) AS currency"
    )


def _explode_listings(listings: DataFrame) -> DataFrame:
    exploded = listings.selectExpr("*", "posexplode(records) AS (place, record)")
    fields_sql = f"{variant_to_map_sql('record')} AS fields"
    return exploded.selectExpr(
        "response_id",
        "place + 1 AS position",
        "fetched_at",
        *_REQUEST_COLUMNS,
        "record",
        fields_sql,
    )


def parse_listing_records(
    listings: DataFrame, with_extras: bool = False, known: DataFrame | None = None
) -> DataFrame:
    """Parse records that have an id and a name into typed columns, optionally with a map of extra fields.

    Field parsing is the expensive step, so records of ``known`` instruments are filtered out first.
    """
    records = (
        _explode_listings(listings)
        .filter(_HAS_ID_AND_NAME_SQL)
        .withColumn("instrument_id", F.expr(_ID))
    )
    if known is not None:
        records = records.join(
            known.select("instrument_id"), "instrument_id", "left_anti"
        )
    field_exprs = [record_field_sql("record", field) for field in EXCHANGE_FIELDS]
    if with_extras:
        field_exprs.append(
            f"map_filter(fields, (name, text) -> NOT array_contains({_EXPECTED_FIELDS_SQL}, name)) AS extras"
        )
    return records.selectExpr(*FETCH_ORDER, "expired", *field_exprs)


def get_latest_records(
    listings: DataFrame, with_extras: bool = False, known: DataFrame | None = None
) -> DataFrame:
    """Return the latest listing record for each instrument, excluding those in ``known``."""
    return last_per_key(
        parse_listing_records(listings, with_extras, known),
        ["instrument_id"],
        FETCH_ORDER,
    )


def extract_instrument_ids(listings: DataFrame) -> DataFrame:
    """Explode responses into one ``instrument_id`` per record with an id and a name, keeping all response columns."""
    ids_sql = (
        f"transform(filter(records, record -> {_HAS_ID_AND_NAME_SQL}), record -> {_ID})"
    )
    return listings.selectExpr("*", f"explode({ids_sql}) AS instrument_id")


def build_catalogue(listings: DataFrame) -> DataFrame:
    """Return each instrument's latest record, with its extra fields and the number of responses that list it."""
    records = parse_listing_records(listings, with_extras=True)
    return last_per_key(
        records,
        ["instrument_id"],
        FETCH_ORDER,
        responses=F.count_distinct("response_id"),
    )


def require_exchange_fields(
    listings: DataFrame, history: Callable[[], DataFrame] | None = None
) -> None:
    """Raise SchemaDriftError if there are records and an exchange field is absent from all of them and ``history()``.

    The check short-circuits on the first record that has all fields. Historical listings are scanned only for missing
    fields, stopping at the first record that contains the field.
    """
    has_all_fields_sql = (
        f"size(array_except({_EXPECTED_FIELDS_SQL}, map_keys(fields))) = 0"
    )
    if (
        not _explode_listings(listings)
        .filter(_HAS_ID_AND_NAME_SQL)
        .filter(has_all_fields_sql)
        .isEmpty()
    ):
        return
    checks = (
        f"max(map_contains_key(fields, '{name}')) AS {name}"
        for name in EXCHANGE_FIELDS.names
    )
    field_presence = (
        _explode_listings(listings)
        .filter(_HAS_ID_AND_NAME_SQL)
        .selectExpr(*checks)
        .first()
        .asDict()
    )
    missing = [
        name for name, is_present in field_presence.items() if is_present is False
    ]
    if missing and history:
        historical_records = _explode_listings(history()).filter(_HAS_ID_AND_NAME_SQL)
        missing = [
            name
            for name in missing
            if historical_records.filter(F.map_contains_key("fields", name)).isEmpty()
        ]
    if missing:
        raise SchemaDriftError(
            f"no listed instrument has the field(s) {', '.join(missing)}"
        )


def currency_rejects(currency_lists: DataFrame) -> DataFrame:
    """Return quarantine rows for currency responses without a result list."""
    return to_quarantine_rows(
        currency_lists.filter("records IS NULL"), [], reason="'no_result'"
    )


def listing_rejects(listings: DataFrame) -> DataFrame:
    """Return quarantine rows for responses without a result list and for records missing an id or name."""
    rejected_responses = to_quarantine_rows(
        listings.filter("records IS NULL"), _REQUEST_COLUMNS, reason="'no_result'"
    )
    invalid_records = _explode_listings(listings).filter(
        f"NOT ({_HAS_ID_AND_NAME_SQL})"
    )
    return rejected_responses.union(
        to_quarantine_rows(
            invalid_records,
            _REQUEST_COLUMNS,
            position="position",
            reason="'no_id_or_name'",
            payload="to_json(record)",
        )
    )


def compute_listing_coverage(
    currencies: DataFrame, listings: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Count option listing responses, failures and listed options missing from the store, per requested currency.

    A refresh only covers current currencies, so options for any other currency remain missing.
    """
    options = listings.filter("kind = 'option'")
    # A response with no valid records is still counted, as a single row with a null id.
    ids_sql = (
        f"transform(filter(records, record -> {_HAS_ID_AND_NAME_SQL}), record -> {_ID})"
    )
    exploded = options.selectExpr(
        "currency",
        "fetched_at",
        "records IS NOT NULL AS is_good",
        f"posexplode_outer({ids_sql}) AS (place, instrument_id)",
    )
    per_instrument = exploded.groupBy("currency", "instrument_id").agg(
        F.expr("count_if(coalesce(place, 0) = 0) AS responses"),
        F.expr("count_if(NOT is_good) AS failed"),
        F.expr("max(IF(is_good, fetched_at, NULL)) AS last_listed_at"),
    )
    known = instruments.selectExpr("instrument_id", "true AS is_known")
    report = (
        per_instrument.join(known, "instrument_id", "left")
        .groupBy("currency")
        .agg(
            F.sum("responses").alias("responses"),
            F.sum("failed").alias("failed"),
            F.max("last_listed_at").alias("last_listed_at"),
            F.count("instrument_id").alias("listed"),
            F.expr("count(instrument_id) - count(is_known) AS not_stored"),
        )
    )
    current_currencies = currencies.withColumn("is_current", F.lit(True))
    return report.join(current_currencies, "currency", "left").fillna(
        {"is_current": False}
    )


def profile_schema_drift(listings: DataFrame) -> DataFrame:
    """Count the records in which each field is populated, null or absent, per currency."""
    records = _explode_listings(listings).filter("fields IS NOT NULL")
    # Append a null sentinel entry to each record so the same pass also counts the records.
    entries = records.selectExpr(
        "currency",
        "fetched_at",
        "inline(array_append(map_entries(fields), NULL)) AS (field, text)",
    )
    counts = entries.groupBy("currency", "field").agg(
        F.count("*").alias("with_key"),
        F.count("text").alias("with_value"),
        F.min("fetched_at").alias("first_seen"),
    )
    counts = materialize(counts)
    totals = counts.filter("field IS NULL").selectExpr(
        "currency", "with_key AS records"
    )
    expected = totals.selectExpr(
        "currency", f"explode({_EXPECTED_FIELDS_SQL}) AS field"
    )
    fields = (
        counts.filter("field IS NOT NULL")
        .join(expected, ["currency", "field"], "full")
        .fillna(0)
    )
    return fields.join(totals, "currency").selectExpr(
        "currency",
        "field",
        f"array_contains({_EXPECTED_FIELDS_SQL}, field) AS expected",
        "with_value",
        "with_key - with_value AS with_null",
        "records - with_key AS absent",
        "first_seen",
    )


def build_instrument_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each instrument's tracked fields, with version numbers and validity ranges."""
    key, order = ["instrument_id"], ["fetched_at"]
    tracked_values = F.max_by(
        F.struct(*TRACKED_FIELDS), F.struct("response_id", "position")
    ).alias("terms")
    snapshots = (
        parse_listing_records(listings)
        .groupBy("instrument_id", "fetched_at")
        .agg(tracked_values)
    )
    snapshots = with_running_aggregates(
        snapshots,
        key,
        order,
        earlier={"previous": ("max", F.struct("fetched_at", "terms"))},
    )
    changes = snapshots.filter("NOT terms <=> previous.terms").drop("previous")
    versions = with_running_aggregates(
        changes,
        key,
        order,
        earlier={"older": ("sum", F.lit(1))},
        later={"valid_to": ("min", "fetched_at")},
    )
    return versions.selectExpr(
        "instrument_id",
        "CAST(coalesce(older, 0) + 1 AS INT) AS version",
        "terms.*",
        "fetched_at AS valid_from",
        "valid_to",
    )
