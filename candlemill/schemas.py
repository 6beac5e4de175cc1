"""Schemas for all raw and stored tables. All timestamps are timezone-naive UTC."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()

SERIES_KEY = ["index_name", "exchange"]
INDEX_KEY = [*SERIES_KEY, "timestamp"]
OPTION_KEY = ["instrument_id", "timestamp"]
# Inclusive bounds of a time range.
RANGE_COLUMNS = ["range_start", "range_end"]
OHLC = ["open", "high", "low", "close"]
OHLCV = [*OHLC, "volume"]

# Sort key that puts versions of the same record in fetch order.
FETCH_ORDER = ["fetched_at", "response_id", "position"]


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def quoted(name: str) -> str:
    """Quote a column name for Spark SQL, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


PRICE_FIELDS = build_schema(open=DOUBLE, high=DOUBLE, low=DOUBLE, close=DOUBLE)

# Instrument metadata provided by the options exchange.
EXCHANGE_FIELDS = build_schema(
    instrument_id=STRING,
    instrument_name=STRING,
    kind=STRING,
    option_type=STRING,
    instrument_type=STRING,
    settlement_period=STRING,
    base_currency=STRING,
    quote_currency=STRING,
    counter_currency=STRING,
    settlement_currency=STRING,
    price_index=STRING,
    tick_size_steps=ArrayType(build_schema(above_price=DOUBLE, tick_size=DOUBLE)),
    min_trade_amount=DOUBLE,
    block_trade_tick_size=DOUBLE,
    block_trade_min_trade_amount=DOUBLE,
    block_trade_commission=DOUBLE,
    contract_size=DOUBLE,
    taker_commission=DOUBLE,
    maker_commission=DOUBLE,
    tick_size=DOUBLE,
    strike=DOUBLE,
    creation_timestamp=TIMESTAMP_NTZ,
    expiration_timestamp=TIMESTAMP_NTZ,
    is_active=BOOLEAN,
    rfq=BOOLEAN,
)

INSTRUMENTS = build_schema(
    EXCHANGE_FIELDS, not_found=TIMESTAMP_NTZ, is_complete=BOOLEAN
)

MARKET_DATA = build_schema(
    build_schema(data_id=STRING, instrument_id=STRING, instrument_name=STRING),
    build_schema(
        exchange=STRING,
        price_index=STRING,
        instrument_type=STRING,
        timestamp=TIMESTAMP_NTZ,
    ),
    PRICE_FIELDS,
    volume=DOUBLE,
)

INDEX_DATA = build_schema(
    build_schema(
        data_id=STRING, index_name=STRING, exchange=STRING, timestamp=TIMESTAMP_NTZ
    ),
    PRICE_FIELDS,
)


def _response_schema(**request_fields: DataType) -> StructType:
    return build_schema(
        response_id=LONG, **request_fields, payload=STRING, fetched_at=TIMESTAMP_NTZ
    )


TABLE_SCHEMAS = {
    "instruments": INSTRUMENTS,
    "market_data": MARKET_DATA,
    "index_data": INDEX_DATA,
    "raw_candles": _response_schema(instrument_name=STRING, instrument_id=STRING),
    "raw_klines": _response_schema(
        index_name=STRING, exchange=STRING, bar_interval=STRING
    ),
    "raw_instruments": _response_schema(currency=STRING, kind=STRING, expired=BOOLEAN),
    "raw_currencies": _response_schema(),
    "index_prices": build_schema(
        tick_id=LONG,
        price_index=STRING,
        ts=TIMESTAMP_NTZ,
        price=DOUBLE,
        received_at=TIMESTAMP_NTZ,
    ),
    "volatility_history": build_schema(
        point_id=LONG, base_currency=STRING, ts=TIMESTAMP_NTZ, volatility=DOUBLE
    ),
    "price_requests": build_schema(
        request_id=LONG, price_index=STRING, ts=TIMESTAMP_NTZ
    ),
    "run_log": build_schema(log_file=STRING, line_no=LONG, line=STRING),
}
