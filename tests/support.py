"""Helpers shared by the tests: building small tables, running SQL in DuckDB, and comparing rows."""

from __future__ import annotations

import io
import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from candlemill.functions.times import EPOCH, MILLISECOND
from candlemill.schemas import EXCHANGE_FIELDS, OHLC, OHLCV, TABLE_SCHEMAS
from candlemill.sources.store import Store

START = datetime(2024, 6, 1)


def data_folder(name: str) -> str:
    """Return the path of a sample dataset under TEST_DATA_DIR, or skip the test if the variable is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no sample datasets")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(when: float | str | datetime | None) -> datetime | None:
    """Convert an ISO string or an offset in minutes from START to a datetime."""
    if isinstance(when, str):
        return datetime.fromisoformat(when)
    return START + timedelta(minutes=when) if isinstance(when, int | float) else when


def epoch_millis(when: float | str | datetime) -> int:
    return (at(when) - EPOCH) // MILLISECOND


def arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def make_df(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the given table's schema. Columns missing from a record are null."""
    return spark.createDataFrame(
        arrow_table(table_name, records), TABLE_SCHEMAS[table_name]
    )


def write_dataset(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given rows as a Parquet dataset and return its path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def index_candle(
    when, close=1.0, index_name="ABCUSDT", exchange="spot", **others
) -> dict:
    key = {
        "data_id": f"{exchange}-{index_name}-{epoch_millis(when)}",
        "index_name": index_name,
        "exchange": exchange,
    }
    return {**key, "timestamp": at(when), **dict.fromkeys(OHLC, close), **others}


def option_candle(instrument_id: str, when, close=1.0, volume=1.0, **others) -> dict:
    return {
        "data_id": f"{instrument_id}-{epoch_millis(when)}.0",
        "instrument_id": instrument_id,
        "instrument_name": f"ABC-{instrument_id}",
        "exchange": "optvenue",
        "price_index": "abc_usd",
        "instrument_type": "option",
        "timestamp": at(when),
        **dict.fromkeys(OHLC, close),
        "volume": volume,
        **others,
    }


def instrument(instrument_id: str, created=0, expires=10_000, **others) -> dict:
    return {
        "instrument_id": instrument_id,
        "instrument_name": f"ABC-{instrument_id}",
        "option_type": "call",
        "instrument_type": "linear",
        "base_currency": "ABC",
        "price_index": "abc_usd",
        "strike": 100.0,
        "creation_timestamp": at(created),
        "expiration_timestamp": at(expires),
        "is_active": True,
        "is_complete": False,
        **others,
    }


def tick(tick_id: int, when, price=100.0, received=None, price_index="abc_usd") -> dict:
    timestamps = {
        "ts": at(when),
        "received_at": at(when if received is None else received),
    }
    return {
        "tick_id": tick_id,
        "price_index": price_index,
        "price": price,
        **timestamps,
    }


def volatility_point(point_id: int, when, volatility) -> dict:
    return {
        "point_id": point_id,
        "base_currency": "ABC",
        "ts": at(when),
        "volatility": volatility,
    }


def response(response_id: int, payload, fetched=0, **request) -> dict:
    """Build a raw API response record. Payloads other than strings and None are serialized as JSON."""
    text = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    return {
        "response_id": response_id,
        "payload": text,
        "fetched_at": at(fetched),
        **request,
    }


def candle_response(
    response_id: int, instrument_id: str, times: Iterable, value=1.0, fetched=0
) -> dict:
    ticks = [epoch_millis(when) for when in times]
    payload = {
        "status": "ok",
        "ticks": ticks,
        **dict.fromkeys(OHLCV, [value] * len(ticks)),
    }
    return response(
        response_id,
        payload,
        fetched,
        instrument_id=instrument_id,
        instrument_name=f"ABC-{instrument_id}",
    )


def kline_response(
    response_id: int, times: Iterable, value=1.0, fetched=0, **request
) -> dict:
    request = {
        "index_name": "ABCUSDT",
        "exchange": "spot",
        "bar_interval": "1m",
        **request,
    }
    return response(
        response_id,
        [[epoch_millis(when), *[value] * 5] for when in times],
        fetched,
        **request,
    )


def listing_record(instrument_id, **fields) -> dict:
    """Build an instrument listing record with all exchange fields, most of which default to null."""
    base_fields = {
        "instrument_id": instrument_id,
        "instrument_name": f"ABC-{instrument_id}",
        "is_active": True,
    }
    timestamps = {
        "creation_timestamp": epoch_millis(0),
        "expiration_timestamp": epoch_millis(10_000),
    }
    return {
        **dict.fromkeys(EXCHANGE_FIELDS.names),
        **base_fields,
        **timestamps,
        **fields,
    }


def listing_response(response_id: int, records: list, fetched=0, **request) -> dict:
    request = {"currency": "ABC", "kind": "option", "expired": False, **request}
    return response(response_id, {"result": records}, fetched, **request)


@contextmanager
def spoil(store: Store, *patterns: str) -> Iterator[None]:
    """Temporarily corrupt the Parquet files under the matching directories so that any read of them fails."""
    files_per_pattern = [
        list(Path(store.path).glob(f"{pattern}/**/*.parquet")) for pattern in patterns
    ]
    assert all(files_per_pattern)
    original_contents = {
        file: file.read_bytes() for files in files_per_pattern for file in files
    }
    for file, content in original_contents.items():
        file.write_bytes(b"?" * len(content))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]


def _sort_key(values: Iterable) -> list:
    return [(value is not None, value) for value in values]


def values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for one column, or sorted tuples for several, with nulls first."""
    rows = sorted(map(tuple, df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(folder: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _values_match(column: str, actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if column.endswith("_json") and actual and expected:
        return json.loads(actual) == json.loads(expected)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match, ignoring row order and comparing floats with a tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"

    def row_sort_key(row: dict) -> tuple:
        non_float_values = [
            str(value) for value in row.values() if not isinstance(value, float)
        ]
        return non_float_values, [
            value for value in row.values() if isinstance(value, float)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=row_sort_key), sorted(expected, key=row_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        assert all(
            _values_match(column, actual_row[column], expected_row[column])
            for column in actual_row
        ), f"{actual_row} != {expected_row}"
