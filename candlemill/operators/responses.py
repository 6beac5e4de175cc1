"""Shared transformations for landed API responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlemill.functions.payloads import timestamp_sql


def deduplicate_responses(raw_responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``response_id``, so that no time is spent parsing duplicates."""
    return raw_responses.dropDuplicates(["response_id"])


def with_time_bounds(responses: DataFrame, millis_sql: str) -> DataFrame:
    """Add ``first_time`` and ``last_time`` from the array ``millis_sql``. Both are null if there is nothing to load.

    Only the min and max are converted to timestamps. The full array is converted only if one of them is invalid.
    """
    timestamps_sql = f"transform(_millis, time -> {timestamp_sql('time')})"
    bounds = (
        f"coalesce({timestamp_sql(f'{array_func}(_millis)')}, {array_func}({timestamps_sql})) AS {name}"
        for array_func, name in (
            ("array_min", "first_time"),
            ("array_max", "last_time"),
        )
    )
    with_millis = responses.selectExpr(
        "*", f"IF(reason IS NULL, {millis_sql}, NULL) AS _millis"
    )
    return with_millis.selectExpr(*responses.columns, *bounds)


def to_quarantine_rows(
    responses: DataFrame,
    request_columns: Sequence[str],
    position: str = "0",
    reason: str = "reason",
    detail: str = "NULL",
    payload: str = "payload",
) -> DataFrame:
    """Project rows to the quarantine schema, with ``request_columns`` as JSON. Later arguments are SQL expressions."""
    return responses.selectExpr(
        "response_id",
        f"{position} AS position",
        "fetched_at",
        f"to_json(struct({', '.join(request_columns)})) AS request",
        f"{reason} AS reason",
        f"CAST({detail} AS STRING) AS detail",
        f"{payload} AS payload",
    )
