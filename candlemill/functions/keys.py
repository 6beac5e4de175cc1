"""Column expressions for candle IDs and underlying price index names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.times import MILLISECOND, to_epoch


def _epoch_millis_string() -> Column:
    return to_epoch("timestamp", MILLISECOND).cast("string")


def option_data_id() -> Column:
    """``77-1704067200000.0``. Stored option keys end in ``.0``, so new ones must too."""
    return F.concat("instrument_id", F.lit("-"), _epoch_millis_string(), F.lit(".0"))


def index_data_id() -> Column:
    """``venue-ABCUSDT-1704067200000``; null if any part is."""
    return F.concat(
        "exchange", F.lit("-"), "index_name", F.lit("-"), _epoch_millis_string()
    )


def price_index_from_symbol(index_name: Column | str) -> Column:
    """Convert a spot symbol to the options exchange's price index name, e.g. ``ABCUSDT`` to ``abc_usd``."""
    return F.replace(F.lower(index_name), F.lit("usdt"), F.lit("_usd"))


def infer_option_price_index(instrument_name: Column | str) -> Column:
    """Infer the price index from an option's name. Use only as a fallback: it assumes a three-letter coin symbol."""
    return F.concat(F.lower(F.substring(instrument_name, 1, 3)), F.lit("_usd"))
