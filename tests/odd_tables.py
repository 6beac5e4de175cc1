"""Small tables full of edge cases: nulls, duplicates, ties, unaligned timestamps and malformed payloads.

All data is synthetic, including the deliberately corrupted payloads and log lines.
"""

from __future__ import annotations

import json
from datetime import datetime
from itertools import count

from candlemill.functions.times import HOUR, MINUTE

# (start, length in minutes) ranges around a year boundary, a New York DST transition, and the queries' default run time.
TIME_RANGES = [
    (datetime(2022, 12, 31, 23, 30), 30),
    (datetime(2024, 3, 10, 1, 50), 80),
    (datetime(2024, 12, 31, 15, 0), 780),
    (datetime(2025, 1, 1, 10, 30), 95),
]
MINUTES = [
    start + offset * MINUTE for start, length in TIME_RANGES for offset in range(length)
]
RECENT_MINUTES = [minute for minute in MINUTES if minute >= datetime(2024, 12, 31, 22)]
FETCH_TIMES = [datetime(2024, 12, 31, 6) + offset * 3 * HOUR for offset in range(12)]
COINS = ["ABC", "ABCDE", "Q%Z"]
UNDERLYINGS = [f"{coin.lower()}_usd" for coin in COINS]
INDEXES = [
    ("ABCUSDT", "one"),
    ("ABCUSDT", "two"),
    ("abcusdt", "one"),
    ("ABCDEUSDT", "one"),
    ("Q%ZEUR", "one"),
]
INSTRUMENT_IDS = [str(number) for number in range(5, 35)]
