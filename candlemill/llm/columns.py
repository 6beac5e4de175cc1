"""Column expressions over texts, made of built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# What lies between ASCII white space. Java tests listed characters about twice as fast as ranges.
WORD = r"[^ \t\n\x0B\f\r]+"


def sanitize_text(column: str = "text") -> Column:
    """The text as valid UTF-8. A null text is an empty one."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def extract_words(text: Column, word: str = WORD) -> Column:
    """All matches of the pattern ``word``, in order."""
    return F.regexp_extract_all(text, F.lit(word), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, computing ``value`` once.

    A named column gives no such promise: the optimizer may inline it into a lambda, where it would be computed again
    for every element of an array.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """The sum of an array of whole numbers."""
    return F.aggregate(
        numbers, F.lit(0).cast("long"), lambda so_far, number: so_far + number
    )


def document_key(*content: Column | str) -> Column:
    """A key to join results back to their rows. It is never null, and equal for repeated rows."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64(*content).alias("content"))
