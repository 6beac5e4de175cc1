"""Exact token counts using a two-tier map-side lookup.

A text's token count is the sum over its pre-tokens, and a few distinct pre-tokens make up most of a corpus. Their
lengths in tokens are broadcast as a small hash table. All others are encoded locally and cached per worker. Both
tiers return the same counts, and pre-tokens are never shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlemill.llm.arrays import WordBatch, fingerprints, lengths_to_offsets, to_python
from candlemill.llm.columns import sanitize_text
from candlemill.llm.pretokens import LETTER, NUMBER, OTHER, SPACE, PreTokenizer
from candlemill.llm.runtime import prepare_workers

CACHE_ENTRIES = 1 << 18

_MERGE_FAN_IN = 16
_SUMMARY_DTYPE = np.dtype([("fingerprint", "u8"), ("count", "i8"), ("length", "u4")])


@dataclass(frozen=True)
class LengthTable:
    """A direct-mapped hash table from the 64-bit fingerprint of a pre-token to its length in tokens."""

    keys: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, summary: np.ndarray) -> LengthTable:
        """Build a table with four slots per entry, keeping the most frequent entry on a collision."""
        size = 4 * len(summary) + 1
        summary = summary[np.argsort(-summary["count"], kind="stable")]
        slots, indices = np.unique(summary["fingerprint"] % size, return_index=True)
        table = cls(
            np.zeros(size, np.uint64),
            np.zeros(size, np.min_scalar_type(summary["length"].max(initial=0))),
        )
        table.keys[slots], table.lengths[slots] = (
            summary["fingerprint"][indices],
            summary["length"][indices],
        )
        return table

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Look up the length for each fingerprint, returning 0 on a miss."""
        slots = keys % len(self.keys)
        return np.where(self.keys[slots] == keys, self.lengths[slots], 0).astype(
            np.int64
        )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, table: LengthTable | None = None
) -> DataFrame:
    """Add ``n_tokens``: the number of tokens that the ``tokenizers`` library produces for the full text.

    ``tokenizer_path`` must point to a byte-level BPE tokenizer in JSON; other kinds raise ValueError. No tokens are
    added, truncated or padded, and a special token in the text counts as one token. Without ``table``, an extra pass
    over ``docs`` finds the frequent pre-tokens. To skip it, pass the ``build_length_table`` result of a similar corpus.

    Null and empty texts have 0 tokens. All rows, including duplicates, and all other columns are preserved; an existing
    ``n_tokens`` column is overwritten. Empty input gives empty output.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    definition = spark.sparkContext.broadcast(_read_definition(tokenizer_path))
    broadcast_table = spark.sparkContext.broadcast(
        table or build_length_table(docs, tokenizer_path)
    )

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            _get_token_counter(definition.value).count(texts, broadcast_table.value),
            pa.int64(),
        )

    return docs.withColumn("n_tokens", n_tokens(sanitize_text()))


def build_length_table(
    docs: DataFrame, tokenizer_path: str, entries: int = 1 << 15
) -> LengthTable:
    """Build a length table for up to ``entries`` of the most frequent pre-tokens across ``docs``.

    Each task emits one summary of at most ``entries`` fingerprints. The summaries are merged by tree aggregation, so
    no task reads more than a few of them.
    """
    prepare_workers(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        _read_definition(tokenizer_path)
    )

    def to_record_batch(summary: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"summary": [summary.tobytes()]})

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield to_record_batch(
            _get_token_counter(definition.value).summarize(
                (batch["text"] for batch in batches), entries
            )
        )

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = np.frombuffer(
            b"".join(blob for batch in batches for blob in to_python(batch["summary"])),
            _SUMMARY_DTYPE,
        )
        indices, counts = _most_frequent(
            records["fingerprint"], records["count"], entries
        )
        merged = records[indices]
        merged["count"] = counts
        yield to_record_batch(merged)

    texts = docs.select(sanitize_text().alias("text"))
    summaries, num_partitions = (
        texts.mapInArrow(summarize_partition, "summary binary"),
        texts.rdd.getNumPartitions(),
    )
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / _MERGE_FAN_IN)
        summaries = summaries.repartition(num_partitions).mapInArrow(
            merge_summaries, "summary binary"
        )
    return LengthTable.of(
        np.frombuffer(
            b"".join(row.summary for row in summaries.collect()), _SUMMARY_DTYPE
        )
    )


def _most_frequent(
    keys: np.ndarray, counts: np.ndarray, entries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an index into ``keys`` and the total count for each of the top ``entries`` keys by total count."""
    _, first_indices, group_ids = np.unique(
        keys, return_index=True, return_inverse=True
    )
    totals = np.bincount(group_ids, counts).astype(np.int64)
    top_groups = np.argsort(-totals, kind="stable")[:entries]
    return first_indices[top_groups], totals[top_groups]


def _read_definition(path: str) -> str:
    """Read the tokenizer JSON, validating that its token counts are additive over pre-tokens and special tokens."""
    text = Path(path).read_text(encoding="utf-8")
    definition = json.loads(text)
    pre_tokenizer = definition["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    alters_encoding = (
        definition["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or definition["model"].get("dropout")
    )
    has_boundary_flags = any(
        token[flag]
        for token in definition["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word")
    )
    if not uses_byte_level_regex or alters_encoding or has_boundary_flags:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return text


def _byte_alphabet() -> dict[int, int]:
    """Return the byte-to-Unicode map of byte-level BPE: space and non-printable Latin-1 bytes map to U+0100 and up."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {byte: byte for byte in range(256)} | {
        byte: 256 + i for i, byte in enumerate(remapped_bytes)
    }


class _TokenCounter:
    """A per-worker tokenizer with an LRU cache for pre-tokens missing from the broadcast table."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        added_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._special = "|".join(map(re.escape, reversed(added_tokens)))
        self._model = tokenizer.model
        self._library_splitter = tokenizer.pre_tokenizer
        self._alphabet = _byte_alphabet()
        self._splitter = PreTokenizer(self._classify)
        self._length = lru_cache(CACHE_ENTRIES)(self._encoded_length)

    def _classify(self, character: str) -> int:
        """Infer a character's class from the example character that the library's pre-tokenizer groups it with."""
        for example, char_class in (("a", LETTER), ("1", NUMBER), ("!", OTHER)):
            if len(self._library_splitter.pre_tokenize_str(example + character)) == 1:
                return char_class
        return SPACE

    def _encoded_length(self, pretoken: bytes) -> int:
        return len(
            self._model.tokenize(pretoken.decode("latin-1").translate(self._alphabet))
        )

    def _split(self, texts: pa.Array) -> tuple[WordBatch, np.ndarray]:
        """Return each text's pre-tokens, excluding special tokens, and its special token count."""
        if not self._special:
            return self._splitter.split(texts), np.zeros(len(texts), np.int64)
        segments = pc.split_pattern_regex(texts, self._special)
        counts = pc.list_value_length(segments).to_numpy()
        words = self._splitter.split(segments.flatten())
        return (
            WordBatch(
                words.vocabulary, words.codes, words.offsets[lengths_to_offsets(counts)]
            ),
            counts - 1,
        )

    def count(self, texts: pa.Array, table: LengthTable) -> np.ndarray:
        words, special_counts = self._split(texts)
        lengths = table.get(fingerprints(words.vocabulary))
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = list(
            map(self._length, to_python(words.vocabulary.take(misses)))
        )
        return (
            np.diff(lengths_to_offsets(lengths[words.codes])[words.offsets])
            + special_counts
        )

    def summarize(self, batches: Iterable[pa.Array], entries: int) -> np.ndarray:
        """Find the heavy-hitter pre-tokens, keeping only the ``entries`` most frequent after each batch."""
        pretokens = pa.array([], pa.binary())
        keys = np.empty(0, np.uint64)
        counts = np.empty(0, np.int64)
        for texts in batches:
            words, _ = self._split(texts)
            keys = np.concatenate([keys, fingerprints(words.vocabulary)])
            indices, counts = _most_frequent(
                keys, np.concatenate([counts, np.bincount(words.codes)]), entries
            )
            pretokens = pa.concat_arrays([pretokens, words.vocabulary]).take(indices)
            keys = keys[indices]
        return np.array(
            list(zip(keys, counts, map(self._length, to_python(pretokens)))),
            _SUMMARY_DTYPE,
        )


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> _TokenCounter:
    return _TokenCounter(definition)
