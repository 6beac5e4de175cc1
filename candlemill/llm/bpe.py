"""Linear-time byte-level BPE using greedy longest match with backtracking.

Two tokens are compatible if applying BPE merges to their concatenated bytes yields the same two tokens. A token
sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible. The encoder therefore takes
the longest token at each position and falls back to shorter ones when a pair is incompatible. Every prefix has a
unique encoding, so no position is reached twice.
"""

from __future__ import annotations

import base64
import math
from array import array
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    to_python,
)
from candlemill.llm.columns import sanitize_text
from candlemill.llm.pretokens import LETTER, NUMBER, OTHER, SPACE, PreTokenizer
from candlemill.llm.runtime import prepare_workers

CACHE_ENTRIES = 1 << 18


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add a ``token_ids`` column by tokenizing the full text with the ranks in a ``.tiktoken`` file.

    Each match of ``pretokens.SPLIT_PATTERN`` is encoded independently, and ties merge the leftmost pair first.
    There are no special tokens. Null and empty texts produce an empty array. All rows, including duplicates, and all
    other columns are preserved; an existing ``token_ids`` is overwritten. Empty input produces empty output.
    No shuffle is required.
    """
    ranks = _broadcast_ranks(docs.sparkSession, ranks_path)

    @F.arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        return _get_encoder(ranks.value).encode_texts(texts)

    return docs.withColumn("token_ids", encode_batch(sanitize_text()))


def decode(rows: DataFrame, ranks_path: str) -> DataFrame:
    """Add a ``decoded`` column by decoding ``token_ids`` to bytes, which may contain incomplete UTF-8 sequences.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id. Rows and other columns are
    preserved as in ``encode``.
    """
    ranks = _broadcast_ranks(rows.sparkSession, ranks_path)

    @F.arrow_udf("binary")
    def decode_batch(token_ids: pa.Array) -> pa.Array:
        vocab = _tokens_by_id(ranks.value)
        ids = token_ids.flatten()
        tokens = vocab.take(
            pc.if_else(
                pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocab))), ids, None
            )
        )
        bounds = lengths_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        n_unknown = np.diff(
            lengths_to_offsets(tokens.is_null().to_numpy(zero_copy_only=False))[bounds]
        )
        data, offsets = to_byte_buffer(tokens.fill_null(b""))
        return pc.if_else(
            pc.and_(token_ids.is_valid(), n_unknown == 0),
            to_binary_array(data, offsets[bounds]),
            None,
        )

    return rows.withColumn("decoded", decode_batch("token_ids"))


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file into a token-to-rank mapping. A token's rank is also its id."""
    lines = filter(None, map(bytes.split, content.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _broadcast_ranks(spark: SparkSession, path: str) -> Broadcast:
    content = Path(path).read_bytes()
    if sum(len(token) == 1 for token in parse_ranks(content)) < 256:
        raise ValueError(f"{path} lacks a token for some byte")
    prepare_workers(spark)
    return spark.sparkContext.broadcast(content)


class Encoder:
    """Per-worker BPE encoder with an Aho-Corasick automaton and LRU caches.

    Bytes are stored as Latin-1 strings because the automaton matches characters.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._shorter = {token: self._longest_prefix(token) for token in self._ranks}
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, (len(token) - 1, token))
        self._automaton.make_automaton()
        self._splitter = PreTokenizer(_classify)
        self._compatible = lru_cache(CACHE_ENTRIES)(self._stay_apart)
        self._packed_ids = lru_cache(CACHE_ENTRIES)(
            lambda piece: array("i", self.encode_piece(piece)).tobytes()
        )

    def _longest_prefix(self, token: str) -> str | None:
        return next(
            (
                token[:size]
                for size in range(len(token) - 1, 0, -1)
                if token[:size] in self._ranks
            ),
            None,
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether applying BPE merges to ``left + right`` yields the same two tokens."""
        parts = list(left + right)
        while len(parts) > 1:
            ranks = [
                self._ranks.get(first + second, math.inf)
                for first, second in zip(parts, parts[1:])
            ]
            merge_idx = ranks.index(min(ranks))
            if ranks[merge_idx] == math.inf:
                break
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        return parts == [left, right]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode one pre-token. If it is in the vocabulary, it maps to a single id even if no merges produce it."""
        text = piece.decode("latin-1")
        longest_match = {
            end - end_offset: token
            for end, (end_offset, token) in self._automaton.iter(text)
        }
        is_compatible = self._compatible
        longest_prefix = self._shorter
        tokens, pos, token = [], 0, longest_match.get(0)
        while pos < len(text):
            if token is None:
                rejected_token = tokens.pop()
                pos -= len(rejected_token)
                token = longest_prefix[rejected_token]
            elif not tokens or is_compatible(tokens[-1], token):
                tokens.append(token)
                pos += len(token)
                token = longest_match.get(pos)
            else:
                token = longest_prefix[token]
        return [self._ranks[token] for token in tokens]

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        words = self._splitter.split(texts)
        packed = pa.array(
            list(map(self._packed_ids, to_python(words.vocabulary))), pa.large_binary()
        )
        data, offsets = to_byte_buffer(packed.take(words.codes))
        ids = data.view(np.int32)
        return pa.ListArray.from_arrays(
            pa.array(offsets[words.offsets] // ids.itemsize, pa.int32()), ids
        )


@lru_cache
def _get_matcher(pattern: str) -> tiktoken.Encoding:
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    return tiktoken.Encoding(
        pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )


def _classify(character: str) -> int:
    """Classify a character using the Unicode tables of tiktoken's regex engine. This is the only use of tiktoken."""
    for pattern, char_class in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        if _get_matcher(pattern).encode_ordinary(character):
            return char_class
    return OTHER


@lru_cache(maxsize=1)
def _get_encoder(content: bytes) -> Encoder:
    return Encoder(parse_ranks(content))


@lru_cache(maxsize=1)
def _tokens_by_id(content: bytes) -> pa.Array:
    tokens = {rank: token for token, rank in parse_ranks(content).items()}
    return pa.array(
        [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary()
    )
