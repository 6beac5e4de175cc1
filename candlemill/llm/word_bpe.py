"""BPE with end-of-word suffixes, applied to a whole partition at once using an inverted index of token pairs.

Each task deduplicates the words of its texts and concatenates them. The index maps each ranked pair of adjacent tokens
to all of its positions in that sequence. The ranks that occur are applied in ascending order, and a merge updates only
the position lists of the two pairs it creates. As a result, each word is merged once regardless of its frequency, no
word is scanned for its best pair, and ranks that don't occur cost nothing.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlemill.llm.arrays import (
    WordBatch,
    to_binary_array,
    distinct,
    lengths_to_offsets,
    to_python,
)
from candlemill.llm.columns import sanitize_text
from candlemill.llm.runtime import prepare_workers

# Per-task limits on the bytes of split text buffered and the bytes of distinct words indexed at once. Larger
# partitions are encoded in several chunks, with the same result.
HELD_BYTES = 48 << 20
INDEX_BYTES = 1 << 21

# Sentinels: the word separator, and the tombstone that replaces the right token of a merged pair.
BORDER, _MERGED_AWAY = -1, -2
# Number of occurrences at which a vectorized merge becomes cheaper than merging one position at a time.
_MANY_PLACES = 24

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids``: the full text encoded with a ``tokenizers`` file, without BOS or EOS tokens.

    Added tokens that appear in a text are mapped to their ids. Among equal pairs, the leftmost merges first. Null,
    empty and blank texts produce no ids, and run time is roughly linear in length, even for very long texts or words.
    All rows, including duplicates, and all other columns are preserved; an existing ``token_ids`` is overwritten. An
    empty input produces an empty result. No shuffle is needed. Raises ValueError unless the file is a plain BPE
    tokenizer that drops whitespace and has no decoder.
    """
    tokenizer_broadcast = _broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _load_encoder(tokenizer_broadcast.value).encode_partition(batches)

    return docs.withColumn("token_ids", encode_udf(sanitize_text()))


def decode(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``: the tokens of ``token_ids`` joined by spaces, including end-of-word suffixes and added tokens.

    Null and unknown ids within an array are skipped, and a null array decodes to null. Rows and other columns are
    preserved as in ``encode``.
    """
    tokenizer_broadcast = _broadcast_tokenizer(rows.sparkSession, tokenizer_path)

    @F.arrow_udf("string")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        vocab = _tokens_by_id(tokenizer_broadcast.value)
        ids = token_ids.flatten()
        tokens = vocab.take(
            pc.if_else(
                pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocab))), ids, None
            )
        )
        offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            _list_offsets(token_ids)
        ]
        token_lists = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), tokens.drop_null(), mask=token_ids.is_null()
        )
        return pc.binary_join(token_lists, " ")

    return rows.withColumn("decoded", decode_udf("token_ids"))


def pack_token_ids(rows: DataFrame) -> Column:
    """Return ``token_ids`` packed as little-endian 32-bit integers, the format that training data loaders expect."""
    prepare_workers(rows.sparkSession)

    @F.arrow_udf("binary")
    def pack_udf(token_ids: pa.Array) -> pa.Array:
        return to_binary_array(
            token_ids.flatten().to_numpy().astype("<u4"), _list_offsets(token_ids)
        )

    return pack_udf("token_ids")


class MergeTable:
    """BPE merge rules: ``ranks`` maps each token pair to its rank, and ``results`` maps each rank to the merged token."""

    def __init__(self, ranks: Mapping[tuple[int, int], int], results: Sequence[int]):
        self.ranks = ranks
        self.results = results
        self.pairs = {rank: pair for pair, rank in ranks.items()}
        self._first_use = {
            token: rank
            for rank in sorted(self.pairs, reverse=True)
            for token in self.pairs[rank]
        }
        # The final sentinel key is greater than any pair's key, so a binary search always returns a valid index.
        entries = [
            *sorted(
                (left << 32 | right, rank) for (left, right), rank in ranks.items()
            ),
            (2**63 - 1, 0),
        ]
        self._keys, self._key_ranks = np.array(entries, np.int64).T.copy()

    def applies_in_any_order(self, rank: int) -> bool:
        """Return whether the pair can neither overlap itself nor create a higher-priority pair."""
        left, right = self.pairs[rank]
        return (
            left != right and self._first_use.get(self.results[rank], rank + 1) > rank
        )

    def look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the pairs that have a merge rule, and the ranks of those pairs."""
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._keys, keys)
        found = self._keys[indices] == keys
        return found, self._key_ranks[indices[found]]


def merge_pairs(tokens: array, merges: MergeTable) -> np.ndarray:
    """Apply BPE merges to a token sequence in which every word has a ``BORDER`` on both sides."""
    _PairIndex(tokens, merges).merge_all()
    merged = np.frombuffer(tokens, np.int32)
    return merged[merged != _MERGED_AWAY]


class _PairIndex:
    """Inverted index from merge rank to pair positions in a linked list of tokens, which is merged in place.

    The ranks and each position list are heaps, since a merge may create a higher-priority pair. Deletion is lazy: a
    position stays in its heap when another merge consumes one of its tokens, and is skipped when it is processed.
    """

    def __init__(self, tokens: array, merges: MergeTable):
        positions = np.arange(len(tokens), dtype=np.int32)
        self._chain = (
            tokens,
            array("i", (positions + 1).tobytes()),
            array("i", (positions - 1).tobytes()),
        )
        self._views = [np.frombuffer(buffer, np.int32) for buffer in self._chain]
        self._merges = merges
        self._occurrences: dict[int, list[int]] = defaultdict(list)
        for rank, pos in self._ranked(positions[:-1]):
            self._occurrences[rank].append(pos)
        self._active = sorted(self._occurrences)

    def merge_all(self) -> None:
        while self._active:
            rank = self._active[0]
            positions = self._occurrences[rank]
            if len(positions) >= _MANY_PLACES and self._merges.applies_in_any_order(
                rank
            ):
                new_pairs = self._merge_many(rank, distinct(np.array(positions)))
                positions.clear()
            else:
                new_pairs = self._merge_one(rank, heappop(positions))
            if not positions:
                del self._occurrences[heappop(self._active)]
            for rank, pos in new_pairs:
                if rank not in self._occurrences:
                    heappush(self._active, rank)
                heappush(self._occurrences[rank], pos)

    def _merge_one(self, rank: int, place: int) -> Iterable[tuple[int, int]]:
        tokens, next_pos, prev_pos = self._chain
        right_pos = next_pos[place]
        if (tokens[place], tokens[right_pos]) != self._merges.pairs[rank]:
            return ()
        tokens[place], tokens[right_pos] = self._merges.results[rank], _MERGED_AWAY
        next_pos[place] = next_pos[right_pos]
        prev_pos[next_pos[place]] = place
        pairs = {
            pos: (tokens[pos], tokens[next_pos[pos]])
            for pos in (prev_pos[place], place)
        }
        return [
            (self._merges.ranks[pair], pos)
            for pos, pair in pairs.items()
            if pair in self._merges.ranks
        ]

    def _merge_many(self, rank: int, places: np.ndarray) -> Iterable[tuple[int, int]]:
        (tokens, next_pos, prev_pos), (left, right) = (
            self._views,
            self._merges.pairs[rank],
        )
        places = places[(tokens[places] == left) & (tokens[next_pos[places]] == right)]
        right_positions = next_pos[places]
        tokens[places], tokens[right_positions] = (
            self._merges.results[rank],
            _MERGED_AWAY,
        )
        next_pos[places] = next_pos[right_positions]
        prev_pos[next_pos[places]] = places
        return self._ranked(np.concatenate([prev_pos[places], places]))

    def _ranked(self, places: np.ndarray) -> Iterable[tuple[int, int]]:
        """Return (rank, position) for each mergeable pair that starts at one of the given positions."""
        tokens, next_pos, _ = self._views
        found, ranks = self._merges.look_up(tokens[places], tokens[next_pos[places]])
        return zip(ranks.tolist(), places[found].tolist())


class Encoder:
    """Per-worker BPE encoder. Only normalization and pre-tokenization use ``tokenizers``, for its Unicode tables."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        model = config["model"]
        self._ids = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        ranks = {
            (self._ids[left], self._ids[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merges = MergeTable(
            ranks, [self._ids[left + right] for left, right in merges]
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = _PreTokenizer(config)

    def encode_partition(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Yield one array per input batch, containing a list of token ids for each text."""
        buffered_batches, buffered_bytes = [], 0
        for batch in map(WordBatch.split, batches):
            buffered_batches.append(batch)
            buffered_bytes += (
                batch.vocabulary.nbytes + batch.codes.nbytes + batch.offsets.nbytes
            )
            if buffered_bytes >= HELD_BYTES:
                yield from self._encode_held(buffered_batches)
                buffered_batches, buffered_bytes = [], 0
        if buffered_batches:
            yield from self._encode_held(buffered_batches)

    def _encode_held(self, held: list[WordBatch]) -> Iterator[pa.Array]:
        combined_vocab = pa.concat_arrays(
            [batch.vocabulary for batch in held]
        ).dictionary_encode()
        runs = combined_vocab.dictionary
        codes = combined_vocab.indices.to_numpy()
        chunk_ids = (
            lengths_to_offsets(pc.binary_length(runs).to_numpy())[:-1] // INDEX_BYTES
        )
        chunk_bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(runs)]
        encoded = pa.concat_arrays(
            [
                self._encode_runs(runs[start:end])
                for start, end in pairwise(chunk_bounds)
            ]
        )
        for batch, vocab_offset in zip(
            held, lengths_to_offsets([len(batch.vocabulary) for batch in held])
        ):
            ids = encoded.take(codes[vocab_offset + batch.codes])
            yield pa.ListArray.from_arrays(ids.offsets.take(batch.offsets), ids.values)

    def _encode_runs(self, runs: pa.Array) -> pa.Array:
        """Encode whitespace-delimited runs, deduplicating words across runs that differ in case or punctuation."""
        word_index: dict[str | int, int] = {}
        word_codes = [
            [word_index.setdefault(word, len(word_index)) for word in self._words(run)]
            for run in to_python(runs)
        ]
        tokens = array("i", [BORDER])
        for word in word_index:
            tokens.extend([*self._letters(word), BORDER])
        merged = merge_pairs(tokens, self._merges)
        boundaries = np.flatnonzero(merged == BORDER)
        encoded_words = pa.ListArray.from_arrays(
            pa.array(boundaries - np.arange(len(boundaries)), pa.int32()),
            merged[merged >= 0],
        )
        codes_by_run = pa.array(word_codes, pa.list_(pa.int32()))
        ids = encoded_words.take(codes_by_run.values)
        return pa.ListArray.from_arrays(
            ids.offsets.take(codes_by_run.offsets), ids.values
        )

    def _words(self, run: str) -> Iterator[str | int]:
        """Yield the words of a run, interleaved with the ids of any added tokens."""
        for i, part in enumerate(self._around_added.split(run)):
            yield from [self._added[part]] if i % 2 else self._splitter(part)

    def _letters(self, word: str | int) -> list[int]:
        """Return a word's initial token ids, before merging. Out-of-vocabulary characters are dropped."""
        if isinstance(word, int):
            return [word]
        return [
            self._ids[symbol]
            for symbol in (*word[:-1], word[-1] + self._suffix)
            if symbol in self._ids
        ]


class _PreTokenizer:
    """Applies the normalizer and pre-tokenizer of a tokenizer config, without loading its model."""

    def __init__(self, config: Mapping):
        minimal_config = {
            **config,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(minimal_config))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __call__(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalize(text))]


def _broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    content = Path(path).read_bytes()
    config = json.loads(content)
    model = config["model"]
    added_tokens = config["added_tokens"]
    unsupported_options = [
        *map(model.get, _UNSUPPORTED_MODEL_OPTIONS),
        *(
            token[name]
            for token in added_tokens
            for name in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
        ),
    ]
    if (
        model.get("type") != "BPE"
        or any([*unsupported_options, config["decoder"], not config["pre_tokenizer"]])
        or any(re.search(r"\s", token["content"]) for token in added_tokens)
        or _PreTokenizer(config)(" a\tb\n\vc\f\r") != ["a", "b", "c"]
    ):
        raise ValueError(
            f"{path} is not a plain BPE that drops white space and has no decoder"
        )
    prepare_workers(spark)
    return spark.sparkContext.broadcast(content)


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


@lru_cache(maxsize=1)
def _load_encoder(content: bytes) -> Encoder:
    return Encoder(content)


@lru_cache(maxsize=1)
def _tokens_by_id(content: bytes) -> pa.Array:
    config = json.loads(content)
    tokens = {token_id: token for token, token_id in config["model"]["vocab"].items()}
    tokens |= {token["id"]: token["content"] for token in config["added_tokens"]}
    return pa.array(
        [tokens.get(token_id) for token_id in range(max(tokens) + 1)], pa.string()
    )
