"""Arrow and NumPy utilities for batches of texts, shared by the operators that run Python on executors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd 64-bit multiplier, 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words of a batch of texts: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.

    Per-word computations only need to run once per vocabulary entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def encode(cls, words: pa.Array, offsets: np.ndarray) -> WordBatch:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> WordBatch:
        """Split texts on ASCII whitespace, dropping empty tokens."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        list_offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        return cls.encode(
            tokens.filter(non_empty), lengths_to_offsets(non_empty)[list_offsets]
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by slicing ``data`` at ``offsets``, which are in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_python(values: pa.Array) -> list:
    """Convert a string or binary array to a list, via NumPy to avoid creating an Arrow scalar per value."""
    return values.to_numpy(zero_copy_only=False).tolist()


def fingerprints(values: Sequence[bytes] | pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string or binary value."""
    if isinstance(values, pa.Array):
        values = to_python(values.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence's running 64-bit hash with the hash of its next element."""
    mixed = (prefix_hashes ^ next_hashes) * GOLDEN_RATIO_64
    return mixed ^ (mixed >> np.uint64(29))
