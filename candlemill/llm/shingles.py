"""Sets of word shingles and their b-bit MinHash signatures, for one batch or tile of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.arrays import (
    WordBatch,
    to_binary_array,
    combine_hashes,
    distinct,
    fingerprints,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_byte_buffer,
)

_MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct 64-bit shingle hashes per text. Set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build ASCII-lowercased shingles of ``width`` words. A shorter text yields one shingle if it has any words."""
        words = WordBatch.split(pc.ascii_lower(texts))
        word_counts = words.counts
        # Pad short texts to one full shingle with a sentinel hash.
        starts = lengths_to_offsets(np.maximum(word_counts, width))
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = fingerprints(
            words.vocabulary
        )[words.codes]
        shingle_hashes = np.zeros(starts[-1], np.uint64)
        for offset in range(width):
            shingle_hashes = combine_hashes(
                shingle_hashes, padded[offset : offset + len(shingle_hashes)]
            )
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        sets = [
            distinct(shingle_hashes[start : start + count])
            for start, count in zip(starts, shingle_counts)
        ]
        return cls(
            np.concatenate([shingle_hashes[:0], *sets]),
            lengths_to_offsets([len(hashes) for hashes in sets]),
        )

    @classmethod
    def unpack(cls, packed: pa.Array) -> ShingleSets:
        data, offsets = to_byte_buffer(packed)
        return cls(data.view(np.uint64), offsets // 8)

    def pack(self) -> pa.Array:
        """Serialize each set as one binary value."""
        return to_binary_array(self.hashes, self.offsets)

    def __getitem__(self, number: int) -> np.ndarray:
        return self.hashes[self.offsets[number] : self.offsets[number + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def signatures(self, num_perm: int) -> np.ndarray:
        """Return a MinHash signature for each set, with one byte for each of ``num_perm`` permutations."""
        seeds = fingerprints([b"%d" % i for i in range(num_perm)])
        multipliers = seeds.astype(np.uint32) | np.uint32(1)
        increments = (seeds >> np.uint64(32)).astype(np.uint32)
        elements = (self.hashes >> np.uint64(32)).astype(np.uint32)
        non_empty = self.sizes > 0
        min_hashes = np.zeros((len(non_empty), num_perm), np.uint64)
        permuted = np.empty_like(elements)
        for i, (multiplier, increment) in enumerate(zip(multipliers, increments)):
            np.multiply(elements, multiplier, out=permuted)
            permuted += increment
            min_hashes[non_empty, i] = np.minimum.reduceat(
                permuted, self.offsets[:-1][non_empty]
            )
        return (combine_hashes(min_hashes, seeds) >> np.uint64(56)).astype(np.uint8)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairwise intersection sizes of the sets in ``left`` and ``right``. Self-pairs are not valid.

        Computed as a product of incidence matrices over the shingles shared by at least two sets, in column chunks.
        """
        order = np.argsort(self.hashes)
        _, counts = np.unique(self.hashes[order], return_counts=True)
        set_ids = segment_ids(self.sizes)[order][np.repeat(counts > 1, counts)]
        columns = segment_ids(counts[counts > 1])
        num_shared = int((counts > 1).sum())
        intersection_sizes = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, num_shared, _MATRIX_COLUMNS):
            chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
            incidence = np.zeros(
                (len(self.sizes), min(_MATRIX_COLUMNS, num_shared - start)), np.float32
            )
            incidence[set_ids[chunk], columns[chunk] - start] = 1
            intersection_sizes += (incidence[left] @ incidence[right].T).astype(
                np.int64
            )
        return intersection_sizes
