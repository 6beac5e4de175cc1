"""Score document quality with a k-nearest-neighbours classifier in a latent semantic analysis (LSA) space.

A text's terms are its words, their shapes (``Aa.`` for "Done.") and markers for repeated n-grams. They are weighted by
TF-IDF and projected onto the leading singular vectors of the labelled sample. The labelled vectors are broadcast, and
each document is compared with all of them, one block of documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.arrays import WordBatch, combine_hashes, fingerprints, segment_ids
from candlemill.llm.training import LabelledSample

_TERM_BITS = 20
_TERM_BUCKETS = 1 << _TERM_BITS
# Words are hashed to the upper half of the buckets, all other terms to the lower.
_FIRST_WORD_BUCKET = _TERM_BUCKETS // 2
# Regex replacements, applied in this order, that convert a word to its shape.
_WORD_SHAPE_PATTERNS = (
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"\p{Lu}+", "A"),
    (r"\p{N}+", "0"),
    (r"[\p{S}#*%&@]+", "#"),
)
_REPETITION_NGRAM_SIZE = 4
_BLOCK_ROWS = 128
# Similarities within this tolerance of the k-th neighbour's count as ties.
_EPSILON = 1e-9


@dataclass(frozen=True)
class LatentSpace:
    """LSA projection: each hashed term's column index (-1 if unused), the IDF weights and the projection axes."""

    columns: np.ndarray
    rarity: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls, sample: LabelledSample, max_terms: int, dimensions: int, word_weight: float
    ) -> LatentSpace:
        term_counts = [_TermCounts.of(texts) for texts in sample.batches()]
        doc_freq = sum(
            np.bincount(batch.terms, minlength=_TERM_BUCKETS) for batch in term_counts
        )
        term_weights = np.where(
            np.arange(_TERM_BUCKETS) < _FIRST_WORD_BUCKET, 1, word_weight
        )
        weighted_freq = doc_freq * term_weights
        top_terms = np.argsort(-weighted_freq, kind="stable")[
            : min(max_terms, np.count_nonzero(weighted_freq))
        ]
        columns = np.full(_TERM_BUCKETS, -1, np.int32)
        columns[top_terms] = np.arange(len(top_terms))
        idf = (1 + np.log(len(sample.labels) / doc_freq[top_terms])) * term_weights[
            top_terms
        ]
        gram = np.zeros((len(top_terms), len(top_terms)))
        for block in (
            block
            for batch in term_counts
            for block in batch.weighted_blocks(columns, idf)
        ):
            gram += block.T @ block
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        return cls(
            columns,
            idf,
            np.ascontiguousarray(
                eigenvectors[:, eigenvalues > _EPSILON][:, -dimensions:]
            ),
        )

    def embed(self, texts: pa.Array) -> list[np.ndarray]:
        """Embed texts as unit vectors, in blocks of rows. A text with no known terms maps to the zero vector."""
        blocks = _TermCounts.of(texts).weighted_blocks(self.columns, self.rarity)
        return [_normalize_rows(block @ self.axes) for block in blocks]


@dataclass(frozen=True)
class NeighbourModel:
    """k-NN model that stores the sample's vectors and labels, so the sample size bounds the model size."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    prior: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the mean label of each text's nearest neighbours, weighted by cosine similarity.

        Ties with the k-th neighbour are included. A text with no similar neighbours, e.g. an empty one, gets the prior.
        """
        return np.concatenate([np.empty(0), *map(self._vote, self.space.embed(texts))])

    def _vote(self, block: np.ndarray) -> np.ndarray:
        scores = np.full(len(block), self.prior)
        if not len(self.labels):
            return scores
        similarities = block @ self.vectors.T
        kth_index = max(len(self.labels) - self.neighbours, 0)
        kth_similarity = np.partition(similarities, kth_index, axis=1)[
            :, kth_index, None
        ]
        rows, neighbour_ids = np.nonzero(
            similarities >= np.maximum(kth_similarity - _EPSILON, _EPSILON)
        )
        weights = similarities[rows, neighbour_ids]
        positive_weight, total_weight = (
            np.bincount(rows, votes, len(block))
            for votes in (weights * self.labels[neighbour_ids], weights)
        )
        return np.divide(
            positive_weight, total_weight, out=scores, where=total_weight > 0
        )


def fit_quality(
    sample: LabelledSample,
    neighbours: int = 7,
    dimensions: int = 48,
    max_terms: int = 1024,
    word_weight: float = 0.25,
) -> NeighbourModel:
    """Fit the latent space on the sample's ``max_terms`` most common terms, and embed the sample in it.

    Build the sample with ``collect_labelled_sample``. Words indicate language and topic more than quality, so they are
    scaled by ``word_weight`` relative to other terms. Apply the model with ``score_documents``. If the sample is
    empty, every score is 0.5.
    """
    space = LatentSpace.fit(sample, max_terms, dimensions, word_weight)
    blocks = [block for texts in sample.batches() for block in space.embed(texts)]
    return NeighbourModel(
        space,
        np.vstack([space.axes[:0], *blocks]),
        sample.labels,
        neighbours,
        sample.prior,
    )


@dataclass(frozen=True)
class _TermCounts:
    """Sparse matrix of hashed term counts for ``size`` texts, sorted by text index."""

    size: int
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TermCounts:
        words = WordBatch.split(texts)
        shapes = words.vocabulary
        for pattern, replacement in _WORD_SHAPE_PATTERNS:
            shapes = pc.replace_substring_regex(shapes, pattern, replacement)
        shapes = shapes.dictionary_encode()
        shape_buckets = (fingerprints(shapes.dictionary) % _FIRST_WORD_BUCKET)[
            shapes.indices.to_numpy()
        ]
        word_buckets = (
            fingerprints(pc.utf8_lower(words.vocabulary)) % _FIRST_WORD_BUCKET
            + _FIRST_WORD_BUCKET
        )

        rows = segment_ids(words.counts)
        codes = words.codes
        keys = [
            rows << _TERM_BITS | terms.astype(np.int64)[codes]
            for terms in (word_buckets, shape_buckets)
        ]
        keys += [
            repeat_rows << _TERM_BITS | term
            for term, repeat_rows in enumerate(_find_repeated_ngrams(rows, codes))
        ]
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return cls(
            len(texts),
            *(
                part.astype(np.int32)
                for part in (*np.divmod(unique_keys, _TERM_BUCKETS), counts)
            ),
        )

    def weighted_blocks(
        self, columns: np.ndarray, idf: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield blocks of dense, L2-normalized TF-IDF rows. Square-root TF damps counts equally at any text length."""
        for start_row in range(0, self.size, _BLOCK_ROWS):
            entries = np.arange(
                *np.searchsorted(self.rows, [start_row, start_row + _BLOCK_ROWS])
            )
            entries = entries[columns[self.terms[entries]] >= 0]
            block = np.zeros((min(_BLOCK_ROWS, self.size - start_row), len(idf)))
            block[self.rows[entries] - start_row, columns[self.terms[entries]]] = (
                np.sqrt(self.counts[entries])
            )
            yield _normalize_rows(block * idf)


def _find_repeated_ngrams(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index of each n-gram of identical words, and of each n-gram seen earlier in the same text."""
    num_ngrams = max(len(codes) - _REPETITION_NGRAM_SIZE + 1, 0)
    within_text = rows[:num_ngrams] == rows[_REPETITION_NGRAM_SIZE - 1 :]
    all_same = within_text.copy()
    hashes = rows[:num_ngrams].astype(np.uint64) << np.uint64(32)
    for offset in range(_REPETITION_NGRAM_SIZE):
        all_same &= codes[offset : offset + num_ngrams] == codes[:num_ngrams]
        hashes = combine_hashes(
            hashes, codes[offset : offset + num_ngrams].astype(np.uint64)
        )
    sorted_keys = np.sort(
        (rows[:num_ngrams] << 32 | hashes.astype(np.uint32))[within_text]
    )
    return (
        rows[:num_ngrams][all_same],
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 32,
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > _EPSILON)
