"""Bag-of-subwords toxicity classifier: mean-pooled embeddings and a linear softmax layer, trained jointly.

A text is represented by the character n-grams of its words, with a boundary marker at both ends of each word. An
out-of-vocabulary misspelling still shares most of its n-grams, and therefore their embeddings, with the intended word.

A few words can make a long text toxic, and mean pooling would dilute their signal with noise from the rest. Only
subwords that are markedly more frequent in toxic texts therefore get an embedding; all others map to the zero vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.arrays import (
    WordBatch,
    combine_hashes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_byte_buffer,
)
from candlemill.llm.training import LabelledSample

NGRAM_SIZES = range(3, 7)

_BUCKET_BITS = 22
_NUM_BUCKETS = 1 << _BUCKET_BITS
_PUNCTUATION = ".,;:!?\"'()[]{}<>#*$%&|"
_ADAM_BETAS = 0.9, 0.99


@dataclass(frozen=True)
class SubwordClassifier:
    """Model parameters: the sorted hashes of the selected subwords, their embeddings, and the softmax layer."""

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. Texts without words are scored from the biases alone."""
        return self.probabilities(_TokenizedTexts.of(texts).bags(self.subwords))[:, 1]

    def probabilities(self, features: _SparseSubwordMatrix) -> np.ndarray:
        # Mean pooling commutes with the linear layer, so project first and average only two columns.
        logits = features.average(self.embeddings @ self.weights) + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_toxicity(
    sample: LabelledSample,
    dimensions: int = 16,
    max_subwords: int = 1 << 16,
    min_lift: float = 4.0,
    min_evidence: float = 8.0,
    steps: int = 300,
    learning_rate: float = 2.0,
    seed: int = 0,
) -> SubwordClassifier:
    """Fit the classifier to a sample from ``collect_labelled_sample`` using full-batch Adam and cross-entropy loss.

    Up to ``max_subwords`` subwords get an embedding: those at least ``min_lift`` times as frequent in toxic texts as in
    others, with a log-likelihood ratio of at least ``min_evidence``. Apply the model with ``score_documents``. With an
    empty sample every score is 0.5, and with a single-class sample every score tends towards that label.
    """
    batches = [_TokenizedTexts.of(texts) for texts in sample.batches()]
    subwords = _select_discriminative_subwords(
        batches, sample.labels, max_subwords, min_lift, min_evidence
    )
    features = _SparseSubwordMatrix.stack([batch.bags(subwords) for batch in batches])
    weights = np.random.default_rng(seed).normal(size=(dimensions, 2))
    model = SubwordClassifier(
        subwords, np.zeros((len(subwords), dimensions)), weights, np.zeros(2)
    )
    parameters = model.embeddings, model.weights, model.biases
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = np.zeros(len(parameters))
    targets, (beta1, beta2) = np.eye(2)[sample.labels], _ADAM_BETAS
    for step in range(1, steps + 1):
        logit_grads = (model.probabilities(features) - targets) / max(len(targets), 1)
        subword_grads = features.distribute(logit_grads, len(subwords))
        gradients = (
            subword_grads @ model.weights.T,
            model.embeddings.T @ subword_grads,
            logit_grads.sum(axis=0),
        )
        for i, (parameter, gradient) in enumerate(zip(parameters, gradients)):
            first_moments[i] += (1 - beta1) * (gradient - first_moments[i])
            # Use one step size per matrix: per-element scaling would let rare subwords overfit the training texts.
            second_moments[i] += (1 - beta2) * (
                (gradient**2).max(initial=0) - second_moments[i]
            )
            scale = np.sqrt(second_moments[i] / (1 - beta2**step)) * (1 - beta1**step)
            parameter -= learning_rate * first_moments[i] / (scale or 1)
    return model


@dataclass(frozen=True)
class _SparseSubwordMatrix:
    """A sparse COO matrix of the relative frequency of each selected subword in each of ``size`` texts."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    shares: np.ndarray

    @classmethod
    def stack(cls, parts: list[_SparseSubwordMatrix]) -> _SparseSubwordMatrix:
        row_offsets = lengths_to_offsets([part.size for part in parts])
        entries = zip(
            *(
                (part.rows + offset, part.columns, part.shares)
                for part, offset in zip(parts, row_offsets)
            )
        )
        return cls(row_offsets[-1], *map(np.concatenate, entries))

    def average(self, vectors: np.ndarray) -> np.ndarray:
        """Mean-pool the subword vectors of each text."""
        terms = (self.shares * component[self.columns] for component in vectors.T)
        return np.column_stack(
            [np.bincount(self.rows, term, self.size) for term in terms]
        )

    def distribute(self, gradients: np.ndarray, num_subwords: int) -> np.ndarray:
        """Backpropagate each text's gradient to its subwords (the transpose of ``average``)."""
        terms = (self.shares * component[self.rows] for component in gradients.T)
        return np.column_stack(
            [np.bincount(self.columns, term, num_subwords) for term in terms]
        )


@dataclass(frozen=True)
class _TokenizedTexts:
    """Word counts of ``size`` texts as (``rows``, ``words``, ``occurrences``). ``words`` indexes ``spellings``."""

    size: int
    rows: np.ndarray
    words: np.ndarray
    occurrences: np.ndarray
    spellings: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenizedTexts:
        words = WordBatch.split(texts)
        normalized = pc.utf8_trim(
            pc.utf8_lower(words.vocabulary.cast(pa.string())), _PUNCTUATION
        ).dictionary_encode()
        row_word_keys = (
            segment_ids(words.counts) << 32 | normalized.indices.to_numpy()[words.codes]
        )
        pairs, occurrences = np.unique(row_word_keys, return_counts=True)
        padded_words = pc.binary_join_element_wise(" ", normalized.dictionary, " ", "")
        return cls(
            len(texts),
            *(array.astype(np.int32) for array in (pairs >> 32, pairs, occurrences)),
            padded_words,
        )

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashed n-grams of ``spellings``, ordered by word, and the n-gram count of each word."""
        text = (
            to_byte_buffer(self.spellings)[0].tobytes().decode() + " " * NGRAM_SIZES[-1]
        )
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        lengths = pc.utf8_length(self.spellings).to_numpy()
        ends = lengths_to_offsets(lengths)[1:]
        remaining_chars = np.repeat(ends, lengths) - np.arange(lengths.sum())
        hashes = np.zeros(len(remaining_chars), np.uint64)
        buckets_by_size = []
        for size in range(1, NGRAM_SIZES[-1] + 1):
            hashes = combine_hashes(
                hashes, code_points[size - 1 : size - 1 + len(remaining_chars)]
            )
            if size in NGRAM_SIZES:
                buckets_by_size.append(
                    (hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32)
                )
        counts = np.maximum(lengths[:, None] - np.array(NGRAM_SIZES) + 1, 0).sum(axis=1)
        return (
            np.column_stack(buckets_by_size)[
                remaining_chars[:, None] >= np.array(NGRAM_SIZES)
            ],
            counts,
        )

    def per_text(self, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expand per-word segments of ``values`` into (text row, value) pairs, each packed into one integer."""
        entry_counts = counts[self.words]
        entry_values = values[
            concat_ranges(lengths_to_offsets(counts)[self.words], entry_counts)
        ]
        return (
            np.repeat(self.rows.astype(np.int64), entry_counts) << _BUCKET_BITS
            | entry_values
        )

    def bags(self, subwords: np.ndarray) -> _SparseSubwordMatrix:
        ngrams, counts = self.grams()
        bag_sizes = np.bincount(
            self.rows, counts[self.words] * self.occurrences, self.size
        )
        is_selected = np.isin(ngrams, subwords, kind="table")
        selected_counts = np.diff(
            lengths_to_offsets(is_selected)[lengths_to_offsets(counts)]
        )
        entries = self.per_text(
            np.searchsorted(subwords, ngrams[is_selected]), selected_counts
        )
        entries, group_ids = np.unique(entries, return_inverse=True)
        occurrences = np.bincount(
            group_ids, np.repeat(self.occurrences, selected_counts[self.words])
        )
        rows, columns = np.divmod(entries, _NUM_BUCKETS)
        return _SparseSubwordMatrix(
            self.size, rows, columns, occurrences / bag_sizes[rows]
        )


def _select_discriminative_subwords(
    batches: list[_TokenizedTexts],
    labels: np.ndarray,
    max_subwords: int,
    min_lift: float,
    min_evidence: float,
) -> np.ndarray:
    """Return the sorted hashes of the subwords most predictive of label 1, counting each word once per text."""
    counts_by_label = np.zeros((2, _NUM_BUCKETS), np.int32)
    for batch, row_offset in zip(
        batches, lengths_to_offsets([batch.size for batch in batches])
    ):
        rows, ngrams = np.divmod(batch.per_text(*batch.grams()), _NUM_BUCKETS)
        np.add.at(
            counts_by_label.ravel(),
            labels[row_offset + rows] * _NUM_BUCKETS + ngrams,
            np.int32(1),
        )
    # Long texts have more subwords, so weight each class by its subword count rather than its text count.
    totals = counts_by_label.sum(axis=1) + 1
    prior = totals[1] / totals.sum()
    candidates = np.flatnonzero(counts_by_label[1])
    clean, toxic = counts_by_label[:, candidates]
    support = clean + toxic
    # Log-likelihood ratio against the null hypothesis that the subword is independent of the label.
    llr = toxic * np.log(toxic / (support * prior)) + clean * np.log(
        np.maximum(clean, 1) / (support * (1 - prior))
    )
    is_discriminative = (toxic / totals[1] >= min_lift * clean / totals[0]) & (
        llr >= min_evidence
    )
    return np.sort(
        candidates[is_discriminative][
            np.argsort(-llr[is_discriminative], kind="stable")[:max_subwords]
        ]
    )
