"""Compare the quality and toxicity classifiers with reference implementations on synthetic texts."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from candlemill.llm.arrays import GOLDEN_RATIO_64
from candlemill.llm.quality_classifier import fit_quality
from candlemill.llm.toxicity import SubwordClassifier, fit_toxicity
from candlemill.llm.training import LabelledSample, held_out
from tests.llm.corpus import junk, prose, split_words, table
from tests.support import values


def ngram_bucket(ngram: str) -> int:
    hashed = 0
    for character in ngram:
        hashed = (hashed ^ ord(character)) * int(GOLDEN_RATIO_64) % 2**64
        hashed ^= hashed >> 29
    return hashed >> 42


def reference_toxicity(model: SubwordClassifier, text: str) -> float:
    normalized_words = (
        word.lower().strip(".,;:!?\"'()[]{}<>#*$%&|") for word in split_words(text)
    )
    ngrams = [
        f" {word} "[i : i + size]
        for word in normalized_words
        for size in range(3, 7)
        for i in range(len(word) + 3 - size)
    ]
    vectors = dict(zip(model.subwords, model.embeddings))
    zero_vector = np.zeros(len(model.weights))
    mean = sum(
        (vectors.get(ngram_bucket(ngram), zero_vector) for ngram in ngrams), zero_vector
    ) / max(len(ngrams), 1)
    clean_logit, toxic_logit = mean @ model.weights + model.biases
    return (1 + math.tanh((toxic_logit - clean_logit) / 2)) / 2


def test_toxicity_scores_match_mean_subword_embedding_reference():
    random = Random(19)
    texts = [prose(random, 20) + " Gruffwock!" * (i % 3) for i in range(90)]
    model = fit_toxicity(
        LabelledSample(pa.array(texts), np.sign(np.arange(90) % 3)), steps=6
    )
    test_texts = [
        *texts,
        "",
        "!?",
        "a",
        "(GRUFFWOK) 😀 zé",
        *(f"{junk(random, 20)} gruff" for _ in range(10)),
    ]
    scores = model.score(pa.array(test_texts))
    assert np.ptp(scores) > 0.1
    assert scores == pytest.approx(
        [reference_toxicity(model, text) for text in test_texts], abs=1e-12
    )


def test_training_matches_numerical_cross_entropy_gradient():
    texts = ["zork zork one", "good one", "Zork!", "", "fine work"]
    labels = [1, 0, 1, 0, 0]

    def fit_model(steps: int) -> SubwordClassifier:
        sample = LabelledSample(pa.array(texts), np.array(labels))
        return fit_toxicity(
            sample,
            dimensions=2,
            min_lift=1,
            min_evidence=0,
            steps=steps,
            learning_rate=0.1,
        )

    def compute_loss() -> float:
        return -np.mean(
            [
                math.log(abs(1 - label - reference_toxicity(model, text)))
                for text, label in zip(texts, labels)
            ]
        )

    def estimate_gradient(parameter: np.ndarray) -> np.ndarray:
        gradient = np.zeros_like(parameter)
        for index, value in np.ndenumerate(parameter.copy()):
            for sign in (1, -1):
                parameter[index] = value + sign * 1e-5
                gradient[index] += sign * compute_loss() / 2e-5
            parameter[index] = value
        return gradient

    model, gradient_history = fit_model(0), []
    parameters = model.embeddings, model.weights, model.biases
    for _ in range(3):
        gradient_history.insert(0, list(map(estimate_gradient, parameters)))
        lags = np.arange(len(gradient_history))
        for parameter, gradients in zip(parameters, zip(*gradient_history)):
            second_moment = np.average(
                [(grad**2).max() for grad in gradients], weights=0.99**lags
            )
            parameter -= (
                0.1
                * np.average(gradients, axis=0, weights=0.9**lags)
                / (math.sqrt(second_moment) or 1)
            )
    trained = fit_model(3)
    assert trained.embeddings.any() and (trained.weights != fit_model(0).weights).all()
    for expected, actual in zip(
        parameters, (trained.embeddings, trained.weights, trained.biases)
    ):
        assert expected == pytest.approx(actual, abs=1e-6)


def plain_terms(text: str) -> Counter:
    tokens = split_words(text)
    shapes = (
        re.sub("[#*$|]+", "#", re.sub("[A-ZÉ]+", "A", re.sub("[a-zé]+", "a", word)))
        for word in tokens
    )
    ngrams = [tuple(tokens[start : start + 4]) for start in range(len(tokens) - 3)]
    repetition_counts = {
        ("run", "stutter"): sum(len(set(ngram)) == 1 for ngram in ngrams),
        ("run", "echo"): len(ngrams) - len(set(ngrams)),
    }
    return Counter(repetition_counts) + Counter(
        [
            *(("word", word.lower()) for word in tokens),
            *(("shape", shape) for shape in shapes),
        ]
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_quality_scores_match_tf_idf_svd_knn_reference():
    random = Random(20)
    texts = [
        random.choice([prose, junk])(random, random.randint(8, 24)) for _ in range(40)
    ]
    train_texts = texts[:24]
    test_texts = texts[24:]
    labels = np.array([random.randint(0, 1) for _ in range(24)])
    doc_freq = Counter(term for text in train_texts for term in plain_terms(text))
    idf_weights = [
        (1 + math.log(len(train_texts) / count)) / (4 if kind == "word" else 1)
        for (kind, _), count in doc_freq.items()
    ]

    def compute_tf_idf(docs: list[str]) -> np.ndarray:
        return l2_normalize(
            np.sqrt(
                [
                    [counts[term] for term in doc_freq]
                    for counts in map(plain_terms, docs)
                ]
            )
            * idf_weights
        )

    components = np.linalg.svd(compute_tf_idf(train_texts))[2][:10].T
    similarities = (
        l2_normalize(compute_tf_idf(test_texts) @ components)
        @ l2_normalize(compute_tf_idf(train_texts) @ components).T
    )
    vote_weights = np.where(
        similarities >= np.sort(similarities)[:, [-3]], np.maximum(similarities, 0), 0
    )

    model = fit_quality(
        LabelledSample(pa.array(train_texts), labels), neighbours=3, dimensions=10
    )
    assert np.vstack(
        model.space.embed(pa.array(test_texts))
    ) @ model.vectors.T == pytest.approx(similarities, abs=1e-8)
    assert model.score(pa.array(test_texts)) == pytest.approx(
        vote_weights @ labels / vote_weights.sum(axis=1), abs=1e-8
    )


def test_is_holdout_returns_null_for_null_id(spark):
    docs = table(spark, "documents", [{"doc_id": None, "text": "a b"}])
    assert values(docs.select(held_out().alias("held_out")), "held_out") == [None]
